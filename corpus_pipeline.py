"""A training corpus from raw documents, stage by stage.

``STAGES`` lists (name, function). Each function takes the session, the
documents its predecessor kept and the folder of tables, and returns the
documents that go on, with the same columns; the last one adds the shard.
``run`` applies them to the ``documents`` table. Every result is written to the
session's shared folder and read again, so a lost executor costs no more than
the running stage.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.decontamination import contamination
from odflow.llm.language import UNKNOWN, identify_languages
from odflow.llm.mixing import mixed_texts
from odflow.llm.near_duplicates import near_duplicates
from odflow.llm.sharding import sharded
from odflow.llm.tables import broadcast_up_to, stored

SHARD_BYTES = 64 << 20
BROADCAST_ROWS = 1_000_000  # of one document id each


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose doc_id is in ``rejected``; rows without doc_id stay."""
    ids = stored(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected")
    return docs.join(broadcast_up_to(ids, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Documents in some language, or in one of those ``wanted``; those without any letter go.

    A null ``lang`` becomes the language found in the text. Without labels to
    learn languages from, all documents with a letter stay as they are.
    """
    found = stored(identify_languages(docs).select("doc_id", "lang_pred", "n_words"), "languages")
    named = F.col("lang_pred") != UNKNOWN
    unwanted = F.lit(False) if wanted is None else named & ~F.col("lang_pred").isin(*wanted)
    docs = _without(docs, found.where((F.col("n_words") == 0) | unwanted))
    unlabelled = docs.where("lang IS NULL")
    guesses = found.where(named).join(unlabelled.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("lang_pred").alias("_found"))
    filled = unlabelled.join(broadcast_up_to(stored(guesses, "guesses"), BROADCAST_ROWS), "doc_id", "left").withColumn("lang", F.col("_found"))
    return docs.where("lang IS NOT NULL").unionByName(filled.select(docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows that repeat both doc_id and text."""
    docs = _without(docs, near_duplicates(docs).where("NOT kept"))
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    repeated = stored(repeated, "repeated")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, repeated).unionByName(once.select(docs.columns))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with passages of the ``benchmark`` table."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, items).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources at their target weights; a document taken twice is there twice."""
    return mixed_texts(docs)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard, none over ``SHARD_BYTES`` of text."""
    return sharded(docs, SHARD_BYTES)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", clean_of_benchmarks),
    ("source mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
