"""The operators applied to whole tables, each as a function of (spark, data_dir).

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``,
each named ``<table>.parquet``. Where a model is learned, a fixed share of the
documents, chosen by a checksum of their id, is held out so that the result
shows how well it does on documents it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.decontamination import contamination
from odflow.llm.fill_in_middle import fill_in_middle, restored
from odflow.llm.language import identify_languages
from odflow.llm.language_models import cross_entropy_difference
from odflow.llm.mixing import mixture
from odflow.llm.near_duplicates import near_duplicates
from odflow.llm.nearest import nearest_neighbours
from odflow.llm.packing import packed
from odflow.llm.quality import quality
from odflow.llm.sharding import sharded
from odflow.llm.token_counts import token_counts
from odflow.llm.toxicity import toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether the checksum of doc_id falls into ``fold`` of ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixture(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), threshold=0.85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none over 64 MiB of text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return sharded(docs, n_bytes=F.col("n_bytes"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(4, 2)
    found = identify_languages(docs, learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out."""
    held_out = _fold(3, 1)
    found = toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like the documents labelled as good than like all."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out."""
    held_out = _fold(5, 0)
    found = quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(_table(spark, data_dir, "documents"), tokenizer)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of every piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the output and of the text rebuilt from it."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored("output", "form")).alias("restored_sha256"),
    )
