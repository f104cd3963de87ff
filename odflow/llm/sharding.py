"""Sharding by extendible hashing.

A document's place is given by the leading bits of a hash. A shard that holds
more than the byte limit splits on one more bit, and only that shard; the
directory maps each hash prefix to its shard. Splits that one bit at a time
would make are found together, from sums of bytes per prefix at every depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import broadcast_up_to, stored

MOST_BITS = 20  # of the prefix looked at in one level of the directory
BROADCAST_ROWS = 1 << MOST_BITS


def _directory(open_rows: DataFrame, bits: int, limit: int) -> DataFrame:
    """Per (path, cell of ``bits`` hash bits): the least depth at which its shard fits, and that shard's bytes.

    A single document over the limit can't be split and fits alone. Cells that
    don't fit at any depth have a null depth; ``_alike`` tells whether all rows
    of the cell have one id.
    """
    one_id = F.min(F.xxhash64("id")) == F.max(F.xxhash64("id"))
    cells = open_rows.groupBy("path", "cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"), one_id.alias("_alike"))
    cells = stored(cells, "cells").withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    cells = cells.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = cells.groupBy("path", "depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
    fits = fits.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1)).drop("n")
    return (
        cells.join(fits, ["path", "depth", "prefix"], "left")
        .groupBy("path", "cell", "_alike")
        .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes"))).alias("fit"))
        .select("path", "cell", "_alike", "fit.depth", F.col("fit.shard_bytes").alias("_bytes"))
    )


def sharded(docs: DataFrame, max_bytes: int = 64 << 20, n_bytes: Column | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``shard`` and ``shard_bytes``; columns of these names are replaced.

    ``n_bytes`` is the size of a row (default: the UTF-8 bytes of ``text``,
    0 for null). ``shard`` is ``h`` and the hash bits that lead to the shard.
    No shard holds more than ``max_bytes``, but for a single larger document,
    which has a shard of its own. Documents are placed by ``doc_id``. Where one
    id (or null) has more rows than fit, they are told apart by their order in
    the input, so any number of repeated rows can be split. A table that fits
    as a whole is one shard, ``h``.
    """
    size = F.coalesce(F.octet_length("text") if n_bytes is None else n_bytes, F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), size.alias("n_bytes"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    rows = rows.withColumns({"path": F.lit("h"), "shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long"), "alike": F.lit(False)})
    level = 0
    while left := rows.where("path IS NOT NULL").agg(F.sum("n_bytes"), F.count("*")).first():
        if not left[1]:
            break
        bits = min(MOST_BITS, (left[0] // max_bytes).bit_length() + 3)
        place = F.when(F.col("alike"), F.xxhash64("row", F.lit(level))).otherwise(F.xxhash64("id", F.lit(level)))
        rows = rows.withColumn("cell", F.shiftrightunsigned(place, 64 - bits))
        directory = stored(_directory(rows.where("path IS NOT NULL"), bits, max_bytes), "directory")
        prefix = F.lpad(F.bin("cell"), bits, "0")
        leads_to = F.concat("path", F.when(F.col("depth").isNull(), prefix).otherwise(prefix.substr(F.lit(1), F.col("depth"))))
        open_path = F.col("path").isNotNull()
        rows = rows.join(broadcast_up_to(directory, BROADCAST_ROWS), ["path", "cell"], "left").select(
            "doc", "id", "n_bytes", "row",
            F.when(open_path & F.col("depth").isNull(), leads_to).alias("path"),
            F.when(open_path & F.col("depth").isNotNull(), leads_to).otherwise(F.col("shard")).alias("shard"),
            F.coalesce("shard_bytes", "_bytes").alias("shard_bytes"),
            F.coalesce("_alike", F.lit(False)).alias("alike"),
        )
        level += 1
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "shard", "shard_bytes")]
    return rows.select(*kept, "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, folder: str) -> None:
    """Write the result of :func:`sharded` as one folder of Parquet files per shard, each by one task."""
    docs.repartition("shard").write.partitionBy("shard").parquet(folder)
