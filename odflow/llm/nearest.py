"""Nearest vectors by inner product: an inverted-file index with an adaptive scan of dimensions.

Vectors are extended by one component that gives them equal length, so the
largest inner product is the smallest distance. k-means on a bounded sample
makes the lists; every vector is in the list of its nearest centre. A query
probes the nearest lists. Within a list, vectors are rotated at random and
compared in blocks of columns: after each block a test on the distance so far
gives up the candidates that can hardly come near the query's best. Those left
are scored on their original components in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.llm.tables import about, stored

LISTS = 32
PROBED = 26
SAMPLE_ROWS = 20_000
BLOCK_COLUMNS = 16
CONFIDENCE = 3.0  # standard errors by which a partial distance may be off before a candidate is given up
ROWS_PER_PART = 16_384
QUERIES_PER_BLOCK = 2_048


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def extended(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that brings them to ``length``."""
    rest = np.sqrt(np.maximum(0.0, length**2 - (vectors**2).sum(axis=1)))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def centres_of(points: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means centres; fewer than ``count`` if there are fewer different points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for the points' own lengths, which don't change the order of centres."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def best_of(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` largest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query, side="left")
    return order[np.arange(len(order)) - first < k]


def scan(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, length: float, rotation: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of the nearest vectors of one list for every query."""
    flat = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
    left, right = (flat @ rotation).astype(np.float32), (extended(vectors, length) @ rotation).astype(np.float32)
    columns = left.shape[1]
    own = (queries**2).sum(axis=1) + length**2
    query, score, found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    worst = np.full(len(queries), np.inf)  # distance of the k-th nearest so far
    start, rows = 0, 4 * k
    while start < len(vectors):
        part = right[start : start + rows]
        first = min(2 * BLOCK_COLUMNS, columns)
        a, b = left[:, :first], part[:, :first]
        partial = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
        seen = first
        limit = lambda: worst * (seen / columns) * (1 + CONFIDENCE * np.sqrt((1 - seen / columns) / seen)) ** 2 + 1e-5 * own
        q, v = np.nonzero(partial <= limit()[:, None])
        partial = partial[q, v]
        while seen < columns and len(q):
            block = slice(seen, seen + BLOCK_COLUMNS)
            partial = partial + ((left[q, block] - part[v, block]) ** 2).sum(axis=1)
            seen = min(columns, seen + BLOCK_COLUMNS)
            near = partial <= limit()[q]
            q, v, partial = q[near], v[near], partial[near]
        v = v + start
        other = ids[v] != query_ids[q]
        q, v = q[other], v[other]
        query = np.concatenate([query, q])
        score = np.concatenate([score, np.concatenate([np.zeros(0)] + [
            (queries[q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)])])
        found = np.concatenate([found, ids[v]])
        best = best_of(query, score, found, k)
        query, score, found = query[best], score[best], found[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, query, score)
        worst[full] = own[full] - 2 * lowest[full]
        start, rows = start + rows, 1024
    return query, found, score


def _scanned(length: float, rotation: np.ndarray, k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not queries.num_rows or not vectors.num_rows:
            return none
        query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
        q, found, score = scan(
            matrix(queries.column("embedding")), query_ids, matrix(vectors.column("embedding")), ids, length, rotation, k
        )
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": score})

    return run


def _listed(centres: np.ndarray, length: float, probed: int):
    """Rows with the list of their vector, or as queries with each list to probe."""

    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("embedding"))
            if not len(vectors):
                continue
            if probed:
                flat = np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1)
                lists = np.argsort(distances(flat, centres), axis=1, kind="stable")[:, :probed]
            else:
                lists = distances(extended(vectors, length), centres).argmin(axis=1)[:, None]
            rows = batch.take(pa.array(np.repeat(np.arange(len(vectors)), lists.shape[1])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lists.ravel().astype(np.int32))], ["vec_id", "embedding", "list"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that take part in a search.

    Left out are rows without vec_id and vectors that are null, empty or zero, hold
    null or non-finite components, or have another length than most vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is an SQL
    condition on vec_id that picks the rows to search for. A query's own id is
    no candidate. Ties go to the smaller vec_id. Rows that :func:`usable`
    leaves out neither search nor are found; repeated ids are each found, but
    searched once. Lists and query sets larger than one task holds are dealt
    out in parts.
    """
    rows = usable(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sample = matrix(about(rows, SAMPLE_ROWS, "vec_id").select("embedding").toArrow().column("embedding"))
    centres = centres_of(extended(sample, longest), LISTS)
    columns = sample.shape[1] + 1
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(columns, columns)))[0]

    schema = "vec_id long, embedding array<double>, list int"
    index = stored(rows.mapInArrow(_listed(centres, longest, 0), schema), "lists")
    asked = rows.where(queries).dropDuplicates(["vec_id"])
    asked = stored(asked.mapInArrow(_listed(centres, longest, PROBED), schema), "probes")
    sizes = {r[0]: r[1] for r in index.groupBy("list").count().collect()}  # one row per list
    asks = {r[0]: r[1] for r in asked.groupBy("list").count().collect()}
    per_list = lambda counts, size: F.element_at(F.array(*[F.lit(-(-counts.get(i, 1) // size)) for i in range(LISTS)]), F.col("list") + 1)
    parts, blocks = per_list(sizes, ROWS_PER_PART), per_list(asks, QUERIES_PER_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n.cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    index = index.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    key = ["list", "part", "block"]
    found = (
        asked.groupBy(*key)
        .cogroup(index.groupBy(*key))
        .applyInArrow(_scanned(longest, rotation, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
