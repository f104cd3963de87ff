"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

1. Every text becomes its set of hashed word shingles. Per bucket, each with
   its own hash order, the set's smallest hash is kept as a compressed register:
   the count of leading zeros and the ten bits behind the leading one.
2. Texts with equal sets form a class at once; only one text of a class goes on.
3. Bands of registers find the classes that may be alike. All classes that
   share a band, directly or through others, form one cluster.
4. Within a cluster, pairs whose estimated similarity (corrected for registers
   that agree by chance) comes near the threshold are compared on their full sets.
   Pairs that earlier links already join are skipped, so thousands of near
   copies of one text need few comparisons. A cluster too large for one task is
   dealt out as pairs of its parts.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.llm.components import connected_components
from odflow.llm.tables import broadcast_up_to, stored
from odflow.llm.words import WordHashes, byte_texts, shingles

BUCKETS = 128
MANTISSA_BITS = 10
LARGEST_BAND = 6
MISS_RATE = 5e-6  # share of pairs just at the threshold that may have no band in common
ESTIMATE_MARGIN = 0.16  # at least; see estimate_margin
SHINGLES_PER_PART = 2_000_000
BROADCAST_ROWS = 500_000  # of five whole numbers each

_random = np.random.default_rng(20)
_FLIPS = _random.integers(0, 1 << 32, BUCKETS, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, BUCKETS, dtype=np.uint32) | np.uint32(1)
_ORDERS = [_random.permutation(BUCKETS) for _ in range(2)]


def miss_rate(similarity: float, size: int) -> float:
    """Share of pairs of this similarity that agree in no whole band of ``size`` buckets."""
    missed = 0.0
    for same in range(BUCKETS + 1):
        chance = comb(BUCKETS, same) * similarity**same * (1 - similarity) ** (BUCKETS - same)
        missed += chance * (1 - comb(same, size) / comb(BUCKETS, size)) ** (len(_ORDERS) * (BUCKETS // size))
    return missed


def band_buckets(threshold: float) -> np.ndarray:
    """The buckets of every band, one band per row: disjoint splits into the largest bands that keep to ``MISS_RATE``."""
    size = next((n for n in range(LARGEST_BAND, 1, -1) if miss_rate(threshold, n) <= MISS_RATE), 1)
    return np.concatenate([order[: BUCKETS // size * size].reshape(-1, size) for order in _ORDERS])


def estimate_margin(threshold: float) -> float:
    """How far below ``threshold`` an estimate from the registers falls about twice in a million pairs at most."""
    return max(ESTIMATE_MARGIN, 4.6 * (threshold * (1 - threshold) / BUCKETS) ** 0.5)


def registers(elements: np.ndarray) -> np.ndarray:
    """One compressed register per bucket for a non-empty set of 64-bit hashes."""
    low = elements.astype(np.uint32)
    least = np.full(BUCKETS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 256):
        np.minimum(least, ((low[start : start + 256, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    # A float holds the place of the leading one as its exponent and the bits behind it as its mantissa.
    as_float = np.maximum(least, 1).astype(np.float64).view(np.uint64)
    return (as_float >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint32).astype(np.uint16)


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others from their registers, corrected for chance agreement.

    Two different minima agree when they fall into one cell; a cell is on
    average 0.72 / 2^MANTISSA_BITS of its value wide.
    """
    agree = (others == one).mean(axis=1)
    chance = 0.7213 / (1 << MANTISSA_BITS) * size * sizes / (size + sizes) ** 2.0
    return (agree - chance) / (1 - chance)


def band_keys(register: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """A 64-bit key per band of registers."""
    key = np.arange(1, len(buckets) + 1, dtype=np.uint64)
    for column in buckets.T:
        key = (key ^ register[column]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _sketches(shingle_size: int, buckets: np.ndarray):
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, keys = [], [], []
            for text in byte_texts(batch.column("text")):
                elements = shingles(hashes.of(text.lower().split()), shingle_size)
                sizes.append(len(elements))
                prints.append(xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None)
                keys.append(band_keys(registers(elements), buckets) if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "fingerprint", "bands"],
            )

    return run


def linked(ids: list[int], parts: list[int], sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join all sets as similar as ``threshold`` or more, without those that add nothing.

    With two parts, only pairs across them are compared.
    """
    order = np.argsort([-len(s) for s in sets], kind="stable")
    ids, part, sets = np.array(ids)[order], np.array(parts)[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    register = np.stack([registers(s) for s in sets])
    across = part.min() != part.max()
    group, links, margin = np.arange(len(sets)), [], estimate_margin(threshold)
    for i in range(len(sets) - 1):
        end = np.searchsorted(-sizes, -threshold * sizes[i] + 1e-6, side="right")  # smaller sets can't be alike
        maybe = np.flatnonzero(group[i + 1 : end] != group[i]) + i + 1
        if across:
            maybe = maybe[part[maybe] != part[i]]
        if not len(maybe):
            continue
        alike = estimated_similarity(register[i], register[maybe], sizes[i], sizes[maybe])
        for j in maybe[np.argsort(-alike, kind="stable")][: int((alike >= threshold - margin).sum())]:
            if group[i] == group[j]:
                continue
            both = sizes[i] + sizes[j]
            shared = both - len(np.union1d(sets[i], sets[j]))
            if shared * 100 >= round(threshold * 100) * (both - shared):
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def _links(shingle_size: int, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        sets = [shingles(hashes.of(t.lower().split()), shingle_size) for t in byte_texts(table.column("text").combine_chunks())]
        found = linked(table.column("doc_id").to_pylist(), table.column("part").to_pylist(), sets, threshold)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``docs`` needs a whole-number ``doc_id`` and a ``text``; other columns are
    ignored. A text's set holds its distinct runs of ``shingle_size`` words
    (A-Z lower-cased, split at ASCII white space); fewer words count as one run.
    Documents are linked when their sets' Jaccard similarity reaches
    ``threshold`` (whole hundredths). ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks the one document of a component
    that bears it. Null, empty and blank texts have an empty set and are linked
    with nothing. A row without doc_id is kept, with a null component. Rows
    that repeat a doc_id are each returned.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(
        docs.mapInArrow(_sketches(shingle_size, band_buckets(threshold)), "doc_id long, n_shingles long, fingerprint binary, bands array<long>"),
        "sketches",
    )
    classes = (
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("c"))
        .select("fingerprint", "c.*")
    )
    classes = stored(classes, "classes")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    edges = banded.select("doc_id", F.min("doc_id").over(Window.partitionBy("band")).alias("a")).where("a <> doc_id")
    clusters = connected_components(edges.select("a", F.col("doc_id").alias("b")))

    parts = F.ceil(F.sum("n_shingles").over(Window.partitionBy("component")) / SHINGLES_PER_PART).cast("int")
    members = (
        clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        .select("node", "component", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .select("node", "component", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("node", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    links = (
        docs.join(broadcast_up_to(stored(members, "members"), BROADCAST_ROWS), F.col("doc_id") == F.col("node"))
        .groupBy("component", "low", "high")
        .applyInArrow(_links(shingle_size, threshold), "a long, b long")
    )
    components = connected_components(links)
    named = classes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    found = sketches.drop("bands").join(named, "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
