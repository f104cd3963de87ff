"""Benchmark passages in documents, found with a positional inverted index.

The index has one row per block of documents. It stores, for every term of the
block, the ordered list of its places in the documents. A passage is looked up
term by term, rarest first: each term's list, moved by the term's offset in the
passage, is met with the places that are still possible. No document text is
read again, and nothing is shuffled but the passages found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.llm.tables import stored
from odflow.llm.words import ALPHANUMERIC, WordHashes, byte_texts

WINDOW = 13
BLOCK_WORDS = 250_000
GAP = 64  # places between two documents, more than any slack
# A block is a row of some 1.5 MB. Small row groups keep tasks from holding many of them, both in writing and in reading.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20), "parquet.page.size.row.check.min": "1", "parquet.enable.dictionary": "false"}
PASSAGE_BYTES = 16 << 20  # of items looked up at once; every task holds some three times as much


def _block(ids: list, hashes: list[np.ndarray], number: int) -> dict[str, list]:
    lengths = np.array([len(h) for h in hashes], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + GAP)])[:-1]
    words = np.concatenate(hashes)
    places = np.arange(len(words), dtype=np.int64) + np.repeat(np.arange(len(hashes)) * GAP, lengths)
    order = np.argsort(words, kind="stable")
    words = words[order]
    firsts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
    return {
        "block": [number], "doc_ids": [ids], "lengths": [lengths.tobytes()], "starts": [starts.tobytes()],
        "terms": [words[firsts].tobytes()], "firsts": [np.append(firsts, len(words)).astype(np.int32).tobytes()],
        "places": [places[order].astype(np.int32).tobytes()],
    }


INDEX = "block long, doc_ids array<long>, lengths binary, starts binary, terms binary, firsts binary, places binary"
_INDEX = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("lengths", "starts", "terms", "firsts", "places")]
)


def _indexed(batches):
    from pyspark import TaskContext

    cache, ids, hashes, words = WordHashes(), [], [], 0
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))):
            ids.append(doc_id)
            hashes.append(cache.of(text.translate(ALPHANUMERIC).split()))
            words += len(hashes[-1]) + GAP
            if words >= BLOCK_WORDS:
                yield pa.RecordBatch.from_pydict(_block(ids, hashes, number), _INDEX)
                ids, hashes, words, number = [], [], 0, number + 1
    if ids:
        yield pa.RecordBatch.from_pydict(_block(ids, hashes, number), _INDEX)


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text), one row per block of about ``BLOCK_WORDS`` words."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(_indexed, INDEX), "index", **SMALL_ROW_GROUPS)


def passages(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all items in a row, and the item number, first word and length of every window."""
    cache = WordHashes()
    words = [cache.of(t.translate(ALPHANUMERIC).split()) for t in byte_texts(items.column("text").combine_chunks())]
    lengths = np.array([len(w) for w in words], np.int32)
    counts = np.where(lengths > 0, np.maximum(lengths - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(words), dtype=np.int32), counts)
    skipped = (np.cumsum(lengths) - lengths) - (np.cumsum(counts) - counts)  # words before an item that begin no window
    first = (np.arange(len(item)) + skipped[item]).astype(np.int32)
    return np.concatenate([*words, np.zeros(0, np.uint64)]), item, first, np.minimum(WINDOW, lengths)[item]


def places_of(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a passage in a block, and whether each is exact, from the places of each of its terms.

    Each other term must lie within ``slack`` words of its place, counted from the rarest one.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[order[0]].astype(np.int64) - order[0]
    exact = np.ones(len(starts), bool)
    for i in order[1:]:
        at = np.searchsorted(lists[i], starts + i)
        right = np.abs(lists[i][np.minimum(at, len(lists[i]) - 1)] - starts - i)
        left = np.abs(lists[i][np.maximum(at - 1, 0)] - starts - i)
        off = np.minimum(left, right)
        near = off <= slack
        starts, exact = starts[near], (exact & (off == 0))[near]
        if not len(starts):
            break
    return starts, exact


def _found(searched, slack: int):
    def run(batches):
        item_ids, words, word, item, first, length = searched.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                known = np.frombuffer(row["terms"], np.uint64)
                if not len(known) or not len(words):
                    continue
                firsts, places = np.frombuffer(row["firsts"], np.int32), np.frombuffer(row["places"], np.int32)
                lengths, starts = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["starts"], np.int64)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                missing = np.concatenate([[0], np.cumsum((known[at] != words)[word])])
                found = []
                for w in np.flatnonzero(missing[first + length] == missing[first]):
                    lists = [places[firsts[t] : firsts[t + 1]] for t in at[word[first[w] : first[w] + length[w]]]]
                    begins, exact = places_of(lists, slack)
                    inside = np.searchsorted(starts, begins, side="right") - 1
                    begins = begins - starts[inside]
                    for d, b, e in zip(inside, begins, exact):
                        end = min(b + length[w], lengths[d])
                        found.append((row["block"], int(d), item_ids[item[w]], int(max(b, 0)), int(end), bool(e)))
                columns = list(zip(*found)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SPAN_TYPES)], _SPAN_NAMES)

    return run


_SPAN_NAMES = ["block", "place", "item_id", "begin", "end", "exact"]
_SPAN_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
_SPANS = "block long, place long, item_id string, begin long, end long, exact boolean"


def find_passages(index: DataFrame, items: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur: block, place of the document in it, item_id, begin, end, exact.

    A window is ``WINDOW`` consecutive words of an item, or all words of a
    shorter one; items without words have none. ``exact`` marks phrase matches;
    with ``slack``, other matches have every word within that many words of its
    place. Spans count words from 0. Items are looked up in portions of bounded size.
    """
    if slack >= GAP:
        raise ValueError(f"slack must be under {GAP}")
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 50), F.lit(0))).first()[0]
    portions, found = size // PASSAGE_BYTES + 1, None
    for portion in range(portions):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).toArrow()
        words, *windows = passages(some)
        words, word = np.unique(words, return_inverse=True)  # each distinct word is looked up once a block
        searched = index.sparkSession.sparkContext.broadcast((some.column("item_id").to_pylist(), words, word.astype(np.int32), *windows))
        spans = index.mapInArrow(_found(searched, slack), _SPANS)
        found = spans if found is None else found.unionByName(spans)
    return found


def contamination(docs: DataFrame, items: DataFrame, clean_words_per_hit: int = 20) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. ``n_hit`` counts the words inside any exact occurrence of an
    item's window and ``n_items`` the items with one. A document is
    contaminated when one of every ``clean_words_per_hit`` words or more is hit.
    ``items_sha256`` is the hash of those item_ids, sorted as strings and
    joined by commas. Null and empty texts have no words and are clean; rows
    that repeat a doc_id are judged one by one; a null item_id counts as no item.
    """
    index = positional_index(docs)
    spans = stored(find_passages(index, items).where("exact").drop("exact").distinct(), "passages")
    before = F.max("end").over(
        Window.partitionBy("block", "place").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    )
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(before, F.lit(0))))
    hits = (
        spans.withColumn("new", new)
        .groupBy("block", "place")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    rows = index.select("block", "doc_ids", "lengths").mapInArrow(_rows, "block long, place long, doc_id long, n_words long")
    n_hit = F.coalesce("n_hit", F.lit(0))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, ["block", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * clean_words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )


def _rows(batches):
    for batch in batches:
        for row in batch.to_pylist():
            n = len(row["doc_ids"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(np.frombuffer(row["lengths"], np.int64))],
                ["block", "place", "doc_id", "n_words"],
            )
