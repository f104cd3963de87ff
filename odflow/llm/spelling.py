"""Words grouped with their spelling variants.

A word that differs from a much more frequent one by a single letter is most
likely a misspelling or a variant of it. Such pairs are found in a trie of
letter counts: letters form a few groups, a word is the list of how many letters
it has of each, and the trie branches on these numbers in turn. One inserted,
deleted or replaced letter adds at most one to one count and takes at most one
from another, so a search goes down the trie with one surplus and one deficit to
spend, and compares the word itself with the few words at the leaves it reaches.

The trie is spread over the cluster by its subtrees. A subtree with too many
words is divided at the next letter group, and a word visits every subtree that
its surplus and deficit can reach.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import stored

RUN = "[a-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 16
COMMON = "etaoinshrdlcumwfgypbvkjxqz"  # dealt to the groups in turn, so that each has some common letters
SUBTREE = 4_096  # words from which on a subtree is divided
SUBTREES = 50_000  # about as many at most; in larger vocabularies they hold more words
LEAF = 32  # words compared without branching further
COMPARED = 400_000  # pairs of letter counts held at once


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of letters in ``docs`` (doc_id, text), with A-Z in lower case. Null has none."""
    text = F.translate(F.col("text").cast("string"), CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each group in every word, 255 at most."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.arange(65_536) % GROUPS
    table[[ord(c) for c in COMMON]] = np.arange(len(COMMON)) % GROUPS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * GROUPS + table[codes & 0xFFFF], minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1 :] == b[at + 1 :] and a != b if len(a) == len(b) else a[at:] == b[at + 1 :]


def candidates(members: np.ndarray, queries: np.ndarray):
    """Pairs (place in ``members``, place in ``queries``) whose counts differ by at most one surplus and one deficit.

    ``members`` are sorted, so every node of the trie is a range of them. The
    search goes depth first, with all queries that can still reach a node.
    """
    everyone = np.arange(len(queries))
    nodes = [(0, len(members), 0, everyone, np.ones(len(queries), np.int8), np.ones(len(queries), np.int8))]
    while nodes:
        start, stop, level, alive, surplus, deficit = nodes.pop()
        if not len(alive):
            continue
        if stop - start <= LEAF or level == GROUPS:
            step = max(1, COMPARED // (stop - start))
            here = members[start:stop].astype(np.int16)
            for i in range(0, len(alive), step):
                some = slice(i, i + step)
                change = here[None] - queries[alive[some]].astype(np.int16)[:, None]
                near = (np.maximum(change, 0).sum(axis=2) <= 1) & (np.maximum(-change, 0).sum(axis=2) <= 1)
                query, member = np.nonzero(near)
                yield start + member, alive[some][query]
            continue
        counts = members[start:stop, level]
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1), len(counts)]
        wanted = queries[alive, level].astype(np.int16)
        for a, b in zip(edges, edges[1:]):
            change = int(counts[a]) - wanted
            left, short = surplus - (change > 0) * np.minimum(change, 2), deficit - (change < 0) * np.minimum(-change, 2)
            on = (left >= 0) & (short >= 0)
            nodes.append((start + a, start + b, level + 1, alive[on], left[on].astype(np.int8), short[on].astype(np.int8)))


def _prefix_counts(batches):
    """Words below every node of the trie."""
    found = Counter()
    for batch in batches:
        for key in map(bytes, letter_counts(batch.column("word").to_pylist())):
            found.update([key[:depth] for depth in range(GROUPS + 1)])
        if len(found) > 500_000:
            yield pa.RecordBatch.from_pydict({"node": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
    yield pa.RecordBatch.from_pydict({"node": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})


def _visits(broadcast):
    """Every word in each subtree that it can reach, and whether it belongs there."""

    def run(batches):
        divided = broadcast.value  # nodes near the root: whether they are divided
        for batch in batches:
            places, subtrees, own = [], [], []
            for i, key in enumerate(map(bytes, letter_counts(batch.column("word").to_pylist()))):
                nodes = [(b"", 1, 1)]
                while nodes:
                    node, surplus, deficit = nodes.pop()
                    if not divided[node]:
                        places.append(i)
                        subtrees.append(node)
                        own.append(key.startswith(node))
                        continue
                    count = key[len(node)]
                    for change in range(-min(deficit, count), min(surplus, 255 - count) + 1):
                        child = node + bytes([count + change])
                        if child in divided:
                            nodes.append((child, surplus - max(change, 0), deficit - max(-change, 0)))
            taken = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(subtrees, pa.binary()), pa.array(own, pa.bool_()), *taken.columns], ["subtree", "own", *taken.schema.names])

    return run


def _near_words(table: pa.Table) -> pa.Table:
    """Of every word that visits a subtree: how many words there are near it, and the most frequent of them."""
    words, n, own = table["word"].to_pylist(), table["n"].to_pylist(), table["own"].to_numpy()
    counts = letter_counts(words)
    members = np.flatnonzero(own)
    members = members[np.lexsort(counts[members].T[::-1])]
    found: dict[int, list] = {}
    for inside, query in candidates(counts[members], counts):
        for member, other in zip(members[inside].tolist(), query.tolist()):
            if one_letter_apart(words[member], words[other]):
                best = found.setdefault(other, [0, (0, "")])
                best[0] += 1
                best[1] = min(best[1], (-n[member], words[member]))
    return pa.table({
        "word": pa.array([words[i] for i in found], pa.string()),
        "n_near": pa.array([k for k, _ in found.values()], pa.int64()),
        "minus_n": pa.array([best[0] for _, best in found.values()], pa.int64()),
        "near": pa.array([best[1] for _, best in found.values()], pa.string()),
    })


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for those of ``words`` (word, n; each word once) that have others one letter away.

    ``near`` is the most frequent of these (ties: the first in code-point order)
    and ``near_n`` its frequency.
    """
    counted = words.select("word").mapInArrow(_prefix_counts, "node binary, n long").groupBy("node").agg(F.sum("n").alias("n"))
    counted = stored(counted, "trie")
    total = counted.where(F.octet_length("node") == 0).agg(F.max("n")).first()[0] or 0
    full = (F.col("n") > max(SUBTREE, total // SUBTREES)) & (F.octet_length("node") < GROUPS)
    split = counted.where(full).select(F.col("node").alias("parent"))
    parent = F.expr("substring(node, 1, octet_length(node) - 1)")
    below = counted.where(F.octet_length("node") > 0).join(split, F.col("parent") == parent, "left_semi")
    divided = {b"": total > max(SUBTREE, total // SUBTREES)}
    divided |= {bytes(r["node"]): r["full"] for r in below.select("node", full.alias("full")).toLocalIterator()}
    shared = words.sparkSession.sparkContext.broadcast(divided)

    visits = words.select("word", "n").mapInArrow(_visits(shared), "subtree binary, own boolean, word string, n long")
    found = visits.groupBy("subtree").applyInArrow(_near_words, "word string, n_near long, minus_n long, near string")
    best = F.min(F.struct("minus_n", "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: where each chain of ``forms`` (word, form) ends, for chains of up to ``steps`` links."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: float = 5.0) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every different word of ``words`` (word; one row per occurrence).

    Words with at least ``letters`` characters and ``least`` occurrences (``n``)
    take part. A word's ``form`` is the most frequent word one letter away
    (ties: the first in code-point order), if that is at least ``ratio`` times as
    frequent, else null; ``form_n`` is its frequency. ``root`` is the end of the
    chain from word to form, or the word itself. ``n_near`` counts the words one
    letter away. Null words are left out. Words of very many letters are compared
    as a whole, like all others. ``ratio`` must be above 1, so that chains end.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = stored(counted, "words")
    found = stored(near_words(counted), "near-words")
    is_form: Column = F.col("near_n") >= F.col("n") * ratio
    forms = counted.join(found, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    forms = stored(forms, "forms")
    most = forms.agg(F.max("form_n")).first()[0] or least
    roots = last_forms(forms.where("form IS NOT NULL"), int(math.log(most / least, ratio)) + 1)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
