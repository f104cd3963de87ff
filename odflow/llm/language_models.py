"""Scoring documents by cross-entropy difference.

Two models tell how likely each word is after the word before it. They share one
vocabulary, the words of all documents, and are counted over whole tables: one
on target documents, one on all. A document's score is its loss under the target
model less that under the background model; the lower, the more it is like the
target documents.

    P(word | previous) = (pair + PRIOR * P(word)) / (previous + PRIOR)
    P(word) = (word + 1) / (all words + vocabulary)

Each text ends with an empty word, which also stands before its first word. The
background's counts are scaled to the size of the target, so both models are
smoothed alike. A document's own words are taken out of both before it is
scored; otherwise target documents would be likely only for being known.

Most pairs of words are rare, so there are nearly as many as there is text, too
many to broadcast. Documents are scored in blocks. Each block asks once for every
word and pair in it, however many of its documents have them. The places where
the same words and pairs of all blocks meet answer with their counts alone, in
the order of the question. So what is sent grows with the text, not with the
number of places that a document's words are spread over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import broadcast_up_to
from odflow.llm.words import byte_texts, portions, runs_of

PRIOR = 5.0  # occurrences of the previous word that the word's own frequency weighs as much as
TARGET_ROWS = 2_000_000  # ids up to which the target is broadcast
COUNTED_AT_ONCE = 1_000_000  # words of a task, before they are sent as counts
BLOCK_BYTES = 5_000_000  # of text that is scored together
SCORED_AT_ONCE = 250_000  # bytes of a block's text; scoring takes some thirty times as much
BUCKET_BYTES = 8_000_000  # of text, whose words and pairs are counted in one place

# Words are runs of letters, digits and other than ASCII characters; runs of marks are words of their own.
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KIND = np.array([0 if chr(b) in " \t\n\r\f\v" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_CODES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.zeros(1, np.uint64)
_IS_PAIR = np.uint64(1)


def words_and_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of several texts with the empty one at each end, of each with the word before it, and their text's place.

    Hashes of words are even, those of pairs odd.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])[: len(data)])
    lengths = np.diff(np.append(starts, len(data)))
    is_word = kind[starts] > 0
    # A word's hash mixes the sum of its bytes' codes, each times a power that stands for the byte's place.
    powers = np.cumprod(np.full(lengths[is_word].max(initial=1), _STEP))
    in_run = np.arange(len(data)) - np.repeat(starts, lengths)
    codes = _CODES[data] * powers[np.minimum(in_run, len(powers) - 1)]
    words = runs_of(np.add.reduceat(codes, starts)[is_word], 1) if len(starts) else _EMPTY[:0]

    ends = np.cumsum([len(t) + 1 for t in texts])
    n = np.bincount(np.searchsorted(ends, starts[is_word], "right"), minlength=len(texts))
    words = np.insert(words, np.cumsum(n)[n > 0], _EMPTY[0])
    pairs = runs_of(np.concatenate([_EMPTY, words]), 2)
    return words & ~_IS_PAIR, pairs | _IS_PAIR, np.repeat(np.arange(len(texts)), n + (n > 0))


def _counted(grams: np.ndarray, is_target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of ``grams`` in order, how many of each are of target texts, and how many there are."""
    of_target, n = np.unique(grams[is_target], return_counts=True)
    grams, in_all = np.unique(grams, return_counts=True)
    in_target = np.zeros(len(grams), np.int64)
    in_target[np.searchsorted(grams, of_target)] = n
    return grams, in_target, in_all


def _word_counts(batches):
    """Counts of the words of target texts and of all."""
    waiting = []

    def counts():
        words, in_target, in_all = _counted(*map(np.concatenate, zip(*waiting)))
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (words.view(np.int64), in_target, in_all)], ["word", "in_target", "in_all"])

    for batch in batches:
        texts, target = byte_texts(batch.column("text")), batch.column("is_target").to_numpy(zero_copy_only=False)
        for some in portions(texts):
            words, _, owner = words_and_pairs([texts[i] for i in some])
            waiting.append((words, target[some][owner]))
            if sum(len(w) for w, _ in waiting) > COUNTED_AT_ONCE:
                yield counts()
    if waiting:
        yield counts()


def _read(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words and pairs of portions of a block's texts, as ``words_and_pairs`` gives them."""
    texts, found = byte_texts(block["text"].combine_chunks()), []
    for some in portions(texts, SCORED_AT_ONCE):
        words, pairs, owner = words_and_pairs([texts[i] for i in some])
        found.append((words, pairs, np.array(some)[owner]))
    return found


def packed(values: np.ndarray) -> bytes:
    """Numbers in as many bytes as the largest needs, led by how many these are: all first bytes, then all second ones, which compresses better."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each row of a column of ``packed`` ones."""
    found = []
    for row in data:
        row = np.frombuffer(row.as_buffer(), np.uint8)
        width = int(row[0])
        values = np.zeros(((len(row) - 1) // width, 8), np.uint8)
        values[:, :width] = row[1:].reshape(width, -1).T
        found.append(values.view(np.int64).ravel())
    return found


QUESTION = "block int, bucket int, steps binary, in_target binary, in_all binary"
ANSWER = "block int, bucket int, in_target binary, in_all binary"


def _asked(buckets: int):
    """For each bucket, a block's words and pairs that are counted there, with the block's own counts."""

    def run(texts: pa.Table) -> pa.Table:
        words, pairs, owner = map(np.concatenate, zip(*_read(texts)))
        grams, in_target, in_all = _counted(np.concatenate([words, pairs]), np.tile(texts["is_target"].to_numpy()[owner], 2))
        # Buckets are ranges of hashes, so they follow each other in the order of these.
        used, starts = np.unique((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
        steps = (np.diff(some, prepend=np.uint64(0)) for some in np.split(grams, starts[1:]))
        columns = [[packed(v) for v in some] for some in (steps, np.split(in_target, starts[1:]), np.split(in_all, starts[1:]))]
        block = np.full(len(used), texts["block"][0].as_py(), np.int32)
        return pa.table([pa.array(block), pa.array(used.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], ["block", "bucket", "steps", "in_target", "in_all"])

    return run


def _answered(asked: pa.Table) -> pa.Table:
    """The counts over all blocks of what each has asked a bucket for, in the same order."""
    grams = [np.cumsum(steps) for steps in unpacked(asked["steps"])]
    ends = np.cumsum([len(g) for g in grams])[:-1]
    grams, place = np.unique(np.concatenate(grams), return_inverse=True)
    answers = {"block": asked["block"], "bucket": asked["bucket"]}
    for c in ("in_target", "in_all"):
        counts = np.bincount(place, np.concatenate(unpacked(asked[c])), len(grams)).astype(np.int64)
        answers[c] = pa.array([packed(counts[some]) for some in np.split(place, ends)], pa.binary())
    return pa.table(answers)


def _places(grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is in the sorted ``grams``. Looking them up in order is faster."""
    wanted, place = np.unique(wanted, return_inverse=True)
    return np.searchsorted(grams, wanted)[place]


def _scored(vocabulary: int, in_target: int, in_all: int):
    """The losses of a block's texts under both models, from the answers to the block."""
    share = in_target / in_all if in_target else 1.0
    sizes = in_target + vocabulary, in_all * share + vocabulary

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        read = _read(texts)
        grams = np.concatenate([some for words, pairs, _ in read for some in (words, pairs)])
        grams.sort()
        grams = grams[np.append(True, grams[1:] != grams[:-1])[: len(grams)]]
        answers = answers.sort_by("bucket")
        in_models = [np.concatenate([np.zeros(0, np.int64), *unpacked(answers[c])]) for c in ("in_target", "in_all")]
        lengths, gains = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
        for words, pairs, owner in read:
            lengths += np.bincount(owner, minlength=len(texts))
            # Each text's distinct pairs and how often it has them and their second word.
            words, pairs = _places(grams, words), _places(grams, pairs)
            own_words, times = np.unique(owner * len(grams) + words, return_counts=True)
            _, first, n = np.unique(owner * len(grams) + pairs, return_index=True, return_counts=True)
            words, pairs, owner = words[first], pairs[first], owner[first]
            own = times[np.searchsorted(own_words, owner * len(grams) + words)]
            is_target = texts["is_target"].to_numpy()[owner]
            for total, counts, mine, scale, size in zip(gains, in_models, (is_target, 1), (1.0, share), sizes):
                pair, word = (counts[pairs] - n * mine) * scale, (counts[words] - own * mine) * scale
                # The second word is also the previous one as often as it is the second, so its share of the divisor is taken here.
                gain = n * (np.log(pair + PRIOR * (word + 1) / size) - np.log(word + PRIOR))
                total += np.bincount(owner, gain, len(texts))
        losses = [pa.array(0.0 - g / np.maximum(lengths, 1)) for g in gains]
        return pa.table([texts["doc_id"], pa.array(np.maximum(lengths - 1, 0)), *losses], ["doc_id", "n_tokens", "target_loss", "background_loss"])

    return run


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, score)`` for every row of ``docs`` (doc_id, text).

    ``target`` has the ``doc_id`` of the target documents; the background is all
    of ``docs``. Tokens are words and runs of marks, without regard to the case
    of A-Z. Losses are means per token and end of text, in nats. Texts that are
    null or have no words have no tokens and a loss and score of 0. Without
    target documents the target model is uniform.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string"))
    wanted = broadcast_up_to(target.select("doc_id").distinct().withColumn("found", F.lit(True)), TARGET_ROWS)
    marked = docs.join(wanted, "doc_id", "left").select("doc_id", "text", F.coalesce("found", F.lit(False)).alias("is_target"))

    counts = marked.select("text", "is_target").mapInArrow(_word_counts, "word long, in_target long, in_all long")
    counts = counts.groupBy("word").agg(F.sum("in_target").alias("in_target"), F.sum("in_all").alias("in_all"))
    sizes = [v or 0 for v in counts.agg(F.count("*"), F.sum("in_target"), F.sum("in_all")).first()]

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The block depends on the row alone, so a block that is read again has the same texts.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    blocks = marked.withColumn("block", block).groupBy("block")
    answers = blocks.applyInArrow(_asked(size // BUCKET_BYTES + 1), QUESTION).groupBy("bucket").applyInArrow(_answered, ANSWER)
    losses = f"doc_id {kind}, n_tokens long, target_loss double, background_loss double"
    found = blocks.cogroup(answers.groupBy("block")).applyInArrow(_scored(*sizes), losses)
    return found.withColumn("score", F.col("target_loss") - F.col("background_loss"))
