"""Packing documents into training sequences by vector best fit.

Every document becomes token ids and an end mark; only documents too long for
one sequence are cut. A sequence has three capacities: tokens, documents, and
attention cost, which is the sum of squared lengths. The longest pieces go
first, each into the open sequence that fits best under all three.

A piece's length settles what it takes of every capacity, so pieces of one
length are alike, and so are sequences that were filled alike. The choice is
made for whole groups of them, from the number of pieces of each length. Its
cost and its memory therefore depend on the sequence length, not on the number
of documents. Tasks number their pieces of each length as they write them, and
a piece's number then tells its sequence and its place there.
"""

from __future__ import annotations

import math
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.llm.tables import stored
from odflow.llm.words import byte_texts, portions

CACHED_WORDS = 300_000
# In UTF-8: letters of ASCII and U+00C0-00FF, then ASCII marks.
_WORD_AND_MARKS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
# Byte-level tokenizers write bytes that don't print as characters from U+0100 on; these follow the 33 up to the space.
_BYTE_CHARACTERS = {byte: 0x121 + i for i, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}
RANK_BITS = 40  # pieces of one length, at most
WEIGHTS = (1.0, 0.01, 0.01)  # of tokens, documents and attention cost


class WordIds(dict):
    """Text between white space to its token ids, as unsigned little-endian 32-bit numbers.

    Many tokenizers ignore case, and encode the marks after a word by
    themselves and words as characters that stand for bytes. Where this one does,
    Latin words go straight to its model, once for all the ways they are written.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.earlier = tokenizer, {}
        self.normalized = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        probes = [(word, marks) for word in ("The", "xQz", "\u00c9t\u00e9", "\u00e0\u00ed\u00df\u00ff") for marks in ("", ".", "),", "!?", "...", "'")]
        self.plain_words = all(self.whole((w + m).encode()) == self.latin(w.encode()) + self.whole(m.encode()) for w, m in probes)

    def whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def latin(self, word: bytes) -> bytes:
        part = word.decode().lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        value = self.earlier.get(word) or self.encoded(word)
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)  # words in use move on from here, the others go next time
            self.clear()
        self[word] = value
        return value

    def encoded(self, word: bytes) -> bytes:
        found = self.plain_words and _WORD_AND_MARKS.fullmatch(word)
        if found and found[1].lower() == word:
            return self.latin(word)
        if found:
            return self[found[1].lower()] + (self[found[2]] if found[2] else b"")
        if any(s in word.decode() for s in self.special):
            return self.whole(word)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normalized(word.decode()))
        return array("I", [token.id for part, _ in parts for token in self.tokenizer.model.tokenize(part)]).tobytes()

    def word_by_word(self) -> bool:
        """Whether a text's ids are those of its words between white space, one after another."""
        text = " One  two\n3.4 \t's \u00e9\r\n, (x) ".encode()
        return self.tokenizer.pre_tokenizer is not None and self.whole(text) == b"".join(map(self.__getitem__, text.split()))


def _pieces(broadcast, end_id: int, longest: int):
    """Pieces of every text; ``nth`` numbers those of one length within the task."""

    def run(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = WordIds(tokenizer)
        by_word = known.word_by_word()
        end, width, seen = array("I", [end_id]).tobytes(), 4 * longest, np.zeros(longest + 1, np.int64)
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for some in portions(texts):
                rows, pieces, ids, nth = [], [], [], []
                for i in some:
                    found = (b"".join(map(known.__getitem__, texts[i].split())) if by_word else known.whole(texts[i])) + end
                    for piece, at in enumerate(range(0, len(found), width)):
                        rows.append(i)
                        pieces.append(piece)
                        ids.append(found[at : at + width])
                        nth.append(seen[len(ids[-1]) // 4])
                        seen[len(ids[-1]) // 4] += 1
                taken, piece = batch.select(["doc_id", "task"]).take(pa.array(rows)), np.array(pieces, np.int64)
                lengths = pa.array([len(x) // 4 for x in ids], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(piece.astype(np.int32)), pa.array(piece * longest), lengths, pa.array(ids, pa.binary()), pa.array(nth, pa.int64())],
                    ["doc_id", "task", "piece", "start", "length", "ids", "nth"],
                )

    return run


def best_fit(counts: dict[int, int], capacities: tuple[int, int, int], weights=WEIGHTS, choice: str = "norm") -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first, bin, per_bin, offset).

    ``counts`` has the number of pieces of each length, ``capacities`` the most
    tokens, documents and attention cost of a bin. From the ``first`` piece of
    that length on, each bin from ``bin`` on takes ``per_bin`` of them, one after
    another from token ``offset`` on, until the next row. Of the bins with room
    under every capacity, ``norm`` takes the one left with the smallest weighted
    residual, and ``dot`` the one whose residual has the greatest weighted
    product with the piece.
    """
    most, scale = np.array(capacities, np.int64), np.array(weights, float)
    room, first, size = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)  # of groups of bins filled alike
    rows, n_bins = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length * length], np.int64), counts[length], 0
        open_ = (room[:, 0] > 0) & (room[:, 1] > 0)
        room, first, size = room[open_], first[open_], size[open_]
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                score = ((room[fits] - need) / most) ** 2 @ scale if choice == "norm" else -(room[fits] / most) @ (scale * need / most)
                best = fits[np.argmin(score)]
            else:  # as many new bins as the rest could need; those left over are closed again below
                best = len(room)
                room, first, size = np.vstack([room, most]), np.append(first, n_bins), np.append(size, left)
            each = min(left, int((room[best] // need).min()) if choice == "norm" or not len(fits) else 1)
            bins = min(int(size[best]), left // each)
            rows.append((length, rank, first[best], each, most[0] - room[best, 0]))
            room, first, size = np.vstack([room, room[best] - each * need]), np.append(first, first[best]), np.append(size, bins)
            first[best] += bins
            size[best] -= bins
            rank, left = rank + bins * each, left - bins * each
            if not len(fits):
                n_bins += bins
                size[best] = 0
            if not size[best]:
                keep = np.arange(len(size)) != best
                room, first, size = room[keep], first[keep], size[keep]
    return np.array(rows, np.int64).reshape(-1, 5)


def packed(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    most_tokens: int = 4096,
    most_documents: int | None = None,
    most_cost: int | None = None,
    weights=WEIGHTS,
    choice: str = "norm",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)`` for every piece of ``docs`` (doc_id, text).

    ``tokenizer_path`` is a JSON definition for the tokenizers library that the
    driver can read. ``ids`` holds ``length`` token ids as unsigned little-endian
    32-bit numbers, ``start`` is the number of ids of the document before them,
    and ``offset`` is their place in the sequence, which has no gaps. Every
    document ends with ``end_id``; null and empty texts consist of nothing else.
    A document is cut only where it is longer than ``most_tokens``, or alone
    costs more than ``most_cost``. By default only the tokens are limited.
    Rows that repeat are packed each for itself; other columns are ignored, and
    an empty table gives no pieces. See :func:`best_fit` for ``choice``.
    """
    longest = min(most_tokens, math.isqrt(most_cost or most_tokens**2))
    capacities = (most_tokens, most_documents or most_tokens, most_cost or most_tokens**2)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"), F.spark_partition_id().alias("task"))
    fields = f"doc_id {kind}, task int, piece int, start long, length int, ids binary, nth long"
    pieces = stored(texts.mapInArrow(_pieces(definition, end_id, longest), fields), "pieces")

    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = best_fit(counts, capacities, weights, choice)
    shared = docs.sparkSession.sparkContext.broadcast((((longest - rows[:, 0]) << RANK_BITS) + rows[:, 1], rows))

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, rows = shared.value
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        found = rows[np.searchsorted(keys, ((longest - length) << RANK_BITS) + rank, side="right") - 1]
        bins, slot = np.divmod(rank - found[:, 1], found[:, 3])
        return pd.DataFrame({"sequence_id": found[:, 2] + bins, "offset": (found[:, 4] + slot * length).astype(np.int32)})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(per_task.select("length", "task", before.alias("before")), ["length", "task"])
    placed = numbered.withColumn("placed", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "placed.sequence_id", "placed.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the sequences that :func:`packed` pieces make up, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
