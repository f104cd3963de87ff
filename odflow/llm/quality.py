"""Text quality from random-indexing word vectors and a small network.

Every word has a sparse random index vector. A word's vector is the sum of the
index vectors of the words around it in all documents, so words used alike have
like vectors. Words are placed in a table of fixed size by their hash. A rare
word may share its place, and so its vector, with others; none is left out, and
the table stays small enough to send to every task however large the corpus is.
The pattern of a word, such as a capital before other letters or letters
followed by marks, has a vector too, and both are added. A document is the mean
of its words' vectors with the share of different words. A two-layer network,
fitted on labelled documents, turns it into a probability, and a temperature
fitted on texts kept apart makes that probability honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import stored
from odflow.llm.toxicity import labelled_ids, sigmoid
from odflow.llm.words import WordHashes, byte_texts, portions

TRAINING_DOCUMENTS = 6_000
WORDS, SHAPES = 1 << 17, 1 << 12  # places for words and for their patterns
NOTHING = WORDS + SHAPES  # the place between texts, with a vector of zeros
DIMENSIONS = 48
NONZERO = 4
REACH = 2  # words to each side that count as context
HIDDEN = 16
BLOCK = 2048  # places whose sums travel as one value
GROUP = 6  # binary digits of the number of tasks whose sums are added up first
WORDS_AT_ONCE = 100_000
_RUNS = re.compile(rb"(.)\1+")
_SHAPES = bytes(
    97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)
)


def shape(word: bytes) -> bytes:
    """A word's pattern: runs of capitals, other letters and digits as one character each, marks as they are."""
    return _RUNS.sub(rb"\1", word.translate(_SHAPES))[:6]


class Places(WordHashes):
    """Word to its place and its pattern's, in the lower and upper half of one number. The empty word has none."""

    def __missing__(self, word: bytes) -> int:
        own = super().__missing__(word) % WORDS
        pattern = WORDS + xxhash.xxh3_64_intdigest(shape(word)) % SHAPES
        self[word] = value = own | pattern << 32 if word else NOTHING | NOTHING << 32
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """Two places in each row."""
        return super().of(words).view(np.int32).reshape(-1, 2)


def index_vectors() -> np.ndarray:
    """The random index vector of every place."""
    random, found = np.random.default_rng(11), np.zeros((NOTHING + 1, DIMENSIONS), np.int8)
    for _ in range(NONZERO):
        found[np.arange(NOTHING), random.integers(0, DIMENSIONS, NOTHING)] += random.choice(np.array([-1, 1], np.int8), NOTHING)
    return found


def add_contexts(sums: np.ndarray, texts: list[list[bytes]], places: Places, index: np.ndarray) -> None:
    """Adds to the sum of every word and pattern the index vectors around it, once for each occurrence."""
    gap = [b""] * REACH
    found = places.of([*gap, *(w for t in texts for w in (*t, *gap))])
    for start in range(0, len(found) - 2 * REACH, WORDS_AT_ONCE):
        part = found[start : start + WORDS_AT_ONCE + 2 * REACH]
        vectors, middle = index[part[:, 0]] + index[part[:, 1]], part[REACH:-REACH]
        around = sum(vectors[k : k + len(middle)] for k in range(2 * REACH + 1) if k != REACH)
        for at in middle.T:
            order = np.argsort(at, kind="stable")
            at = at[order]
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            sums[at[first]] += np.add.reduceat(around[order], first, axis=0, dtype=np.int32)


def packed(sums: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then the next ones, so that the many zeros compress well."""
    return ((sums << 1) ^ (sums >> 63)).reshape(-1, 1).view(np.uint8).T.tobytes()


def unpacked(value: bytes) -> np.ndarray:
    numbers = np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(8, -1).T).view(np.uint64)
    return ((numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)).reshape(-1, DIMENSIONS)


def _block(block: int, value: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([value], pa.binary())], ["block", "value"])


def _summed(batches):
    places, index, sums = Places(), index_vectors(), np.zeros((NOTHING + 1, DIMENSIONS), np.int64)
    for batch in batches:
        texts = byte_texts(batch.column("text"))
        for some in portions(texts):
            add_contexts(sums, [texts[i].split() for i in some], places, index)
    for start in range(0, NOTHING, BLOCK):
        if (part := sums[start : min(start + BLOCK, NOTHING)]).any():
            yield _block(start // BLOCK, packed(part))


def _total(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    total = 0
    for batch in batches:
        for block, value in zip(batch.column("block").to_pylist(), batch.column("value")):
            total = total + unpacked(value.as_py())
    return block, total


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, total = _total(batches)
    yield _block(block, packed(total))


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, total = _total(batches)
    lengths = np.linalg.norm(total.astype(np.float64), axis=1, keepdims=True)
    yield _block(block, (total / np.maximum(lengths, 1)).astype(np.float16).tobytes())


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every place, learned from all texts of ``docs``.

    Each task brings one sum per place, whatever it read. The sums of nearby
    tasks are added up first, so no task has to add up those of all others.
    """
    kind = "block int, value binary"
    sums = docs.select("text").mapInArrow(_summed, kind).withColumn("part", F.shiftright(F.spark_partition_id(), GROUP))
    found = sums.groupBy("block", "part").applyInArrow(_added, kind).groupBy("block").applyInArrow(_directions, kind).toArrow()
    vectors = index_vectors().astype(np.float16) / 2
    for block, value in zip(found["block"].to_pylist(), found["value"].to_pylist()):
        some = np.frombuffer(value, np.float16).reshape(-1, DIMENSIONS)
        vectors[block * BLOCK : block * BLOCK + len(some)] += some
    return vectors


def pooled(texts: list[list[bytes]], places: Places, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, its length, share of different words and logarithm of the number of words; all 0 without words."""
    found, lengths = np.zeros((len(texts), DIMENSIONS + 3), np.float32), np.array([len(t) for t in texts])
    at, owner = places.of([w for t in texts for w in t]), np.repeat(np.arange(len(texts)), lengths)
    for start in range(0, len(at), WORDS_AT_ONCE):
        part, of = at[start : start + WORDS_AT_ONCE], owner[start : start + WORDS_AT_ONCE]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        found[of[first], :DIMENSIONS] += np.add.reduceat(vectors[part[:, 0]] + vectors[part[:, 1]], first, axis=0)
    some = np.maximum(lengths, 1)
    found /= some[:, None]
    found[:, DIMENSIONS] = np.linalg.norm(found[:, :DIMENSIONS], axis=1)
    found[:, DIMENSIONS + 1] = [len(set(t)) for t in texts] / some
    found[:, DIMENSIONS + 2] = np.log1p(lengths) / 10
    return found


def document_vectors(docs: DataFrame) -> DataFrame:
    """``(doc_id, inputs)``: what :func:`pooled` finds for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def run(batches):
        places, vectors = Places(), shared.value.astype(np.float32)
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for some in portions(texts):
                found = pooled([texts[i].split() for i in some], places, vectors)
                inputs = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), DIMENSIONS + 3).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(some)), inputs], ["doc_id", "inputs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, inputs array<float>")


def fit(inputs: np.ndarray, labels: np.ndarray, steps: int = 800, seed: int = 5) -> dict:
    """The model as plain values; a fifth of the documents sets the temperature."""
    share = float(labels.mean()) if len(labels) else 0.0
    if not len(labels) or labels.min() == labels.max():
        return {"layers": None, "share": share}
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    inputs = (inputs - centre) / scale
    random = np.random.default_rng(seed)
    apart = random.random(len(labels)) < 0.2
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.25, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    train = np.flatnonzero(~apart)
    for step in range(1, steps + 1):
        some = random.choice(train, min(256, len(train)))
        x, y = inputs[some], labels[some]
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (sigmoid(hidden @ layers[2] + layers[3][0]) - y) / len(some)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        for k, g in enumerate([x.T @ back + 1e-3 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-3 * layers[2], np.array([error.sum()])]):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            layers[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    logits = np.tanh(inputs[apart] @ layers[0] + layers[1]) @ layers[2] + layers[3][0]
    temperatures = np.geomspace(0.25, 8, 41)
    loss = [np.mean(np.logaddexp(0, np.where(labels[apart] == 1, -1, 1) * logits / t)) if apart.any() else abs(np.log(t)) for t in temperatures]
    return {"layers": layers, "share": share, "centre": centre, "scale": scale, "temperature": float(temperatures[int(np.argmin(loss))])}


def scores(inputs: np.ndarray, model: dict) -> np.ndarray:
    """Probability of label 1; texts without words get the labels' share of ones."""
    if model["layers"] is None:
        return np.full(len(inputs), model["share"])
    first, first_bias, second, second_bias = model["layers"]
    hidden = np.tanh((inputs - model["centre"]) / model["scale"] @ first + first_bias)
    return np.where(inputs[:, -1] > 0, sigmoid((hidden @ second + second_bias[0]) / model["temperature"]), model["share"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(-1, DIMENSIONS + 3)


def quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs`` (doc_id, text).

    Word vectors are learned from the text of all documents, the network from
    about ``TRAINING_DOCUMENTS`` documents with a ``quality`` of 0 or 1 in
    ``labels`` (doc_id, quality), among the ids where ``learn`` holds (default:
    all). ``score`` is the probability of good quality, and ``predicted`` is 1
    from ``threshold`` on. Null and empty texts, and all texts if the labels are
    alike or missing, get the labels' share of ones.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    inputs = stored(document_vectors(docs.select("doc_id", F.col("text").cast("string"))), "document-vectors")
    examples = inputs.join(labelled_ids(labels, "quality", learn, TRAINING_DOCUMENTS), "doc_id")
    examples = examples.select("inputs", F.col("quality").cast("int").alias("label")).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(fit(_matrix(examples["inputs"]), examples["label"].to_numpy()))

    def run(batches):
        for batch in batches:
            found = scores(_matrix(batch.column("inputs")), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = inputs.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
