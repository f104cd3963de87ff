"""Toxicity by a bidirectional gated recurrent network over words and their letters.

Every word enters with the evidence that training texts give for the word itself
and for its letter n-grams, so inflected or compounded insults that were never
seen whole still count. A network with gated recurrent units runs over a window
of words in both directions; attention decides which words make up the window's
vector. All overlapping windows of a text are scored, and the text gets the
highest score. Evidence and network are learned from different texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import about, broadcast_up_to, stored
from odflow.llm.words import ALPHANUMERIC, byte_texts, portions

TRAINING_DOCUMENTS = 12_000
LONGEST_EXAMPLE = 200_000  # characters; longer texts are not used for fitting
WINDOW, STRIDE = 32, 16
UNITS = 6
INPUTS = 4
CACHED_WORDS = 200_000
NGRAMS = (4, 5)


def text_words(text: bytes) -> list[str]:
    """Lower-case words of letters and digits."""
    return text.translate(ALPHANUMERIC).decode().lower().split()


def ngrams(word: str) -> set[str]:
    """Letter n-grams of a word with its edges marked."""
    edged = f"^{word}$"
    return {edged[i : i + n] for n in NGRAMS for i in range(len(edged) - n + 1)}


def evidence(texts: list[list[str]], labels: np.ndarray, prior: float = 4.0) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds for label 1 of words and of n-grams, drawn to 0 by a prior worth ``prior`` texts.

    Each counts once per text and word; those with little to say are left out.
    """
    words = {label: Counter(w for t, l in zip(texts, labels) if l == label for w in set(t)) for label in (0, 1)}
    grams = {0: Counter(), 1: Counter()}
    for label in (1, 0):  # only n-grams of texts with label 1 can speak for it
        for word, n in words[label].items():
            for gram in ngrams(word):
                if label or gram in grams[1]:
                    grams[label][gram] += n
    share = (sum(words[1].values()) + 1) / (sum(words[0].values()) + sum(words[1].values()) + 2)
    found = []
    for counts in (words, grams):
        odds = {
            k: float(np.log((n + prior * share) / (counts[0][k] + prior * (1 - share)) * (1 - share) / share))
            for k, n in counts[1].items()
        }
        found.append({k: v for k, v in odds.items() if v > 0.5})
    return found[0], found[1]


def word_inputs(word: str, words: dict[str, float], grams: dict[str, float]) -> tuple[float, float, float, float]:
    """The word's own evidence, the strongest and the mean of its n-grams, and whether any of it is known."""
    own = words.get(word, 0.0)
    parts = [grams.get(g, 0.0) for g in ngrams(word)] or [0.0]
    return own, max(parts), sum(parts) / len(parts), float(own > 0 or max(parts) > 0)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all overlapping windows; every text has at least one."""
    counts = np.maximum(1, -(-(lengths - STRIDE) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), counts)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    return text, begin, np.minimum(WINDOW, lengths[text] - begin)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Gated recurrent units in two directions, attention pooling and a logistic output, with gradients."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.4, shape)
        self.weights = weights or {
            **{f"{n}{d}": draw(i, 3 * UNITS) for d in "fb" for n, i in (("in", INPUTS), ("state", UNITS))},
            **{f"bias{d}": np.zeros(3 * UNITS) for d in "fb"},
            "attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1),
        }

    def _run(self, x: np.ndarray, mask: np.ndarray, direction: str, tape: list | None) -> np.ndarray:
        """States of one direction; ``x`` is (step, window, input)."""
        gates = x @ self.weights[f"in{direction}"] + self.weights[f"bias{direction}"]
        inner, h = self.weights[f"state{direction}"], np.zeros((x.shape[1], UNITS), x.dtype)
        states = np.empty((*x.shape[:2], UNITS), x.dtype)
        for t in range(len(x)) if direction == "f" else range(len(x) - 1, -1, -1):
            rz = sigmoid(gates[t, :, : 2 * UNITS] + h @ inner[:, : 2 * UNITS])
            r, z = rz[:, :UNITS], rz[:, UNITS:]
            inside = h @ inner[:, 2 * UNITS :]
            new = np.tanh(gates[t, :, 2 * UNITS :] + r * inside)
            keep = 1 - (1 - z) * mask[t, :, None]  # padding leaves the state as it was
            if tape is not None:
                tape.append((t, h, r, z, inside, new, keep))
            h = keep * h + (1 - keep) * new
            states[t] = h
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, tapes: dict | None = None) -> np.ndarray:
        """Logit of every window."""
        both = np.concatenate([self._run(x, mask, d, None if tapes is None else tapes.setdefault(d, [])) for d in "fb"], axis=2)
        attention = np.exp(np.clip(both @ self.weights["attend"], -30, 30)) * mask
        attention /= np.maximum(attention.sum(axis=0), 1e-30)
        pooled = (attention[:, :, None] * both).sum(axis=0)
        if tapes is not None:
            tapes["pool"] = both, attention, pooled
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        tapes: dict = {}
        error = (sigmoid(self.forward(x, mask, tapes)) - labels) / len(labels)
        both, attention, pooled = tapes["pool"]
        found = {"bias": np.array([error.sum()]), "out": pooled.T @ error}
        into_pool = error[:, None] * self.weights["out"]
        into_attention = attention * ((both - pooled) * into_pool).sum(axis=2)
        found["attend"] = np.einsum("tb,tbh->h", into_attention, both)
        into_states = attention[:, :, None] * into_pool + into_attention[:, :, None] * self.weights["attend"]
        for d, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
            inner, into_h = self.weights[f"state{d}"], 0.0
            into_gates, into_inner = np.zeros((*x.shape[:2], 3 * UNITS)), np.zeros_like(inner)
            for t, h, r, z, inside, new, keep in reversed(tapes[d]):
                into_h = into_h + into_states[t, :, part]
                into_new = into_h * (1 - keep) * (1 - new**2)
                into_z = into_h * (h - new) * mask[t, :, None] * z * (1 - z)
                into_r = into_new * inside * r * (1 - r)
                into_gates[t] = np.concatenate([into_r, into_z, into_new], axis=1)
                through = np.concatenate([into_r, into_z, into_new * r], axis=1)
                into_inner += h.T @ through
                into_h = into_h * keep + through @ inner.T
            found |= {f"in{d}": np.einsum("tbi,tbg->ig", x, into_gates), f"bias{d}": into_gates.sum(axis=(0, 1)), f"state{d}": into_inner}
        return found


def _batch(inputs: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (step, window, input) and their mask, from the inputs of all words in a row."""
    steps = np.arange(WINDOW)[:, None]
    mask = steps < length
    return inputs[np.where(mask, first + steps, 0)], mask.astype(inputs.dtype)


def fit(texts: list[list[str]], labels: np.ndarray, rounds: int = 8, steps: int = 60, size: int = 256, seed: int = 2) -> dict:
    """The model as plain values: evidence from two thirds of the texts, the network from the others.

    A text stands for its highest-scoring window, chosen anew in every round.
    """
    random = np.random.default_rng(seed)
    for_evidence = random.random(len(texts)) < 0.67
    words, grams = evidence([t for t, e in zip(texts, for_evidence) if e], labels[for_evidence])
    rest = [i for i in np.flatnonzero(~for_evidence) if texts[i]]
    share = float(labels.mean()) if len(labels) else 0.0
    model = {"words": words, "grams": grams, "weights": None, "share": share}
    truth = labels[rest].astype(float)
    if not rest or truth.min() == truth.max():
        return model
    known: dict[str, tuple] = {}
    inputs = np.array([known.get(w) or known.setdefault(w, word_inputs(w, words, grams)) for i in rest for w in texts[i]])
    lengths = np.array([len(texts[i]) for i in rest])
    offset = np.cumsum(lengths) - lengths
    text, begin, length = windows(lengths)
    first = offset[text] + begin
    network = Network(seed=seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    sums = np.concatenate([[0.0], np.cumsum(inputs[:, :2].sum(axis=1))])
    score, done = sums[first + length] - sums[first], 0
    for _ in range(rounds):
        order = np.lexsort((-score, text))
        chosen = order[np.searchsorted(text[order], np.arange(len(rest)))]
        for _ in range(steps):
            some = random.integers(0, len(rest), size)
            gradient = network.gradients(*_batch(inputs, first[chosen[some]], length[chosen[some]]), truth[some])
            done += 1
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                network.weights[k] -= 0.02 * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-6)
        score = network_scores(network, inputs, first, length)
    return model | {"weights": {k: v.astype(np.float32) for k, v in network.weights.items()}}


def network_scores(network: Network, inputs: np.ndarray, first: np.ndarray, length: np.ndarray, size: int = 4096) -> np.ndarray:
    parts = [network.forward(*_batch(inputs, first[i : i + size], length[i : i + size])) for i in range(0, len(first), size)]
    return np.concatenate(parts) if parts else np.zeros(0)


class _Inputs(dict):
    def __init__(self, model: dict):
        self.words, self.grams = model["words"], model["grams"]

    def __missing__(self, word: str) -> tuple:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = word_inputs(word, self.words, self.grams)
        return value


def text_scores(texts: list[list[str]], model: dict, known: dict) -> np.ndarray:
    """Probability of label 1 for each text: that of its highest window. Texts without words get the lowest there is."""
    if model["weights"] is None:
        return np.full(len(texts), model["share"])
    network = Network(model["weights"])
    lengths = np.array([len(t) for t in texts])
    inputs = np.array([known[w] for t in texts for w in t] or [(0.0,) * INPUTS], np.float32)
    text, begin, length = windows(lengths)
    scores = np.full(len(texts), -np.inf)
    first = (np.cumsum(lengths) - lengths)[text] + begin
    np.maximum.at(scores, text, network_scores(network, inputs, first, np.maximum(length, 0)))
    return np.where(lengths > 0, sigmoid(scores), 0.0)


def labelled_ids(labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """About ``rows`` ids with their label (0 or 1), among those where ``learn`` holds."""
    chosen = about(labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", label), rows, "doc_id")
    return broadcast_up_to(stored(chosen.dropDuplicates(["doc_id"]), "examples"), 2 * rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels (0 or 1) of about ``rows`` labelled documents, among those where ``learn`` holds."""
    examples = docs.where(F.length("text") <= LONGEST_EXAMPLE).select("doc_id", "text").join(labelled_ids(labels, label, learn, rows), "doc_id")
    table = examples.select("text", F.col(label).cast("int").alias("label")).toArrow()
    return byte_texts(table.column("text").combine_chunks()), table.column("label").to_numpy()


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs`` (doc_id, text).

    The model learns from the text of about ``TRAINING_DOCUMENTS`` documents
    with a ``toxic`` of 0 or 1 in ``labels`` (doc_id, toxic), among the ids
    where ``learn`` holds (default: all). ``score`` is the probability that the
    text is toxic, and ``predicted`` is 1 from ``threshold`` on. Null and empty
    texts score 0. If the labels are all alike or missing, every text gets
    their share of ones.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    texts, truth = labelled_texts(docs, labels, "toxic", learn, TRAINING_DOCUMENTS)
    one: dict[str, str] = {}  # equal words as one object, to save memory
    words = [[one.setdefault(w, w) for w in text_words(t)] for t in texts]
    shared = docs.sparkSession.sparkContext.broadcast(fit(words, truth))

    def run(batches):
        model = shared.value
        known = _Inputs(model)
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            found = np.zeros(len(texts))
            for some in portions(texts):
                found[some] = text_scores([text_words(texts[i]) for i in some], model, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
