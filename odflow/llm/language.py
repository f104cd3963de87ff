"""Language of every word by a linear-chain conditional random field.

A word's score for each language is a sum of learned weights of its affixes,
of its letter trigrams and, for words common in the training texts, of the word
itself. Learned transitions tie neighbouring words together, so a word that
could be of two languages follows its surroundings, and code-switched text is
labelled piece by piece. Forward-backward over the whole text gives each word's
probabilities; a document's language is the one with most words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.words import byte_texts, portions

UNKNOWN = "und"
CACHED_WORDS = 150_000
LONGEST_EXAMPLE = 200_000  # characters; longer texts are not used for fitting
# Turns ASCII characters that are not letters into spaces.
_LETTERS = bytes(b if b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 else 32 for b in range(256))


def letter_words(text: bytes) -> list[str]:
    """Lower-case words of letters. Words without any letter, such as runs of symbols, are left out."""
    found = text.translate(_LETTERS).decode().lower().split()
    return found if text.isascii() else [w for w in found if w.isalpha() or any(map(str.isalpha, w))]


def features(word: str) -> list[str]:
    """The word, its affixes of two and three letters (edges marked) and its trigrams."""
    edged = f"^{word}$"
    return [f"={word}", edged[:3], edged[:4], edged[-3:], edged[-4:], *{word[i : i + 3] for i in range(len(word) - 2)}]


class LanguageModel:
    """Weights of features (one row each, one column per language) and transition scores."""

    def __init__(self, languages: list[str], rows: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.rows, self.weights, self.transitions = languages, rows, weights, transitions

    def scores(self, word: str) -> np.ndarray:
        known = [r for f in features(word) if (r := self.rows.get(f)) is not None]
        return self.weights[known].sum(axis=0) if known else np.zeros(len(self.languages), np.float32)


def posteriors(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of several texts, by forward-backward.

    ``scores`` has the words' rows one text after another; ``lengths`` must not
    increase, so at every step the texts still running are the first ones.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(emit.dtype)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else []
    forward = np.empty_like(emit)
    before = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = emit[at] if before is None else emit[at] * (before[:n] @ step)
        before = now / now.sum(axis=1, keepdims=True)
        forward[at] = before
    after = np.ones((0, emit.shape[1]), emit.dtype)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        after = np.concatenate([after, np.ones((n - len(after), emit.shape[1]), emit.dtype)])
        at = starts[:n] + t
        forward[at] *= after
        after = (emit[at] * after) @ step.T
        after /= after.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


def expected_transitions(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, summed over texts of one length.

    ``scores`` has one row per text and one column per word.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward = np.empty_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, emit.shape[1]):
        forward[:, t] = emit[:, t] * (forward[:, t - 1] @ step)
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    after, total = np.ones_like(emit[:, 0]), np.zeros_like(transitions, float)
    for t in range(emit.shape[1] - 1, 0, -1):
        onward = emit[:, t] * after
        pairs = forward[:, t - 1, :, None] * step * onward[:, None, :]
        total += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        after = onward @ step.T
        after /= after.sum(axis=1, keepdims=True)
    return total


def fit_language_model(
    texts: list[bytes], labels: list[str], length: int = 48, batch: int = 64, steps: int = 250, seed: int = 3
) -> LanguageModel:
    """Fit on texts of one language each.

    Training sequences join pieces of texts of different languages, so that the
    transitions learn how often a text stays in its language. Features found in
    fewer than three different places are left out.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    words = [letter_words(t) for t in texts]
    by_language = [[w for w, l in zip(words, labels) if l == language and w] for language in languages]
    seen = Counter(w for ws in words for w in ws)
    counts = Counter()
    for word, n in seen.items():
        counts.update(dict.fromkeys(features(word)[1:], min(n, 2)))
        if n >= 5:
            counts[f"={word}"] = n
    rows = {f: i for i, f in enumerate(f for f, n in counts.items() if n >= 3)}
    used = [k for k, ws in enumerate(by_language) if ws]
    weights = np.zeros((len(rows) + 1, len(languages)))  # the last row stands for no feature
    transitions = np.zeros((len(languages), len(languages)))
    squares, transition_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    if len(used) < 2:
        return LanguageModel(languages, rows, weights[:-1].astype(np.float32), transitions)
    known: dict[str, list[int]] = {}
    for _ in range(steps):
        sequence, truth = [], []
        for _ in range(batch):
            ws, ls = [], []
            while len(ws) < length:
                k = random.choice(used)
                text = by_language[k][random.integers(len(by_language[k]))]
                start = random.integers(len(text))
                piece = text[start : start + int(random.integers(8, 2 * length))]
                ws += piece
                ls += [k] * len(piece)
            sequence += ws[:length]
            truth += ls[:length]
        ids = [known.get(w) or known.setdefault(w, [rows[f] for f in features(w) if f in rows] or [len(rows)]) for w in sequence]
        flat, owner = np.concatenate(ids), np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        scores = np.stack([np.bincount(owner, weights[flat, k], len(ids)) for k in range(len(languages))], axis=1)
        starts, lengths = np.arange(batch) * length, np.full(batch, length)
        wanted = np.eye(len(languages))[truth]
        found = posteriors(scores, starts, lengths, transitions)
        error = wanted - found
        gradient = np.stack([np.bincount(flat, error[owner, k], len(weights)) for k in range(len(languages))], axis=1)
        squares += gradient**2
        weights += 0.3 * gradient / np.sqrt(squares) - 1e-4 * weights
        real = wanted.reshape(batch, length, -1)
        followed = np.einsum("btk,btl->kl", real[:, :-1], real[:, 1:])
        change = followed - expected_transitions(scores.reshape(batch, length, -1), transitions)
        transition_squares += change**2
        transitions += 0.1 * change / np.sqrt(transition_squares)
    return LanguageModel(languages, rows, weights[:-1].astype(np.float32), transitions)


def word_languages(model: LanguageModel, text: str) -> list[tuple[str, str, float]]:
    """Every word of a text with its language and probability."""
    words = letter_words(text.encode())
    if not words:
        return []
    scores = np.array([model.scores(w) for w in words], np.float32)
    found = posteriors(scores, np.zeros(1, np.int64), np.array([len(words)]), model.transitions)
    return [(w, model.languages[p.argmax()], float(p.max())) for w, p in zip(words, found)]


def _document_languages(words: list[list[str]], known: dict[str, bytes], model: LanguageModel) -> list[tuple[str, float]]:
    lengths = np.array([len(w) for w in words])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    scores = np.frombuffer(b"".join([known[w] for i in order for w in words[i]]), np.float32).reshape(-1, len(model.languages))
    shares = np.add.reduceat(posteriors(scores, starts, lengths, model.transitions), starts, axis=0) / lengths[:, None]
    found = [("", 0.0)] * len(words)
    for i, share in zip(order, shares):
        found[i] = (model.languages[share.argmax()], float(min(1.0, share.max())))
    return found


class _Known(dict):
    """Word to its scores as 32-bit floats."""

    def __init__(self, model: LanguageModel):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        self[word] = value = self.model.scores(word).astype(np.float32).tobytes()
        return value


def _labelled(broadcast):
    def run(batches):
        model = LanguageModel(**broadcast.value)
        known = _Known(model)
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
            n_words = np.zeros(len(texts), np.int64)
            for some in portions(texts):
                words = {i: w for i in some if (w := letter_words(texts[i]))}
                n_words[list(words)] = list(map(len, words.values()))
                if len(known) > CACHED_WORDS:
                    known.clear()
                if words and model.languages:
                    for i, result in zip(words, _document_languages(list(words.values()), known, model)):
                        found[i] = result
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([l for l, _ in found]), pa.array([s for _, s in found], pa.float64()), pa.array(n_words)],
                ["doc_id", "lang_pred", "score", "n_words"],
            )

    return run


def labelled_examples(docs: DataFrame, label: str, learn: Column, per_label: int) -> pa.Table:
    """About ``per_label`` texts of each label of ``docs``, among rows where ``learn`` holds."""
    docs = docs.where(learn & F.col(label).isNotNull() & (F.length("text") <= LONGEST_EXAMPLE))
    share = {r[0]: min(1.0, per_label / r[1]) for r in docs.groupBy(label).count().collect()}
    if not share:
        return docs.select("text", label).limit(0).toArrow()
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(draw < shares[F.col(label)]).select("text", label).toArrow()


def identify_languages(docs: DataFrame, learn: Column | None = None, per_language: int = 400) -> DataFrame:
    """``(doc_id, lang_pred, score, n_words)`` for every row of ``docs`` (doc_id, text, lang).

    The model learns from about ``per_language`` texts of each non-null
    ``lang`` among the rows where ``learn`` holds (default: all), and sees
    nothing but their text. ``score`` is the language's share of the words.
    Texts that are null or have no letter get ``und`` and 0, as do all texts
    when there is nothing to learn from; ``n_words``, the number of words with a
    letter, tells the two apart. With one language to learn from, every
    text with a letter gets that language.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    examples = labelled_examples(docs, "lang", learn, per_language)
    model = fit_language_model(byte_texts(examples.column("text").combine_chunks()), examples.column("lang").to_pylist())
    broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _labelled(broadcast), f"doc_id {kind}, lang_pred string, score double, n_words long"
    )
