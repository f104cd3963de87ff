"""Word vectors against a plain count of every word's neighbours."""

import numpy as np
import pytest

from odflow.llm import quality as q


def _plain(texts):
    index, sums = q.index_vectors().astype(int), np.zeros((q.NOTHING, q.DIMENSIONS), int)
    for text in texts:
        places = q.Places().of(text).tolist()
        for i, own in enumerate(places):
            for j in range(max(0, i - q.REACH), min(len(places), i + q.REACH + 1)):
                for place in own if j != i else ():
                    sums[place] += index[places[j]].sum(axis=0)
    return sums


@pytest.mark.parametrize("at_once", [1, 7, 100_000])
def test_contexts_are_those_of_every_occurrence(monkeypatch, at_once):
    monkeypatch.setattr(q, "WORDS_AT_ONCE", at_once)
    random = np.random.default_rng(4)
    texts = [[b"w%d" % w for w in random.integers(0, 12, n)] for n in (0, 1, 2, 3, 40, 0, 9)] + [[b"Aa!!", b"Bb!!"], []]
    sums = np.zeros((q.NOTHING + 1, q.DIMENSIONS), np.int64)
    q.add_contexts(sums, texts, q.Places(), q.index_vectors())
    assert (sums[:-1] == _plain(texts)).all()
    vectors = random.normal(size=(q.NOTHING + 1, q.DIMENSIONS)).astype(np.float32)
    for text, found in zip(texts, q.pooled(texts, q.Places(), vectors)):
        means = vectors[q.Places().of(text)].sum(axis=(0, 1)) / len(text) if text else np.zeros(q.DIMENSIONS)
        assert np.allclose(found[: q.DIMENSIONS], means, atol=1e-5) and (found[-1] > 0) == bool(text)


def test_sums_keep_their_values_when_packed():
    sums = np.random.default_rng(5).integers(-(2**40), 2**40, (30, q.DIMENSIONS))
    sums[0, :2] = 2**62 - 1, -(2**62)
    assert (q.unpacked(q.packed(sums)) == sums).all()


def test_vectors_cover_all_partitions(spark):
    texts = [f"Word{i % 9} of{i % 5} all! kinds{i}" for i in range(300)] + [None, "", " \n"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    one, many = q.word_vectors(docs.coalesce(1)), q.word_vectors(docs.repartition(70))
    sums = _plain([(t or "").encode().split() for t in texts])
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1) + q.index_vectors()[:-1] / 2
    assert (one == many).all() and np.abs(one[:-1] - expected).max() < 2e-3
    assert (q.word_vectors(docs.limit(0)) == q.index_vectors() / 2).all()
