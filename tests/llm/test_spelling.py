"""Spelling variants against a comparison of all pairs; all words are made up."""

import random
from collections import Counter

import pytest

from odflow.llm import spelling
from odflow.llm.spelling import letter_runs, one_letter_apart, spelling_variants


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(counts, ratio):
    near = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("subtree", [4096, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    r, counts = random.Random(2), Counter()
    for _ in range(60):
        word, n = "".join(r.choice("abcdeéà÷") for _ in range(r.randrange(3, 9))), r.choice([400, 400, 3000])
        for _ in range(6):
            counts[word] = max(counts[word], n)
            i = r.randrange(len(word) + 1)
            word = r.choice([word[:i] + word[i + 1 :], word[:i] + "e" + word[i:], word[:i] + "a" + word[i + 1 :]]) or "b"
            n = max(1, n // r.choice([1, 2, 6, 6]))
    counts |= {"anagram": 9, "granama": 9, "a" * 300: 60, "a" * 299: 4, "a" * 298 + "b": 5}
    rows = [(w, 0, "x") for w, n in counts.items() for _ in range(n)] + [(None, 0, "x")] * 9
    words = spark.createDataFrame(rows, "word string, n int, form string").repartition(3)
    got = spelling_variants(words, letters=4, least=3, ratio=2.5).collect()
    want = plainly({w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}, 2.5)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_one_letter_apart_agrees_with_its_definition():
    r = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(r.choice("ab") for _ in range(r.randrange(5))) for _ in range(2))
        assert one_letter_apart(a, b) == distance_is_one(a, b), (a, b)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élan vital,ABC2d"), (2, None), (3, ""), (None, "x-y Ā")], "doc_id long, text string")
    assert sorted(map(tuple, letter_runs(docs).collect()), key=repr) == sorted(
        [(1, "Élan"), (1, "vital"), (1, "abc"), (1, "d"), (None, "x"), (None, "y")], key=repr
    )


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
