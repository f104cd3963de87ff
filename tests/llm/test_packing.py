"""Packing into sequences against the tokenizer and against packing one piece at a time; all texts are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from odflow.llm.packing import best_fit, packed, sequences

# Special strings, capitals, marks, digits, other scripts, combining and unusual white-space characters.
ODD = [
    None, "", " \n", "<|endoftext|> x<|startoftext|>y", "Don't WE'LL 3.14 (x).", "İstanbul ΑΣ 你好 á é b\x1cc d\u0085e 👍🏽",
    "ÉCOLE école× ÷ Straße", "word " * 400, "x" * 900, "﻿a \x00b",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_hold_every_token_once_and_fit(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = [(i, text, 9, 9, "clash") for i, text in enumerate(ODD)] + [(3, "again", 9, 9, "clash")] * 2 + [(None, "no id", 9, 9, "clash")]
    df = spark.createDataFrame(docs, "doc_id long, text string, length int, task int, placed string").repartition(3)
    got = packed(df, path, end_id=7, most_tokens=64, most_documents=5, most_cost=50 * 50).cache()
    tokenizer = Tokenizer.from_file(path)
    found, bins = defaultdict(list), defaultdict(list)
    for r in got.collect():
        assert len(r["ids"]) == 4 * r["length"] and 1 <= r["length"] <= 50
        found[r["doc_id"]].append((r["start"], r["piece"], list(np.frombuffer(r["ids"], "<u4"))))
        bins[r["sequence_id"]].append((r["offset"], r["length"], r["ids"]))
    for doc_id in {d[0] for d in docs}:
        parts = sorted(found[doc_id])
        want = sorted(tokenizer.encode(d[1] or "", add_special_tokens=False).ids + [7] for d in docs if d[0] == doc_id)
        if len(want) == 1:
            assert [p[1] for p in parts] == list(range(len(parts))) and [p[0] for p in parts] == [50 * p[1] for p in parts]
            assert sum((p[2] for p in parts), []) == want[0]
        else:
            assert sorted(p[2] for p in parts) == want
    for parts in bins.values():
        parts.sort()
        lengths = [length for _, length, _ in parts]
        assert [p[0] for p in parts] == list(np.cumsum([0, *lengths[:-1]])) and sum(lengths) <= 64
        assert len(parts) <= 5 and sum(x * x for x in lengths) <= 50 * 50
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in sequences(got).collect()}
    assert whole == {k: b"".join(bytes(p[2]) for p in sorted(parts)) for k, parts in bins.items()}


def one_at_a_time(counts, capacities, weights, choice):
    """Residuals of the bins when every piece is placed by itself."""
    most, bins = np.array(capacities), []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length])
        for _ in range(counts[length]):
            fits = [b for b in bins if (b >= need).all()]
            if not fits:
                bins.append(most - need)
            elif choice == "norm":
                best = min(fits, key=lambda b: (((b - need) / most) ** 2) @ np.array(weights))
                best -= need
            else:
                best = max(fits, key=lambda b: (b / most) @ (np.array(weights) * need / most))
                best -= need
    return sorted(map(tuple, bins))


@pytest.mark.parametrize("choice", ["norm", "dot"])
@pytest.mark.parametrize("capacities", [(60, 60, 3600), (60, 4, 3600), (60, 9, 1600)])
def test_groups_of_bins_are_filled_like_single_ones(capacities, choice):
    r = random.Random(4)
    for _ in range(20):
        counts = {r.randrange(1, 41): r.randrange(1, 12) for _ in range(12)}
        bins, taken = defaultdict(list), defaultdict(int)
        rows = best_fit(counts, capacities, (1.0, 0.3, 0.2), choice)
        for i, (length, first, bin_, each, offset) in enumerate(rows):
            last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
            for k in range(last - first):
                assert offset + k % each * length == sum(bins[bin_ + k // each])
                bins[bin_ + k // each].append(length)
                taken[length] += 1
        assert taken == counts
        residuals = sorted((capacities[0] - sum(b), capacities[1] - len(b), capacities[2] - sum(x * x for x in b)) for b in bins.values())
        assert residuals == one_at_a_time(counts, capacities, (1.0, 0.3, 0.2), choice)


def test_no_documents_give_no_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packed(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
