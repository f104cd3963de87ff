"""Rearranged texts against a plain version, and the exact way back; all texts are made up."""

import hashlib
import re

import pyarrow as pa
import pytest

from odflow.llm import fill_in_middle as module
from odflow.llm.fill_in_middle import fill_in_middle, restored

ODD = [None, "", " ", "\n a", "one", "a b  c\t", "has <S> in it", "é 你好\x00   x", "<", "S> <M", "many words " * 3000]


def plainly(doc_id, text, rate, suffix_first, seed):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("rate, suffix_first, seed", [(50, 80, 42), (100, 50, 1), (0, 50, 1)])
def test_texts_are_rearranged_and_restored(spark, rate, suffix_first, seed):
    docs = [(i, ODD[i % len(ODD)], 1, "clash") for i in range(60)] + [(3, "repeated id", 1, "clash"), (None, "no id here", 1, "clash")]
    df = spark.createDataFrame(docs, "doc_id long, text string, n int, output string").repartition(2)
    got = fill_in_middle(df, rate, suffix_first, seed).withColumn("back", restored("output", "form")).collect()
    want = [(d, *plainly(d, text, rate, suffix_first, seed), text or "") for d, text, *_ in docs]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_batches_are_divided_between_texts(monkeypatch):
    monkeypatch.setattr(module, "BYTES_AT_ONCE", 40)
    texts = [b"x" * n for n in (0, 0, 100, 3, 20, 30, 0, 5)]
    slices = list(module._portions(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary())})))
    assert len(slices) > 2 and [t for some in slices for t in some.column("text").to_pylist()] == texts


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
