"""The whole corpus pipeline on made-up documents with odd rows and columns named like the stages' own."""

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    r = random.Random(5)
    text = lambda n=60: " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randrange(2, 9))) for _ in range(n))
    passage, copied = text(30), text()
    texts = [text() for _ in range(40)] + [None, "", "12 ##", copied, copied, copied + " more", passage + " " + text(20), "short one"]
    rows = [(i, t, None if i % 3 == 0 else "aa", None if i % 7 == 0 else f"s{i % 2}", 5, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, passes int, bands string, last_key int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stages = stage(spark, stages, str(tmp_path))
        assert stages.columns == docs.columns, name
        if name == "benchmark passages":
            assert {d.doc_id for d in stages.collect()} == {*range(40), 43, 47}
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    known = dict(enumerate(texts))
    assert got and all(d.text == known[d.doc_id] and d.lang == "aa" and d.shard is not None for d in got)
    assert {d.doc_id for d in got} <= {*range(40), 43, 47}
