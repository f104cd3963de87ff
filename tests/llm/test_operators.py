"""Operators on training text against brute force, on small made-up tables with odd rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from odflow.llm import language, language_models, sharding
from odflow.llm.components import connected_components
from odflow.llm.decontamination import contamination, find_passages, positional_index
from odflow.llm.language import identify_languages
from odflow.llm.language_models import cross_entropy_difference
from odflow.llm.mixing import mixed_texts, mixture
from odflow.llm.near_duplicates import band_buckets, estimated_similarity, linked, miss_rate, near_duplicates, registers
from odflow.llm.nearest import nearest_neighbours
from odflow.llm.quality import quality
from odflow.llm.token_counts import PRETOKEN, token_counts
from odflow.llm.toxicity import Network, toxicity

DOCS = "doc_id long, text string, source string, lang string, shard string, size int, band string"


def documents(spark, rows):
    """Rows (doc_id, text[, source[, lang]]) with extra columns whose names operators also use."""
    full = [(r[0], r[1], *(r[2:] + (None, None))[:2], "x", 7, "y") for r in rows]
    return spark.createDataFrame(full, DOCS).repartition(3)


def words(random_, n, vocabulary=400):
    return [f"w{random_.randrange(vocabulary)}" for _ in range(n)]


# Made-up texts: null, empty, blank, shorter than a shingle, and one long one.
ODD = [None, "", " \t\n", "one two", "one two", "ONE two", "é É", "z " * 3000]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)} | {200: 200, 201: 200}


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(spark):
    r = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = words(r, r.choice([6, 30, 150]), 5000)
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert set(map(tuple, near_duplicates(documents(spark, list(enumerate(texts))), 0.85).collect())) == want
    repeated = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    assert sorted(map(tuple, near_duplicates(repeated).collect()), key=str) == [(1, 1, 1, True)] * 2 + [(None, 1, None, True)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_at_a_low_threshold(spark):
    rows = []
    for i in range(0, 120, 2):  # pairs of made-up texts that share 198 of 394 shingles
        one, other = ([f"{i + k}x{n}" for n in range(300)] for k in (0, 1))
        rows += [(i, " ".join(one)), (i + 1, " ".join(one[:202] + other[202:]))]
    got = near_duplicates(documents(spark, rows), 0.5).collect()
    assert {(g.doc_id, g.component_id) for g in got} == {(i, i // 2 * 2) for i in range(120)}
    assert all(miss_rate(t, band_buckets(t).shape[1]) <= 5e-6 for t in (0.3, 0.5, 0.8, 0.85, 0.95))


def test_register_estimates_and_parts():
    random_ = np.random.default_rng(3)
    pool = random_.integers(0, 1 << 63, 1200).astype(np.uint64)
    one, other = np.sort(pool[:1000]), np.sort(pool[200:])
    estimate = estimated_similarity(registers(one), registers(other)[None], 1000, np.array([1000]))[0]
    assert abs(estimate - 800 / 1200) < 0.15
    near = [np.sort(np.append(pool[:100], pool[200 + i])) for i in range(6)]
    assert len(linked(list(range(6)), [0] * 6, near, 0.85)) == 5
    assert {i for link in linked(list(range(6)), [0, 0, 0, 1, 1, 1], near, 0.85) for i in link} == set(range(6))


def test_mixture(spark):
    r = random.Random(2)
    rows = [(i, " ".join(words(r, r.randrange(1, 60))), r.choice(["a", "b", "c", "Z", "", None])) for i in range(400)]
    rows += [(400 + i, t, "a") for i, t in enumerate(ODD)] + [(900, "x y z", "twin")] * 9 + [(901, None, "silent")]
    docs = documents(spark, rows)
    got = mixture(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixture(docs).collect()))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in got:
        assert row["size"] == len((row.text or "").encode().split()) and 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, want, left, free = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        want |= {s: 2.0 * sizes[s] if over else level * weight[s] for s in over or free}
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    for s in names:  # only whole documents are taken, so a source misses its target by half of one at most
        longest = 27 if s == "twin" else max(row["size"] for row in got if row.source == s)
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= longest / 2
    mix = mixed_texts(docs)
    assert mix.columns == docs.columns
    times = {row.doc_id: row.taken // max(1, row["size"]) for row in got if row.taken}
    whole = {(row.doc_id, row.text) for row in got}
    copies = Counter((row.doc_id, row.text) for row in mix.collect())
    assert set(copies) <= whole and {k[0]: n for k, n in copies.items() if k[0] != 900} == {k: n for k, n in times.items() if k != 900}
    assert mixture(documents(spark, [])).count() == 0


def test_the_mix_keeps_columns_named_like_its_own(spark):
    names = ["passes", "fraction", "last_key", "takes_last", "budget", "key", "part", "words", "rest", "_key", "weight", "copy"]
    docs = documents(spark, [(i, f"some words {i}", "ab"[i % 2]) for i in range(20)]).withColumns({n: F.lit(5) for n in names})
    assert mixed_texts(docs).columns == docs.columns and mixed_texts(docs).where("passes = 5 AND last_key = 5").count() > 20


def test_shards(spark, tmp_path):
    r = random.Random(4)
    rows = [(i, "x" * r.randrange(200)) for i in range(500)] + [(7, "y" * 90)] * 200 + [(None, "z" * 50)] * 100 + [(8, "w" * 5000), (9, None)]
    result = sharding.sharded(documents(spark, rows), 1000)
    got = result.collect()
    assert sorted(map(str, ((g.doc_id, g.text) for g in got))) == sorted(map(str, rows))
    shards = defaultdict(list)
    for g in got:
        shards[g.shard].append(g)
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    for members in shards.values():
        total = sum(len(m.text or "") for m in members)
        assert {m.shard_bytes for m in members} == {total} and (total <= 1000 or len(members) == 1)
    sharding.write_shards(result, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert {g.shard for g in sharding.sharded(documents(spark, rows[:5]), 10_000).collect()} == {"h"}
    assert sharding.sharded(documents(spark, []), 10).count() == 0


def test_contamination(spark):
    r = random.Random(5)
    items = [(i, " ".join(words(r, n, 90))) for i, n in enumerate([40, 20, 13, 5, 30, 1, 0])] + [(7, None), (0, "w1 w2")]
    long_items = [t.split() for _, t in items if t]
    rows = [(i, t) for i, t in enumerate(ODD)]
    for i in range(8, 80):
        text = words(r, r.randrange(0, 200), 90)
        item = r.choice(long_items)
        start = r.randrange(len(item))
        text[len(text) // 2 : len(text) // 2] = item[start : start + r.choice([8, 13, 40])]
        rows.append((i, r.choice([" ", ", ", "--"]).join(text).upper()))
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want = set()
    for i, text in rows:
        w, hit, found = find(text), set(), set()
        for item_id, item in items:
            item = find(item)
            n = min(13, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(w) - n + 1):
                    if w[b : b + n] == item[a : a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.add((i, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert set(map(tuple, contamination(documents(spark, rows), tests).collect())) == want
    assert contamination(documents(spark, []), tests).count() == 0
    assert not any(row.contaminated for row in contamination(documents(spark, rows), tests.limit(0)).collect())


def test_the_index_of_passages_is_read_in_small_pieces(spark):
    texts = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 50000), x -> hex(hash(id, x))), ' ') AS text")
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in map(unquote, positional_index(texts).inputFiles())]
    pieces = [m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)]
    assert len(pieces) > 1 and max(pieces) < 12_000_000


def test_passages_in_proximity(spark):
    item = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    index = positional_index(documents(spark, [(1, "x a b c d e f"), (2, "a b c x d e f"), (3, "a b c x x x x d e f"), (4, "f e")]))
    assert sorted(find_passages(index, item, slack=1).select("exact").collect()) == [(False,), (True,)]
    assert find_passages(index, item).count() == 1


def test_nearest_neighbours(spark):
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(1500, 12)) * random_.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up vectors that take no part.
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] + [1.0] * 11), (2080, []), (2100, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_neighbours(table, "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
        assert len(ids) == 10
    assert hits >= 0.9 * 10 * len(found)
    few = {(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(table.where("vec_id < 3"), "vec_id = 0").collect()}
    assert len(few) == 2 and nearest_neighbours(table.limit(0), "true").count() == 0


def test_pretokens_are_split_as_the_tokenizer_does():
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in [*range(0x558), *range(0x2000, 0x2070)]:
        for text in (f"a{chr(code)}a 1{chr(code)}1", f" {chr(code)} {chr(code)}{chr(code)}!"):
            assert [m.span() for m in PRETOKEN.finditer(text)] == [span for _, span in split(text)], hex(code)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD + ["It's  a test\n\n 123 naïve 漢字 🙂 ՘", "a<|endoftext|>b", "ab" * 3000]
    if name.endswith(".model"):
        import sentencepiece

        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        from tokenizers import Tokenizer

        count = lambda t: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    want = {(i, len((t or "").encode()), count(t or ""), count(t or "") > 1024) for i, t in enumerate(texts)}
    assert set(map(tuple, token_counts(documents(spark, list(enumerate(texts))), path).collect())) == want
    assert token_counts(documents(spark, []), path).count() == 0


def made_up_language(random_, syllables, n):
    return " ".join("".join(random_.choices(syllables, k=random_.randrange(1, 4))) for _ in range(n))


LANGUAGES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["que", "ción", "ar", "ña"]}


def test_languages(spark):
    r = random.Random(7)
    rows = [(i, made_up_language(r, LANGUAGES[l], r.randrange(3, 80)), None, l) for i in range(300) for l in [r.choice(list(LANGUAGES))]]
    rows += [(1000 + i, t) for i, t in enumerate([None, "", "123 ###"])]
    learn = F.col("doc_id") % 3 != 0
    got = {g.doc_id: g for g in identify_languages(documents(spark, rows), learn).collect()}
    held_out = [(i, l) for i, _, _, l in rows[:300] if i % 3 == 0]
    assert np.mean([got[i].lang_pred == l for i, l in held_out]) > 0.97
    assert all((got[1000 + i].lang_pred, got[1000 + i].score) == ("und", 0.0) for i in range(3))
    assert all(0 <= g.score <= 1 for g in got.values())
    assert identify_languages(documents(spark, [])).count() == 0
    assert {g.lang_pred for g in identify_languages(documents(spark, [(1, "abc", "s", "aa")])).collect()} == {"aa"}


@pytest.mark.parametrize("language", [None, "aa"])
def test_only_texts_without_letters_leave_the_corpus_for_their_language(spark, language):
    rows = [(1, "ka lo mi", None, language), (2, "Ünï", None, language), (3, "12 ##", None, language), (4, None, None, language), (5, "", None, language)]
    assert {d.doc_id for d in known_language(spark, documents(spark, rows), "").collect()} == {1, 2}


def test_languages_fill_in_for_missing_labels_and_can_be_chosen(spark):
    r = random.Random(7)
    rows = [(i, made_up_language(r, LANGUAGES[l], 40), None, l if i % 4 else None) for i in range(200) for l in [list(LANGUAGES)[i % len(LANGUAGES)]]]
    truth = {i: list(LANGUAGES)[i % len(LANGUAGES)] for i in range(200)}
    kept = known_language(spark, documents(spark, rows), "").collect()
    assert {d.doc_id: d.lang for d in kept} == truth
    some = list(LANGUAGES)[0]
    assert {d.doc_id for d in known_language(spark, documents(spark, rows), "", [some]).collect()} == {i for i, l in truth.items() if l == some}


def test_expected_transitions_equal_an_enumeration():
    random_ = np.random.default_rng(1)
    scores, transitions = random_.normal(size=(2, 4, 3)), random_.normal(size=(3, 3))
    want = np.zeros((3, 3))
    for text in scores:
        paths = list(itertools.product(range(3), repeat=4))
        weights = np.array([np.exp(sum(text[t, k] for t, k in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for a, b in zip(path, path[1:]):
                want[a, b] += weight
    assert np.allclose(language.expected_transitions(scores, transitions), want)


def test_network_gradients():
    random_ = np.random.default_rng(8)
    x, mask = random_.normal(size=(5, 3, 4)), np.arange(5)[:, None] < np.array([5, 2, 4])
    labels, network = np.array([1.0, 0.0, 1.0]), Network(seed=3)
    loss = lambda: np.mean(np.logaddexp(0, -np.where(labels == 1, 1, -1) * network.forward(x, mask.astype(float))))
    for name, gradient in network.gradients(x, mask.astype(float), labels).items():
        weights = network.weights[name]
        at = tuple(random_.integers(0, n) for n in weights.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        up = loss()
        weights[at] = before - 1e-5
        down = loss()
        weights[at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-7), name


def insulted(random_, text):
    """With an invented bad word in varying forms at a few places."""
    for _ in range(random_.randrange(3, 9)):
        text[random_.randrange(len(text))] = "grum" + random_.choice(["", "ka", "lo", "mi"]) + random_.choice(["", "tu"])
    return text


def tidied(random_, text):
    """With a stop here and there, where other texts have marks behind many words."""
    return [w.rstrip("#$") + random_.choice(["", "", "."]) for w in text]


@pytest.mark.parametrize("operator,label,changed", [(toxicity, "toxic", insulted), (quality, "quality", tidied)])
def test_classifiers_on_held_out_documents(spark, operator, label, changed):
    # Made-up texts; those with label 1 are changed in the way the operator is to notice.
    r = random.Random(9)
    rows, truth = [], []
    for i in range(1500):
        text = made_up_language(r, LANGUAGES["aa"], r.randrange(20, 120)).split()
        if label == "quality":
            text = [w + r.choice(["", "#", "$$"]) for w in text]
        rows.append((i, " ".join(text if i % 4 else changed(r, text))))
        truth.append((i, int(i % 4 == 0)))
    rows += [(5000 + i, t) for i, t in enumerate(ODD)]
    labels = spark.createDataFrame(truth + [(9999, 1), (5000, None)], f"doc_id long, {label} int")
    got = {g.doc_id: g for g in operator(documents(spark, rows), labels, F.col("doc_id") % 5 != 0, 0.5).collect()}
    assert len(got) == len(rows) and all(0 <= g.score <= 1 for g in got.values())
    assert np.mean([got[i].predicted == t for i, t in truth if i % 5 == 0]) > 0.95
    assert operator(documents(spark, rows[:3]), labels.limit(0)).count() == 3
    assert operator(documents(spark, []), labels).count() == 0


def test_quality_knows_words_that_no_labelled_document_has(spark):
    # Made-up words of one shape. Labelled texts have the first ten of each kind only; others show which words go together.
    r = random.Random(13)
    word = lambda: "".join(r.choices("abcdefghij", k=8))
    good, bad = [[word() for _ in range(20)] for _ in range(2)]
    text = lambda some: " ".join(r.choices(some, k=60))
    rows = [(i, text((good if i % 2 else bad)[: 10 if i < 400 else 20])) for i in range(800)]
    rows += [(i, text((good if i % 2 else bad)[10:])) for i in range(800, 900)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    got = {g.doc_id: g for g in quality(documents(spark, rows), labels, threshold=0.5).collect()}
    assert np.mean([got[i].predicted == i % 2 for i in range(800, 900)]) > 0.95


def test_cross_entropy_difference(spark):
    r = random.Random(10)
    rows = [(i, made_up_language(r, LANGUAGES["aa" if i % 2 else "bb"], 50)) for i in range(200)] + [(300 + i, t) for i, t in enumerate(ODD)]
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "doc_id long")
    got = {g.doc_id: g for g in cross_entropy_difference(documents(spark, rows), target).collect()}
    assert max(got[i].score for i in range(101, 200, 2)) < min(got[i].score for i in range(100, 200, 2))
    assert got[300].n_tokens == got[300].score == 0 and len(got) == len(rows)
    assert cross_entropy_difference(documents(spark, rows), target.limit(0)).count() == len(rows)
    assert cross_entropy_difference(documents(spark, []), target).count() == 0


def test_scoring_a_bucket_takes_little_memory_beyond_its_pairs(monkeypatch):
    n, random = 1_000_000, np.random.default_rng(1)
    keys = np.sort(random.integers(0, 1 << 63, n)).reshape(4, -1)
    ones, steps = np.ones(n // 4, np.int64), [np.diff(k, prepend=0) for k in keys]
    column = lambda some: pa.array([language_models.packed(v) for v in some], pa.binary())
    asked = {"block": pa.array([7, 8, 9, 10], pa.int32()), "bucket": pa.array([0] * 4, pa.int32()), "steps": column(steps)}
    asked = pa.table(asked | {"in_target": column([0 * ones] * 4), "in_all": column([ones] * 4)})
    tracemalloc.start()
    try:
        found = language_models._answered(asked)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["block"].to_pylist() == [7, 8, 9, 10]
    assert most < 80 * n
    twice = language_models._answered(pa.concat_tables([asked, asked]))
    for c, once in (("in_target", 0), ("in_all", 1)):
        assert all(np.array_equal(v, once * ones) for v in language_models.unpacked(found[c]))
        assert all(np.array_equal(v, 2 * once * ones) for v in language_models.unpacked(twice[c]))

    # Made-up texts of a block with as many pairs.
    texts = [" ".join(map(str, some)) for some in random.integers(0, 100_000, (5000, n // 5000 - 1))]
    block = pa.table({"doc_id": range(7, 5007), "text": texts, "is_target": [i % 2 == 0 for i in range(5000)], "block": pa.array([0] * 5000, pa.int32())})
    answers, score = language_models._answered(language_models._asked(1)(block)), language_models._scored(100_001, n // 2, n)
    tracemalloc.start()
    try:
        found = score(block, answers)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["doc_id"].to_pylist() == list(range(7, 5007))
    assert most < 80 * n
    monkeypatch.setattr(language_models, "SCORED_AT_ONCE", 100 * n)
    whole = score(block, answers)
    for c in ("target_loss", "background_loss"):
        assert np.allclose(found[c].to_numpy(), whole[c].to_numpy())


def test_a_bucket_answers_blocks_and_not_each_text():
    # Made-up texts; every one has words in every bucket.
    r = random.Random(15)
    texts = [" ".join(words(r, 200)) for _ in range(100)]
    block = lambda i: pa.table({"doc_id": range(100), "text": texts, "is_target": [False] * 100, "block": pa.array([i] * 100, pa.int32())})
    asked = pa.concat_tables([language_models._asked(8)(block(i)) for i in range(2)])
    buckets = asked["bucket"].to_numpy()
    assert sorted(buckets) == sorted([*range(8)] * 2)
    answered = [language_models._answered(asked.filter(pa.array(buckets == b))) for b in range(8)]
    assert [a.num_rows for a in answered] == [2] * 8


def test_cross_entropy_difference_tells_word_choice_and_phrases(spark):
    # Made-up texts of the same letters: target texts differ in the order of words within pairs only.
    r = random.Random(11)
    pairs = [("tuka", "lomi"), ("kalo", "mitu"), ("milo", "katu"), ("loka", "tumi")]
    text = lambda turned: " ".join(w for _ in range(40) for w in r.choice(pairs)[:: -1 if turned else 1])
    rows = [(i, text(i % 2)) for i in range(200)]
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    got = {g.doc_id: g for g in cross_entropy_difference(documents(spark, rows), target).collect()}
    assert max(got[i].score for i in range(1, 200, 2)) < min(got[i].score for i in range(0, 200, 2))
    assert all(g.n_tokens == 80 for g in got.values())


@pytest.mark.parametrize("block, bucket", [(50_000, 8_000_000), (20, 500), (1, 100)])
def test_losses_are_those_of_words_after_their_predecessors(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(language_models, "BLOCK_BYTES", block)
    monkeypatch.setattr(language_models, "BUCKET_BYTES", bucket)
    r = random.Random(12)
    rows = [(i, " ".join(words(r, r.randrange(1, 40), 60))) for i in range(60)] + [(7, "w1 w2"), (None, "w1 w2 w1"), (70, "only here")]
    target = set(range(0, 60, 3))
    texts = [[*t.split(), ""] for _, t in rows]

    def model(some):
        """Counts of words, and of words after others, in ``some`` texts."""
        return Counter(w for t in some for w in t), Counter(p for t in some for p in zip(["", *t], t))

    in_all, in_target = model(texts), model([t for (i, _), t in zip(rows, texts) if i in target])
    size, vocabulary = in_target[0].total(), len(in_all[0])

    def loss(text, counts, own, scale):
        word = lambda w: (counts[0][w] - own[0][w]) * scale
        pair = lambda p: (counts[1][p] - own[1][p]) * scale
        chance = lambda v, w: (pair((v, w)) + language_models.PRIOR * (word(w) + 1) / (size + vocabulary)) / (word(v) + language_models.PRIOR)
        return -np.mean([np.log(chance(*p)) for p in zip(["", *text], text)])

    want = []
    for (i, _), text in zip(rows, texts):
        own, nothing = model([text]), (Counter(), Counter())
        a, b = loss(text, in_target, own if i in target else nothing, 1), loss(text, in_all, own, size / in_all[0].total())
        want.append((-1 if i is None else i, len(text) - 1, a, b, a - b))
    got = cross_entropy_difference(documents(spark, rows), spark.createDataFrame([(i,) for i in target], "doc_id long"))
    got = sorted((-1 if g.doc_id is None else g.doc_id, *g[1:]) for g in got.collect())
    assert np.allclose(got, sorted(want))


def test_shards_do_not_depend_on_the_order_of_rows(spark):
    # One id has more rows than fit together; only these may change places among themselves.
    r = random.Random(14)
    rows = [(i, "x" * r.randrange(900)) for i in range(300)] + [(None, "y" * 400)] * 9
    placed = []
    for some in (rows, rows[::-1]):
        found = sharding.sharded(documents(spark, some).coalesce(1), 1000).select("doc_id", "n_bytes", "shard", "shard_bytes").collect()
        assert len(found) == len(rows) and all(f.shard_bytes <= 1000 for f in found)
        placed.append({f.doc_id: f.shard for f in found if f.doc_id is not None})
    assert placed[0] == placed[1]
