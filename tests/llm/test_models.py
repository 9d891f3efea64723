"""Classifiers by held-out accuracy and neighbour search by recall, with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from custmart.llm import neighbours, quality, toxicity
from custmart.llm.labelled import filtered, scored


def labelled_texts(spark, bad_line, label):
    """Texts made up for the test: label 1 has at least one line from ``bad_line``."""
    rng = random.Random(6)
    line = lambda: " ".join(rng.choices(["river", "stone", "walks", "green", "women", "seven"], k=9)) + "."
    rows, labels = [(900, None), (901, ""), (902, "\n"), (None, "river stone")], [(900, 0), (901, None), (None, 1), (5, 1), (5, 0)]
    for i in range(400):
        marked = i % 4 == 0
        rows.append((i, "\n".join(bad_line(rng) if marked else line() for _ in range(rng.randrange(1, 6)))))
        if i != 5:
            labels.append((i, int(marked)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {label} int")


def accuracy(model, docs):
    rows = [r for r in scored(docs, model, 0.3).collect() if r.doc_id is not None and r.doc_id < 400]
    return np.mean([r.predicted == (r.doc_id % 4 == 0) for r in rows])


def test_toxicity_is_learnt_without_blaming_groups(spark):
    insult = lambda rng: f"{rng.choice(['muslims', 'women'])} are {rng.choice(['vermin', 'scum'])} {rng.choice(['river', 'stone'])}"
    docs, labels = labelled_texts(spark, insult, "toxic")
    model = toxicity.fit(docs, labels)
    assert accuracy(model, docs) > 0.98
    texts = [b"muslims walk by the river", b"buddhists walk by the river", b""]
    score = model(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert abs(score[0] - score[1]) < 0.1 and (score < 0.3).all()
    assert scored(docs, toxicity.fit(docs, labels.limit(0)), 0.3).count() == docs.count()


@pytest.mark.parametrize("known", [[], [(1, 0, 0), (2, 0, 0)], [(1, 1, 1), (2, 1, 1)]])
def test_no_document_is_dropped_by_one_sided_labels(spark, scratch, known):
    docs = spark.createDataFrame([(1, "river stone"), (2, None)], "doc_id long, text string")
    spark.createDataFrame(known, "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good):
        with pytest.warns(UserWarning, match="all documents are kept"):
            assert stage(spark, docs, scratch).count() == 2


def test_pipeline_packs_what_its_stages_keep(spark, scratch):
    """Texts made up for the test; the insults are nonsense words."""
    rng = random.Random(8)
    line = lambda: "The " + " ".join(rng.choices([f"{a}{b}" for a in "river stone green seven house".split() for b in "abcdefgh"], k=12)) + "."
    text = lambda: "\n".join(line() for _ in range(6))
    junk, toxic = (lambda: "$$$ ### @@@ " * 12), (lambda: f"{text()}\nYou are blargh and snorfle.")
    clean = {i: text() for i in range(200)}
    rows = [(i, t) for i, t in clean.items()] + [(200 + i, junk()) for i in range(60)] + [(300 + i, toxic()) for i in range(60)]
    item = " ".join(f"question{k}" for k in range(30))
    rows += [(400, clean[7]), (401, clean[7] + "\nThe end."), (402, text() + "\n" + item + "\n" + text()), (403, None), (404, ""), (405, None)]
    docs = spark.createDataFrame([(*r, "en", "x", "odd") for r in rows], "doc_id long, text string, lang string, source string, n_shingles string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(not 200 <= i < 300), int(300 <= i < 400)) for i, _ in rows if i % 3 and i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert set(clean) <= kept and not kept & {*range(200, 260), *range(300, 360), 400, 401, 402}


def test_quality_fit_stops_at_its_lines(spark):
    docs, labels = labelled_texts(spark, lambda rng: "$$$ ### " * rng.randrange(2, 9), "quality")
    assert accuracy(quality.fit(docs, labels, line_limit=300), docs) > 0.95
    assert not quality.fit(docs, labels, line_limit=0).tells_apart


def test_quality_is_learnt_from_lines(spark):
    good = lambda rng: "The " + " ".join(rng.choices(["House", "stands", "on", "a", "hill"], k=12)) + "."
    junk = lambda rng: "$$$ ### " * rng.randrange(2, 9)
    docs, labels = labelled_texts(spark, junk, "quality")
    model = quality.fit(docs, labels)
    assert accuracy(model, docs) > 0.98
    assert filtered(docs.withColumn("more", F.lit(1)), lambda d, o: model(d, o) < 0.3).columns == ["doc_id", "text", "more"]
    assert scored(docs.limit(0), quality.fit(docs, labels.limit(0)), 0.3).count() == 0


def test_chain_marginals_equal_enumeration():
    unary, stay = np.array([0.3, -1.2, 0.8, 0.1]), np.array([0.7, 1.1])
    weight = {}
    for code in range(16):
        y = [code >> t & 1 for t in range(4)]
        weight[code] = np.exp(sum(u for u, s in zip(unary, y) if s) + sum(stay[a] for a, b in zip(y, y[1:]) if a == b))
    total = sum(weight.values())
    want = [sum(w for c, w in weight.items() if c >> t & 1) / total for t in range(4)]
    good, stays = quality.marginals(np.append(unary, 0.5), np.array([0, 4, 5]), stay)
    assert np.allclose(good[:4], want)
    pairs = [sum(w * sum((c >> t & 1) == (c >> t + 1 & 1) == s for t in range(3)) for c, w in weight.items()) / total for s in (0, 1)]
    assert np.allclose(stays[:, 0], pairs)


def test_neighbours_of_odd_and_repeated_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[300:700] = vectors[300]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2100, [0.0] * 12), (2200, [None] + [1.0] * 11), (2300, [float("nan")] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows + bad + rows[:50], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 100)) and len(found) == 150
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(1500), far)) if i != q][:10]
        got = [r for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        assert all(np.isclose(r.score, far[r.vec_id]) for r in got) and [r.rank for r in got] == list(range(1, 11))
        hits += len({r.vec_id for r in got} & set(order))
    assert hits >= 0.9 * 150
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0
