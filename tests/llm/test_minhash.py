"""Near-duplicate classes against a brute-force comparison of all pairs."""

import random

import pytest

from pyspark.sql import functions as F

from custmart.llm import bitmaps, minhash


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def expected(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]))
            for i in range(len(rows))}


@pytest.mark.parametrize(("bound", "value"), [("BLOCK", 16), ("BLOCK_BYTES", 8000)])
def test_same_classes_as_all_pairs(spark, monkeypatch, bound, value):
    monkeypatch.setattr(minhash, bound, value)  # groups of several blocks
    rng = random.Random(1)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One word"), (5, "one  WORD"), (6, "É one"), (7, "é one")]
    for base in range(12):
        text = [word() for _ in range(rng.choice([5, 60, 200]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = [word() if rng.random() < 0.012 else w for w in text]
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(df, size, percent).collect()}
        assert got == expected(rows, size, percent)


def test_missing_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (5, "a b c d"), (5, "a b c d"), (None, None)],
                               "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in minhash.near_duplicates(df).collect())))
    assert got == sorted(map(str, [(None, 1, 5, False), (None, 1, None, True), (5, 1, 5, True), (5, 1, 5, True),
                                   (None, 0, None, True)]))
    assert minhash.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["two words", "only three words"])
def test_short_text_alone_in_its_table(spark, text):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in minhash.near_duplicates(df).collect()] == [(1, 1, 1, True)]


def test_one_row_of_each_class_stays_though_ids_repeat(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (5, text + " more"), (5, "e f g h i j"), (5, "e f g h i j"), (5, ""), (7, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in minhash.without_near_duplicates(df).collect())
    assert kept in (sorted([rows[i], rows[2], rows[4]]) for i in (0, 1))


def test_bitmaps_never_lose_a_member(spark, monkeypatch):
    for bits in (1 << 15, 1 << 17, bitmaps.BITS):
        monkeypatch.setattr(bitmaps, "BITS", bits)
        numbers = spark.range(-3000, 3000).select(F.xxhash64("id").alias("h"), "id").union(spark.sql("SELECT null, null"))
        marks = bitmaps.marks(numbers.filter("id % 10 = 0"), F.col("h"))
        maybe, no = bitmaps.split(numbers, F.col("h"), marks)
        maybe, no = {r.id for r in maybe.collect()}, [r.id for r in no.collect()]
        assert {i for i in range(-3000, 3000) if i % 10 == 0} <= maybe and len(maybe) + len(no) == 6001 and len(maybe) < 760
        rows = numbers.filter("h is not null").toPandas()
        bitmap = bitmaps.as_array(numbers.filter("id % 10 = 0"), "h", bits // 8)
        assert {i for i in range(-3000, 3000) if i % 10 == 0} <= set(rows.id[bitmaps.may_hold(bitmap, rows.h.to_numpy())])
        assert bitmaps.may_hold(bitmap, rows.h.to_numpy()).sum() < 760
