"""Operators over single texts against plain Python versions, on odd texts made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custmart.llm import buffers, decontamination, documents, encoding, licences, packing, sharding, suffix_tree, token_counts
from custmart.llm.storage import stored

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\n", "a  b   c", "x  <|endoftext|>  y", "a\0 b \x1c  c", "don't 'S 'll", "日本 語　文", "É é  ́", "a \n  b\n\n\n c  ",
       "word " * 3000, "y" * 5000]
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["the", "of", "Licence", "apple", "pear", "CC", "by"] + [f"w{i}" for i in range(300)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 900))) for _ in range(60)] + ["same text"] * 20
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_tokens int").repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_equal_the_library(docs):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = texts_of(docs)
    for r in token_counts.token_counts(docs, path).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_packed_pieces_give_back_every_document(docs, monkeypatch):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = texts_of(docs)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.coalesce(1), path).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = [i for start, part in sorted(found[doc_id]) for i in part]
        assert ids == library.encode(text, add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    used = sum(n for parts in sequences.values() for _, n in parts)
    assert used > 0.95 * 2048 * (len(sequences) - 1)


def test_packed_ids_are_stored_and_summarised(docs, spark, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    written = []
    monkeypatch.setattr(documents, "stored", lambda df, purpose: written.append(stored(df, purpose)) or written[-1])
    got = documents.packed_documents(spark, scratch, TOKENIZERS)
    assert got.columns == list(packing.COLUMNS)
    want = [(*r[:3], zlib.crc32(np.array(r.ids, "<i4").tobytes()), *r[4:7]) for r in written[0].collect()]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_long_texts_are_encoded_in_equal_parts(monkeypatch):
    definition = open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8").read()
    monkeypatch.setattr(encoding, "LONG_TEXT", 50)
    encode, library = encoding.byte_level_encoder(definition), Tokenizer.from_str(definition)
    for text in filter(None, ODD):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_licence_phrases_and_expressions(spark):
    rows = [(1, "Under CC-BY, cc by; ALL rights\nreserved"), (2, None), (3, "accc by"), (4, "éall rights reserved"),
            (5, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nx")]
    got = {r.doc_id: r for r in licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:6] == (8, 3, 1, 5, "cc-by,reserved")
    assert got[2][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[3].n_base == got[4].n_base == 0
    assert got[5].labels == "permissive,spdx:apache-2.0,spdx:gpl-2.0-only,spdx:mit"
    assert licences.evaluate("gpl-2.0 with classpath-exception or mit")[1] is True
    assert licences.evaluate("mit and gpl-3.0")[1] is False
    assert licences.evaluate("(mit or") is None


def test_shards_are_exact_and_gapless(docs, spark):
    out = sharding.shuffled_into_shards(docs, 7, seed=5).cache()
    assert out.columns == ["doc_id", "text", "n_tokens", "shard", "slot"]
    slots = defaultdict(list)
    for r in out.collect():
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} <= {docs.count() // 7, docs.count() // 7 + 1} and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in out.collect()) == sorted(texts_of(docs))
    assert sharding.shuffled_into_shards(docs.limit(0)).count() == 0


def test_whole_documents_are_stored_in_shards(docs, spark, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    written = []
    monkeypatch.setattr(documents, "stored", lambda df, purpose: written.append(stored(df, purpose)) or written[-1])
    got = {r.doc_id: (r.size, r.text_crc32, r.shard, r.slot) for r in documents.shuffled_documents(spark, scratch).collect()}
    assert got == {r.doc_id: (len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()), r.shard, r.slot)
                   for r in written[0].collect()}
    assert {r.doc_id: r.text or "" for r in written[0].collect()} == texts_of(docs)


def test_hypergeometric_counts_have_the_right_mean_and_spread():
    rng = random.Random(0)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05
    assert abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_leaks_equal_full_edit_distances(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcde", k=rng.randrange(2, 8)))
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 12, 30])))) for i in range(12)] + [(98, None), (99, "?!")]
    rows = [(0, None), (1, "")]
    for _, item in items[:12]:
        for edits in (0, 2, 5, 9, 20):
            text = list(item)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice(["", "x", "yz"])
            rows.append((len(rows), " ".join([word(), word(), "".join(text).upper(), word()])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: decontamination.normal((t or "").encode())
    want = {(d, i, n) for d, text in rows for i, item in items if plain(item).strip()
            if (n := edit_distance(plain(item), plain(text))) <= len(plain(item)) * decontamination.EDITS // 100}
    assert {tuple(r)[:3] for r in decontamination.leaks(docs, benchmark).collect()} == want
    dirty = {d for d, _, _ in want}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {d for d, _ in rows} - dirty
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_suffix_tree_beats_plain_frequencies(spark):
    rng = random.Random(4)
    follow = {w: rng.choices("abcdefghij", k=2) for w in "abcdefghij"}
    rows = [(0, None), (1, "")]
    for i in range(2, 300):
        text = [rng.choice("abcdefghij")]
        while len(text) < 60:
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.95 else f"New{rng.randrange(10**6)}")
            text[-1] = text[-1] if text[-1] in follow else text[-1] + " " + rng.choice("abcdefghij")
            text = " ".join(text).split(" ")
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().translate(LOWER)) + [0] for i, t in rows}
    seen = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total = sum(seen.values())
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert suffix_tree.score_texts(docs.limit(0), F.lit(False)).count() == 0


def plain_tree(texts, longest):
    """log10 probability of a list of words under a tree learnt from ``texts`` in plain Python."""
    seen = Counter(w for t in texts for w in t)
    total, once, twice = sum(seen.values()), *(sum(n == k for w, n in seen.items() if w != "end") for k in (1, 2))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    alone = lambda w: (seen[w] - discount) / (total + 1) if seen[w] else (discount * len(seen) + 0.5) / (total + 1)
    known, kept = {(w,): (n, True) for w, n in seen.items() if n >= suffix_tree.LEAST}, {}

    def predict(word, history):
        p = alone(word)
        for k in range(1, len(history) + 1):
            if history[-k:] in kept:
                chances, rest = kept[history[-k:]]
                p = chances.get(word, 0) + rest * p
        return p

    for length in range(1, longest + 1):
        counts = Counter(tuple(t[i:i + length + 1]) for t in texts for i in range(len(t) - length))
        steps = defaultdict(dict)
        for x, n in counts.items():
            if n >= suffix_tree.LEAST and x[:-1] in known and known.get(x[1:], (0, False))[1]:
                steps[x[:-1]][x[-1]] = n
        new = {}
        for context, after in steps.items():
            size = known[context][0]
            chances = {w: (n - suffix_tree.DISCOUNT) / size for w, n in after.items()}
            rest = max(1 - sum(chances.values()), 1e-9)
            gain = sum(n * math.log(chances[w] / predict(w, context[1:])) for w, n in after.items())
            if gain + max(size - sum(after.values()), 0) * math.log(rest) > len(after) * math.log(total) / 2:
                new[context] = chances, rest
        kept |= new
        if not new:
            break
        known = {(*c, w): (n, c in new) for c, after in steps.items() for w, n in after.items()}
    return kept, lambda words: sum(math.log10(predict(w, tuple(words[:i]))) for i, w in enumerate(words))


def test_suffix_tree_scores_do_not_depend_on_the_words_in_memory(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefgh", range(1, 9), k=30))) for i in range(90)], "doc_id long, text string")
    got = []
    for words in (1 << 20, 3, 0):
        monkeypatch.setattr(suffix_tree, "WORDS_IN_MEMORY", words)
        got.append(sorted(suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 1).collect()))
    for rows in zip(*got, strict=True):
        assert len({r[:5] for r in rows}) == 1
        assert all(r[5:] == pytest.approx(rows[0][5:]) for r in rows)


@pytest.mark.parametrize(("longest", "in_memory"), [(6, 1 << 21), (6, 40), (2, 0)])
def test_suffix_tree_equals_a_plain_one(spark, monkeypatch, longest, in_memory):
    monkeypatch.setattr(suffix_tree, "LONGEST", longest)
    monkeypatch.setattr(suffix_tree, "IN_MEMORY", in_memory)
    rng, texts = random.Random(9), [["b"], [], ["new", "words"]]
    follow = {(a, b, c): rng.choice("abc") for a in "abcde" for b in "abcde" for c in "abcde"}
    for _ in range(300):
        words = rng.choices("abc", k=3)
        while len(words) < 50:  # the last three words mostly decide the next one
            words.append(rng.choice("abcde") if rng.random() < 0.3 else follow[tuple(words[-3:])])
        texts.append(words)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept, plain = plain_tree([[*t, "end"] for i, t in enumerate(texts) if i % 3], longest)
    assert max(map(len, kept)) == min(longest, 3) and len(kept) > 10
    for r in suffix_tree.score_texts(df, F.col("doc_id") % 3 == 0).collect():
        assert r.score == pytest.approx(plain([*texts[r.doc_id], "end"]))


def test_buckets_return_their_factors_by_run_of_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(40))) for _ in range(60)]
    tokens = suffix_tree._tokens(spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean"))
    pairs = {}
    for r in tokens.collect():
        own = np.frombuffer(r.words, np.uint64)
        pairs[r.row] = suffix_tree._sequences(own, np.array([0, len(own)]), 2)[2].view(np.int64).tolist()
    factor = {x: float(i) for i, x in enumerate(sorted({x for own in pairs.values() for x in own}), 1)}
    factors = spark.createDataFrame([(x, 2, f) for x, f in factor.items()], "sequence long, n long, factor double")
    near = spark.sparkContext.broadcast((suffix_tree._table(np.zeros(0, np.int64))[0], np.zeros(0), 0))
    found = suffix_tree._far_factors(tokens, factors, range(2, 3), near, 50)
    assert {r.row: r.factors for r in found.collect()} == {row: sum(factor[x] for x in own) for row, own in pairs.items() if own}
    # A row for each text and bucket would grow with the product of both.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(part" in plan and "hashpartitioning(row" not in plan


def test_suffix_tree_keeps_rare_steps_of_a_large_corpus(spark):
    pairs = [f"a{i} b{i}" for i in range(20_000)]  # each ten times among 400,000 words
    rng, rows = random.Random(8), []
    for turn in range(10):
        rng.shuffle(pairs)
        rows += [(turn * 100 + k, " ".join(pairs[200 * k:200 * k + 200])) for k in range(100)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    got = suffix_tree.score_texts(docs, F.col("doc_id") % 10 == 1).collect()
    repeated = [r.score for r in got if r.doc_id == 0]
    assert len(got) == 1001 and repeated == pytest.approx([repeated[0]] * 2)
    assert all(r.score > 0.6 * r.base_score for r in got if r.held_out)


def test_long_words_hash_in_bounded_pieces(monkeypatch):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcXYZ", k=rng.choice([1, 3, 40, 9000, 30_000]))) for _ in range(60)).encode()
    data, offsets = np.frombuffer(b"  " + text, np.uint8), np.array([0, 50, len(text) + 2])
    whole = buffers.words(data, offsets)
    for size in (1, 7, 5000):
        if size > 1 or len(data) < 5000:
            monkeypatch.setattr(buffers, "BYTES_AT_ONCE", size * 100)
            assert (buffers.words(data, offsets).hashes == whole.hashes).all()
    plain = {}
    for start, h in zip(whole.starts.tolist(), whole.hashes.tolist()):
        word = bytes(data[start:]).split(b" ")[0][:max(50 - start, 0) or None].lower()
        assert plain.setdefault(word, h) == h
    assert len(set(plain.values())) == len(plain)


def test_expressions_end_where_other_text_starts():
    for text, expected in [("(SPDX-License-Identifier: MIT)", "permissive,spdx:mit"), ("SPDX-License-Identifier: MIT.", "permissive,spdx:mit"),
                           ("SPDX-License-Identifier: (GPL-2.0 AND MIT). More (text", "restricted,spdx:gpl-2.0,spdx:mit"),
                           ("SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR (GPL-3.0)", "permissive,spdx:apache-2.0,spdx:gpl-3.0"),
                           ("SPDX-License-Identifier: ...", ""), ("SPDX-License-Identifier: (MIT", "")]:
        assert licences.scan(text.encode(), licences._automaton())[5] == expected


def test_rows_of_neighbouring_partitions_are_shuffled_independently(spark):
    df = spark.range(40_000, numPartitions=4).withColumn("part", F.spark_partition_id())
    rows = sharding.shuffled_into_shards(df, shards=4, seed=5).select("part", "id", "shard", "slot").toPandas().sort_values("id")
    parts = [rows[rows.part == p] for p in range(4)]
    for a in range(4):
        for b in range(4):
            for x, y in (("slot", "shard"), ("slot", "slot"), ("shard", "shard")):
                if a != b or x != y:
                    assert abs(np.corrcoef(parts[a][x], parts[b][y])[0, 1]) < 0.05
