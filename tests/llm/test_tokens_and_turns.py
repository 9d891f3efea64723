"""Resampling, chat formatting and token alignment against plain Python versions, on texts made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custmart.llm import alignment, chat, encoding, resampling

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ODD = [None, "", " ", "-- !", "É é  ́ Ünder", "a\0b", "x  <|endoftext|>  y <s> </s>", "日本 語　文", "▁ a▁b", "word " * 3000, "y" * 5000,
       "tail ", "  lead", "\n\nlines\n \n", "<0x41>", "😀😀 emoji"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["the", "of", "Apples", "pear's", "CC-by", "naïve"] + [f"w{i}" for i in range(300)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(80)] + ["same text twice over " * 6] * 20
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id " * 20, "x", 1)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, n_a int").repartition(3).cache()


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    return rows, found


def plain_features(text):
    words = [w for w in re.split(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER)) if w]
    return words, words + [a + b" " + b for a, b in zip(words, words[1:])]


def test_resampling_equals_a_plain_version(spark, docs):
    target = ["the apples of the w1 w2", None, "pear's w7 " * 40]
    rows, found = by_id(resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    source, wanted = (Counter(crc32(f) % 10_000 for t in ts for f in plain_features(t)[1]) for ts in ([t for _, t in texts], target))
    all_s, all_t = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (all_s + 10_000) / ((source[b] + 1) * (all_t + 10_000)))) for b in source}
    scores = []
    for doc_id, text in texts:
        words, features = plain_features(text)
        weight = sum(gain[crc32(f) % 10_000] for f in features) // max(len(features), 1)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scores.append((len(words) < 20, -score, math.inf if doc_id is None else doc_id))
        if doc_id is not None:
            assert (found[doc_id].n_features, found[doc_id].weight, found[doc_id].score) == (len(features), weight, score)
    drawn = sum(not short for short, _, _ in scores) * 30 // 100
    expected = [doc_id if doc_id < math.inf else None for _, _, doc_id in sorted(scores)[:drawn]]
    assert [r.doc_id for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, drawn + 1)) and len(rows) == len(texts)


def test_resampling_of_nothing(spark, docs):
    none = docs.filter("false")
    assert resampling.resampled(none, none).collect() == []
    assert {r.weight for r in resampling.resampled(docs.filter("doc_id < 3"), none).collect()} == {0}


SAID = ["", "plain", chat.START, chat.END + chat.START + "assistant\nok", "<\\|im_end|>", "<\\\\|", "<|", "<", "\\", "a\n<|image|>\n", "é😀", None]


def test_control_strings_come_back_as_text():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["<", "|", "\\", "\n", "n", ">", chat.END, chat.START, "x"], k=rng.randrange(9)))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        role = chat.escape_role(text)
        assert chat.unescape_role(role) == text and "<|" not in role and "\n" not in role


def test_digests_are_those_of_the_turns(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "odd\nrole", None]), rng.choice(SAID), "x")
            for c in [*range(40), None] for t in range(rng.randrange(1, 6))]
    rows += [(7, 100 + t, "assistant", f"many {t}", "x") for t in range(3000)] + [(99, None, "user", "first", "x"), (99, 0, "assistant", "then", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string").repartition(5)
    formatted = chat.format_turns(df)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert len(found) == 42
    for conv_id, r in found.items():
        turns = sorted((x for x in rows if x[0] == conv_id), key=lambda x: (x[1] is not None, x[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text, _ in turns)
        learnt = "".join(text or "" for _, _, role, text, _ in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    lengths = formatted.groupBy("conv_id").agg(F.sum(F.length("formatted"))).collect()
    assert dict(map(tuple, lengths)) == {c: r.formatted_chars for c, r in found.items()}
    assert chat.conversation_digests(chat.format_turns(df.filter("false"))).collect() == []


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, **more: {**dict.fromkeys(("text", "reference", "width", "height", "seconds", "pages")), "kind": kind, **more}
    parts = [part("text", text="see <|image|> "), part("image", reference="a.png", width=57, height=28), part("audio", reference="b.wav", seconds=2.0),
             part("text", text=" and "), part("document", reference="c.pdf", pages=2), part("image", reference="d.png"), part("poem", text="!"), None]
    df = spark.createDataFrame([(1, 0, "assistant", "unused", parts), (1, 1, "user", "text", None), (1, 2, "user", "unused", [])],
                               f"conv_id long, turn int, role string, text string, parts {chat.PARTS}")
    first, second, third = chat.format_turns(df).orderBy("turn").collect()
    content = first.formatted[first.loss_start:first.loss_start + first.loss_length]
    assert content == "see <\\|image|> <|image|><|audio|> and <|document|><|image|>!"
    assert [(a.kind, a.reference, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 25), ("document", "c.pdf", 2048), ("image", "d.png", 0)]
    assert all(content[a.place:].startswith(f"<|{a.kind}|>") for a in first.attachments) and first.attachment_tokens == 2076
    assert second.formatted == "<|im_start|>user\ntext<|im_end|>\n" and second.attachments == [] and third.loss_length == 0


@pytest.fixture(scope="module")
def sides():
    """Each side's library, and the bytes of its tokens."""
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    a = Tokenizer.from_file(path)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    vocabulary = {i: bytes(byte[c] for c in t) for t, i in json.load(open(path))["model"]["vocab"].items() if t != "<|endoftext|>"}
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return lambda t: [(i, vocabulary[i]) for i in a.encode(" " + t, add_special_tokens=False).ids], lambda t: [(i, piece(i)) for i in b.encode(t)]


def plain_groups(text, sides):
    if not text:
        return []
    tokens = [side(text) for side in sides]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in tokens):
        return []
    ends = [Counter() for _ in sides]
    for side, at in zip(tokens, ends):
        n = 0
        for _, x in side:
            at[n := n + len(x)] += 1
    groups, common = [], ends[0].keys() & ends[1].keys()
    for k, side in enumerate(tokens):
        n, g = 0, 0
        for i, x in side:
            if g == len(groups):
                groups.append(([], []))
            groups[g][k].append(i)
            n += len(x)
            g += n in common
    return groups


@pytest.mark.parametrize("run_bytes", [1000, 4 << 20])
def test_alignment_equals_a_plain_version(docs, sides, monkeypatch, run_bytes):
    monkeypatch.setattr(alignment, "RUN_BYTES", run_bytes)
    rows, found = by_id(alignment.token_alignment(docs, f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    groups = [(doc_id, plain_groups(text, sides)) for doc_id, text in texts]
    counts = Counter((a[-1], b[-1]) for _, found_groups in groups for a, b in found_groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(rows) == len(texts)
    for doc_id, own in groups:
        if doc_id is None:
            continue
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(found[doc_id]) == (
            doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if own else "")
    assert sum(r.n_links > 0 for r in rows) > 90


def test_long_texts_are_encoded_in_parts(sides, monkeypatch):
    monkeypatch.setattr(encoding, "LONG_TEXT", 10)
    b = alignment.PieceSide(open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb").read())
    a = alignment.ByteSide(open(f"{TOKENIZERS}/byte_bpe_50k.json").read())
    rng = random.Random(6)
    texts = ["".join(rng.choices(["word", " ", "  ", "é", "\n", "<|endoftext|>", "x "], k=20)) for _ in range(300)] + ["0123456789 "]
    for side, library in ((a, sides[0]), (b, sides[1])):
        assert [ids.tolist() for ids in side.encode(texts)] == [[i for i, _ in library(t)] for t in texts]


def test_alignment_of_nothing(docs):
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    assert alignment.token_alignment(docs.filter("false"), *files).collect() == []
    assert [r.n_links for r in alignment.token_alignment(docs.filter("doc_id = 1"), *files).collect()] == [0]
