"""Licence statements in texts: phrases, identifier tags and their expressions.

An Aho-Corasick automaton finds all phrases in one pass over each text's words.
Where it meets an SPDX tag, the expression after the tag is read from the text
itself and evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custmart.llm import buffers

# Phrases of whole words and what they are evidence of, with a weight from 0 to 1.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MORE_PHRASES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "creative commons attribution": "cc-by",
    "public domain": "public-domain", "lesser general public license": "lgpl", "affero general public license": "agpl",
}
WEIGHTS = {"reserved": 0.5, "public-domain": 0.5}
TAG = "spdx license identifier"
# Identifiers whose terms allow reuse without sharing alike.
PERMISSIVE = {"0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc0-1.0", "isc", "mit", "unlicense", "zlib"}

_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.ASCII)
_PART = re.compile(r"[()]|[a-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}

# Letters, digits and non-ASCII bytes make words; all else separates them.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in buffers.LOWER.tolist())


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Identifiers of a lower-case licence expression and whether it permits free reuse; None if malformed.

    ``or`` offers a choice, ``and`` demands both sides, ``with`` adds an exception to a licence.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply(op: str) -> None:
        right, left = values.pop(), values.pop()
        free = {"or": left[1] or right[1], "and": left[1] and right[1], "with": left[1]}[op]
        values.append((left[0] if op == "with" else left[0] | right[0], free))

    operand_next = True
    for part in _PART.findall(expression):
        if operand_next != (part == "(" or part not in _BINDS and part != ")"):
            break  # the expression has ended and other text follows
        if part == "(":
            waiting.append(part)
        elif part == ")":
            if "(" not in waiting:
                break  # the bracket was opened before the expression
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
        elif part in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[part]:
                apply(waiting.pop())
            waiting.append(part)
            operand_next = True
        else:
            name = part.rstrip(".")
            if not name:
                break
            values.append(({name}, name in PERMISSIVE))
            operand_next = False
            if name != part:
                break  # a full stop ends the sentence
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.translate(_WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places = set(), set(), []
    tagged = False
    for end, phrase in phrases.iter(line):
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            places.append(end - len(phrase) - 1)
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_PHRASES[phrase])
    if tagged:
        for expression in _TAGGED.findall(text.decode("utf-8", "replace").lower()):
            if result := evaluate(expression):
                labels |= {f"spdx:{x}" for x in result[0]} | {"permissive" if result[1] else "restricted"}
    labels |= base
    doubt = np.prod([1 - WEIGHTS.get(x, 0.9) for x in labels])
    spot = [line.count(" ", 0, p) for p in (min(places), max(places))] if places else [None, None]
    return (len(words), len(places), *spot, ",".join(sorted(base)), ",".join(sorted(labels)), float(1 - doubt))


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def licence_statements(docs: DataFrame) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) says about its licence.

    A-Z count as a-z; words are runs of letters, digits and non-ASCII
    characters. n_base counts all places of ``BASE_PHRASES``, first_word and
    last_word are the smallest and largest word index where one starts (null
    without any), score is the weight of the evidence for a licence statement.
    Null and empty texts have no words and no labels (empty strings).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for batch in batches:
            for rows, data, offsets in buffers.text_slices(batch):
                raw = data.tobytes()
                found = [scan(raw[a:b], phrases) for a, b in zip(offsets[:-1], offsets[1:])]
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
