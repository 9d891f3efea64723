"""A toxicity classifier that does not react to who is mentioned.

A logistic model over the presence of words and word beginnings. Besides the
labels it is fitted on counterfactuals: each labelled sentence that names a
group is repeated with another group's name, and a change of its score is
penalised. So a group that happens to be insulted often in the training texts
does not make neutral mentions of it look toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm import buffers
from custmart.llm.labelled import SAMPLE, labelled_sample, sigmoid

# Names of groups that are exchanged for each other.
IDENTITY_TERMS = (
    "women men girls boys muslims christians jews hindus buddhists atheists gays lesbians immigrants refugees "
    "foreigners africans asians europeans americans mexicans germans french spanish turks arabs "
    "frauen männer muslime christen juden femmes hommes musulmans juifs mujeres hombres musulmanes judíos").split()
_TERM = re.compile(rf"\b({'|'.join(IDENTITY_TERMS)})\b", re.IGNORECASE)

BEGINNINGS = (4, 6)  # bytes of a word that count as a feature too
MOST_FEATURES = 4096
PENALTY = 10.0

_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, with the text each belongs to."""
    found = buffers.words(data, offsets, _WORD)
    text = buffers.owners(found.first)
    hashes = [found.hashes]
    for n in BEGINNINGS:
        hashes.append(buffers.mix(buffers.hashes(data, _WORD[data], found.starts, n) + np.uint64(n)))
    return np.concatenate(hashes), np.tile(text, len(hashes))


@dataclass(frozen=True)
class Model:
    known: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float

    @property
    def tells_apart(self) -> bool:
        """Whether texts can get different scores; false without labels of both kinds."""
        return bool(self.weights.any())

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and known feature."""
        hashes, text = features(data, offsets)
        maybe = np.zeros(1 << 16, bool)
        maybe[(self.known & np.uint64(0xFFFF)).astype(np.int64)] = True
        some = maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        hashes, text = hashes[some], text[some]
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[at] == hashes
        return np.divmod(np.unique(text[hit] * len(self.known) + at[hit]), len(self.known))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, feature = self.present(data, offsets)
        return sigmoid(self.bias + np.bincount(text, self.weights[feature], len(offsets) - 1))


def swapped(text: str) -> str | None:
    """The text with each group's name replaced by another's, which the text decides; None if it names none."""
    step = 1 + crc32(text.encode()) % (len(IDENTITY_TERMS) - 1)
    changed = _TERM.sub(lambda m: IDENTITY_TERMS[(IDENTITY_TERMS.index(m[0].lower()) + step) % len(IDENTITY_TERMS)], text)
    return changed if changed != text else None


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, held_out: int = 2,
        limit: int = SAMPLE, most_features: int = MOST_FEATURES) -> Model:
    """Fit on up to ``limit`` labelled documents; without labels of both kinds every score is the base rate.

    Only the ``most_features`` features that tell most about the label get a weight, and the names of groups.
    """
    sample = labelled_sample(docs, labels, label, folds, held_out, limit)

    def seen(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        hashes, text = features(data, offsets)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
        y = rows.column("label").to_numpy()[text[new]]
        return pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(y.astype(np.int32))],
                                          ["feature", "label"])

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (toxic + 0.5) / (total + 1)
    if not 0 < toxic < total:
        return Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log(rate / (1 - rate))))
    # Features whose presence tells most about the label: the largest normalised difference of rates.
    counts = buffers.map_slices(sample, seen, "feature long, label int").groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).filter("n >= 5")
    excess = F.col("toxic") - F.col("n") * (toxic / total)
    best = counts.orderBy(F.desc(excess * excess / F.col("n")), "feature").limit(most_features)
    chosen = [r.feature for r in best.select("feature").collect()]
    names = np.frombuffer(" ".join(IDENTITY_TERMS).encode(), np.uint8)
    groups = features(names, np.array([0, len(names)]))[0]  # so that their weights can be held level
    known = np.unique(np.concatenate([np.array(chosen, np.int64).view(np.uint64), groups]))
    empty = Model(known, np.zeros(len(known)), 0.0)

    def rows_of(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        def lists(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            text, feature = empty.present(data, offsets)
            ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
            return pa.ListArray.from_arrays(ends, feature.astype(np.int32))

        other = [(swapped(t or "") or "").encode() for t in rows.column("text").to_pylist()]
        joined = np.frombuffer(b"".join(other), np.uint8)
        return pa.RecordBatch.from_arrays(
            [rows.column("label"), lists(data, offsets), pa.array([bool(t) for t in other]),
             lists(joined, np.cumsum([0, *map(len, other)]))], ["label", "own", "named", "other"])

    table = buffers.map_slices(sample, rows_of, "label int, own array<int>, named boolean, other array<int>").toArrow()
    return _descend(table, known)


def _descend(table: pa.Table, known: np.ndarray, steps: int = 300) -> Model:
    """Minimise log loss plus the penalty on score changes under exchanged names."""
    def flat(column: str) -> tuple[np.ndarray, np.ndarray]:
        lists = table.column(column).combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        return np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy()

    y, named = table.column("label").to_numpy(), table.column("named").to_numpy().astype(float)
    (own_row, own), (other_row, other) = flat("own"), flat("other")
    n = len(y)
    w = np.append(np.zeros(len(known)), np.log(y.mean() / (1 - y.mean())))  # the last is the base rate's and stays
    score = lambda row, feature: np.bincount(row, w[feature], n)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        z = score(own_row, own)
        error = (sigmoid(w[-1] + z) - y) / n
        change = PENALTY * named * (z - score(other_row, other)) / n
        slope = np.append(np.bincount(own, (error + change)[own_row], len(known))
                          - np.bincount(other, change[other_row], len(known)) + 1e-5 * w[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w = w - 0.03 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-6)
    return Model(known, w[:-1], float(w[-1]))
