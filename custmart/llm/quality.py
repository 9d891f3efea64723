"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the line's own make-up
and that of its neighbours; how the states follow each other is learnt too.
The forward-backward algorithm gives each line's probability of being good,
and a document's quality is their mean weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm import buffers
from custmart.llm.labelled import SAMPLE, labelled_sample, sigmoid
from custmart.llm.storage import stored

# Most lines a model is fitted on; their features take about 90 MB.
LINES = 500_000

_CODE = np.arange(256)
_UPPER = (_CODE >= 65) & (_CODE <= 90)
_DIGIT = (_CODE >= 48) & (_CODE <= 57)
_STOP = np.isin(_CODE, [44, 46])  # comma and full stop
_MARK = (_CODE > 32) & (_CODE < 127) & ~_UPPER & ~_DIGIT & ~_STOP & ~((_CODE >= 97) & (_CODE <= 122))


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each non-empty line, its length, and the first line of each text (with an end).

    A text without any has one line of length 0.
    """
    cuts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    ends = np.append(cuts[1:], len(data))
    filled = data[np.minimum(cuts, max(len(data) - 1, 0))] != 10 if len(data) else np.zeros(len(cuts), bool)
    cuts, ends = cuts[filled & (ends > cuts)], ends[filled & (ends > cuts)]
    bare = np.flatnonzero(np.searchsorted(cuts, offsets[:-1]) == np.searchsorted(cuts, offsets[1:]))
    text = np.concatenate([np.searchsorted(offsets, cuts, "right") - 1, bare])
    order = np.argsort(text, kind="stable")
    text = text[order]
    cuts, ends = np.append(cuts, offsets[bare])[order], np.append(ends, offsets[bare])[order]
    size = ends - cuts
    per = np.maximum(size, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return (total[ends] - total[cuts]) / per

    found = buffers.words(data, offsets)
    lo, hi = np.searchsorted(found.starts, cuts), np.searchsorted(found.starts, ends)
    n = hi - lo
    line = np.repeat(np.arange(len(lo)), n)
    h = found.hashes
    distinct = np.bincount(line[np.unique(buffers.mix(h + line.astype(np.uint64)), return_index=True)[1]], minlength=len(lo))
    again = np.append(False, (h[1:] == h[:-1]) & (line[1:] == line[:-1]))[:len(h)]
    repeated = np.bincount(line, again, len(lo))
    own = np.column_stack([
        np.log1p(size), np.log1p(n), share(_UPPER), share(_DIGIT), share(_STOP), share(_MARK), share(_CODE > 127),
        size / np.maximum(n, 1) / 10, 1 - distinct / np.maximum(n, 1), repeated / np.maximum(n, 1),
        size < 40, n < 4, share(_UPPER) > 0.3, share(_MARK) > 0.1])
    first = np.searchsorted(text, np.arange(len(offsets)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    alone = np.repeat(np.diff(first) == 1, np.diff(first))
    return np.column_stack([own, before, after, alone, np.ones(len(own))]), size, first


@dataclass(frozen=True)
class Model:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the features, for a good line
    stay: np.ndarray  # for a bad line after a bad one, and a good one after a good one
    tells_apart: bool = True  # whether there were good and bad documents to learn from

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        x, size, first = lines(data, offsets)
        good = marginals((x - self.centre) / self.scale @ self.weights, first, self.stay)[0]
        weight = size + 1.0
        return np.clip(buffers.sums(good * weight, first) / buffers.sums(weight, first), 0, 1)


def marginals(unary: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and of each text the expected stays in bad and in good.

    All texts advance together, longest first, as log-odds messages from the left and the right.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    left, right = np.zeros(len(unary)), np.zeros(len(unary))

    def step(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, odds + stay[1]) - np.logaddexp(stay[0], odds)

    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []
    for t in range(1, len(active)):
        at = start[:active[t]] + t
        left[at] = step(left[at - 1] + unary[at - 1])
        back = start[:active[t]] + size[:active[t]] - 1 - t
        right[back] = step(right[back + 1] + unary[back + 1])
    good = sigmoid(left + unary + right)
    inner = np.ones(len(unary), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    a, b = left[at - 1] + unary[at - 1], unary[at] + right[at]
    terms = np.stack([np.full(len(at), stay[0]), a, b, a + b + stay[1]])  # bad-bad, good-bad, bad-good, good-good
    terms = np.exp(terms - terms.max(axis=0))
    pairs = np.zeros((2, len(unary)))
    pairs[:, at] = terms[[0, 3]] / terms.sum(axis=0)
    return good, np.stack([buffers.sums(p, first) for p in pairs])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, held_out: int = 0,
        limit: int = SAMPLE, line_limit: int = LINES, steps: int = 200) -> Model:
    """Fit on up to ``limit`` labelled documents, whose lines all take the document's label.

    Of these, documents are taken in the order of a hash of their id until they
    have ``line_limit`` lines. Each document weighs the same, whatever its
    length. Without documents of both labels every line is as good as bad, and
    the model's ``tells_apart`` is false.
    """
    def run(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        x, _, first = lines(data, offsets)
        flat = pa.ListArray.from_arrays((first * x.shape[1]).astype(np.int32), x.astype(np.float32).ravel())
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(np.diff(first), pa.int64()), flat],
                                          ["doc_id", "label", "n", "lines"])

    found = stored(buffers.map_slices(labelled_sample(docs, labels, label, folds, held_out, limit), run,
                                      "doc_id long, label int, n long, lines array<float>"), "lines")
    order = F.xxhash64("doc_id")
    # One number per sampled document says up to which hash the lines fit.
    sizes = found.select(order.alias("at"), "n").orderBy("at").toArrow()
    fits = np.searchsorted(np.cumsum(sizes.column("n").to_numpy()), line_limit, "right")
    if fits < len(sizes):
        found = found.filter(order < sizes.column("at")[int(fits)].as_py())
    table = found.select("label", "lines").toArrow()
    width = lines(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if len(set(table.column("label").to_pylist())) < 2:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), np.zeros(2), tells_apart=False)
    lists = table.column("lines").combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy() // width)])
    x = lists.flatten().to_numpy().reshape(-1, width)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    x = (x - centre) / scale
    y = table.column("label").to_numpy()
    size = np.diff(first)
    weight = 1 / size / len(size)
    params = np.zeros(width + 2)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, steps + 1):
        good, stays = marginals(x @ params[:-2], first, params[-2:])
        line_weight = np.repeat(weight, size)
        slope = np.concatenate([x.T @ ((np.repeat(y, size) - good) * line_weight),
                                ((np.stack([1 - y, y]) * (size - 1) - stays) * weight).sum(axis=1)]) - 1e-4 * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        params = params + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return Model(centre, scale, params[:-2], params[-2:])
