"""Text quality by an additive model with pairwise interactions.

Twelve measures of the text are cut into bins. For every measure, and for the pairs that
explain most of what the single measures leave over, the model holds a table with one value
per bin. The tables grow by boosting: round after round, each one in turn gets a shallow tree
fitted to the current residuals. A score is a sum of table entries, looked up for all
documents of a batch at once.

The model is fitted on the Spark driver from the measures of at most ``SAMPLE`` labelled
documents. Measures are taken, and scores given, where the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripline.llm import blocks as B
from tripline.llm import tokens

SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAF = 120, 60, 0.15, 10
SLICE = 1 << 20
MEASURES = ("size", "upper", "symbols", "bars", "marks", "digits", "breaks", "beyond_ascii", "word_length", "repeated", "distinct", "words")

_CLASSES = np.zeros((256, 7), bool)
_CLASSES[65:91, 0] = True
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"], 1] = True
_CLASSES[ord("|"), 2] = True
_CLASSES[[ord(c) for c in "!?\"'(),-.:;"], 3] = True
_CLASSES[48:58, 4] = True
_CLASSES[10, 5] = True
_CLASSES[128:, 6] = True


def measures(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per document; all are 0 for an empty one."""
    size = np.diff(offsets)
    out = np.zeros((len(size), len(MEASURES)))
    out[:, 0] = np.log1p(size)
    some = np.flatnonzero(size)
    if not len(some):
        return out
    for c in range(_CLASSES.shape[1]):
        out[some, 1 + c] = np.add.reduceat(_CLASSES[raw, c], offsets[some], dtype=np.int64) / size[some]
    word, begin = tokens.words(raw, offsets)
    count = np.diff(begin)
    doc = np.repeat(np.arange(len(size)), count)
    least = np.maximum(count, 1)
    solid = np.add.reduceat(~tokens.SPACE[raw], offsets[some], dtype=np.int64)
    out[some, 8] = solid / least[some]
    same = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    out[:, 9] = np.bincount(doc[1:][same], minlength=len(size)) / least
    # words of one document next to each other; 40 bits of a hash are plenty within a document
    key = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (word >> np.uint64(24)))
    out[:, 10] = np.bincount((key >> np.uint64(40)).astype(np.int64), minlength=len(size)) / least**0.9
    out[:, 11] = np.log1p(count)
    return out


def measured(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    raw, offsets = B.text_bytes(batch.column("text"))
    for low, high in B.slices(offsets, SLICE):
        yield measures(raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])


@dataclass(frozen=True)
class Model:
    """Bin edges and tables; ``pairs`` maps two measures to edges of both and a square table."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        total = np.full(len(values), self.start)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, values[:, i], "right")]
        for (i, j), (one, two, table) in self.pairs.items():
            total += table[np.searchsorted(one, values[:, i], "right"), np.searchsorted(two, values[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _split(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[float, int]:
    """Best gain of cutting bins in two, and the first bin of the right side (0: no cut)."""
    gl, hl, nl = np.cumsum(g)[:-1], np.cumsum(h)[:-1], np.cumsum(n)[:-1]
    if not len(gl):
        return 0.0, 0
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain[(nl < LEAF) | (n.sum() - nl < LEAF)] = 0
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1 if gain[best] > 0 else 0


def _tree(g: np.ndarray, h: np.ndarray, n: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree over consecutive bins, one value per bin."""
    _, cut = _split(g, h, n) if depth else (0.0, 0)
    if cut:
        return np.concatenate([_tree(g[s], h[s], n[s], depth - 1) for s in (slice(0, cut), slice(cut, None))])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts one measure, then the other on either side."""
    best = (-1.0, np.zeros_like(g))
    for turn in (False, True):
        a, b, c = (x.T if turn else x for x in (g, h, n))
        for cut in range(1, len(a)):
            steps, gain = np.zeros_like(a), 0.0
            for side in (slice(0, cut), slice(cut, None)):
                own = a[side].sum(0), b[side].sum(0), c[side].sum(0)
                steps[side] = _tree(*own, 1)
                gain += (own[0] * steps[side][0]).sum()
            if gain > best[0]:
                best = gain, steps.T if turn else steps
    return best


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """Boost single tables first, then tables of the pairs with the largest remaining gain."""
    rate = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
    start = float(np.log(rate / (1 - rate)))
    edges = [_edges(values[:, i], BINS) if len(good) else np.zeros(0) for i in range(len(MEASURES))]
    tables, pairs = np.zeros((len(MEASURES), BINS + 1)), {}
    if not len(good) or good.min() == good.max():
        return Model(start, edges, tables, pairs)
    bins = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)]
    total = np.full(len(good), start)

    def gradient():
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, own in enumerate(bins):
            g, h = gradient()
            k = len(edges[i]) + 1
            step = RATE * _tree(np.bincount(own, g, k), np.bincount(own, h, k), np.bincount(own, minlength=k))
            tables[i, :k] += step
            total += step[own]

    coarse = [_edges(values[:, i], PAIR_BINS) for i in range(len(MEASURES))]
    at = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(coarse)]

    def histogram(i, j):
        g, h = gradient()
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        own = at[i] * shape[1] + at[j]
        return own, [np.bincount(own, w, shape[0] * shape[1]).reshape(shape) for w in (g, h, np.ones(len(good)))]

    gains = {(i, j): _pair_tree(*histogram(i, j)[1])[0] for i in range(len(MEASURES)) for j in range(i)}
    chosen = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    pairs = {(i, j): (coarse[i], coarse[j], np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for i, j in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, (_, _, table) in pairs.items():
            own, parts = histogram(*pair)
            step = RATE * _pair_tree(*parts)[1]
            table += step
            total += step.ravel()[own]
    return Model(start, edges, tables, pairs)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on the measures of at most ``sample`` labelled documents, spread evenly by a hash of doc_id.

    Labels other than 0 and 1 are left out, as are documents whose labels disagree.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
    chosen = known.where("good = most").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        for batch in batches:
            found = [m for m in measured(batch)]
            if found:
                values = np.concatenate(found)
                yield pa.RecordBatch.from_pydict({"good": batch.column("good"), "values": pa.array(list(values), pa.list_(pa.float64()))})

    found = rows.mapInArrow(run, "good int, values array<double>").toPandas()
    values = np.array(found["values"].tolist()).reshape(len(found), len(MEASURES))
    order = np.lexsort((*values.T, found["good"].to_numpy()))
    return fit(values[order], found["good"].to_numpy(dtype=float)[order])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; a NULL text counts as empty.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        for batch in batches:
            found = [model.score(m) for m in measured(batch)]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, model: Model, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    def run(batches):
        for batch in batches:
            found = [model.score(m) for m in measured(batch)]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) >= least))

    return docs.mapInArrow(run, docs.schema)
