"""Vector searches against brute force, with copies, ties and unusable rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline.llm import vectors


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.4 * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(400)]
    odd = [(4000, None), (4020, [None] * 16), (4040, [float("nan")] * 16), (4060, []), (4080, [float("inf")] * 16), (None, rows[1][1])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), rows


def _brute(rows, step, k, change=lambda x: x):
    ids, data = np.array([i for i, _ in rows]), change(np.array([v for _, v in rows], np.float32).astype(float))
    out = []
    for i in ids[ids % step == 0]:
        score = (data * data[i]).sum(axis=1)
        score[i] = -np.inf
        out += [(int(i), r + 1, int(ids[j]), score[j]) for r, j in enumerate(np.argsort(-score, kind="stable")[:k])]
    return out


def test_top_products_are_exact(spark, table):
    got = sorted(tuple(r) for r in vectors.top_products(spark, table[0], F.col("vec_id") % 50 == 0).collect())
    assert got == _brute(table[1], 50, 5, lambda x: np.floor(256 * x))


def test_nearest_recall(spark, table):
    got = {(r.query_id, r.vec_id) for r in vectors.nearest(spark, table[0], F.col("vec_id") % 20 == 0).collect()}
    want = _brute(table[1], 20, 20)
    assert len(got) == len(want)
    assert np.mean([(q, v) in got for q, _, v, _ in want]) > 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vectors.nearest(spark, few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert vectors.top_products(spark, few, F.col("vec_id") == 0).count() == 2
    assert vectors.nearest(spark, few.where("false"), F.lit(True)).count() == 0
    assert vectors.top_products(spark, few.where("false"), F.lit(True)).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = vectors.hilbert(cells, 3)
    path = cells[np.argsort(place)]
    assert sorted(place) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
