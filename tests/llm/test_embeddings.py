"""Whitened embeddings and hard negatives against plain recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.hard_negatives import hard_negatives
from patronage.llm.whitening import explained_components

ODD = [None, [], [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [0.5] * 5, [1e30] * 6]


def vectors(n=400, seed=4):
    draw = np.random.default_rng(seed)
    x = draw.standard_normal((n, 6)) * [3, 2, 1, 1, 0.5, 0.2] + 5
    return np.concatenate([x, x[:20], x[:1].repeat(150, 0)])  # repeated vectors, one of them very often


def test_whitened_components(spark):
    x = vectors()
    rows = [(k, v.tolist(), "kept out") for k, v in enumerate(x)] + [(-k, v, "") for k, v in enumerate(ODD, 1)]
    found = explained_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3), 4, offset=1000).toPandas()
    whole = np.floor(x * 64) + 1000
    n, centred = len(x), whole - whole.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(white.index) == list(range(n)) and list(white.columns) == [1, 2, 3, 4]
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9) and found.identity_error.max() < 1e-9
    first = found[found.component == 1].set_index("vec_id").sort_index()
    assert (first.deviation == ((n * whole - whole.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(sorted(found.explained.unique(), reverse=True), values[:4] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_no_variance_no_components(spark, rows):
    assert explained_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def mined(x, ids, labels, anchors):
    """Every anchor's hard negatives by looking at all vectors."""
    whole, out = np.floor(x * 256).astype(int), []
    for i in anchors:
        score = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            far = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(far, 1)]
    return sorted(tuple(map(int, row)) for row in out)


def test_hard_negatives_match_brute_force(spark):
    x = vectors(seed=6) - 5
    draw = np.random.default_rng(1)
    ids, labels = draw.permutation(len(x)) - 50, draw.integers(0, 4, len(x))
    rows = [(int(i), v.tolist(), int(label), 0) for i, v, label in zip(ids, x, labels)]
    rows += [(9000 + k, v, 1, 0) for k, v in enumerate(ODD)] + [(9050, x[0].tolist(), None, 0), (None, x[0].tolist(), 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, query int").repartition(4)
    expected = mined(x, ids, labels, np.flatnonzero(ids % 10 == 0))
    assert len(expected) > 500
    for tile_rows, block in ((16384, 2048), (100, 20)):  # the second makes many tiles and blocks
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, tile_rows=tile_rows, block=block).collect()
        assert sorted(map(tuple, found)) == expected


def test_no_vectors_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.col("vec_id") % 50 == 0).count() == 0
