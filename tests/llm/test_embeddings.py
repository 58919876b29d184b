"""Whitening and hard negatives against plain numpy over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import hard_negatives as mining
from reelstats.llm import queries
from reelstats.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values
from reelstats.llm.whitening import identity_error, learn_whitening, whiten


def usable_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    return [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]


def mined_by_hand(ids, labels, vectors, anchors):
    found = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_hard_negatives_of_embeddings(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = [r for r in usable_embeddings(spark, folder) if r.label is not None]
    ids = np.array([r.vec_id for r in rows])
    labels = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows])
    vectors = np.floor(256 * np.array([r.embedding for r in rows], dtype=np.float64)).astype(np.int64)
    found = [tuple(r) for r in queries.anchor_hard_negatives(spark, folder).collect()]
    assert set(found) == mined_by_hand(ids, labels, vectors, np.flatnonzero(ids % 100 == 0))
    assert len(found) == len(set(found))


def test_hard_negatives_over_many_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 50)
    monkeypatch.setattr(mining, "ANCHORS", 7)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, size=(400, 3))
    vectors[200:330] = vectors[0]  # a large group of equal vectors
    vectors[5] = 0  # scores of zero only
    labels = rng.integers(0, 3, size=400)
    rows = [(i, int(label), v.tolist(), 1, "x") for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, [1, 1, 1], 1, "x"), (900, None, [1, 1, 1], 1, "x"), (901, 1, None, 1, "x"), (902, 1, [1, None, 1], 1, "x")]
    table = spark.createDataFrame(rows + rows[:20] + odd, "id long, label int, vector array<long>, score int, opened string")
    found = [tuple(r) for r in mining.hard_negatives(table, F.col("id") % 10 == 5).collect()]
    assert set(found) == mined_by_hand(np.arange(400), labels, vectors, np.arange(5, 400, 10))
    assert len(found) == len(set(found))
    assert mining.hard_negatives(table.limit(0), F.col("id") > 0).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whitened_embeddings(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = usable_embeddings(spark, folder)
    steps = np.floor(64 * np.array([r.embedding for r in rows], dtype=np.float64)).astype(np.int64) + 1_000_000
    from_mean = len(rows) * steps - steps.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov((from_mean / len(rows)).T, bias=True))
    expected = from_mean / len(rows) @ components[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])

    found = queries.whitened_embeddings(spark, folder).toPandas()
    assert found.columns.to_list() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    ids = [r.vec_id for r in rows]
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    deviation = found[found.component == 1].set_index("vec_id").deviation.loc[ids]
    assert deviation.to_list() == (from_mean**2).sum(axis=1).tolist()
    assert np.allclose(found[found.vec_id == ids[0]].explained, variances[::-1][:32] / variances.sum())
    assert found.identity_error.max() < 1e-9 and set(found.n) == {len(rows)}


def test_whitening_of_odd_vectors(spark):
    schema = "id int, vector array<double>, whitened string"
    # the third entry repeats the first, the last one is short, and some do not count
    rows = [(i, [float(i), float(i * i % 7), float(i)], "x") for i in range(40)] + [(40, [2.0], "x")]
    odd = [(None, None, None), (41, [1.0, None, 1.0], "x"), (42, [1.0, float("nan"), 1.0], "x"), (43, [float("inf"), 1.0, 1.0], "x")]
    table = spark.createDataFrame(rows + odd, schema)
    model = learn_whitening(table)
    assert (model.count, model.components.shape) == (41, (3, 3))
    whitened = whiten(table, model)
    assert whitened.columns == ["id", "vector", "whitened"] and whitened.count() == 41
    assert identity_error(whitened, model.count) < 1e-12

    flat = learn_whitening(spark.createDataFrame([(i, [float(i), 5.0, float(i)], "x") for i in range(9)], schema))
    assert flat.components.shape == (1, 3)  # they differ in one direction only
    alike = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, schema)
    assert [r.whitened for r in whiten(alike, learn_whitening(alike)).collect()] == [[], [], []]
    empty = table.limit(0)
    assert whiten(empty, learn_whitening(empty)).count() == 0


@pytest.mark.parametrize("kind", ["random", "graded", "ties", "deficient", "glued"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(3)
    turn, other = (np.linalg.qr(rng.standard_normal((30, 30)))[0] for _ in range(2))
    matrix = {
        "random": rng.standard_normal((30, 30)),
        "graded": np.diag(10.0 ** -np.arange(0, 9, 0.3)) @ rng.standard_normal((30, 30)),
        "ties": turn @ np.diag([5.0] * 10 + [3.0] * 10 + [1.0] * 10) @ other,
        "deficient": turn[:, :4] @ other[:4],
        "glued": np.linalg.cholesky(np.diag(np.abs(np.arange(30) - 15.0) + 3) + np.eye(30, k=1) + np.eye(30, k=-1)).T,
    }[kind]
    diagonal, upper, right = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(squares), expected, atol=1e-14 * expected[0])
    squares = squares[squares > 1e-26 * squares[0]]
    vectors = right @ right_vectors(diagonal, upper, squares)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * squares[0])
