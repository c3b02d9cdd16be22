"""Whitened embeddings against a dense computation. All vectors are made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxforge.llm import jobs, whitening
from fxforge.llm.spectral import eigenpairs

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def expected(vectors, k=4):
    """Straight from the definition, with exact integers and a dense eigensolver."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:k], basis[:, ::-1][:, :k]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ basis / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=9), st.integers(0, 5))
def test_eigenpairs_with_repeated_and_zero_values(values, seed):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, n)))[0]
    matrix = turn * values @ turn.T
    found, vectors = eigenpairs((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)


def test_leading_pairs_of_a_steep_spectrum():
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((40, 40)))[0]
    values, vectors = eigenpairs(turn * 0.5 ** np.arange(40) @ turn.T, 4)
    assert np.allclose(values, [1, 0.5, 0.25, 0.125], rtol=1e-13)
    assert np.allclose(np.abs((vectors * turn[:, :4]).sum(0)), 1, atol=1e-14)


def test_whitened_vectors_equal_the_definition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((200, 7)) * [5, 4, 3, 2, 1, 1, 1]).tolist()
    vectors += [vectors[0]] * 150  # copies count once in the fit
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    rows = [(i, v, "kept", 0) for i, v in enumerate(vectors)] + [(-1 - i, v, None, None) for i, v in enumerate(bad)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, deviations, whitened, explained = expected(vectors)
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n} == {200}
    assert all(r.deviation == deviations[r.vec_id] for r in got)
    table = np.zeros(whitened.shape)
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-10) and r.identity_error < 1e-10
    assert np.allclose(table * np.sign(table[0]), whitened * np.sign(whitened[0]), atol=1e-10)


def test_components_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "a", 1), (None, [0.5, 0.25], "a", 1)], SCHEMA)
    got = whitening.whiten(one).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, r.whitened, r.explained) for r in got) == [
        (0, 1, 1, 0, None, 0.0), (0, 2, 1, 0, None, 0.0), (1, 1, 1, 0, None, 0.0), (1, 2, 1, 0, None, 0.0)
    ]
    line = spark.createDataFrame([(1, [1.0, 1.0], "a", 1), (2, [-1.0, -1.0], "a", 1)], SCHEMA)
    got = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(line).collect()}
    assert abs(got[1, 1]) == pytest.approx(1) and got[1, 1] == -got[2, 1] and got[1, 2] is None
    assert whitening.whiten(one.where("x > 5")).collect() == []


def test_sums_with_more_tasks_than_rows(spark):
    grid = spark.createDataFrame([([1, 2],), ([3, -5],)], "x array<long>")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert whitening._summed(grid, lambda x: x.T @ x, "long").tolist() == [[10, -13], [-13, 29]]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_deviations_beyond_64_bits():
    big = whitening.Whitening(3, np.array([2**40, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert big.deviations(np.array([[2**30, 5], [0, 0]])) == [None, None]
    assert big.deviations(np.array([[2**40 // 3, 2**20]])) == [1 + 9 * 2**40]


def test_job_over_the_given_vectors(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()
    n, deviations, whitened, _ = expected([r.embedding for r in rows])
    got = {(r.vec_id, r.component): r for r in jobs.whitened_vectors(spark, f"{data_dir}/sf0.001").collect()}
    assert len(got) == 4 * len(rows)
    signs = [np.sign(got[rows[0].vec_id, c + 1].whitened * whitened[0, c]) for c in range(4)]
    for i, row in enumerate(rows):
        for c in range(4):
            found = got[row.vec_id, c + 1]
            assert found.n == n and found.deviation == deviations[i]
            assert found.whitened * signs[c] == pytest.approx(whitened[i, c], abs=1e-9)
