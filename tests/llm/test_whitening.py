"""Whitening against a full eigendecomposition, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from statloom.llm import whitening

EMBEDDINGS = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [
    [5.0], [3, 3, 3], [4, 3, 2, 1], [1, 1, 1, 0, 0, 0], [9, 9, 9, 5, 1, 1e-9], [2.0**-i for i in range(40)], list(range(1, 130)), [0, 0, 0],
])
def test_components_are_eigenvectors(values):
    """Spectra with ties, gaps, no variance, and eigenvalues at their own mean."""
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values) @ turn.T
    found, vectors = whitening.components(matrix)
    scale = max(max(values), 1e-30)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale


def table(spark, folder, rows):
    spark.createDataFrame(rows, EMBEDDINGS).repartition(3).write.parquet(str(folder / "embeddings.parquet"))
    return whitening.whiten_embeddings(spark, str(folder)).collect()


def test_embeddings_are_whitened_on_all_rows(spark, tmp_path):
    pick = np.random.default_rng(5)
    vectors = (pick.standard_normal((900, 40)) * np.linspace(3, 0.2, 40)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), None), (None, vectors[8].tolist(), None)]
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    odd = [(9001, None, None), (9002, [1.0, None], None), (9003, [float("nan")] * 40, None), (9004, [float("inf")] * 40, None)]
    got = table(spark, tmp_path, rows + odd)
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 32 and {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9
    exact = {i: int(((x[i] * n - sums).astype(object) ** 2).sum()) for i in range(900)}
    for row in got:
        if row["vec_id"] not in (None, 7):
            at = -row["component"]
            score = centred[row["vec_id"]] @ directions[:, at] / np.sqrt(values[at])
            assert abs(abs(row["whitened"]) - abs(score)) < 1e-9 and row["deviation"] == exact[row["vec_id"]]
            assert row["explained"] == pytest.approx(values[at] / values.sum(), rel=1e-9)


def test_equal_vectors_have_no_variance(spark, tmp_path):
    got = table(spark, tmp_path, [(1, [0.5, 0.25], None), (2, [0.5, 0.25], None)])
    assert [(r["component"], r["whitened"], r["deviation"], r["explained"]) for r in got] == [(1, None, 0, 0.0), (2, None, 0, 0.0)] * 2


def test_no_vectors_give_no_rows(spark, tmp_path):
    assert table(spark, tmp_path, []) == []


def test_large_deviations_are_exact_or_null():
    rows = np.array([[3_000_000_000, 1], [3_100_000_000, 0]])
    assert whitening._deviations(rows) == [9 * 10**18 + 1, None]
