"""Whitened vectors against a dense computation in one place."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswire.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], "vec_id long, x array<long>, whitened_by string")


@pytest.mark.parametrize("block_rows", [whitening.BLOCK_ROWS, 7])
def test_components_match_a_dense_decomposition(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    rng = np.random.default_rng(3)
    vectors = 1_000_000 + np.floor(rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int)
    vectors[5] = vectors[6]
    found = whitening.whiten(table(spark, vectors.tolist()), "x", components=4)
    got = np.array([r.whitened for r in found.rows.orderBy("vec_id").collect()])
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9) and np.allclose(found.variances, variances[::-1][:4])
    assert found.identity_error < 1e-9 and (found.sums == vectors.sum(axis=0)).all()
    assert abs(found.trace - variances.sum()) < 1e-6 * found.trace


def test_directions_without_variance_are_left_out(spark):
    one = whitening.whiten(table(spark, [[5, 1], [7, 1], [9, 1]]), "x")
    assert [len(r.whitened) for r in one.rows.collect()] == [1] * 3
    assert [r.whitened for r in whitening.whiten(table(spark, [[5, 1]] * 3), "x").rows.collect()] == [[]] * 3
    assert whitening.whiten(table(spark, [[5, 1]]).filter(F.lit(False)), "x").rows.count() == 0


def test_report_drops_incomplete_vectors_and_counts_exactly(spark, tmp_path):
    # Made-up vectors, some of them missing or incomplete.
    rows = [(1, [0.5, 1.0]), (2, [0.25, -1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [0.0, 0.0]),
            (7, [0.0, 0.0]), (8, [1e30, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in (1, 2, 7, 7) for c in (1, 2))
    x = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v in rows if i in (1, 2, 7)}
    total = [x[1][d] + x[2][d] + 2 * x[7][d] for d in (0, 1)]
    assert all(r.n == 4 and r.deviation == sum((4 * x[r.vec_id][d] - total[d]) ** 2 for d in (0, 1)) for r in found)
    assert abs(sum(r.explained for r in found if r.vec_id == 1) - 1) < 1e-12
