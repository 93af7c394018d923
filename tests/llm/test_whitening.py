"""Whitening against exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from campusflow.llm.whitening import fit_whitening, whiten, whitened_embeddings


def table(spark, rows):
    return spark.createDataFrame([(i, v, 7, "x", 1.0) for i, v in rows], "vec_id long, embedding array<float>, id long, vector string, n double")


def exact_covariance(vectors):
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, size = len(x), len(x[0])
    means = [Fraction(sum(row[i] for row in x), n) for i in range(size)]
    cov = [[sum((row[i] - means[i]) * (row[j] - means[j]) for row in x) / n for j in range(size)] for i in range(size)]
    return x, means, np.array([[float(c) for c in row] for row in cov])


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_equals_exact_fractions(spark, scale):
    draw = random.Random(4)
    rows = []
    for k in range(300):
        base = draw.gauss(0, 1)
        rows.append((k, [float(np.float32(scale * (base * (i + 1) + draw.gauss(0, 0.1 + i / 3)))) for i in range(5)]))
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0]), (403, [math.nan] * 5), (404, [math.inf] + [0.0] * 4), (405, [1.0]), (406, [3e38] * 5)]
    rows += [rows[0], (None, rows[1][1])]
    x, means, cov = exact_covariance([v for _, v in rows])
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    vectors = table(spark, rows + odd)
    fitted = fit_whitening(vectors, components=3)
    out = whiten(vectors, fitted).collect()
    assert len(out) == 3 * len(rows)
    assert np.allclose(fitted.variances, values[:3], rtol=1e-12)
    assert {r.n for r in out} == {len(rows)} and max(r.identity_error for r in out) < 1e-10
    assert np.allclose(sorted({r.explained for r in out})[::-1], values[:3] / cov.trace(), rtol=1e-10)
    deviations = {i: int(sum((len(x) * c - len(x) * m) ** 2 for c, m in zip(row, means))) for (i, _), row in zip(rows, x)}
    assert all(int(r.deviation) == deviations[r.id] for r in out)
    for component in (1, 2, 3):
        got = {r.id: r.whitened for r in out if r.component == component}
        axis = fitted.vectors[:, component - 1]
        want = {i: float(sum(float(c - m) * a for c, m, a in zip(row, means, axis))) / math.sqrt(values[component - 1]) for (i, _), row in zip(rows, x)}
        assert all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-9) for i in want)


def test_without_variance_or_vectors(spark):
    same = table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert {(r.id, r.component, r.deviation, r.whitened, r.identity_error) for r in whiten(same, fit_whitening(same)).collect()} == {(i, c, 0, None, None) for i in (1, 2) for c in (1, 2)}
    flat = table(spark, [(k, [float(k), 0.0]) for k in range(4)])
    out = whiten(flat, fit_whitening(flat)).collect()
    assert [r.whitened is None for r in sorted(out, key=lambda r: r.component)] == [False] * 4 + [True] * 4
    for rows in ([], [(1, None)], [(1, [])]):
        none = table(spark, rows)
        assert fit_whitening(none) is None and whiten(none, None).count() == 0


def test_registered_form(spark, tmp_path):
    table(spark, [(k, [k / 7, (k % 5) / 3, 0.5]) for k in range(50)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_embeddings(spark, str(tmp_path))
    assert out.count() == 150 and dict(out.dtypes)["deviation"] == "bigint"
