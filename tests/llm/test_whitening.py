"""Whitening against covariances in exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from millrace.llm.whitening import covariance, fit_whitening, integer_vector, whitened

SCHEMA = "id long, v array<double>, whitened string, n string"


def exact_covariance(vectors):
    n, size = len(vectors), len(vectors[0])
    mean = [Fraction(sum(v[i] for v in vectors), n) for i in range(size)]
    return [[sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in vectors) / n for j in range(size)] for i in range(size)]


@pytest.mark.parametrize("step", [1, 1 << 33])
def test_components_and_deviations_are_exact(spark, step):
    draw = random.Random(step)
    made = [[draw.randint(-40, 40) * step, draw.randint(-9, 9) * step, 5 * step, draw.randint(0, 3) * step] for _ in range(90)]
    rows = [(i, [float(c) for c in v], "clash", "clash") for i, v in enumerate(made + made[:30])]
    odd = [(1000, None), (1001, [1.0, None, 2.0, 3.0]), (1002, [float("nan")] * 4), (1003, [float("inf"), 0.0, 0.0, 0.0]), (1004, []), (1005, [1.0])]
    frame = spark.createDataFrame([*rows, *((i, v, None, None) for i, v in odd)], SCHEMA).withColumn("x", integer_vector("v", 1, 1_000_000))
    assert {r.id for r in frame.where("x IS NULL").collect()} == {1000, 1001, 1002, 1003}
    model = fit_whitening(spark, frame, "x", components=4)
    distinct = sorted({tuple(c + 1_000_000 for c in v) for v in made})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    exact = np.array(exact_covariance(distinct), float)
    values = np.linalg.eigvalsh(exact)[::-1]
    assert model.count == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.maximum(values, 0) / values.sum(), atol=1e-12)
    got = {r.id: r.w for r in frame.select("id", whitened(model, "x").alias("w")).collect()}
    for i, v in enumerate(made + made[:30]):
        assert int(got[i].deviation) == sum((n * (c + 1_000_000) - s) ** 2 for c, s in zip(v, sums, strict=True))
        assert got[i].whitened[3] is None and None not in got[i].whitened[:3]  # the third dimension is constant
    white = np.array([got[i].whitened[:3] for i in {tuple(v): i for i, v in enumerate(made)}.values()], float)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-9)
    assert all(got[i].whitened is None and got[i].deviation is None for i in (1000, 1001, 1002, 1003, 1004, 1005))


def test_a_far_offset_costs_no_precision():
    vectors = [[10**9 + i % 3, 10**9 + i % 5] for i in range(30)]
    centre = [10**9 + 1, 10**9 + 2]
    d = [[a - b for a, b in zip(v, centre, strict=True)] for v in vectors]
    squares = {(0, 0): sum(a * a for a, _ in d), (1, 1): sum(b * b for _, b in d), (0, 1): sum((a + b) ** 2 for a, b in d)}
    assert covariance(squares, [sum(a for a, _ in d), sum(b for _, b in d)], 30).tolist() == [[float(c) for c in row] for row in exact_covariance(vectors)]


@pytest.mark.parametrize("rows", [[], [None], [[]], [[3.0, 4.0]] * 2])
def test_tables_without_variance(spark, rows):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "id long, v array<double>").withColumn("x", integer_vector("v", 1, 0))
    model = fit_whitening(spark, frame, "x")
    assert model.identity_error is None
    assert all(not r.w or set(r.w) == {None} for r in frame.select(whitened(model, "x")["whitened"].alias("w")).collect())
