"""Whitening against numpy's covariance of the same rounded vectors, on made-up rows."""

import math

import numpy as np
import pytest

from editwars.llm import whitening


def whitened(spark, rows):
    return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).collect()


def test_components_equal_a_plain_covariance(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(700, 20)) @ draw.normal(size=(20, 20)) / 3
    data[:, 4] = 0.25  # a dimension that never changes
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000, rows[0][1]), (1000, rows[0][1]), (None, rows[1][1])]
    rows += [(1001, None), (1002, []), (1003, [math.nan] * 20), (1004, [math.inf] + [0.0] * 19), (1005, [None] + [0.0] * 19)]
    got = whitened(spark, rows)
    x = np.floor(64 * data) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 703 * 16
    assert {r["vec_id"] for r in got} == {*range(700), 1000, None}
    first = {}
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        k = r["component"] - 1
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        i = {1000: 0, None: 1}.get(r["vec_id"], r["vec_id"])
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        plain = (x[i] - sums / n) @ axes[:, k] / math.sqrt(values[k])
        sign = first.setdefault(k, 1 if plain * r["whitened"] > 0 else -1)
        assert r["whitened"] == pytest.approx(sign * plain, abs=1e-7)


def test_sizes_are_whitened_apart_and_flat_ones_have_no_components(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 0.5]), (4, [1.0]), (5, [3.0]), (6, [1.0, 1.0, 1.0]), (7, [1.0, 1.0, 1.0])]
    got = whitened(spark, rows)
    assert {(r["vec_id"], r["n"]) for r in got} == {(1, 3), (2, 3), (3, 3), (4, 2), (5, 2)}
    assert sorted(r["whitened"] for r in got if r["vec_id"] in (4, 5)) == [-1.0, 1.0]
    assert whitened(spark, [(1, None)]) == [] == whitened(spark, [])


def test_cross_products_are_exact_for_huge_numbers():
    rows = np.array([[1 << 40, -3, 0], [-(1 << 40), 7, 0], [5, 5, 0]] * 40)
    sums, products = whitening.cross_products(rows)
    plain = rows.astype(object)
    assert sums.tolist() == plain.sum(0).tolist() and products.tolist() == (plain.T @ plain).tolist()


def test_huge_coordinates_do_not_fail(spark):
    got = whitened(spark, [(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])])
    assert {r["vec_id"] for r in got} == {1, 2, 3} and all(r["identity_error"] < 1e-4 for r in got)
