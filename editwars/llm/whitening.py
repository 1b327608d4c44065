"""Whitening of vectors from exact integer cross-products.

Every coordinate is rounded to a whole number of 1/64. The cross-products of
all pairs of dimensions then come from bits alone: for each dimension, one bit
of all rows of a batch is packed into 64-bit words, and the number of ones that
two such planes share, weighted by the planes' places, is added up. The sums
are exact, whatever the order of the rows, and are centred as whole numbers
before any of them is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SCALE = 64
OFFSET = 1_000_000
LARGEST = 1 << 40  # coordinates beyond this many steps are set to it
COMPONENTS = 16
FLAT = 1e-12  # a component with less variance than this share of the largest has none but rounding
SUM = pa.decimal128(38, 0)


def steps(vectors: DataFrame) -> DataFrame:
    """Rows with a usable vector: vec_id, ``size`` and ``steps``, the coordinates in whole steps as bytes.

    Leaves out null and empty vectors and those with null or non-finite
    entries. The first byte gives the width of the numbers, the smallest that
    holds them all, so equal vectors are equal as bytes.
    """
    schema = pa.schema([("vec_id", pa.int64()), ("size", pa.int32()), ("steps", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("embedding")
            flat = entries.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
            sizes = entries.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            whole = np.clip(np.floor(SCALE * np.nan_to_num(np.clip(flat, -1e15, 1e15))), -LARGEST, LARGEST).astype(np.int64)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            kept = np.flatnonzero((sizes > 0) & (bad[begins + sizes] == bad[begins]))
            coded = []
            for b, n in zip(begins[kept].tolist(), sizes[kept].tolist()):
                part = whole[b:b + n]
                width = np.result_type(np.min_scalar_type(int(part.min())), np.min_scalar_type(-1 - int(part.max())))
                coded.append(bytes([width.itemsize]) + part.astype(width).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), pa.array(sizes[kept], pa.int32()),
                                              pa.array(coded, pa.binary())], schema=schema)

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        rows, "vec_id long, size int, steps binary")


def numbers(coded: pa.Array) -> np.ndarray:
    """Coordinates of vectors of one size, as rows of 64-bit numbers."""
    return np.array([np.frombuffer(c, f"i{c[0]}", offset=1) for c in coded.to_pylist()], np.int64)


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of every dimension and of the products of every two, as Python numbers."""
    low = rows.min(0)
    shifted = (rows - low).astype(np.uint64)
    planes, place = [], []
    for d, bits in enumerate(int(m).bit_length() for m in shifted.max(0)):
        for bit in range(bits):
            ones = np.packbits((shifted[:, d] >> np.uint64(bit) & np.uint64(1)).astype(bool))
            planes.append(np.pad(ones, (0, -len(ones) % 8)).view(np.uint64))
            place.append((d, 1 << bit))
    size = rows.shape[1]
    spread = np.zeros((size, len(planes)), object)
    for p, (d, weight) in enumerate(place):
        spread[d, p] = weight
    sums, products = np.zeros(size, object), np.zeros((size, size), object)
    if planes:
        bits = np.array(planes)
        shared = np.array([np.bitwise_count(plane & bits).sum(1, dtype=np.int64) for plane in bits])
        # Weights up to 2^40 on both sides do not fit 64 bits; without such rows plain numbers are faster.
        exact = np.int64 if 2 * int(shifted.max()).bit_length() + len(rows).bit_length() < 63 else object
        weights = spread.astype(exact)
        products = (weights @ shared.astype(exact) @ weights.T).astype(object)
        sums = (weights @ np.diag(shared).astype(exact)).astype(object)
    low, n = low.astype(object), len(rows)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors of one size into uncorrelated components of variance 1."""
    n: int
    sums: np.ndarray  # of the coordinates in steps, exact
    axes: np.ndarray  # one column per component
    spread: np.ndarray  # standard deviation along each
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - (self.sums / self.n).astype(np.float64)) @ self.axes / self.spread


def fitted(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    """Principal components from exact sums, centred as whole numbers."""
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > FLAT * max(values.max(), 0)]
    return Whitening(n, sums, axes[:, order], np.sqrt(values[order]), values[order] / np.trace(covariance) if len(order) else values[order])


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Whitening for every vector size, from rows (size, steps) that hold each vector once.

    Tasks add up their rows; the driver receives one sum for every pair of
    dimensions of each size, whatever the number of rows.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            size = batch.column("size").to_numpy()
            for s in np.unique(size).tolist():
                rows = numbers(batch.column("steps").filter(pa.array(size == s)))
                new = [len(rows), *cross_products(rows)]
                totals[s] = [a + b for a, b in zip(totals[s], new)] if s in totals else new
        for s, (n, first, second) in totals.items():
            values = [n, *first, *second[np.triu_indices(s)]]
            yield pa.RecordBatch.from_arrays([pa.array([s] * len(values), pa.int32()), pa.array(range(len(values)), pa.int32()),
                                              pa.array(map(Decimal, map(int, values)), SUM)], ["size", "at", "value"])

    total = distinct.mapInArrow(sums, "size int, at int, value decimal(38,0)").groupBy("size", "at").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, int]] = {}
    for size, at, value in total.collect():
        found.setdefault(size, {})[at] = int(value)
    models = {}
    for size, values in found.items():
        products = np.zeros((size, size), object)
        products[np.triu_indices(size)] = [values[i] for i in range(1 + size, len(values))]
        models[size] = fitted(values[0], np.array([values[i] for i in range(1, 1 + size)], object),
                              products + np.triu(products, 1).T, components)
    return models


def identity_errors(distinct: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """By how much the covariance of the whitened rows differs from the identity at most, measured over all of them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            size = batch.column("size").to_numpy()
            for s in np.unique(size).tolist():
                white = models[s].apply(numbers(batch.column("steps").filter(pa.array(size == s))))
                white = np.c_[white, np.ones(len(white))]
                totals[s] = totals.get(s, 0) + white.T @ white
        for s, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([s] * total.size, pa.int32()), pa.array(range(total.size), pa.int32()),
                                              pa.array(total.ravel())], ["size", "at", "value"])

    errors = {}
    sums = distinct.mapInArrow(moments, "size int, at int, value double").groupBy("size", "at").agg(F.sum("value").alias("value"))
    for size, values in sums.groupBy("size").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"]).collect():
        side = round(len(values) ** 0.5)
        total = np.array(values).reshape(side, side) / models[size].n
        covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
        errors[size] = float(np.abs(covariance - np.eye(side - 1)).max(initial=0))
    return errors


def deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over all dimensions of (n * x - sum of x) squared, exact; null if it takes more than 64 bits."""
    sums = model.sums
    farthest = max(abs(int(e) * model.n - int(s)) for e, s in [*zip(rows.min(0), sums), *zip(rows.max(0), sums)])
    exact = np.int64 if farthest * farthest * len(sums) < 1 << 63 else object
    return [d if d < 1 << 63 else None for d in ((rows.astype(exact) * model.n - sums.astype(exact)) ** 2).sum(1).tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector (vec_id, embedding).

    Returns one row for each vector and component: vec_id, ``component`` from 1
    by falling variance, ``n`` (distinct vectors that the fit rests on),
    ``deviation`` (squared distance from their mean, times n squared),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors are from uncorrelated).

    Repeated vectors count once in the fit; every row is whitened. Vectors of
    different sizes are whitened apart. Components without variance are left
    out, so a single vector, or only equal ones, give no rows. Coordinates
    beyond 2^34 count as 2^34.
    """
    rows = steps(vectors)
    distinct = rows.select("size", "steps").distinct().checkpoint()
    models = fit(distinct, components)
    errors = identity_errors(distinct, models)
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for s in np.unique(size).tolist():
                mine, model = batch.filter(pa.array(size == s)), models[s]
                x = numbers(mine.column("steps"))
                white, k = model.apply(x), len(model.spread)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    mine.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    pa.array(np.full(white.size, model.n)), pa.array(deviations(x, model), pa.int64()).take(each),
                    pa.array(white.ravel()), pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(white.size, errors[s]))], schema=schema)

    return rows.mapInArrow(apply, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
