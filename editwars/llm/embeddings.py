"""Near-duplicate vectors by cosine, compared tile by tile in principal-component order.

Vectors are turned so that their leading coordinates carry most of their
length. Two tiles of vectors are compared on those first: the product of the
lengths of what is left bounds what the other coordinates can still add, and a
pair that cannot reach the threshold any more is dropped there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from collections.abc import Iterator
from pyspark.sql import DataFrame, functions as F

from editwars.llm.components import components
from editwars.operators.ordering import global_index

TILE = 2048
STRIP = 256


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors stored as bytes, as rows of unit length."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Labelled vectors that have a direction: vec_id, label, vector (as bytes), scaled to avoid overflow.

    ``label`` stands for the label and the vector's length together. Leaves out null and zero vectors, and those with null or non-finite parts.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vec_id, label, values in zip(*map(pa.Array.to_pylist, batch.columns)):
                parts = np.array([np.nan if v is None else v for v in values or ()], np.float64) + 0.0
                if len(parts) and np.isfinite(parts).all() and (top := np.abs(parts).max()) > 0:
                    scale = 2.0 ** -np.floor(np.log2(top)) if not 1e-100 < top < 1e100 else 1.0
                    out.append((vec_id, (label << 32) + len(parts), (parts * scale).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("vec_id", "label", "vector"), r)) for r in out],
                                             pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())]))

    return (vectors.where("label is not null and embedding is not null")
            .select("vec_id", F.col("label").cast("int"), F.col("embedding").cast("array<double>"))
            .mapInArrow(rows, "vec_id long, label long, vector binary"))


def by_length(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the vectors of each length, and those vectors as rows of unit length."""
    length = pc.binary_length(column).to_numpy(zero_copy_only=False)
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        yield at, matrix(column.take(pa.array(at)))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes of the unit vectors of every length, by falling variance, as columns.

    Every task adds up its products of coordinates; the sums are aggregated by
    position, so the driver gets length * length numbers for each length,
    however many vectors there are.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, unit in by_length(batch.column(0)):
                totals[unit.shape[1]] = totals.get(unit.shape[1], 0) + unit.T @ unit
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size)), pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["size", "at", "value"])

    sums = (vectors.select("vector").mapInArrow(products, "size long, at long, value double")
            .groupBy("size", "at").agg(F.sum("value")).collect())
    moments = {size: np.zeros(size * size) for size in {s for s, _, _ in sums}}
    for size, at, value in sums:
        moments[size][at] = value
    return {size: np.linalg.eigh(m.reshape(size, size))[1][:, ::-1] for size, m in moments.items()}


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors with a cosine of at least ``threshold``."""
    x, y = left @ axes, right @ axes
    lead = max(1, x.shape[1] // 4)
    rest_x = np.sqrt(np.maximum(0, 1 - (x[:, :lead] ** 2).sum(1)))
    rest_y = np.sqrt(np.maximum(0, 1 - (y[:, :lead] ** 2).sum(1)))
    found = []
    for at in range(0, len(x), STRIP):
        strip = slice(at, at + STRIP)
        reach = x[strip, :lead] @ y[:, :lead].T + np.outer(rest_x[strip], rest_y)
        i, j = np.nonzero(reach >= threshold - 1e-9)
        if len(i) > reach.size // 50:  # one product of matrices is then faster than many of vectors
            cosine = left[strip] @ right.T
            i, j = np.nonzero(cosine >= threshold - 1e-9)
            unsure = cosine[i, j] < threshold + 1e-9
        else:
            unsure = np.ones(len(i), bool)
        # Pairs at the threshold are always decided by their own product.
        linked = ~unsure
        linked[unsure] = np.einsum("ij,ij->i", left[at + i[unsure]], right[j[unsure]]) >= threshold
        i, j = i[linked], j[linked]
        found.append((at + i, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position every one of n nodes reaches over the links a - b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_tiles(axes: dict[int, np.ndarray], threshold: float):
    """Compares the two tiles of a group; gives each linked vector its links there and one link towards its component."""

    def compare(rows: pa.Table) -> pa.Table:
        side = rows["side"].to_numpy()
        order = np.lexsort((rows["vec_id"].to_numpy(), side))
        ids, copies, side = rows["vec_id"].to_numpy()[order], rows["copies"].to_numpy()[order], side[order]
        unit = matrix(rows["vector"].take(pa.array(order)))
        turned, n = axes[unit.shape[1]], int((side == 0).sum())
        if n == len(ids):
            a, b = linked_pairs(unit, unit, turned, threshold)
            a, b = a[a < b], b[a < b]
        else:
            a, b = linked_pairs(unit[:n], unit[n:], turned, threshold)
            b = b + n
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = smallest_reachable(len(ids), a, b)
        kept = np.flatnonzero(links)
        return pa.table({"vec_id": ids[kept], "links": links[kept].astype(np.int64), "towards": ids[root[kept]]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """Links and component of every vector (vec_id, label, embedding) under cosine similarity.

    Only vectors of equal, non-null labels and equal length are compared;
    vectors without a direction link with nothing. Returns vec_id, ``n_links``, ``component_id`` (the
    smallest vec_id reachable by links) and ``kept`` (true for that vector).

    Exactly equal vectors are compared once and counted as often as they
    occur. Each label's vectors are cut into tiles along the first axis, and
    two tiles meet in one task if their ranges there are close enough. A task
    holds two tiles and returns at most one row per vector, not its pairs.
    """
    rows = usable(vectors).checkpoint()
    axes = principal_axes(rows)

    @F.arrow_udf("double")
    def lead(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for at, unit in by_length(column):
            out[at] = unit @ axes[unit.shape[1]][:, 0]
        return pa.array(out)

    classes = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    places = global_index(classes.select("label", lead("vector").alias("lead"), "first_id", "copies", "vector"),
                          [F.col("label"), F.col("lead"), F.col("first_id")], "place")
    tiled = places.withColumn("tile", F.floor(F.col("place") / tile)).drop("place")
    ranges = tiled.groupBy("label", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    apart = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    a, b = ranges.alias("a"), ranges.alias("b")
    meets = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.tile") <= F.col("b.tile"))
                   & (F.col("b.low") - F.col("a.high") <= apart))
    sides = meets.select("a.label", F.col("a.tile").alias("one"), F.col("b.tile").alias("two"),
                         F.explode(F.when(F.col("a.tile") == F.col("b.tile"), F.array(F.lit(0)))
                                   .otherwise(F.array(F.lit(0), F.lit(1)))).alias("side"))
    sides = sides.withColumn("tile", F.when(F.col("side") == 0, F.col("one")).otherwise(F.col("two")))
    found = (tiled.join(sides, ["label", "tile"])
             .select("label", "one", "two", "side", F.col("first_id").alias("vec_id"), "copies", "vector")
             .groupBy("label", "one", "two")
             .applyInArrow(compare_tiles(axes, threshold), "vec_id long, links long, towards long").checkpoint())
    other_links = found.groupBy("vec_id").agg(F.sum("links").alias("others")).withColumnRenamed("vec_id", "first_id")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("towards").alias("b")))
    members = (rows.join(classes, ["label", "vector"]).select("vec_id", "first_id", "copies")
               .join(other_links, "first_id", "left")
               .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left"))
    return (vectors.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("component", "first_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
