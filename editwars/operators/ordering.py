"""Rankings, top-k and global row numbering without single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def desc_then_asc(by: str, keys: list[str]) -> list[Column]:
    """Order by ``by`` descending (nulls last), then ``keys`` ascending."""
    return [F.col(by).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_n(df: DataFrame, order: list[Column], n: int, offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``offset + 1`` to ``offset + n`` by ``order``, with a 1-based rank.

    ``orderBy(...).limit`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so only offset + n rows ever leave a task; the
    rank is then numbered over those few rows.
    """
    head = df.orderBy(*order).limit(offset + n)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) > offset)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows of every group with a 1-based rank.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sum_before(df: DataFrame, order: list[str], col: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``col`` over all rows before each one in ``order`` (which must tell rows apart).

    A running total over the whole table without a window over all of it:
    rows are cut into ranges, each range adds up its own, and the totals of
    the ranges, one row for each, give what comes before.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(col).alias("_total"))
    earlier = F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_range", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    within = F.sum(col).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn(out, F.coalesce(within, F.lit(0))).join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col(out) + F.col("_offset")).drop("_range", "_offset"))


def global_index(df: DataFrame, order: list[Column], index_col: str = "index") -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order`` (which must be a total order).

    Rows are range-partitioned by the order and sorted within partitions;
    each partition counts its rows, a running sum over the (few) partition
    counts gives each partition's offset, and the offset plus the row's
    position within its partition is its index. The partitioned rows are
    checkpointed first so that both passes see the same partitioning.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id()))
    local = local.checkpoint(eager=True)
    starts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = starts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.col("_offset") + F.col("_mono") - F.col("_first")))
            .drop("_part", "_mono", "_offset", "_first"))
