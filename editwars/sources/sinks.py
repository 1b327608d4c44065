"""Table sinks: month-partitioned rollups and versioned keyed tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

PARTITION_COL = "month_start"


def write_time_partitioned(df: DataFrame, path: str, col: str = "month", partition_col: str = PARTITION_COL) -> None:
    """Store a rollup partitioned by its period, rewriting only the periods present.

    Dynamic partition overwrite replaces exactly the partitions that ``df``
    holds rows for, so writing the rows of changed months leaves every other
    month untouched. The partition value is the period's date. Rows are
    gathered by period, and adaptive execution splits a large period over
    several tasks.
    """
    out = df.withColumn(partition_col, F.to_date(F.col(col)))
    (out.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def read_time_partition(spark: SparkSession, path: str, start: dt.date | dt.datetime,
                        partition_col: str = PARTITION_COL) -> DataFrame:
    """Rows of one period; the filter on the partition column prunes all other folders."""
    day = start.date() if isinstance(start, dt.datetime) else start
    return spark.read.parquet(path).where(F.col(partition_col) == F.lit(day)).drop(partition_col)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def folder_state(spark: SparkSession, path: str) -> frozenset[tuple[str, int, int]]:
    """Name, size and modification time of every file below a folder."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return frozenset()
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return frozenset(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A keyed table stored as immutable versions ``v=N``; readers use the highest.

    Writing a new version never overwrites files that a running reader of the
    previous version may still be using, and a failed write leaves the
    previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        found = []
        for name in list_dir(self.spark, self.path):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.path}/v={v[-1]}") if v else None

    def write(self, df: DataFrame) -> DataFrame:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 0
        df.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        return self.spark.read.parquet(f"{self.path}/v={nxt}")


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key, the first in ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(table: VersionedTable, incoming: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Merge ``incoming`` into ``table``: per key the row first in ``order`` wins.

    Because the choice is a maximum, upserting batches one by one gives the
    same rows as one pass over all of them, and repeating a batch changes
    nothing.
    """
    current = table.current()
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return table.write(latest_per_key(rows, key, order))
