"""An append-only log of micro-batch outputs and its compaction to a current table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from editwars.sources.sinks import latest_per_key, path_exists


def batch_writer(folder: str):
    """A ``foreachBatch`` function writing batch ``id`` to ``folder/batch=id``.

    Replaying a batch after a failure overwrites the same folder, so no
    update is stored twice.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
    return write


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All logged batches with their ``batch`` number; empty if nothing was written."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.option("basePath", folder).parquet(os.path.join(folder, "batch=*"))


def compact(log: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """The newest logged row per key (highest batch, then ``order``)."""
    key = F.struct(*keys).alias("_key")
    ordered = [F.col("batch").desc()] + (order or [])
    return latest_per_key(log.withColumn("_key", key), "_key", ordered).drop("_key", "batch")
