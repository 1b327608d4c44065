"""A rollup stored by calendar period, brought up to date period by period."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from editwars.sources.sinks import PARTITION_COL, VersionedTable, write_time_partitioned


class PeriodTable:
    """Rows of ``schema`` in one folder for each period, and a list of the folders that are current.

    An update writes new folders for the periods that changed and then a new
    list. Periods without rows are simply not on it, readers of the old list
    keep their files, and an update that fails leaves the old contents.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, col: str = "month"):
        self.spark, self.schema, self.col = spark, schema, col
        self.data, self.current = f"{path}/data", VersionedTable(spark, f"{path}/current")

    def folders(self) -> dict[dt.date, str]:
        """Folder of every period that has rows; one entry for each calendar period at most."""
        listed = self.current.current()
        return {r[PARTITION_COL]: r["folder"] for r in listed.collect()} if listed is not None else {}

    def read(self, start: dt.date | dt.datetime | None = None) -> DataFrame:
        """Rows of the period that begins on ``start``, or of all. Only the folders of these periods are opened."""
        folders = self.folders()
        if start is not None:
            day = start.date() if isinstance(start, dt.datetime) else start
            folders = {day: folders[day]} if day in folders else {}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.data}/{f}/{PARTITION_COL}={p}" for p, f in folders.items()])

    def update(self, rows: DataFrame, keys: list[str]) -> list[dt.date]:
        """Make ``rows`` the table's contents. Returns the periods that changed, those left without rows included.

        Rows are compared with the stored ones on ``keys``, every other column
        null-safe.
        """
        values = [c for c in rows.columns if c not in keys]
        differs = F.lit(False)
        for c in values:
            differs = differs | ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        period = F.to_date(self.col)
        new = rows.withColumn("_there", F.lit(True)).alias("n")
        old = self.read().withColumn("_there", F.lit(True)).alias("o")
        differs = differs | F.col("n._there").isNull() | F.col("o._there").isNull()
        changed = [r[0] for r in new.join(old, keys, "full_outer").where(differs).select(period).distinct().collect()]
        if changed or not self.current.versions():
            folder = uuid.uuid4().hex
            write_time_partitioned(rows.where(period.isin(changed)), f"{self.data}/{folder}", self.col)
            left = {r[0] for r in rows.select(period).distinct().collect()}
            folders = {p: folder if p in changed else f for p, f in {**dict.fromkeys(changed, folder), **self.folders()}.items() if p in left}
            self.current.write(self.spark.createDataFrame(sorted(folders.items()), f"{PARTITION_COL} date, folder string"))
        return sorted(changed)
