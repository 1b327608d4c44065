"""Streaming citation extraction from arriving article dump rows."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.operators import articles as art
from editwars.schemas import ARTICLE_XML
from editwars.sources.sinks import path_exists


def write_batch(root: str, name_part: str | None = art.CURRENT_DUMP):
    """Per batch: bad rows to the quarantine log, page versions to the version log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # One parse per batch, kept while both logs take their part of it.
        rows = art.page_rows(art.dump_rows(batch, name_part)).persist(StorageLevel.MEMORY_AND_DISK)
        rows.where(F.col("status") == art.BAD).select("file_name", "stream_offset", "reason", "page_xml") \
            .write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"batch={batch_id}"))
        rows.where(F.col("status") == art.OK).select(*art.VERSION_COLUMNS).write.mode("overwrite") \
            .parquet(os.path.join(root, "versions", f"batch={batch_id}"))
        rows.unpersist()
    return write


def start(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(ARTICLE_XML).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(write_batch(root)) \
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def current_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citations of the newest version of every content page logged so far."""
    folder = os.path.join(root, "versions")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "entity_id bigint, pos int, template string, template_original string, "
                                         "url string, title string, host string")
    versions = spark.read.option("basePath", folder).parquet(os.path.join(folder, "batch=*")).drop("batch")
    latest = art.latest_version(versions).where(art.is_content())
    return art.citations(latest)


def current_quarantine(spark: SparkSession, root: str) -> DataFrame:
    folder = os.path.join(root, "quarantine")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "file_name string, stream_offset bigint, reason string, page_xml string")
    return spark.read.option("basePath", folder).parquet(os.path.join(folder, "batch=*")).drop("batch").dropDuplicates()


def streaming_citation_extraction(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Citations extracted from a stream of article dump rows; bad rows quarantined."""
    start(spark, landing, root, files_per_batch).awaitTermination()
    return current_citations(spark, root)
