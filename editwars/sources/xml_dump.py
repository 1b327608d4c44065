"""Read raw XML dump files (plain, gzip or bzip2) into page rows.

A dump is read as text split at every ``</page>``, so each record is one
page element (the first also carries the dump header, which page parsing
drops). Bzip2 and plain files are split across many tasks; gzip files are
read one task per file. The rows have the layout of the ``article_xml``
table, so every article job runs unchanged on raw dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from editwars.operators.history import explode_revisions
from editwars.schemas import COMMENT
from editwars.sources import dump_listing
from editwars.sources.page_xml import XML_OPTIONS

_CLOSE = "</page>"

# The <page> element of the history-stub dump: revision metadata without text.
HISTORY_PAGE_XML = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("parentid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("contributor", T.StructType([
            T.StructField("username", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("ip", T.StringType()),
            T.StructField("_deleted", T.StringType()),
        ])),
        T.StructField("minor", T.StringType()),
        T.StructField("comment", COMMENT),
        T.StructField("text", T.StructType([T.StructField("_bytes", T.StringType())])),
    ]))),
])


def read_page_records(spark: SparkSession, paths: str | list[str], glob_filter: str | None = None) -> DataFrame:
    """One row per page element: file_name, stream_offset, page_xml.

    ``stream_offset`` is the byte offset of the input split holding the page
    (the exact compressed-stream offset is not visible to a text reader).
    """
    reader = spark.read.option("lineSep", _CLOSE).option("wholetext", "false")
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    text = reader.text(paths if isinstance(paths, list) else [paths])
    rows = text.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("stream_offset"),
                       F.col("value"))
    return (rows.where(F.col("value").contains("<page>"))
            .select("file_name", "stream_offset", F.concat(F.col("value"), F.lit(_CLOSE)).alias("page_xml")))


def read_article_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Article dump files as ``article_xml`` rows."""
    return read_page_records(spark, paths)


def read_history_dump(spark: SparkSession, paths: str | list[str], glob_filter: str | None = None) -> DataFrame:
    """History-stub dump files as ``history_stubs`` rows (one per revision).

    Pages are parsed with a text-free schema; each page's revisions are
    exploded before any shuffle.
    """
    pages = read_page_records(spark, paths, glob_filter)
    body = F.regexp_extract(F.col("page_xml"), r"(?s)(<page>.*</page>)", 1)
    parsed = pages.select("file_name", F.from_xml(body, HISTORY_PAGE_XML, XML_OPTIONS).alias("page"))
    return explode_revisions(parsed.where(F.col("page.id").isNotNull()))


def read_dump_shards(spark: SparkSession, folder: str, kind: str, dump_date: str = "20190901") -> DataFrame:
    """All shards of one kind and date in a dump folder, read in one scan.

    ``kind`` is 'history' (stub-meta-history gzip shards, returned as
    history rows) or 'articles' (multistream bzip2 shards, returned as page
    rows). Other files in the folder are ignored by name.
    """
    pattern = dump_listing.shard_patterns(dump_date)[kind]
    # The glob narrows the listing so that other files are never opened; the
    # pattern then checks each name exactly.
    if kind == dump_listing.HISTORY:
        glob = f"enwiki-{dump_date}-stub-meta-history*.xml.gz"
        return read_history_dump(spark, folder, glob).where(F.col("file_name").rlike(pattern))
    glob = f"enwiki-{dump_date}-pages-articles-multistream*.bz2"
    return read_page_records(spark, folder, glob).where(F.col("file_name").rlike(pattern))
