"""Streaming jobs: stopped and restarted from their checkpoints, they end with
exactly the batch results."""

import os

from pyspark.sql import functions as F

from editwars.operators import articles as art
from editwars.operators.ordering import global_index
from editwars.sources.tables import read_table
from editwars.streaming import citation_stream


def write_chunks(spark, source, table, folder, chunks):
    """Write a table in table order as separate files, oldest first."""
    rows = global_index(read_table(spark, source, table).withColumn("_o", F.monotonically_increasing_id()),
                        [F.col("_o")], "_i")
    n = rows.count()
    paths = []
    for k in range(chunks):
        part = rows.where((F.col("_i") * chunks / n).cast("int") == k).orderBy("_i").drop("_o", "_i")
        path = os.path.join(folder, f"chunk_{k:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_citation_stream_quarantines_bad_rows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    landing = tmp_path / "landing"
    write_chunks(spark, source, "article_xml", str(landing), 3)
    bad = spark.createDataFrame([("enwiki-20190901-pages-articles-multistream1.xml-p1p2.bz2", 99, "<page><title>cut")],
                                "file_name string, stream_offset long, page_xml string")
    bad.coalesce(1).write.parquet(str(landing / "chunk_999"))
    root = str(tmp_path / "run")
    got = citation_stream.streaming_citation_extraction(spark, str(landing / "chunk_*"), root)
    expected = art.citations(art.content_pages(read_table(spark, source, "article_xml")))
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    quarantined = citation_stream.current_quarantine(spark, root).collect()
    assert [(r.stream_offset, r.reason) for r in quarantined] == [(99, "malformed")]
    # A restart with nothing new changes nothing.
    again = citation_stream.streaming_citation_extraction(spark, str(landing / "chunk_*"), root)
    assert rows_of(again) == rows_of(got)
