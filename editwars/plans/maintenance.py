"""Operational jobs: resumable shard-by-shard ingest, multi-dump upserts and
database export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.operators import history as hist
from editwars.plans import tables as t
from editwars.sources import dump_listing, jdbc
from editwars.sources.page_xml import page_fields, parse_pages
from editwars.sources.sinks import VersionedTable, path_exists, upsert

# Session setting that names the database of exports.
JDBC_URL_SETTING = "spark.editwars.jdbc.url"


def _shard_partials(stubs: DataFrame) -> DataFrame:
    """Per-page partial totals of one shard, mergeable with other shards'.

    Exact repeats always share a shard (the repeat is a second export of the
    same file), so deduplicating within the shard is exact.
    """
    edits = hist.kept_edits(stubs)
    return edits.groupBy("entity_id").agg(
        F.max(F.struct("time_stamp", "rev_id", "entity_title")).alias("latest"),
        F.sum("reverts_ind").cast("long").alias("reverts"),
        F.sum("bots_ind").cast("long").alias("bots"),
        F.count(F.lit(1)).alias("nofedits"))


def resumable_history_ingest(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             dump_date: str = "20190901", max_shards: int | None = None) -> DataFrame:
    """Page totals built shard by shard; a stopped run resumes where it stopped.

    Each shard's partial totals are written to their own folder (overwriting
    any earlier attempt) and only then is the shard recorded in the ledger.
    A restart skips recorded shards and redoes at most the one in flight, so
    no shard is counted twice or lost. A shard that was exported again, as its
    size or time in the dump listing tells, is counted anew. ``max_shards``
    stops the run after that many shards. The final table merges the recorded
    partials.
    """
    wh = t.warehouse(spark, source_dir)
    state = state_dir or wh.path("resumable_history")
    ledger_path, partial_root = os.path.join(state, "shards"), os.path.join(state, "partials")
    listing = wh.raw("dump_files")
    shards = [tuple(r) for r in dump_listing.select_shards(listing, dump_date).where(F.col("kind") == dump_listing.HISTORY)
              .join(listing.select("file_name", "modified_at"), "file_name").distinct().orderBy("shard", "file_name")
              .select("file_name", "size_bytes", "modified_at").collect()]

    def recorded() -> set[tuple]:
        """Name, size and time of each shard when it was last counted."""
        if not path_exists(spark, ledger_path):
            return set()
        last = spark.read.parquet(ledger_path).groupBy("file_name").agg(
            F.max_by(F.struct("file_name", "size_bytes", "modified_at"), "finished_at").alias("last"))
        return {tuple(r["last"]) for r in last.collect()}

    done, processed = recorded(), 0
    stubs = wh.raw("history_stubs")
    for shard in shards:
        if shard in done:
            continue
        if max_shards is not None and processed >= max_shards:
            break
        target = os.path.join(partial_root, f"shard={shard[0]}")
        _shard_partials(stubs.where(F.col("file_name") == F.lit(shard[0]))).write.mode("overwrite").parquet(target)
        spark.createDataFrame([(*shard, dt.datetime.now(dt.timezone.utc))],
                              "file_name string, size_bytes long, modified_at timestamp, finished_at timestamp") \
            .write.mode("append").parquet(ledger_path)
        processed += 1

    done = recorded()
    finished = [s for s in shards if s in done]
    if not finished:
        return spark.createDataFrame([], "entity_id bigint, entity_title string, reverts bigint, bots bigint, "
                                         "nofedits bigint")
    parts = spark.read.parquet(*[os.path.join(partial_root, f"shard={s[0]}") for s in finished])
    totals = parts.groupBy("entity_id").agg(
        F.max("latest").alias("latest"), F.sum("reverts").cast("long").alias("reverts"),
        F.sum("bots").cast("long").alias("bots"), F.sum("nofedits").cast("long").alias("nofedits"))
    out = totals.select("entity_id", F.col("latest.entity_title").alias("entity_title"), "reverts", "bots", "nofedits")
    # A new version per run: readers of an earlier result keep their files.
    return VersionedTable(spark, os.path.join(state, "page_totals")).write(out)


LATEST_COLUMNS = ["entity_id", "entity_title", "ns", "rev_id", "time_stamp", "is_redirect", "len_text", "dump_date"]


def article_versions(article_xml: DataFrame) -> DataFrame:
    """Readable pages of all article shards, every namespace, with their dump date."""
    rows = article_xml.where(dump_listing.is_shard_name(F.col("file_name"), dump_listing.ARTICLES))
    pages = page_fields(parse_pages(rows))
    text = F.col("text")
    return pages.select(
        "entity_id", "entity_title", "ns", "rev_id", "time_stamp", "is_redirect",
        F.when(F.col("text_deleted"), F.lit(None).cast("long"))
         .otherwise(F.coalesce(F.length(text), F.lit(0)).cast("long")).alias("len_text"),
        dump_listing.shard_dump_date(F.col("file_name")).alias("dump_date"))


def _newest_first() -> list:
    return [F.col("time_stamp").desc_nulls_last(), F.col("rev_id").desc_nulls_last(),
            F.col("dump_date").desc(), F.xxhash64(*LATEST_COLUMNS[:-1]).desc()]


def article_latest_upsert(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the article dumps of all dates into one current row per page.

    Dumps are upserted oldest first into a versioned table keyed by page id;
    the newest revision wins, and its dump date is the latest dump holding
    it. Repeating a dump changes nothing.
    """
    wh = t.warehouse(spark, source_dir)
    table = VersionedTable(spark, table_path or wh.path("article_latest"))
    raw = wh.raw("article_xml")
    versions = article_versions(raw)
    # File names tell the dates, so no page is parsed to list them.
    names = raw.where(dump_listing.is_shard_name(F.col("file_name"), dump_listing.ARTICLES))
    dates = sorted(r["dump_date"] for r in names.select(
        dump_listing.shard_dump_date(F.col("file_name")).alias("dump_date")).distinct().collect())
    current = table.current()
    for date in dates:
        batch = versions.where(F.col("dump_date") == F.lit(date))
        current = upsert(table, batch.select(*LATEST_COLUMNS), "entity_id", _newest_first())
    if current is None:
        return spark.createDataFrame([], versions.select(*LATEST_COLUMNS).schema)
    return current


def database_export(spark: SparkSession, source_dir: str, url: str | None = None,
                    table: str = "conflict_scores", num_partitions: int = 4) -> DataFrame:
    """Replace a database table's contents with the conflict scores and read it back.

    ``url`` is the database's JDBC address, by default the one in the session
    setting ``spark.editwars.jdbc.url``. The read-back is split into
    ``num_partitions`` ranges of entity_id.
    """
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    if not url:
        raise ValueError(f"no database given: pass url or set {JDBC_URL_SETTING}")
    scores = t.scores(t.warehouse(spark, source_dir))
    jdbc.write_jdbc(scores, url, table, mode="overwrite")
    lo, hi = jdbc.key_bounds(scores, "entity_id")
    back = jdbc.read_jdbc(spark, url, table, "entity_id", lo, hi, num_partitions)
    names = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(names[c.lower()]).cast(scores.schema[c].dataType).alias(c) for c in scores.columns])
