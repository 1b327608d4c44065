"""Jobs that start from raw XML dump files: ingest, a check against the tabular stubs, and a conflict report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.functions.wikitext import REVERT_PATTERN, has_host
from editwars.operators import articles as art
from editwars.operators import citations as cit
from editwars.operators import history as hist
from editwars.operators import scoring
from editwars.plans import tables as t
from editwars.sources import dump_streams as raw
from editwars.warehouse import Warehouse

# What real dumps call for: any case of "{{infobox", categories without sort keys, comments of several lines removed.
REAL_DUMP_RULES = art.ExtractionRules(infobox_any_case=True, strip_sort_key=True, multiline_comments=True)


def raw_revisions(wh: Warehouse, kind: str, rebuild: bool = False) -> DataFrame:
    """Distinct revisions of all raw files of one kind, stored as a table."""
    name = f"raw_{kind}"

    def write(path: str) -> None:
        revisions = raw.store_revisions(raw.of_kind(wh.raw("dump_streams"), kind), f"{path}-pieces")
        raw.without_repeats(revisions).write.parquet(path)

    return wh.spark.read.parquet(wh.ensure(name, write, rebuild))


def xml_dump_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse raw article and history dump files into the stored page and history tables, and return both.

    Files may be plain, gzip or multistream bzip2; how they are packed changes
    nothing but ``file_name``. One row per revision, every namespace and
    redirects included.
    """
    wh = t.warehouse(spark, source_dir)
    return raw_revisions(wh, raw.ARTICLES, rebuild=True).union(raw_revisions(wh, raw.HISTORY, rebuild=True))


def raw_page_totals(revisions: DataFrame, since: dt.datetime | str | None = hist.DEFAULT_SINCE,
                    revert_pattern: str = REVERT_PATTERN) -> DataFrame:
    """Page totals from revisions of raw history files, with the filters and counts of the tabular route."""
    stubs = revisions.select(
        "rev_id", F.col("entity_id").alias("page_id"), F.col("entity_title").alias("page_title"), F.col("ns").alias("page_ns"),
        F.col("time_stamp").alias("rev_timestamp"),
        # Totals ask neither for addresses nor for parents.
        F.struct("username", F.lit(None).cast("string").alias("ip")).alias("contributor"), F.lit(None).cast("long").alias("parent_id"),
        F.struct(F.col("comment").alias("_VALUE")).alias("comment"), "file_name")
    return hist.page_totals(hist.kept_edits(stubs, since, revert_pattern))


def history_dump_from_xml_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page edit totals from the raw history files, checked page by page against the tabular stubs of the same files.

    ``agrees`` is true where both have the page with equal reverts, bots and
    edits. A page that only the stubs have is shown without totals.
    """
    wh = t.warehouse(spark, source_dir)
    revisions = raw_revisions(wh, raw.HISTORY)
    totals = wh.stored("raw_page_totals", lambda: raw_page_totals(revisions), rebuild=True)
    files = raw.of_kind(wh.raw("dump_streams"), raw.HISTORY).select("file_name").distinct()
    stubs = hist.page_totals(hist.kept_edits(wh.raw("history_stubs").join(files, "file_name", "left_semi")))
    sums = ("reverts", "bots", "nofedits")
    both = totals.alias("x").join(stubs.alias("s"), "entity_id", "full_outer")
    same = [F.coalesce(F.col(f"x.{c}") == F.col(f"s.{c}"), F.lit(False)) for c in sums]
    return both.select("entity_id", "x.entity_title", *[f"x.{c}" for c in sums], (same[0] & same[1] & same[2]).alias("agrees"))


def raw_dump_conflict_report(spark: SparkSession, source_dir: str, dump_date: str = "20190901",
                             since: dt.datetime | str | None = hist.DEFAULT_SINCE, revert_word: str = "revert",
                             rules: art.ExtractionRules = REAL_DUMP_RULES) -> DataFrame:
    """Which infobox types, categories and cited hosts go with contested articles, from the raw files of one dump.

    ``dump_date`` chooses the files, edits up to ``since`` are left out, and
    ``revert_word`` is counted in edit summaries in any case. Returns per kind
    and value the number of articles (for hosts: of citations) and the mean of
    their reverts and revert ratio.
    """
    wh = t.warehouse(spark, source_dir)
    of_dump = F.col("file_name").contains(f"-{dump_date}-")
    content = art.content_from_revisions(raw_revisions(wh, raw.ARTICLES).where(of_dump), rules).checkpoint()
    totals = raw_page_totals(raw_revisions(wh, raw.HISTORY).where(of_dump), since, f"(?i)\\Q{revert_word}\\E")
    scores = scoring.conflict_scores(art.articles(content), totals).checkpoint()
    tags = content.join(scores.select("entity_id", "reverts", "ratio"), "entity_id")

    def per_article(kind: str, column: str) -> DataFrame:
        return tags.select(F.lit(kind).alias("kind"), F.explode(F.array_distinct(column)).alias("value"), "reverts", "ratio")

    hosts = cit.scored_citations(art.citations(content), scores).select(F.lit("host").alias("kind"), F.col("host").alias("value"), "reverts", "ratio")
    rows = per_article("infobox", "infoboxes").union(per_article("category", "categories")).union(hosts)
    return (rows.where(has_host(F.col("value"))).groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("reverts").alias("reverts_av"), F.avg("ratio").alias("ratio_av")))
