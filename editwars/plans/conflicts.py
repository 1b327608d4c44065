"""Reports on edit conflicts: edit wars, the editors in them, and what conflict depends on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.functions.wikitext import has_host
from editwars.operators import comparison, conflicts, history
from editwars.plans import tables as t


def edit_wars(spark: SparkSession, source_dir: str, gap: dt.timedelta = conflicts.DAY) -> DataFrame:
    """Every edit war with its page's title, when it took place and how many editors fought, for moderators."""
    wh = t.warehouse(spark, source_dir)
    titles = t.page_totals(wh).select("entity_id", "entity_title")
    return conflicts.edit_wars(t.revisions(wh), gap).join(titles, "entity_id").select(
        "entity_id", "entity_title", "first_revert", "last_revert", "reverts", "editors", "edits")


def revert_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who reverts whom, how often, on how many pages, and how often it is returned."""
    wh = t.warehouse(spark, source_dir)
    # A reverted revision may be older than the edits that count elsewhere.
    authors = wh.raw("history_stubs").select("page_id", "rev_id", history.editor().alias("editor"))
    return conflicts.revert_network(t.revisions(wh), authors)


def conflict_factor_comparison(spark: SparkSession, source_dir: str, min_count: int = 5) -> DataFrame:
    """How far revert ratios differ between infobox types, between categories and between cited hosts.

    ``explained`` is the share of the ratios' variance that goes with the kind
    of value, corrected for the number of values. Values of fewer than
    ``min_count`` articles are left out.
    """
    wh = t.warehouse(spark, source_dir)
    tags = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("values"))
                     for kind, c in (("infobox", "infoboxes"), ("category", "categories"))])
    topics = (t.articles(wh).select("entity_id", F.inline(tags))
              .select("entity_id", "kind", F.explode(F.array_distinct("values")).alias("value")))
    hosts = (t.citations(wh).where(has_host(F.col("host")))
             .select("entity_id", F.lit("host").alias("kind"), F.col("host").alias("value")).distinct())
    ratios = t.scores(wh).select("entity_id", "ratio")
    return comparison.factor_comparison(topics.union(hosts).join(ratios, "entity_id"), "ratio", min_count)
