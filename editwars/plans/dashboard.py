"""Build, in one run, every stored table the dashboard pages read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.functions.wikitext import has_host
from editwars.operators import citations as cit
from editwars.operators import infoboxes as box
from editwars.operators import scoring
from editwars.operators import timeseries as ts
from editwars.plans import tables as t
from editwars.plans.timeseries import rollups

# Names under which the dashboard pages look up their tables.
DASHBOARD_TABLES = [
    "groupby_article_large_edits", "groupby_len_relevant", "groupby_id_infobox",
    "groupby_infobox_count_id_relevant_lb4", "groupby_infobox_count_id_relevant_lb5",
    "source_score_ratio", "source_score_reverts", "groupby_url_ratio_relevant",
    "urls_article_title_all", "urls_article_title_relevant", "s2conflict_urls_with_edit_history",
    "url_media_query_conflictive_10", "url_media_query_conflictive_100", "url_media_query_top_news",
    "rate_month_chunks", "timescale_ts22", "joined_distribution",
]


def dashboard_tables_build(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Store all dashboard tables and return a manifest: table, path, rows.

    Shared inputs (scores, scored citations, rollups) are stored once and
    read back, so each dashboard table is a short plan over stored data.
    """
    wh = t.warehouse(spark, source_dir)
    root = folder or wh.path("dashboard")
    scores, scored, arts = t.scores(wh), t.scored_citations(wh), t.articles(wh)
    relevant = scoring.relevant_articles(scores)
    rel_cit = cit.relevant_citations(scored)
    stats = cit.host_stats(scored)
    ais = box.article_infobox_scores(scores, arts)
    rel_ais = ais.join(relevant.select("entity_id"), "entity_id", "left_semi")
    monthly = rollups(wh)[0]["month"]
    hosted = scored.where(has_host(F.col("host")))

    def top_ratio_hosts(n: int) -> DataFrame:
        chosen = cit.top_hosts(stats, "ratio_av", n).select("host")
        return hosted.join(F.broadcast(chosen), "host", "left_semi").select("host", "ratio")

    builders = {
        "groupby_article_large_edits": lambda: relevant.select(
            F.col("entity_id").alias("id"), "entity_title", "nofedits", "reverts", "ratio"),
        "groupby_len_relevant": lambda: relevant.agg(
            F.count(F.lit(1)).alias("n"), F.avg("nofedits").alias("nofedits_av"),
            F.avg("reverts").alias("reverts_av"), F.avg("ratio").alias("ratio_av")),
        "groupby_id_infobox": lambda: ais,
        "groupby_infobox_count_id_relevant_lb4": lambda: box.infobox_stats(rel_ais, 4),
        "groupby_infobox_count_id_relevant_lb5": lambda: box.infobox_stats(rel_ais, 5),
        "source_score_ratio": lambda: cit.host_ratings(stats),
        "source_score_reverts": lambda: stats.select("host", "host_count", "reverts_av"),
        "groupby_url_ratio_relevant": lambda: cit.host_stats(rel_cit),
        "urls_article_title_all": lambda: scored.select("entity_id", "pos", "reverts", "title", "host",
                                                        "nofedits", "ratio"),
        "urls_article_title_relevant": lambda: rel_cit.select("entity_id", "pos", "reverts", "title", "host",
                                                              "nofedits", "ratio"),
        "s2conflict_urls_with_edit_history": lambda: scored.select("entity_id", "pos", "ratio", "title", "url"),
        "url_media_query_conflictive_10": lambda: top_ratio_hosts(10),
        "url_media_query_conflictive_100": lambda: top_ratio_hosts(100),
        "url_media_query_top_news": lambda: cit.restrict_to_groups(hosted, wh.raw("host_groups"), "top_news")
        .select("host", "ratio"),
        "rate_month_chunks": lambda: ts.titled_activity(monthly, relevant),
        "timescale_ts22": lambda: ts.edit_events(t.edit_facts(wh)),
        "joined_distribution": lambda: ts.revision_frequency(ts.edit_events(t.edit_facts(wh))),
    }
    manifest = []
    for name in DASHBOARD_TABLES:
        path = f"{root}/{name}"
        builders[name]().write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")
