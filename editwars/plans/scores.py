"""Article scoring jobs and article-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.functions.wikitext import has_host
from editwars.operators import comparison, history, infoboxes, scoring
from editwars.operators.ordering import desc_then_asc, top_n
from editwars.plans import tables as t


def conflict_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and store how contested each content article is.

    ratio = reverts per edit, ratio_2 = reverts per character; each is
    min-max scaled over all articles and the two are summed.
    """
    return t.scores(t.warehouse(spark, source_dir), rebuild=True)


def zscore_conflict_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conflict score with both ratios standardized instead of min-max scaled."""
    wh = t.warehouse(spark, source_dir)
    z = scoring.conflict_scores(t.articles(wh), t.page_totals(wh), method="zscore")
    return z.select("entity_id", "ratio", "ratio_2", "ratio_z", "ratio_2_z", "conflict_score")


def articles_with_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content articles with their edit totals, keeping articles without kept edits."""
    wh = t.warehouse(spark, source_dir)
    return scoring.articles_with_history(t.articles(wh), t.page_totals(wh)).select(
        "entity_id", "entity_title", "len_text", "reverts", "bots", "nofedits")


def relevant_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored articles whose revert count is above the average scored article."""
    return scoring.relevant_articles(t.scores(t.warehouse(spark, source_dir)))


def article_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate relevant articles 1-5 by conflict score and store the ratings table."""
    wh = t.warehouse(spark, source_dir)
    return wh.stored("article_ratings",
                     lambda: scoring.article_ratings(scoring.relevant_articles(t.scores(wh))), rebuild=True)


def metric_bounds(spark: SparkSession, source_dir: str, k: float = 0.5) -> DataFrame:
    """Min, max, mean, sd and mean -/+ k sd of reverts, ratio and conflict_score."""
    return scoring.metric_bounds(t.scores(t.warehouse(spark, source_dir)),
                                 ["reverts", "ratio", "conflict_score"], k)


def ratio_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scored article's ratio on the fixed 0-5 levels of the conflict slider."""
    s = t.scores(t.warehouse(spark, source_dir))
    return s.select("entity_id", "ratio", scoring.ratio_level(F.col("ratio")).alias("ratio_level"))


def top_articles(spark: SparkSession, source_dir: str, by: str = "nofedits", n: int = 50) -> DataFrame:
    """Relevant articles with the most edits, most reverts or highest ratio."""
    if by not in ("nofedits", "reverts", "ratio"):
        raise ValueError(f"cannot rank articles by {by!r}")
    rel = scoring.relevant_articles(t.scores(t.warehouse(spark, source_dir))).where(F.col("ratio").isNotNull())
    return top_n(rel, desc_then_asc(by, ["entity_id"]), n).select(
        F.col("rank").cast("int").alias("rank"), "entity_id", "entity_title", "nofedits", "reverts", "ratio")


def relevant_article_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of relevant articles and their mean edits, reverts and ratio."""
    rel = scoring.relevant_articles(t.scores(t.warehouse(spark, source_dir)))
    return rel.agg(F.count(F.lit(1)).alias("n"), F.avg("nofedits").alias("nofedits_av"),
                   F.avg("reverts").alias("reverts_av"), F.avg("ratio").alias("ratio_av"))


def editor_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who takes part in edit conflicts: edits, pages, reverts and edits of relevant articles per editor."""
    wh = t.warehouse(spark, source_dir)
    return history.editor_activity(t.revisions(wh), scoring.relevant_articles(t.scores(wh)))


def article_conflict_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return one row of features per scored article, for studying or predicting conflict."""
    wh = t.warehouse(spark, source_dir)
    return wh.stored("article_conflict_features",
                     lambda: scoring.conflict_features(t.scores(wh), t.articles(wh), t.citations(wh)), rebuild=True)


def conflict_distribution_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every cited host and infobox type, whether its articles' revert ratios are distributed unlike all others'.

    A Kolmogorov-Smirnov test: ``ks`` is the largest difference between the two
    cumulative distributions, ``differs`` whether it is significant at 5 %.
    """
    wh = t.warehouse(spark, source_dir)
    hosts = t.scored_citations(wh).where(has_host(F.col("host"))).select(F.lit("host").alias("kind"), F.col("host").alias("value"), "ratio")
    boxes = infoboxes.article_infobox_scores(t.scores(wh), t.articles(wh)).select(
        F.lit("infobox").alias("kind"), F.col("infobox").alias("value"), F.col("ratio_av").alias("ratio"))
    return comparison.distribution_tests(hosts.union(boxes), "ratio")


CORRELATED = ["len_text", "categories", "infoboxes", "citations", "links", "hosts", "reference_types", "bots"]


def conflict_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of every article feature with the number of edits and with the conflict score."""
    wh = t.warehouse(spark, source_dir)
    features = scoring.conflict_features(t.scores(wh), t.articles(wh), t.citations(wh))
    # Scores that differ by rounding alone count as equal.
    rounded = features.withColumn("conflict_score", F.round("conflict_score", 12))
    return comparison.rank_correlations(rounded, CORRELATED, {"edits_corr": "nofedits", "conflict_corr": "conflict_score"})
