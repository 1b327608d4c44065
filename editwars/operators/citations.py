"""Citation and cited-host reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from editwars.functions.sampling import unit_hash
from editwars.functions.wikitext import has_host, url_host
from editwars.operators.ordering import desc_then_asc, top_n, top_n_per_group
from editwars.operators.scoring import above_mean, rate

SCORED_CITATION_COLUMNS = ["entity_id", "pos", "entity_title", "template", "url", "title", "host",
                           "reverts", "nofedits", "ratio", "conflict_score"]


def scored_citations(citations_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Each citation with its article's edit totals and conflict measures.

    Citations of articles without a score are dropped. Both sides are keyed
    by article; an article's citations are bounded by its text, so the join
    has no hot key.
    """
    s = scores.select("entity_id", "entity_title", "reverts", "nofedits", "ratio", "conflict_score")
    return citations_df.join(s, "entity_id").select(*SCORED_CITATION_COLUMNS)


def relevant_citations(scored: DataFrame, k: float = 0.0) -> DataFrame:
    """Citations whose article has more reverts than mean + k sd over all citations."""
    return above_mean(scored, "reverts", k)


def host_counts(citations_df: DataFrame) -> DataFrame:
    """Citations per non-empty host, most cited first, then by host."""
    return (citations_df.where(has_host(F.col("host"))).groupBy("host")
            .agg(F.count(F.lit(1)).alias("host_count"))
            .orderBy(F.col("host_count").desc(), F.col("host").asc()))


def host_stats(scored: DataFrame, min_count: int = 1) -> DataFrame:
    """Per host: citation count and the mean ratio and reverts of citing articles.

    Each citation counts once. Partial aggregation keeps hot hosts cheap.
    """
    return (scored.where(has_host(F.col("host"))).groupBy("host")
            .agg(F.count(F.lit(1)).alias("host_count"), F.avg("ratio").alias("ratio_av"),
                 F.avg("reverts").alias("reverts_av"))
            .where(F.col("host_count") >= min_count))


def host_ratings(stats: DataFrame) -> DataFrame:
    """Rate every host 1-5 by ratio_av against the mean and sd over all hosts."""
    return rate(stats, "ratio_av").select("host", "host_count", "ratio_av", "rating")


def lookup_host(ratings: DataFrame, host: str) -> DataFrame:
    """The rating row of one host, compared exactly."""
    return ratings.where(F.col("host") == F.lit(host))


def top_hosts(stats: DataFrame, by: str = "ratio_av", n: int = 50) -> DataFrame:
    if by not in ("host_count", "reverts_av", "ratio_av"):
        raise ValueError(f"cannot rank hosts by {by!r}")
    return top_n(stats, desc_then_asc(by, ["host"]), n).select(
        "rank", "host", "host_count", "ratio_av", "reverts_av")


def most_contested_hosts(scored: DataFrame, n: int = 20) -> DataFrame:
    """The n hosts cited by the articles with the highest average revert ratio."""
    return top_hosts(host_stats(scored), "ratio_av", n).select("host", "host_count", "ratio_av")


def restrict_to_groups(df: DataFrame, groups: DataFrame, group: str, key: str = "host") -> DataFrame:
    """Rows whose ``key`` is listed under ``group`` (exact match, repeats harmless)."""
    listed = groups.where(F.col("group_name") == F.lit(group)).select(F.col("host").alias(key))
    return df.join(listed, key, "left_semi").select(*df.columns)


def top_citations(scored: DataFrame, by: str = "ratio", n: int = 50) -> DataFrame:
    """Titled citations ranked by the article's ratio or reverts."""
    if by not in ("ratio", "reverts"):
        raise ValueError(f"cannot rank citations by {by!r}")
    titled = scored.where(F.col("title").isNotNull())
    return top_n(titled, desc_then_asc(by, ["entity_id", "pos"]), n).select(
        "rank", "entity_id", "pos", "title", "url", "host", "ratio", "reverts")


def top_citations_by_host(scored: DataFrame, n: int = 200, host: str | None = None) -> DataFrame:
    """Per host, its titled citations from the most reverted articles."""
    rows = scored.where(F.col("title").isNotNull() & has_host(F.col("host")))
    if host is not None:
        rows = rows.where(F.col("host") == F.lit(host))
    return top_n_per_group(rows, ["host"], desc_then_asc("reverts", ["entity_id", "pos"]), n).select(
        "host", "rank", "entity_id", "pos", "title", "ratio", "reverts")


def metric_range(df: DataFrame, col: str = "ratio", lo: float = 0.1, hi: float = 0.3) -> DataFrame:
    """Rows with lo <= col <= hi; nulls never match."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 1, keys: tuple = ("entity_id", "pos")) -> DataFrame:
    """Repeatable hash sample: keep rows whose key hash is below ``fraction``."""
    return df.where(unit_hash(seed, *[F.col(k) for k in keys]) < F.lit(float(fraction)))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of ``cols`` is null ('' is kept)."""
    return df.dropna(subset=cols)


def value_counts(df: DataFrame, col: str, n: int = 20, count_col: str = "count") -> DataFrame:
    """The n most frequent non-empty values of ``col`` with their counts."""
    counts = df.where(has_host(F.col(col))).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return top_n(counts, desc_then_asc(count_col, [col]), n).select("rank", col, count_col)


def wide_host_stats(wide: DataFrame, scores: DataFrame) -> DataFrame:
    """Host statistics weighted as the wide table is: once per citation and infobox."""
    s = scores.select(F.col("entity_id").alias("id"), "ratio", "reverts")
    rows = wide.join(s, "id").withColumn("host", url_host(F.col("url")))
    return host_stats(rows)
