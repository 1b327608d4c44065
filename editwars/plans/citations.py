"""Citation and cited-host reports over the scored citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.functions.wikitext import has_host
from editwars.operators import articles as art
from editwars.operators import citations as cit
from editwars.operators.stats import box_stats, equal_width_histogram
from editwars.plans import tables as t


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return t.scored_citations(t.warehouse(spark, source_dir))


def scored_citations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merge job: every citation with its article's totals and scores, stored.

    Rerunning replaces the stored table.
    """
    return t.scored_citations(t.warehouse(spark, source_dir), rebuild=True)


def all_titled_citations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scored citation with reverts, title, host, edits and ratio."""
    return _scored(spark, source_dir).select("entity_id", "pos", "reverts", "title", "host", "nofedits", "ratio")


def host_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Citations per host across all content articles, most cited first."""
    return cit.host_counts(t.citations(t.warehouse(spark, source_dir)))


def relevant_citations(spark: SparkSession, source_dir: str, k: float = 0.0) -> DataFrame:
    """Scored citations whose article has more reverts than mean + k sd over citations."""
    return cit.relevant_citations(_scored(spark, source_dir), k)


def host_stats(spark: SparkSession, source_dir: str, min_count: int = 1) -> DataFrame:
    """Per host: citations and the mean ratio and reverts of the citing articles."""
    return cit.host_stats(_scored(spark, source_dir), min_count)


def relevant_host_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host statistics over citations of above-average-revert articles only."""
    return cit.host_stats(cit.relevant_citations(_scored(spark, source_dir), 0.0))


def most_contested_hosts(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The 20 hosts with the highest average revert ratio of citing articles."""
    return cit.most_contested_hosts(_scored(spark, source_dir), n)


def host_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every host rated 1-5 by its average ratio against all hosts."""
    return cit.host_ratings(cit.host_stats(_scored(spark, source_dir)))


def host_lookup(spark: SparkSession, source_dir: str, host: str = "www.ledgerdaily.example") -> DataFrame:
    """The rating of one host, compared exactly."""
    return cit.lookup_host(cit.host_ratings(cit.host_stats(_scored(spark, source_dir))), host)


def top_hosts(spark: SparkSession, source_dir: str, by: str = "ratio_av", n: int = 50) -> DataFrame:
    """Hosts ranked by citation count, mean reverts or mean ratio."""
    return cit.top_hosts(cit.host_stats(_scored(spark, source_dir)), by, n)


def listed_host_citations(spark: SparkSession, source_dir: str, group: str = "top_news") -> DataFrame:
    """Scored citations of the hosts on a curated list."""
    wh = t.warehouse(spark, source_dir)
    return cit.restrict_to_groups(t.scored_citations(wh), wh.raw("host_groups"), group)


def _box_hosts(spark: SparkSession, source_dir: str, hosts: list[str] | None, approx: bool) -> DataFrame:
    scored = _scored(spark, source_dir).where(has_host(F.col("host")))
    if hosts is None:
        chosen = cit.top_hosts(cit.host_stats(scored), "host_count", 8).select("host")
    else:
        chosen = spark.createDataFrame([(h,) for h in hosts], "host string")
    rows = scored.join(F.broadcast(chosen), "host", "left_semi")
    return box_stats(rows, "host", "ratio", approx=approx)


def host_box_stats(spark: SparkSession, source_dir: str, hosts: list[str] | None = None) -> DataFrame:
    """Box figures of article ratio for the 8 most cited hosts, or the given hosts."""
    return _box_hosts(spark, source_dir, hosts, approx=False)


def approx_host_box_stats(spark: SparkSession, source_dir: str, hosts: list[str] | None = None) -> DataFrame:
    """As ``host_box_stats`` with sketch-based quartiles for very large hosts."""
    return _box_hosts(spark, source_dir, hosts, approx=True)


def ratio_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ratio over titled relevant citations."""
    rel = cit.relevant_citations(_scored(spark, source_dir)).where(
        F.col("title").isNotNull() & F.col("ratio").isNotNull())
    return equal_width_histogram(rel, "ratio", bins)


def top_citations(spark: SparkSession, source_dir: str, by: str = "ratio", n: int = 50) -> DataFrame:
    """Titled citations from the most contested articles."""
    return cit.top_citations(_scored(spark, source_dir), by, n)


def top_citations_by_host(spark: SparkSession, source_dir: str, n: int = 200,
                          host: str | None = None) -> DataFrame:
    """Per host, its titled citations from the most reverted articles."""
    return cit.top_citations_by_host(_scored(spark, source_dir), n, host)


def metric_range_citations(spark: SparkSession, source_dir: str, col: str = "ratio",
                           lo: float = 0.1, hi: float = 0.3) -> DataFrame:
    """Scored citations whose article ratio (or reverts) lies in [lo, hi]."""
    if col not in ("ratio", "reverts"):
        raise ValueError(f"cannot filter citations on {col!r}")
    return cit.metric_range(_scored(spark, source_dir), col, lo, hi)


def sample_citations(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """A repeatable hash sample of the scored citations."""
    return cit.sample_rows(_scored(spark, source_dir), fraction, seed)


def complete_scored_citations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored citations with host, title and ratio all present."""
    return cit.drop_incomplete(_scored(spark, source_dir), ["host", "title", "ratio"])


def sampled_range_host_counts(spark: SparkSession, source_dir: str, n: int = 20, fraction: float = 0.1,
                              seed: int = 1, lo: float = 0.1, hi: float = 0.3) -> DataFrame:
    """Most frequent hosts in a repeatable sample of citations with ratio in [lo, hi]."""
    rows = cit.metric_range(cit.sample_rows(_scored(spark, source_dir), fraction, seed), "ratio", lo, hi)
    return cit.value_counts(rows, "host", n).select(F.col("rank").cast("int").alias("rank"), "host", "count")


def wide_host_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host statistics with each citation counted once per infobox of its article."""
    wh = t.warehouse(spark, source_dir)
    wide = wh.stored("wide_citation_facts", lambda: art.wide_citation_facts(t.articles(wh), t.citations(wh)))
    return cit.wide_host_stats(wide, t.scores(wh))
