"""Edit activity over time: events, calendar rollups, running totals, changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from editwars.operators.ordering import desc_then_asc, top_n_per_group
from editwars.operators.skew import shuffle_partitions, with_stats

GRAINS = ("day", "month", "year")


def edit_events(facts: DataFrame) -> DataFrame:
    """Per-edit series: edits whose page totals are present, with their counts."""
    return facts.dropna(subset=["reverts", "nofedits"]).select(
        "entity_id", "rev_id", F.col("time_stamp").alias("date_holder"), "reverts_ind", "bots_ind")


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def activity(events: DataFrame, grain: str = "month") -> DataFrame:
    """Edits and reverts per page and UTC calendar ``grain``; empty periods absent."""
    _check_grain(grain)
    return events.groupBy("entity_id", F.date_trunc(grain, "date_holder").alias(grain)).agg(
        F.count(F.lit(1)).alias("edits"), F.sum("reverts_ind").cast("long").alias("reverts"))


def coarser_activity(rollup: DataFrame, source: str, target: str) -> DataFrame:
    """Sum a finer rollup (day or month) into a coarser one (month or year)."""
    _check_grain(target)
    return rollup.groupBy("entity_id", F.date_trunc(target, source).alias(target)).agg(
        F.sum("edits").cast("long").alias("edits"), F.sum("reverts").cast("long").alias("reverts"))


def revision_frequency(events: DataFrame) -> DataFrame:
    """Edits per UTC calendar month over all pages (count_u)."""
    return events.groupBy(F.date_trunc("month", "date_holder").alias("month")).agg(
        F.count(F.lit(1)).alias("count_u"))


def bounds_below(bounds: Column, value: Column, most: int) -> Column:
    """How many of the sorted ``bounds`` (fewer than ``most``) lie below ``value``, by halving the search range."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(bounds, found + step - 1) < value, found + step).otherwise(found))


def cumulative_activity(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Running reverts, bot hits and edits per page, in (date_holder, rev_id) order.

    Rows tied on (entity_id, date_holder, rev_id) share totals that include
    all of them. A running sum over a page's whole history would put the most
    edited page in one task, so the sum is taken in two levels. Pages holding
    more than 1/partitions of all events (at most ``partitions`` of them) are
    cut into time ranges at approximate quantiles of their edit times, as many
    as their share of the events fills partitions; every other page is one
    range. Each range's totals give its starting offset
    (a window over at most ``partitions`` + 1 rows per page), and a window within the
    range adds the running part. Range boundaries are edit times, so ties
    never straddle two ranges and the result is exact whatever the quantiles.
    """
    parts = partitions or shuffle_partitions(events)
    chunks = max(2, parts)
    t = F.unix_micros("date_holder")
    sizes = events.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = with_stats(sizes, _total=F.sum("_n")).where(F.col("_n") * F.lit(parts) > F.col("_total")).select(
        "entity_id", F.ceil(F.col("_n") * F.lit(parts) / F.col("_total")).alias("_ranges"))
    cuts = [i / chunks for i in range(1, chunks)]
    bounds = (events.join(F.broadcast(hot), "entity_id")
              .groupBy("entity_id").agg(F.percentile_approx(t, cuts, max(1000, 10 * chunks)).alias("_bounds"),
                                        F.max("_ranges").alias("_ranges")))
    e = events.join(F.broadcast(bounds), "entity_id", "left").withColumn(
        "_chunk", F.when(F.col("_bounds").isNull(), 0).otherwise(
            F.floor(bounds_below(F.col("_bounds"), t, chunks) * F.col("_ranges") / chunks))).drop("_bounds", "_ranges")
    per_chunk = e.groupBy("entity_id", "_chunk").agg(
        F.sum("reverts_ind").alias("_dr"), F.sum("bots_ind").alias("_db"), F.count(F.lit(1)).alias("_de"))
    before = Window.partitionBy("entity_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "entity_id", "_chunk",
        F.coalesce(F.sum("_dr").over(before), F.lit(0)).alias("_r0"),
        F.coalesce(F.sum("_db").over(before), F.lit(0)).alias("_b0"),
        F.coalesce(F.sum("_de").over(before), F.lit(0)).alias("_e0"))
    within = Window.partitionBy("entity_id", "_chunk").orderBy("date_holder", "rev_id") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = e.join(offsets, ["entity_id", "_chunk"])
    return out.select(
        "entity_id", "rev_id", "date_holder", "reverts_ind", "bots_ind",
        (F.col("_r0") + F.sum("reverts_ind").over(within)).cast("long").alias("cum_reverts"),
        (F.col("_b0") + F.sum("bots_ind").over(within)).cast("long").alias("cum_bots"),
        (F.col("_e0") + F.count(F.lit(1)).over(within)).cast("long").alias("cum_edits"))


_STEP = {"day": "DAY", "month": "MONTH", "year": "YEAR"}


def activity_change(rollup: DataFrame, grain: str = "month") -> DataFrame:
    """Change in edits and reverts from the same page's previous calendar period.

    A missing previous period counts as 0; a page's first bucket has null
    changes. The window is per page over its buckets, so its size is bounded
    by the number of periods, not of edits.
    """
    _check_grain(grain)
    w = Window.partitionBy("entity_id").orderBy(grain)
    prev_bucket = F.lag(grain).over(w)
    expected = F.expr(f"timestampadd({_STEP[grain]}, -1, `{grain}`)")

    def change(col: str):
        prev = F.lag(col).over(w)
        return (F.when(prev_bucket.isNull(), F.lit(None))
                .when(prev_bucket == expected, F.col(col) - prev)
                .otherwise(F.col(col))).cast("long")

    return rollup.select("entity_id", F.col(grain).alias("bucket"), "edits", "reverts",
                         change("edits").alias("edits_change"), change("reverts").alias("reverts_change"))


def _year_start(year: int) -> F.Column:
    return F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")


def entity_history(events: DataFrame, ids: list[int], after_year: int | None = 2003,
                   before_year: int | None = None) -> DataFrame:
    """Events of the chosen pages in years strictly between the bounds.

    Year bounds become a timestamp range on date_holder so that it can be
    pushed to the scan.
    """
    rows = events.where(F.col("entity_id").isin([int(i) for i in ids]))
    if after_year is not None:
        rows = rows.where(F.col("date_holder") >= _year_start(after_year + 1))
    if before_year is not None:
        rows = rows.where(F.col("date_holder") < _year_start(before_year))
    return rows


def titled_activity(monthly: DataFrame, relevant: DataFrame) -> DataFrame:
    """Monthly rollup of relevant pages, titled; other pages drop out."""
    titles = relevant.select("entity_id", "entity_title")
    return monthly.join(titles, "entity_id").select("entity_title", "entity_id", "month", "edits", "reverts")


def top_articles_by_month(titled: DataFrame, by: str = "reverts", n: int = 10,
                          month: dt.datetime | None = None) -> DataFrame:
    """The n most reverted (or edited) titled pages of each month."""
    if by not in ("reverts", "edits"):
        raise ValueError(f"cannot rank months by {by!r}")
    rows = titled if month is None else titled.where(F.col("month") == F.lit(month).cast("timestamp"))
    return top_n_per_group(rows, ["month"], desc_then_asc(by, ["entity_id"]), n).select(
        "month", "rank", "entity_id", "entity_title", "edits", "reverts")
