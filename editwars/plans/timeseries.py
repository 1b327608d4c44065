"""Edit-activity time series: rollups, running totals, changes and the
stored, month-partitioned rollups behind the month pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from editwars.operators import scoring
from editwars.operators import timeseries as ts
from editwars.plans import tables as t
from editwars.sources.period_table import PeriodTable
from editwars.warehouse import Warehouse

DEFAULT_MONTH = dt.datetime(2019, 8, 1, tzinfo=dt.timezone.utc)


def _events(wh: Warehouse) -> DataFrame:
    return ts.edit_events(t.edit_facts(wh))


def edit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-edit series: page, revision, time and the edit's revert and bot counts."""
    return _events(t.warehouse(spark, source_dir))


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits and reverts per page and UTC day."""
    return ts.activity(_events(t.warehouse(spark, source_dir)), "day")


def monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits and reverts per page and UTC calendar month."""
    return ts.activity(_events(t.warehouse(spark, source_dir)), "month")


def yearly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits and reverts per page and UTC calendar year."""
    return ts.activity(_events(t.warehouse(spark, source_dir)), "year")


def revision_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits per month over all pages."""
    return ts.revision_frequency(_events(t.warehouse(spark, source_dir)))


def cumulative_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running reverts, bot hits and edits per page in edit order."""
    return ts.cumulative_activity(_events(t.warehouse(spark, source_dir)))


def activity_change(spark: SparkSession, source_dir: str, grain: str = "month") -> DataFrame:
    """Change in edits and reverts from each page's previous period."""
    return ts.activity_change(ts.activity(_events(t.warehouse(spark, source_dir)), grain), grain)


def entity_history(spark: SparkSession, source_dir: str, ids: list[int] = (5043871,), after_year: int = 2003,
                   before_year: int | None = None) -> DataFrame:
    """Edit events of chosen pages in years strictly between the bounds."""
    return ts.entity_history(_events(t.warehouse(spark, source_dir)), list(ids), after_year, before_year)


def rollups(wh: Warehouse, rebuild: bool = False) -> tuple[dict[str, DataFrame], PeriodTable]:
    """Store the daily, monthly and yearly rollups and the month-partitioned copy.

    Months are summed from days and years from months, so edits are scanned
    once, and the three grains agree by construction.
    """
    daily = wh.stored("daily_activity", lambda: ts.activity(_events(wh), "day"), rebuild)
    monthly = wh.stored("monthly_activity", lambda: ts.coarser_activity(daily, "day", "month"), rebuild)
    yearly = wh.stored("yearly_activity", lambda: ts.coarser_activity(monthly, "month", "year"), rebuild)
    # One fixed table, brought up to date once per application by rewriting
    # only the months whose rows changed.
    by_month = PeriodTable(wh.spark, wh.path("monthly_by_month"), monthly.schema)
    wh.ensure("monthly_by_month", lambda path: by_month.update(monthly, ["entity_id", "month"]), rebuild, versioned=False)
    return {"day": daily, "month": monthly, "year": yearly}, by_month


def titled_monthly(wh: Warehouse, monthly: DataFrame) -> DataFrame:
    return ts.titled_activity(monthly, scoring.relevant_articles(t.scores(wh)))


def edit_timeseries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll edits up by day, month and year, store them, and store the titled
    monthly activity of relevant articles, which is returned."""
    wh = t.warehouse(spark, source_dir)
    r, _ = rollups(wh, rebuild=True)
    return wh.stored("titled_monthly_activity", lambda: titled_monthly(wh, r["month"]), rebuild=True)


def titled_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly edits and reverts of the relevant articles with their titles."""
    wh = t.warehouse(spark, source_dir)
    return titled_monthly(wh, ts.activity(_events(wh), "month"))


def top_articles_by_month(spark: SparkSession, source_dir: str, by: str = "reverts", n: int = 10,
                          month: dt.datetime | None = None) -> DataFrame:
    """The most reverted (or edited) relevant articles of each month."""
    wh = t.warehouse(spark, source_dir)
    return ts.top_articles_by_month(titled_monthly(wh, ts.activity(_events(wh), "month")), by, n, month)


def one_month_activity(spark: SparkSession, source_dir: str, month: dt.datetime = DEFAULT_MONTH) -> DataFrame:
    """Every page's edits and reverts in one month, read from that month's partition only."""
    wh = t.warehouse(spark, source_dir)
    return rollups(wh)[1].read(month).select("entity_id", "month", "edits", "reverts")
