"""History, scoring and time-series rules on small built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from editwars.operators import history as hist
from editwars.operators import scoring
from editwars.operators import timeseries as ts
from editwars.operators.skew import join_key_totals
from editwars.plans import tables
from editwars.schemas import HISTORY_STUBS
from tests.builders import page_xml, stub, write_source

UTC = dt.timezone.utc

# Made-up edits of one page: counts follow the revert and bot rules.
EDITS = [
    stub(1, 1, "2019-07-31T23:59:59", "Alice", "create"),
    stub(2, 1, "2019-08-01T00:00:00", "CleanBot", "Reverted edits"),
    stub(3, 1, "2019-08-01T00:00:00", None, "revert the REVERT"),
    stub(4, 1, "2019-08-02T10:00:00", "Abbott", None),
    stub(5, 1, "2019-10-05T10:00:00", "BotRobot", "Undid revision 4"),
]


@pytest.fixture()
def stubs(spark):
    odd = [
        EDITS[1],                                          # exact repeat: counted once
        stub(2, 1, "2019-08-01T00:00:00", "CleanBot", "Reverted edits!"),  # same rev_id, differs: kept
        stub(6, 1, "2001-12-31T23:59:59", "Early", "revert"),   # before the cutoff
        stub(7, 2, "2019-08-01T00:00:00", "Talker", "revert", ns=1),  # talk page
    ]
    return spark.createDataFrame(EDITS + odd, HISTORY_STUBS)


def test_kept_edits_and_totals(spark, stubs):
    edits = hist.kept_edits(stubs)
    assert edits.count() == 6
    t = hist.page_totals(edits).first()
    assert (t.reverts, t.bots, t.nofedits) == (3 + 1, 4 + 1, 6)
    plain = hist.page_totals(hist.kept_edits(spark.createDataFrame(EDITS, HISTORY_STUBS))).first()
    assert (plain.reverts, plain.bots, plain.nofedits) == (3, 4, 5)


def test_scores_count_edits_without_storing_them(spark, stubs, tmp_path):
    renamed = spark.createDataFrame([stub(9, 1, "2019-10-05T10:00:00", "Ann", "x", title="New name")], HISTORY_STUBS)
    rows = stubs.union(renamed).collect()
    wh = tables.warehouse(spark, write_source(spark, str(tmp_path / "in"), history=rows))
    totals = tables.page_totals(wh)
    assert not wh.holds("revisions")
    assert [tuple(r) for r in totals.collect()] == [(1, "New name", 4, 5, 7)]
    assert totals.collect() == hist.page_totals(tables.revisions(wh)).collect()


def test_repeats_are_found_without_moving_comments(spark):
    # Made-up revisions: one repeated exactly, one that differs only in which of two null-able fields holds the text.
    row = stub(1, 1, "2019-01-01T00:00:00Z", "a", "same words")
    names = HISTORY_STUBS.fieldNames()
    other = list(row)
    other[names.index("comment")] = (None, "same words")
    edits = hist.kept_edits(spark.createDataFrame([row, row, tuple(other)], HISTORY_STUBS))
    assert edits.count() == 2
    moved = [line for line in edits._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("comment" in line for line in moved)


def test_monthly_rollup_and_change(spark):
    events = ts.edit_events(hist.edit_facts(*(lambda e: (e, hist.page_totals(e)))(
        hist.kept_edits(spark.createDataFrame(EDITS, HISTORY_STUBS)))))
    monthly = ts.activity(events, "month").orderBy("month").collect()
    assert [(r.edits, r.reverts) for r in monthly] == [(1, 0), (3, 3), (1, 0)]
    change = ts.activity_change(ts.activity(events, "month"), "month").orderBy("bucket").collect()
    assert [r.edits_change for r in change] == [None, 2, 1]
    daily = ts.activity(events, "day")
    assert ts.coarser_activity(daily, "day", "month").orderBy("month").collect() == monthly


def test_cumulative_counts_ties_together(spark):
    rows = EDITS + [EDITS[2]]  # an exact repeat of edit 3 that the caller did not remove
    events = spark.createDataFrame(
        [(1, r[0], r[6], c, b) for r, c, b in zip(rows, [0, 1, 2, 0, 0, 2], [0, 1, 0, 1, 2, 0])],
        "entity_id long, rev_id long, date_holder timestamp, reverts_ind long, bots_ind long")
    out = ts.cumulative_activity(events).orderBy("date_holder", "rev_id").collect()
    assert [r.cum_edits for r in out] == [1, 2, 4, 4, 5, 6]
    assert [r.cum_reverts for r in out] == [0, 1, 5, 5, 5, 5]
    assert out[-1].cum_bots == 4


def test_salted_join_matches_plain_join(spark):
    # One hot page with most rows, many cold pages.
    rows = [(1, i) for i in range(3000)] + [(k, k) for k in range(2, 400)]
    edits = spark.createDataFrame(rows, "entity_id long, rev_id long")
    totals = edits.groupBy("entity_id").agg(F.count(F.lit(1)).alias("nofedits"))
    salted = join_key_totals(edits, totals, "entity_id", "nofedits", partitions=8)
    plain = edits.join(totals, "entity_id")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


ARTICLES = [(i, f"P{i}", l) for i, l in [(1, 100), (2, 100), (3, 50), (4, 100), (5, 80)]]
TOTALS = [(i, r, 0, 10) for i, r in [(1, 0), (2, 1), (3, 2), (4, 5), (5, 8)]]


def test_scores_and_ratings(spark):
    arts = spark.createDataFrame(ARTICLES + [(6, "No history", 10)], "entity_id long, entity_title string, len_text long")
    totals = spark.createDataFrame(TOTALS, "entity_id long, reverts long, bots long, nofedits long")
    scores = scoring.conflict_scores(arts, totals)
    got = {r.entity_id: round(r.conflict_score, 6) for r in scores.collect()}
    assert got == {1: 0.0, 2: 0.225, 3: 0.65, 4: 1.125, 5: 2.0}
    all_rated = {r.entity_id: r.rating for r in scoring.rate(scores, "conflict_score").collect()}
    assert all_rated == {1: 1, 2: 2, 3: 2, 4: 3, 5: 4}
    relevant = scoring.relevant_articles(scores)
    assert {r.entity_id: r.rating for r in scoring.article_ratings(relevant).collect()} == {4: 2, 5: 3}


@pytest.mark.parametrize("values,levels", [([0.0, 1.0, 2.0], [2, 3, 4]), ([0.0] * 9 + [1.0], [2] * 9 + [5]),
                                           ([1.5], [3]), ([2.0, 2.0], [3, 3])])
def test_rating_cuts(spark, values, levels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    assert [r.rating for r in scoring.rate(df, "v").orderBy("id").collect()] == levels


def test_minmax_constant_and_zero_divisor(spark):
    df = spark.createDataFrame([(1, 2, 0, 5), (2, 2, 4, 5)], "entity_id long, reverts long, nofedits long, len_text long")
    r = scoring.normalize(scoring.conflict_ratios(df), ["ratio", "ratio_2"]).orderBy("entity_id").collect()
    assert r[0].ratio is None and r[0].ratio_minmax is None
    assert r[1].ratio_minmax == 0.0 and r[0].ratio_2_minmax == 0.0


def test_ratio_levels(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.009, 0.01, 0.05, 0.1, 0.2, 0.3, 1.7, None]], "r double")
    assert [r.l for r in df.select(scoring.ratio_level(F.col("r")).alias("l")).collect()] == [0, 0, 1, 2, 3, 4, 5, 5, None]


def test_top_cut_may_use_another_deviation(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 2.0, 0.0), (4, 2.9, 10.0)],
                               "id long, conflict_score double, ratio double")
    plain = [r.rating for r in scoring.rate(df, "conflict_score").orderBy("id").collect()]
    other = [r.rating for r in scoring.rate(df, "conflict_score", top_sd_col="ratio").orderBy("id").collect()]
    assert plain[-1] == 4 and other[-1] == 4 and other[:3] == plain[:3]
