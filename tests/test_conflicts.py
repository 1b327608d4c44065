"""Edit wars, reverts between editors, exact quantiles and range lookup on small built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from editwars.operators.comparison import factor_comparison
from editwars.operators.conflicts import edit_wars, revert_network
from editwars.operators.timeseries import bounds_below

START = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
EDITS = "entity_id long, time_stamp timestamp, editor string, parent_id long, reverts_ind long"


def plain_wars(edits, gap):
    """Walk every page's reverts in order of time."""
    found = set()
    for page in {e[0] for e in edits}:
        rows = sorted((e for e in edits if e[0] == page), key=lambda e: e[1])
        groups = []
        for e in (e for e in rows if e[4]):
            if groups and e[1] - groups[-1][-1][1] <= gap:
                groups[-1].append(e)
            else:
                groups.append([e])
        for g in groups:
            editors = {e[2] for e in g} - {None}
            if len(editors) > 1:
                inside = sum(g[0][1] <= e[1] <= g[-1][1] for e in rows)
                found.add((page, (g[0][1] - START).total_seconds(), (g[-1][1] - START).total_seconds(), len(g), len(editors), inside))
    return found


@pytest.mark.parametrize("hours", [0, 1, 5, 24])
def test_edit_wars_match_a_plain_walk(spark, hours):
    draw = random.Random(hours)
    edits = [(draw.randrange(4), START + dt.timedelta(hours=draw.randrange(200) / 2), draw.choice(["ann", "bob", "cy", None]), 1,
              draw.choice([0, 0, 1, 2])) for _ in range(250)]
    gap = dt.timedelta(hours=hours)
    wars = edit_wars(spark.createDataFrame(edits, EDITS), gap)
    since = [(F.unix_micros(c) / 1e6 - START.timestamp()).alias(c) for c in ("first_revert", "last_revert")]
    got = {tuple(r) for r in wars.select("entity_id", *since, "reverts", "editors", "edits").collect()}
    assert got == plain_wars(edits, gap) and got


def test_no_edits_give_no_wars_and_no_network(spark):
    nothing = spark.createDataFrame([], EDITS)
    assert edit_wars(nothing).count() == 0
    assert revert_network(nothing, spark.createDataFrame([], "page_id long, rev_id long, editor string")).count() == 0


def test_revert_network_counts_both_directions(spark):
    authors = spark.createDataFrame([(1, 10, "ann"), (1, 10, "ann"), (1, 11, "bob"), (1, 12, "cy"), (1, 12, "dee"), (2, 20, "ann"), (2, 21, None)],
                                    "page_id long, rev_id long, editor string")
    edits = spark.createDataFrame([
        (1, START, "bob", 10, 1), (2, START, "bob", 20, 2), (1, START, "ann", 11, 1),
        (1, START, "bob", 12, 1),      # two editors share this revision number
        (1, START, "ann", 10, 1),      # own revision
        (1, START, None, 10, 1), (2, START, "ann", 21, 1), (2, START, "ann", None, 1), (2, START, "ann", 99, 1),
        (1, START, "cy", 10, 0),       # no revert
    ], EDITS)
    assert {tuple(r) for r in revert_network(edits, authors).collect()} == {
        ("bob", "ann", 2, 2, 1), ("ann", "bob", 1, 1, 2), ("bob", "cy", 1, 1, 0), ("bob", "dee", 1, 1, 0)}


def test_range_lookup_counts_smaller_bounds(spark):
    for size in (0, 1, 2, 7, 8, 30):
        bounds = sorted(random.Random(size).choices(range(40), k=size))
        df = spark.range(-1, 42).select("id", bounds_below(F.lit(bounds).cast("array<long>"), F.col("id"), size + 1).alias("n"))
        assert all(r.n == sum(b < r.id for b in bounds) for r in df.collect())


def test_factor_comparison(spark):
    rows = [("a", "x", v) for v in (0.0, 0.2)] + [("a", "y", v) for v in (1.0, 1.2)] + [("a", "rare", 9.0)] \
        + [("b", "only", v) for v in (0.1, 0.3)] + [("c", v, 0.5) for v in "ppqq"]
    got = {r.kind: r for r in factor_comparison(spark.createDataFrame(rows, "kind string, value string, r double"), "r", 2).collect()}
    a = got["a"]
    assert (a.groups, a.n) == (2, 4) and a.mean_variance == pytest.approx(0.5) and a.upper_quartile_variance == pytest.approx(0.5)
    assert a.explained == pytest.approx(1 - (0.04 / 2) / (1.04 / 3))
    assert tuple(got["b"])[1:] == (1, 2, None, None, None)
    assert got["c"].mean_variance == 0 and got["c"].explained is None
