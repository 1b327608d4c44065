"""Property tests: random edit histories (with a hot page, ties and repeats)
checked against plain Python versions of the rules."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editwars.operators import history as hist
from editwars.operators import scoring
from editwars.operators import timeseries as ts
from editwars.schemas import HISTORY_STUBS
from tests.builders import stub

BASE = dt.datetime(2018, 12, 30, 22, 0, 0)
COMMENTS = [None, "", "rv", "Revert", "revert the REVERT", "Undid revision 5", "REVERTED edits by X", "révert"]
USERS = [None, "Alice", "CleanBot", "Abbott", "botbot"]

edit = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3]),            # page 1 is hot
    st.integers(0, 24 * 90),                     # hours after BASE, crossing a year and months
    st.integers(1, 40),                          # rev_id (repeats and ties allowed)
    st.sampled_from(USERS), st.sampled_from(COMMENTS), st.sampled_from([0, 0, 0, 1]))
histories = st.lists(edit, min_size=1, max_size=60)


def rows_from(sample):
    out = []
    for page, hours, rev, user, comment, ns in sample:
        when = (BASE + dt.timedelta(hours=hours)).isoformat()
        out.append(stub(rev, page, when, user, comment, ns=ns))
    return out + out[: len(out) // 5]  # some exact repeats


def brute_force(rows):
    kept = sorted({r for r in rows if r[3] == 0}, key=repr)
    per_page = defaultdict(list)
    for r in kept:
        comment = r[9][0]
        user = r[7][0]
        reverts = (comment or "").lower().count("revert")
        bots = (user or "").lower().count("bot")
        per_page[r[1]].append((r[6], r[0], reverts, bots))
    return per_page


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_totals_rollups_and_running_sums(spark, sample):
    rows = rows_from(sample)
    stubs = spark.createDataFrame(rows, HISTORY_STUBS).repartition(3)
    edits = hist.kept_edits(stubs, since=None)
    totals = hist.page_totals(edits)
    expected = brute_force(rows)
    got = {r.entity_id: (r.reverts, r.bots, r.nofedits) for r in totals.collect()}
    assert got == {p: (sum(e[2] for e in v), sum(e[3] for e in v), len(v)) for p, v in expected.items()}

    events = ts.edit_events(hist.edit_facts(edits, totals))
    daily = ts.activity(events, "day")
    monthly = ts.activity(events, "month")
    yearly = ts.activity(events, "year")
    for grain in (daily, monthly, yearly):
        sums = defaultdict(lambda: [0, 0])
        for r in grain.collect():
            sums[r.entity_id][0] += r.edits
            sums[r.entity_id][1] += r.reverts
        assert {p: tuple(v) for p, v in sums.items()} == {p: (len(v), sum(e[2] for e in v)) for p, v in expected.items()}
    assert sorted(ts.coarser_activity(daily, "day", "month").collect()) == sorted(monthly.collect())

    cum = ts.cumulative_activity(events).collect()
    for r in cum:
        page = expected[r.entity_id]
        upto = [e for e in page if (e[0].replace(tzinfo=None), e[1]) <= (r.date_holder.replace(tzinfo=None), r.rev_id)]
        assert (r.cum_edits, r.cum_reverts, r.cum_bots) == (len(upto), sum(e[2] for e in upto), sum(e[3] for e in upto))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(0, 2, allow_nan=False), min_size=1, max_size=40))
def test_ratings_never_fall_as_scores_rise(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, conflict_score double")
    rows = sorted(scoring.rate(df, "conflict_score").collect(), key=lambda r: r.conflict_score)
    assert all(a.rating <= b.rating for a, b in zip(rows, rows[1:]))
    assert all(1 <= r.rating <= 5 for r in rows)
