"""Physical plan checks: no Python evaluation, filters pushed to scans,
no single-partition windows over whole tables, bounded top-k."""

import os

import pytest

from editwars.plans import citations, scores, timeseries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("fn", [ scores.conflict_scores,
                                citations.host_stats, timeseries.cumulative_activity, citations.top_citations_by_host])
def test_no_python_evaluation(spark, source, fn):
    plan = plan_text(fn(spark, source))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_filters_reach_the_scan(spark, source):
    from editwars.operators.history import kept_edits
    from editwars.sources.tables import history_stubs
    plan = plan_text(kept_edits(history_stubs(spark, source)))
    assert "PushedFilters: [IsNotNull(page_ns), IsNotNull(rev_timestamp), EqualTo(page_ns,0)" in plan


def test_scaling_uses_a_scalar_subquery_not_a_join_or_window(spark, source):
    from editwars.operators.scoring import conflict_scores
    from editwars.plans import tables as t
    wh = t.warehouse(spark, source)
    plan = plan_text(conflict_scores(t.articles(wh), t.page_totals(wh)))
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Window" not in plan


def test_per_host_top_k_limits_before_the_shuffle(spark, source):
    df = citations.top_citations_by_host(spark, source)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_is_take_ordered(spark, source):
    plan = plan_text(citations.top_citations(spark, source))
    assert "TakeOrderedAndProject" in plan
