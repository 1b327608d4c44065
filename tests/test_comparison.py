"""Distribution tests and rank correlations against plain versions of both, on made-up numbers with ties."""

import math
import os
import random

import pandas as pd
import pytest

from editwars.operators.comparison import distribution_tests, rank_correlations
from editwars.plans import scores


def plain_ks(rows):
    out = {}
    for kind, value in {r[:2] for r in rows}:
        own = [x for k, v, x in rows if (k, v) == (kind, value)]
        others = [x for k, v, x in rows if k == kind and v != value]
        if not others:
            out[kind, value] = (len(own), 0, None, None)
            continue
        ks = max(abs(sum(o <= x for o in own) / len(own) - sum(o <= x for o in others) / len(others)) for x in {*own, *others})
        out[kind, value] = (len(own), len(others), pytest.approx(ks), ks > 1.358 * math.sqrt((len(own) + len(others)) / (len(own) * len(others))))
    return out


def results_of(df):
    return {(r["kind"], r["value"]): (r["n"], r["others"], r["ks"], r["differs"]) for r in df.collect()}


def test_distributions(spark):
    draw = random.Random(2)
    rows = [("host", draw.choice("aaaaabcd"), round(draw.random() ** 2, 1)) for _ in range(400)]
    rows += [("host", "e", 5.0), ("host", "f", -1.0)] + [("host", "g", 0.9)] * 30 + [("infobox", "a", 0.5), ("infobox", "a", 0.1)]
    df = spark.createDataFrame(rows, "kind string, value string, x double").repartition(4)
    got = results_of(distribution_tests(df, "x"))
    assert got == plain_ks(rows) and got["host", "g"][3] and not got["host", "e"][3]
    assert got == results_of(distribution_tests(df.withColumn("x", df.x * 2), "x"))
    assert results_of(distribution_tests(df.where("false"), "x")) == {}


def test_rank_correlations(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(6), draw.randrange(1000), 7, draw.randrange(9), draw.random()) for _ in range(500)]
    frame = pd.DataFrame(rows, columns=["a", "b", "same", "edits", "score"])
    df = spark.createDataFrame(rows, "a long, b int, same long, edits long, score double").repartition(3)
    got = {r["feature"]: r for r in rank_correlations(df, ["a", "b", "same"], {"e": "edits", "s": "score"}).collect()}
    ranks = frame.rank()
    for feature in ("a", "b"):
        assert got[feature]["n"] == 500
        assert got[feature]["e"] == pytest.approx(ranks[feature].corr(ranks["edits"]))
        assert got[feature]["s"] == pytest.approx(ranks[feature].corr(ranks["score"]))
    assert (got["same"]["e"], got["same"]["s"]) == (None, None)
    assert rank_correlations(df.where("false"), ["a"], {"e": "edits"}).collect() == []


def test_reports_over_sample_data(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    rows = scores.conflict_feature_correlations(spark, source).collect()
    frame = scores.article_conflict_features(spark, source).toPandas()
    ranks = frame.assign(conflict_score=frame.conflict_score.round(12)).drop(columns=["entity_id"]).rank()
    assert {r["feature"] for r in rows} == set(scores.CORRELATED)
    for r in rows:
        assert r["n"] == len(frame)
        assert r["edits_corr"] == pytest.approx(ranks[r["feature"]].corr(ranks["nofedits"]))
        assert r["conflict_corr"] == pytest.approx(ranks[r["feature"]].corr(ranks["conflict_score"]))
    tests = scores.conflict_distribution_tests(spark, source)
    assert tests.where("not (ks between 0 and 1)").count() == 0
    assert {r["kind"] for r in tests.collect()} == {"host", "infobox"}
