"""Topic model invariants on titles made from planted word groups."""

import os
import random

import pytest
from pyspark.sql import functions as F

from editwars.operators import text as tx
from editwars.operators import topics as tp
from editwars.plans import text as text_plans

SPORT = ["match", "goal", "striker", "league", "coach", "season", "cup", "derby"]
SPACE = ["orbit", "rocket", "galaxy", "comet", "launch", "satellite", "nebula", "probe"]


@pytest.fixture(scope="module")
def run(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        group = SPORT if i % 2 else SPACE
        rows.append((i, 0, "h.example", [rnd.choice(group) for _ in range(6)], " ".join(group[:2])))
    tokens = spark.createDataFrame(rows, "entity_id long, pos int, host string, tokens array<string>, title string")
    vocab = tx.build_vocabulary(tokens, min_df=2, max_df=0.95, size=1000)
    bow = tx.bag_of_words(tokens, vocab)
    docs = tp.topic_documents(tokens, bow, vocab)
    model = tp.fit_topics(docs, k=2, passes=20, seed=3)
    return {"tokens": tokens, "vocab": vocab, "docs": docs, "model": model,
            "terms": tp.topic_terms(model, vocab)}


def test_topic_weights_are_distributions(run):
    terms = run["terms"]
    v = run["vocab"].count()
    assert terms.count() == 2 * v
    sums = terms.groupBy("topic").agg(F.sum("weight").alias("s"), F.min("weight").alias("m")).collect()
    assert all(abs(r.s - 1) < 1e-6 and r.m >= 0 for r in sums)


def test_planted_groups_separate(run):
    top = run["terms"].where("weight > 0")
    for topic in (0, 1):
        words = [r.term for r in top.where(F.col("topic") == topic).orderBy(F.desc("weight")).limit(8).collect()]
        share = max(sum(w in SPORT for w in words), sum(w in SPACE for w in words)) / len(words)
        assert share >= 0.75


def test_keywords_dominant_topics_and_map(run, spark):
    keywords = tp.topic_keywords(run["terms"], 3).collect()
    assert len(keywords) == 2 and all(len(r.keywords.split(", ")) == 3 for r in keywords)
    weights = tp.topic_weights(run["model"], run["docs"])
    dom = tp.dominant_topics(weights, tp.topic_keywords(run["terms"], 10), run["tokens"])
    rows = dom.collect()
    assert sorted(r.document_no for r in rows) == list(range(len(rows)))
    assert all(r.topic_perc_contrib >= 0.5 - 1e-4 for r in rows)
    by_group = {}
    for r in rows:
        by_group.setdefault(r.entity_id % 2, set()).add(r.dominant_topic)
    assert by_group[0] != by_group[1]
    xy = tp.topic_map(weights, dom).agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.var_pop("x").alias("vx"),
                                        F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("c")).first()
    assert abs(xy.mx) < 1e-9 and abs(xy.my) < 1e-9 and xy.vx >= xy.vy and abs(xy.c) < 1e-6


def test_tiny_corpus_has_no_model(spark):
    tokens = spark.createDataFrame([(i, 0, "h", ["a", "b"]) for i in range(5)],
                                   "entity_id long, pos int, host string, tokens array<string>")
    vocab = tx.build_vocabulary(tokens, 1, 1.0, 10)
    docs = tp.topic_documents(tokens, tx.bag_of_words(tokens, vocab), vocab)
    assert tp.fit_topics(docs) is None
    assert tp.topic_terms(None, vocab).count() == 0


def test_topic_queries_on_sample(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    terms = text_plans.title_topic_model(spark, source)
    v = text_plans.title_vocabulary(spark, source).count()
    assert terms.count() == 5 * v
    dom = text_plans.dominant_topics(spark, source)
    assert dom.where(F.col("topic_perc_contrib") < 0.2 - 1e-4).count() == 0


def test_topic_reports_share_one_fit(spark, data_dir, monkeypatch):
    fits, fit = [], tp.fit_topics
    monkeypatch.setattr(tp, "fit_topics", lambda *a: fits.append(a) or fit(*a))
    source = f"{data_dir}/sf0.001"
    terms = text_plans.title_topic_model(spark, source, k=3, passes=2)
    again = text_plans.title_topic_model(spark, source, k=3, passes=2)
    assert len(fits) == 1 and terms.count() > 0 and sorted(terms.collect()) == sorted(again.collect())
    text_plans.title_topic_model(spark, source, k=2, passes=2)
    assert len(fits) == 2


def test_fit_gives_all_cores_equal_shares(spark, run, monkeypatch):
    uneven = run["docs"].coalesce(1).union(run["docs"].limit(1))
    shares = []
    monkeypatch.setattr(tp, "SMALLEST_SHARE", 1)
    monkeypatch.setattr(tp.LDA, "fit", lambda self, docs: shares.extend(docs.rdd.glom().map(len).collect()))
    tp.fit_topics(uneven)
    assert sum(shares) == uneven.count() and len(shares) >= spark.sparkContext.defaultParallelism
    assert max(shares) <= 2 * sum(shares) / len(shares)
