"""Report operators checked against brute-force Python versions."""

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from editwars.operators import citations as cit
from editwars.operators import text as tx
from editwars.operators.ordering import global_index


def test_sample_is_md5_rule_and_partitioning_free(spark):
    rows = [(e, p) for e in range(1, 200) for p in range(3)]
    df = spark.createDataFrame(rows, "entity_id long, pos int")
    expected = {(e, p) for e, p in rows
                if int(hashlib.md5(f"1:{e}:{p}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1}
    for parts in (1, 7):
        got = {(r.entity_id, r.pos) for r in cit.sample_rows(df.repartition(parts), 0.1, 1).collect()}
        assert got == expected


def test_listed_hosts_match_exactly(spark):
    scored = spark.createDataFrame([(1, 0, "a.example"), (1, 1, "A.EXAMPLE"), (2, 0, "b.example"), (2, 1, None)],
                                   "entity_id long, pos int, host string")
    groups = spark.createDataFrame([("top_news", "a.example"), ("top_news", "a.example"), ("top_news", " A.EXAMPLE "),
                                    ("Top_News", "b.example")], "group_name string, host string")
    out = cit.restrict_to_groups(scored, groups, "top_news").collect()
    assert [(r.entity_id, r.pos) for r in out] == [(1, 0)]


def _llr(n11, n1, n2, n):
    o = [n11, n1 - n11, n2 - n11, n - n1 - n2 + n11]
    e = [n1 * n2 / n, n1 * (n - n2) / n, (n - n1) * n2 / n, (n - n1) * (n - n2) / n]
    return 2 * sum(a * math.log(a / b) for a, b in zip(o, e) if a > 0)


def test_bigrams_against_brute_force(spark):
    rnd = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "news", "report"]
    docs = [[rnd.choice(words) for _ in range(rnd.randint(0, 8))] for _ in range(300)]
    docs += [["united", "states"]] * 20
    df = spark.createDataFrame([(i, 0, "h", d) for i, d in enumerate(docs)],
                               "entity_id long, pos int, host string, tokens array<string>")
    pairs = Counter((d[i], d[i + 1]) for d in docs for i in range(len(d) - 1))
    n = sum(pairs.values())
    first, second = Counter(), Counter()
    for (a, b), c in pairs.items():
        first[a] += c
        second[b] += c
    scored = sorted(((-_llr(c, first[a], second[b], n), f"{a} {b}", c) for (a, b), c in pairs.items() if c >= 5))[:10]
    got = tx.bigram_phrases(df, 5, 10).orderBy("rank").collect()
    assert [(r.phrase, r["count"]) for r in got] == [(p, c) for _, p, c in scored]
    assert all(abs(r.llr + s[0]) < 1e-6 for r, s in zip(got, scored))
    assert got[0].phrase == "united states"


def test_vocabulary_and_bag_of_words(spark):
    docs = [["a", "b", "a"], ["a", "c"], ["b"], [], ["a", "b", "d"]]
    df = spark.createDataFrame([(i, 0, "h", d) for i, d in enumerate(docs)],
                               "entity_id long, pos int, host string, tokens array<string>")
    vocab = tx.build_vocabulary(df, min_df=2, max_df=0.7, size=10).orderBy("index").collect()
    assert [(r["index"], r.term, r.df) for r in vocab] == [(0, "a", 3), (1, "b", 3)]
    bow = {r.entity_id: (r.indices, r.counts) for r in tx.bag_of_words(df, tx.build_vocabulary(df, 2, 0.7, 10)).collect()}
    assert bow == {0: ([0, 1], [2, 1]), 1: ([0], [1]), 2: ([1], [1]), 3: ([], []), 4: ([0, 1], [1, 1])}


def test_fold_plurals_once(spark):
    counts = spark.createDataFrame([("h", "news", 2), ("h", "new", 1), ("h", "reports", 3), ("h", "report", 1),
                                    ("h", "bass", 1), ("h", "bas", 1), ("h", "ba", 5), ("h", "s", 1), ("h", "as", 2)],
                                   "host string, word string, count long")
    got = {(r.word, r["count"]) for r in tx.fold_plurals(counts).collect()}
    # Each original word folds once: "bass" goes to "bas", the original "bas" to "ba".
    assert got == {("new", 3), ("report", 4), ("bas", 1), ("ba", 6), ("s", 1), ("as", 2)}


def test_global_index_is_dense_and_ordered(spark):
    rnd = random.Random(1)
    keys = rnd.sample(range(100000), 2000)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, p int").repartition(5)
    out = sorted((r["index"], r.k) for r in global_index(df, [F.col("k")]).collect())
    assert [i for i, _ in out] == list(range(2000))
    assert [k for _, k in out] == sorted(keys)
