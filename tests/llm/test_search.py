"""Ranked search against scoring every document for every query, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from editwars.llm import search, simple8b

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // all_terms if all_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:k], 1)]
    return out


def ranked(spark, docs, queries, segment=search.SEGMENT):
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), segment)
    return [tuple(r) for r in search.search(index, spark.createDataFrame(queries, "item_id long, text string")).collect()]


@pytest.mark.parametrize("segment", [4000, 1 << 24])
def test_ranking_equals_scoring_everything(spark, segment):
    draw = random.Random(4)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 3000}"
    docs = [(i, " ".join(word() for _ in range(draw.choice([3, 20, 90])))) for i in range(2500)]
    # Equal texts tie; odd rows: null, no terms, repeated and missing ids, other scripts, one long text.
    docs += [(5000 + i, docs[i % 7][1]) for i in range(40)]
    docs += [(7001, None), (7002, ""), (7003, " .,;! "), (7004, "ÉTÉ Été été W1 w2"), (7004, "ÉTÉ été"), (None, docs[3][1]), (7005, "w1 w9 " * 9000),
             (7006, "x" * 70_000), (7007, "一二三 w5, w5/w6")]
    queries = [(i, " ".join(word() for _ in range(draw.choice([1, 4, 25])))) for i in range(40)]
    queries += [(100, None), (101, "nothinglikeit"), (102, docs[3][1]), (103, "Été ÉTÉ"), (104, "W1 w1 w2"), (104, "w3"), (None, "w5/w6 一二三")]
    assert sorted(ranked(spark, docs, queries, segment), key=str) == sorted(plain_ranking(docs, queries), key=str)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a b")]) == []
    assert ranked(spark, [(1, "a b"), (2, None)], []) == []
    assert ranked(spark, [(1, None)], [(1, "a")]) == []


@pytest.mark.parametrize("top", [1, 2, 40, 50_257, 1 << 33, (1 << 64) - 1])
@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_packed_numbers_come_back(n, top):
    numbers = np.random.default_rng(n).integers(0, top, n, np.uint64)
    numbers[::3] = 0
    starts = simple8b.block_starts(n)
    words, offsets, escapes = simple8b.pack(numbers, starts)
    sizes = np.diff(np.r_[starts, n])
    assert simple8b.unpack(words, sizes, offsets, escapes).tolist() == numbers.tolist()
    assert len(words) <= n
    if n > 512:  # a block alone
        block = simple8b.unpack(words[offsets[1]:offsets[2]], sizes[1:2], np.array([0]), escapes)
        assert block.tolist() == numbers[256:512].tolist()
