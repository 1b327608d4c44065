"""A text quality classifier trained without hand labels.

Heuristic labellers vote on every document: good, bad, or no opinion.
Expectation-maximisation estimates how far each can be trusted from where
they agree and disagree, which gives every pattern of votes a probability of
being good. A linear scorer over hashed word features then learns those
probabilities, and judges documents by their words instead of the rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

BUCKETS = 1 << 16
PADDING = 10  # words without features added to every text, so that a few words decide little
REPEATED = 0  # feature: the word equals the one before
SPACE = " \t\n\r\v\f"
# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that for it was on are as with be by at this from or an not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur avec "
    "el los se del las por con no una su para es al lo como más o pero sus".split())
PLAIN = bytes(c for c in range(128) if chr(c).isalnum() or chr(c) in SPACE + ".,;:!?'\"()-") + bytes(range(128, 256))
MARKS = ".,;:!?#$%&*|~^=_<>()[]{}'\"-"
GOOD, BAD, NONE = "+", "-", "0"
LABELLERS = 9
CACHED_WORDS = 200_000


def vote(value: float, good: float, bad: float) -> str:
    """Good up to ``good``, bad from ``bad``, no opinion between them."""
    return GOOD if value <= good else BAD if value >= bad else NONE


class WordTraits(dict):
    """What the labellers look for in a word, as one bit per trait, worked out once per word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bare = word.rstrip(MARKS)
        traits = self[word] = ((bare.lower() in FUNCTION_WORDS) | (word[-1] in ".!?") << 1
                               | (not any(map(str.isalnum, word))) << 2 | (len(bare) > 1 and bare.isupper()) << 3
                               | (len(word) - len(bare) > 1) << 4)
        return traits


TRAITS = WordTraits()
TRAIT_BITS = np.arange(32)[:, None] >> np.arange(5) & 1  # traits of every combination


def votes(text: str) -> str:
    """One letter per labeller; texts without words are bad to all of them.

    The labellers that look for function words, sentence ends and words of usual
    length know Latin script only, and have no opinion on texts in others.
    """
    words = text.split()
    n = len(words)
    if not n:
        return BAD * LABELLERS
    raw = text.encode()
    lines = [line for line in text.split("\n") if line.strip()]
    combinations = np.bincount(np.fromiter(map(TRAITS.__getitem__, words), np.int8, n), minlength=32)
    known, ends, bare, loud, doubled = combinations @ TRAIT_BITS / n
    latin = len(raw) < 1.3 * len(text)
    return "".join((
        vote(len(raw.translate(None, PLAIN)) / len(raw), 0.01, 0.05),
        vote(sum(map(eq, words, words[1:])) / n, 0.02, 0.2),
        vote(bare, 0.02, 0.15),
        vote(loud, 0.05, 0.3),
        vote(doubled, 0.05, 0.3),
        vote(-known, -0.15, -0.03) if latin and n >= 20 else NONE,
        vote(-ends, -1 / 40, -1 / 150) if latin and n >= 20 else NONE,
        vote(len(text) / n, 12, 25) if latin else NONE,
        vote(1 - len(set(lines)) / len(lines), 0.1, 0.4) if len(lines) > 3 else NONE))


@F.arrow_udf(StringType())
def voted(texts: pa.Array) -> pa.Array:
    return pa.array([votes(text.as_py() or "") for text in texts], pa.string())


def estimate(patterns: dict[str, int], prior: float = 0.8, trust: float = 0.5, steps: int = 100) -> dict[str, float]:
    """Probability of being good for every vote pattern, by expectation-maximisation.

    Each labeller has its own rates of good and bad votes among good and among
    bad documents; having no opinion tells nothing. They start from the belief that good documents rarely get
    a bad vote and bad ones often do, which also counts as much as ``trust``
    times the documents, so that the two groups cannot swap their meaning. Texts
    without words are bad beyond doubt and take no part.
    """
    names = sorted(set(patterns) - {BAD * LABELLERS})
    if not names:
        return dict.fromkeys(patterns, 0.0)
    counts = np.array([patterns[p] for p in names], float)
    cast = np.array([[[v == kind for kind in (GOOD, BAD)] for v in p] for p in names], float)
    rates = belief = np.array([[0.999, 0.001], [0.85, 0.15]])[:, None, :].repeat(cast.shape[1], 1)
    share = np.array([prior, 1 - prior])
    for _ in range(steps):
        likely = np.log(share) + np.einsum("plk,clk->pc", cast, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(likely[:, 1] - likely[:, 0], -500, 500)))
        weights = np.stack([good, 1 - good]) * counts
        rates = np.einsum("cp,plk->clk", weights, cast) + belief * trust * counts.sum() * share[:, None, None] + 0.01
        rates /= rates.sum(-1, keepdims=True)
        share = (weights.sum(1) + 1) / (counts.sum() + 2)
    return dict.fromkeys(patterns, 0.0) | dict(zip(names, good.tolist()))


class PartBuckets(dict):
    """Buckets of the few letter cases and endings that words have."""

    def __missing__(self, part: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[part] = 1 + crc32(part.encode()) % (BUCKETS - 1)
        return found


PARTS = PartBuckets()


def word_features(word: str) -> tuple[int, int, int]:
    """Hashed features of a word: the word itself, its letter case, and how it ends."""
    case = "cupper" if word.isupper() and len(word) > 2 else "cletters" if word[:1].isalpha() else "c" + word[:2]
    ending = "eletter" if word[-1].isalpha() else "e" + word[-2:]
    return 1 + crc32(("w" + word.lower()).encode()) % (BUCKETS - 1), PARTS[case], PARTS[ending]


def featurised(text: Column) -> Column:
    """Sparse hashed features of a text: their buckets and counts per word."""

    @F.arrow_udf("struct<at:array<int>,value:array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = (text.as_py() or "").split()
            found = [f for w in words for f in word_features(w)] + [REPEATED] * sum(map(eq, words, words[1:]))
            at, count = np.unique(np.array(found, np.int32), return_counts=True)
            rows.append({"at": at.tolist(), "value": (count / (len(words) + PADDING)).tolist()})
        return pa.array(rows, pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))

    return features(text)


def fit(at: list[np.ndarray], value: list[np.ndarray], good: np.ndarray, steps: int = 300, rate: float = 1.0) -> np.ndarray:
    """Weights of a logistic scorer for soft labels; the last one is the bias."""
    weights = np.zeros(BUCKETS + 1)
    if not len(good):
        return weights
    row = np.repeat(np.arange(len(good)), [len(a) + 1 for a in at])
    column = np.concatenate([np.append(a, BUCKETS) for a in at]).astype(np.int64)
    x = np.concatenate([np.append(v, 1.0) for v in value])
    seen = np.full(BUCKETS + 1, 1e-8)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column] * x, len(good)), -30, 30)))
        slope = np.bincount(column, (guess - good)[row] * x, BUCKETS + 1) / len(good)
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


class WordScores(dict):
    """Score of every word met, computed once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        whole, case, ending = word_features(word)
        score = self[word] = self.weights[whole] + self.weights[case] + self.weights[ending]
        return score


def train(docs: DataFrame, sample: int = 2000, seed: int = 0) -> np.ndarray:
    """Scorer weights for a corpus (doc_id, text).

    The labellers vote on every document, and the estimate uses the counts of
    all vote patterns (at most 3 ** 9). The scorer is fitted on ``sample``
    documents drawn by a hash of doc_id; only their hashed features reach the
    driver, so that bound holds for its memory too.
    """
    patterns = {r["votes"]: r["count"] for r in docs.select(voted("text").alias("votes")).groupBy("votes").count().collect()}
    good = estimate(patterns)
    drawn = docs.select("doc_id").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(sample).distinct()
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", voted("text").alias("votes"), featurised(F.col("text")).alias("x")).limit(2 * sample).collect())
    rows.sort(key=lambda r: r["doc_id"])
    return fit([np.array(r["x"]["at"]) for r in rows], [np.array(r["x"]["value"]) for r in rows],
               np.array([good[r["votes"]] for r in rows]))


def scored(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good; 0 for null texts and texts without words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words_score = WordScores(weights).__getitem__
        for texts in batches:
            out = []
            for text in texts:
                words = (text.as_py() or "").split()
                total = sum(map(words_score, words)) + weights[REPEATED] * sum(map(eq, words, words[1:]))
                out.append(1 / (1 + np.exp(-total / (len(words) + PADDING) - weights[-1])) if words else 0.0)
            yield pa.array(out, pa.float64())

    return score(text)


def classify(docs: DataFrame, threshold: float = 0.75, sample: int = 2000, seed: int = 0) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``keep`` (quality of at least ``threshold``).

    Trains on the same documents. Equal texts get equal scores. Extra columns
    pass through.
    """
    weights = train(docs, sample, seed)
    return docs.withColumn("quality", scored(F.col("text"), weights)).withColumn("keep", F.col("quality") >= threshold)
