"""Word-level analysis of citation titles: tokens, stop words, frequencies,
phrases, vocabulary and bags of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from editwars.functions.text import PLACEHOLDER_WORDS, adjacent_pairs, host_words, title_tokens
from editwars.functions.wikitext import has_host
from editwars.operators.ordering import desc_then_asc, global_index, top_n, top_n_per_group
from editwars.operators.skew import stats_of


def tokenize_titles(scored: DataFrame) -> DataFrame:
    """Word tokens of every non-null citation title."""
    return scored.where(F.col("title").isNotNull()).select(
        "entity_id", "pos", "host", title_tokens(F.col("title")).alias("tokens"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, extra: tuple = ()) -> DataFrame:
    """Drop stop words, placeholder words, ``extra`` words and the row's host words.

    Order and repeats of the remaining tokens are kept. Tokens are exploded,
    anti-joined with the list and put together again, whatever its length.
    """
    words = stopwords.select("word").union(
        tokens.sparkSession.createDataFrame([(w,) for w in (*PLACEHOLDER_WORDS, *extra)], "word string"))
    own = host_words(F.col("host"))
    keyed = tokens.withColumn("_own", own)
    exploded = keyed.select("entity_id", "pos", "host", "_own", F.posexplode("tokens").alias("_i", "t"))
    kept = exploded.join(words.withColumnRenamed("word", "t"), "t", "left_anti") \
        .where(~F.array_contains(F.col("_own"), F.col("t")))
    regrouped = kept.groupBy("entity_id", "pos").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "t"))), lambda s: s["t"]).alias("tokens"))
    return tokens.drop("tokens").join(regrouped, ["entity_id", "pos"], "left") \
        .withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def word_counts(tokens: DataFrame, group: str = "host") -> DataFrame:
    """Token occurrences per group and word, over rows with a non-empty group."""
    return (tokens.where(has_host(F.col(group)))
            .select(group, F.explode("tokens").alias("word"))
            .groupBy(group, "word").agg(F.count(F.lit(1)).alias("count")))


def fold_plurals(counts: DataFrame, group: str = "host") -> DataFrame:
    """Count a word ending in 's' under its singular when that form occurs too.

    The singular must have at least two characters; folding happens once.
    """
    stem = F.expr("substring(word, 1, char_length(word) - 1)")
    cand = counts.withColumn("_stem", F.when(F.col("word").endswith("s") & (F.length("word") >= 3), stem))
    present = counts.select(group, F.col("word").alias("_stem"), F.lit(True).alias("_has"))
    folded = cand.join(present, [group, "_stem"], "left").withColumn(
        "word", F.when(F.col("_has"), F.col("_stem")).otherwise(F.col("word")))
    return folded.groupBy(group, "word").agg(F.sum("count").cast("long").alias("count"))


def rank_words(counts: DataFrame, group: str = "host", n: int = 100) -> DataFrame:
    """Top n words per group with count and frequency relative to the group's top word."""
    top = top_n_per_group(counts, [group], desc_then_asc("count", ["word"]), n)
    # Over the at most n kept rows of each group, already partitioned by it.
    best = F.max("count").over(Window.partitionBy(group))
    return top.select(group, F.col("rank").cast("int").alias("rank"), "word", "count",
                      (F.col("count") / best).alias("frequency"))


def word_frequencies(tokens: DataFrame, group: str = "host", n: int = 100, fold: bool = False) -> DataFrame:
    counts = word_counts(tokens, group)
    if fold:
        counts = fold_plurals(counts, group)
    return rank_words(counts, group, n)


def overall_word_frequencies(tokens: DataFrame, n: int = 100) -> DataFrame:
    """Top n words over all rows with count and frequency relative to the top word."""
    counts = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = top_n(counts, desc_then_asc("count", ["word"]), n)
    best = F.max("count").over(Window.partitionBy())  # over the n kept rows only
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "count",
                      (F.col("count") / best).alias("frequency"))


def _xlogx_terms(o, e):
    return F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0))


def bigram_phrases(tokens: DataFrame, min_count: int = 5, n: int = 100) -> DataFrame:
    """Adjacent token pairs ranked by Dunning's log-likelihood ratio."""
    pairs = tokens.select(F.explode(adjacent_pairs(F.col("tokens"))).alias("p")) \
        .select(F.col("p.first").alias("a"), F.col("p.second").alias("b"))
    n11 = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n11"))
    n1 = n11.groupBy("a").agg(F.sum("n11").alias("n1"))
    n2 = n11.groupBy("b").agg(F.sum("n11").alias("n2"))
    total = stats_of(n11, N=F.sum("n11"))
    t = n11.where(F.col("n11") >= min_count).join(n1, "a").join(n2, "b").withColumn("N", total["N"])
    c = {k: F.col(k).cast("double") for k in ("n11", "n1", "n2", "N")}
    o = [c["n11"], c["n1"] - c["n11"], c["n2"] - c["n11"], c["N"] - c["n1"] - c["n2"] + c["n11"]]
    r1, r2, k1, k2 = c["n1"], c["N"] - c["n1"], c["n2"], c["N"] - c["n2"]
    e = [r1 * k1 / c["N"], r1 * k2 / c["N"], r2 * k1 / c["N"], r2 * k2 / c["N"]]
    llr = F.lit(2.0) * (_xlogx_terms(o[0], e[0]) + _xlogx_terms(o[1], e[1])
                        + _xlogx_terms(o[2], e[2]) + _xlogx_terms(o[3], e[3]))
    scored = t.select(F.concat_ws(" ", "a", "b").alias("phrase"), F.col("n11").alias("count"), llr.alias("llr"))
    return top_n(scored, desc_then_asc("llr", ["phrase"]), n).select(
        F.col("rank").cast("int").alias("rank"), "phrase", "count", "llr")


def build_vocabulary(tokens: DataFrame, min_df: int = 10, max_df: float = 0.95, size: int = 100_000) -> DataFrame:
    """Terms with min_df <= df <= max_df * D, by df descending then term, first ``size``.

    Columns: index (0-based position), term, df.
    """
    docs = stats_of(tokens, D=F.count(F.lit(1)))["D"]
    df_ = tokens.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("df"))
    kept = df_.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(float(max_df)) * docs))
    order = desc_then_asc("df", ["term"])
    head = top_n(kept, order, size).drop("rank")
    return global_index(head, order).select(F.col("index").cast("int").alias("index"), "term", "df")


def bag_of_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per document: ascending vocabulary indices of its tokens and their counts.

    The vocabulary is bounded by its ``size`` parameter, so it is joined by
    broadcast; documents without vocabulary terms get two empty arrays.
    """
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("t"), "index"))
    hits = (tokens.select("entity_id", "pos", F.explode("tokens").alias("t")).join(vocab, "t")
            .groupBy("entity_id", "pos", "index").agg(F.count(F.lit(1)).alias("c")))
    docs = hits.groupBy("entity_id", "pos").agg(F.array_sort(F.collect_list(F.struct("index", "c"))).alias("_s"))
    out = tokens.select("entity_id", "pos").join(docs, ["entity_id", "pos"], "left")
    return out.select(
        "entity_id", "pos",
        F.coalesce(F.transform("_s", lambda s: s["index"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("_s", lambda s: s["c"]), F.array().cast("array<bigint>")).alias("counts"))
