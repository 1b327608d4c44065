"""Conflict ratios, scaling, scores, relevance filters and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from editwars.operators.skew import with_stats

SCORE_COLUMNS = ["entity_id", "entity_title", "len_text", "reverts", "bots", "nofedits",
                 "ratio", "ratio_2", "ratio_minmax", "ratio_2_minmax", "conflict_score"]


def articles_with_history(articles_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Articles with their edit totals; totals are null for articles without edits."""
    t = totals.select("entity_id", "reverts", "bots", "nofedits")
    return articles_df.select("entity_id", "entity_title", "len_text").join(t, "entity_id", "left")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles; null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def conflict_ratios(df: DataFrame) -> DataFrame:
    """ratio = reverts per edit, ratio_2 = reverts per character of text."""
    return df.withColumn("ratio", safe_ratio(F.col("reverts"), F.col("nofedits"))) \
             .withColumn("ratio_2", safe_ratio(F.col("reverts"), F.col("len_text")))


def normalize(df: DataFrame, cols: list[str], method: str = "minmax", suffix: str | None = None) -> DataFrame:
    """Scale each column over the whole table.

    'minmax': (x - min) / (max - min), 0.0 when max = min.
    'zscore': (x - mean) / sample sd, 0.0 when sd is 0 or null.
    Statistics cover the non-null values; null stays null. They are one
    scalar subquery, never an unpartitioned window.
    """
    suffix = suffix or ("_minmax" if method == "minmax" else "_z")
    aggs = {}
    for c in cols:
        if method == "minmax":
            aggs.update({f"_lo_{c}": F.min(c), f"_hi_{c}": F.max(c)})
        elif method == "zscore":
            aggs.update({f"_lo_{c}": F.avg(c), f"_hi_{c}": F.stddev_samp(c)})
        else:
            raise ValueError(f"unknown method {method!r}")
    out = with_stats(df, **aggs)
    for c in cols:
        x, a, b = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        if method == "minmax":
            scaled = F.when(x.isNull(), None).when(b == a, F.lit(0.0)).otherwise((x - a) / (b - a))
        else:
            scaled = F.when(x.isNull(), None).when(b.isNull() | (b == 0), F.lit(0.0)).otherwise((x - a) / b)
        out = out.withColumn(f"{c}{suffix}", scaled.cast("double"))
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def conflict_scores(articles_df: DataFrame, totals: DataFrame, method: str = "minmax") -> DataFrame:
    """Score every content article with edits: the sum of its two scaled ratios.

    Articles without kept edits have null ratios and are dropped after
    scaling. With 'minmax' the score lies in [0, 2].
    """
    suffix = "_minmax" if method == "minmax" else "_z"
    scored = normalize(conflict_ratios(articles_with_history(articles_df, totals)), ["ratio", "ratio_2"],
                       method, suffix)
    scored = scored.withColumn("conflict_score", F.col(f"ratio{suffix}") + F.col(f"ratio_2{suffix}"))
    return scored.where(F.col("conflict_score").isNotNull())


def conflict_features(scores: DataFrame, articles_df: DataFrame, citations_df: DataFrame) -> DataFrame:
    """One row per scored article: its scores and how varied its categories, infoboxes and references are.

    Counts are 0 for articles without such items; null and empty hosts are not counted.
    """
    references = citations_df.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("citations"), F.count_if(F.col("url") != "").alias("links"),
        F.count_distinct(F.when(F.col("host") != "", F.col("host"))).alias("hosts"),
        F.count_distinct("template").alias("reference_types"))
    kinds = articles_df.select("entity_id", *[F.array_size(F.array_distinct(c)).cast("long").alias(c)
                                              for c in ("categories", "infoboxes")])
    joined = scores.join(kinds, "entity_id", "left").join(references, "entity_id", "left")
    counts = ("categories", "infoboxes", "citations", "links", "hosts", "reference_types")
    return joined.select("entity_id", "nofedits", "reverts", "bots", F.col("len_text").cast("long").alias("len_text"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "ratio", "conflict_score")


def above_mean(df: DataFrame, col: str, k: float = 0.0) -> DataFrame:
    """Rows whose ``col`` is strictly above mean + k * sample sd over all rows.

    With k = 0 the deviation is not needed; with k != 0 and an undefined
    deviation (one row) nothing is kept.
    """
    stats = {"_m": F.avg(col), **({"_s": F.stddev_samp(col)} if k else {})}
    cut = F.col("_m") + F.lit(float(k)) * F.col("_s") if k else F.col("_m")
    out = with_stats(df, **stats).where(F.col(col) > cut)
    return out.drop("_m", "_s") if k else out.drop("_m")


def relevant_articles(scores: DataFrame) -> DataFrame:
    """Scored articles with more reverts than the average scored article."""
    return above_mean(scores, "reverts")


def band(value: Column, mean: Column, sd: Column, top_sd: Column | None = None) -> Column:
    """Level 1-5 cut at mean - sd, mean, mean + sd, mean + 2 sd.

    A value on a cut takes the higher level; an undefined or zero deviation
    puts everything at level 3. ``top_sd`` replaces sd in the top cut only.
    """
    top = sd if top_sd is None else top_sd
    return (F.when(sd.isNull() | (sd == 0), F.lit(3))
            .when(value < mean - sd, F.lit(1))
            .when(value < mean, F.lit(2))
            .when(value < mean + sd, F.lit(3))
            .when(value < mean + F.lit(2.0) * top, F.lit(4))
            .otherwise(F.lit(5))).cast("int")


def rate(df: DataFrame, col: str, rating_col: str = "rating", top_sd_col: str | None = None) -> DataFrame:
    """Add a 1-5 rating of ``col`` against its mean and sample sd over all rows.

    With ``top_sd_col`` the top cut uses the sd of that column instead, as
    when the top band is measured in ratio spreads (the cuts can then cross).
    """
    aggs = {"_m": F.avg(col), "_s": F.stddev_samp(col)}
    if top_sd_col:
        aggs["_ts"] = F.stddev_samp(top_sd_col)
    out = with_stats(df, **aggs)
    level = band(F.col(col), F.col("_m"), F.col("_s"), F.col("_ts") if top_sd_col else None)
    return out.withColumn(rating_col, level).drop("_m", "_s", "_ts")


def article_ratings(relevant: DataFrame, top_sd_col: str | None = None) -> DataFrame:
    """Rate relevant articles by conflict score."""
    return rate(relevant, "conflict_score", top_sd_col=top_sd_col).select(
        "entity_id", "entity_title", "reverts", "nofedits", "ratio", "conflict_score", "rating")


# Starts of the fixed ratio levels 0 to 5 of the conflict-score slider.
RATIO_LEVEL_STARTS = [0.0, 0.01, 0.05, 0.1, 0.2, 0.3]


def ratio_level(ratio: Column) -> Column:
    """Highest level whose start is <= ratio; null below 0 or for null."""
    expr = F.lit(None).cast("int")
    for level, start in enumerate(RATIO_LEVEL_STARTS):
        expr = F.when(ratio >= F.lit(start), F.lit(level)).otherwise(expr)
    return expr


def metric_bounds(df: DataFrame, metrics: list[str], k: float = 0.5) -> DataFrame:
    """Per metric: n, min, max, mean, sample sd and mean -/+ k sd, in one pass."""
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"{m}__n"), F.min(x).alias(f"{m}__min"), F.max(x).alias(f"{m}__max"),
                 F.avg(x).alias(f"{m}__mean"), F.stddev_samp(x).alias(f"{m}__sd")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("n"), F.col(f"{m}__min").alias("min"),
                 F.col(f"{m}__max").alias("max"), F.col(f"{m}__mean").alias("mean"),
                 F.col(f"{m}__sd").alias("sd")) for m in metrics]))
    out = row.select(stacked.alias("s")).select("s.*")
    return out.withColumn("lower", F.col("mean") - F.lit(k) * F.col("sd")) \
              .withColumn("upper", F.col("mean") + F.lit(k) * F.col("sd"))
