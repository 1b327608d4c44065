"""Comparing distributions and rankings over whole tables, without sorting a table or a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from editwars.operators.ordering import sum_before
from editwars.operators.skew import stats_of
from editwars.operators.stats import group_quantiles

KS_5_PERCENT = 1.358


def distribution_tests(rows: DataFrame, col: str) -> DataFrame:
    """Kolmogorov-Smirnov test of every group (kind, value) against all other rows of its kind.

    Returns kind, value, ``n``, ``others``, ``ks`` and ``differs``; the last two
    are null for a group without others. Null numbers are left out.

    Rows are first counted by group and number. How many of a group, and how
    many of its kind, lie below each number follows from two running totals.
    The distributions are farthest apart at, or just below, a number of the
    group, so no group meets the numbers of the others.
    """
    cells = rows.where(F.col(col).isNotNull()).groupBy("kind", "value", col).agg(F.count(F.lit(1)).alias("own"))
    levels = sum_before(cells.groupBy("kind", col).agg(F.sum("own").alias("all")), ["kind", col], "all", "all_below")
    kinds = levels.groupBy("kind").agg(F.sum("all").alias("total"), F.min("all_below").alias("all_start"))
    counted = sum_before(cells, ["kind", "value", col], "own", "own_below")
    groups = counted.groupBy("kind", "value").agg(F.sum("own").alias("n"), F.min("own_below").alias("own_start"))
    groups = groups.join(kinds, "kind").withColumn("others", F.col("total") - F.col("n"))

    def apart(own: Column, every: Column) -> Column:
        return F.abs(F.try_divide(own, F.col("n")) - F.try_divide(every - own, F.col("others")))

    own, every = F.col("own_below") - F.col("own_start"), F.col("all_below") - F.col("all_start")
    farthest = F.greatest(apart(own, every), apart(own + F.col("own"), every + F.col("all")))
    limit = KS_5_PERCENT * F.sqrt(F.try_divide(F.col("n") + F.col("others"), F.col("n").cast("double") * F.col("others")))
    return (counted.join(levels, ["kind", col]).join(groups, ["kind", "value"])
            .groupBy("kind", "value", "n", "others").agg(F.max(F.when(F.col("others") > 0, farthest)).alias("ks"))
            .withColumn("differs", F.col("ks") > limit))


def factor_comparison(rows: DataFrame, col: str, min_count: int = 5) -> DataFrame:
    """How far the numbers in ``col`` differ between the values of each kind (rows of kind, value and a number).

    Returns kind, ``groups`` (values with at least ``min_count`` rows), ``n``
    (their rows), ``mean_variance`` and ``upper_quartile_variance`` (over the
    values), and ``explained``, the share of the variance between rows that
    lies between values, corrected for their number. These are null for a
    single value; ``explained`` also where every value has one row or all
    numbers are equal.
    """
    x = F.col(col)
    values = rows.groupBy("kind", "value").agg(
        F.count(x).alias("m"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("within"),
        F.min(x).alias("lo"), F.max(x).alias("hi")).where(F.col("m") >= min_count)
    quartiles = group_quantiles(rows, ["kind", "value"], col, [0.75]).select("kind", "value", F.col("quantiles")[0].alias("upper"))
    kinds = values.join(quartiles, ["kind", "value"]).groupBy("kind").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("m").alias("n"), F.var_samp("mean").alias("mean_variance"),
        F.var_samp("upper").alias("upper_quartile_variance"), F.sum("within").alias("within"),
        (F.sum(F.col("m") * F.col("mean") * F.col("mean")) - F.sum(F.col("m") * F.col("mean")) ** 2 / F.sum("m")).alias("between"),
        (F.min("lo") < F.max("hi")).alias("varied"))
    unexplained = (F.col("within") / (F.col("n") - F.col("groups"))) / ((F.col("within") + F.col("between")) / (F.col("n") - 1))
    defined = (F.col("groups") > 1) & (F.col("n") > F.col("groups")) & F.col("varied")
    return kinds.select("kind", "groups", "n", "mean_variance", "upper_quartile_variance",
                        F.when(defined, 1 - unexplained).alias("explained"))


def rank_correlations(rows: DataFrame, features: list[str], targets: dict[str, str]) -> DataFrame:
    """Spearman's rank correlation of every feature with every target, over all rows.

    Returns feature, ``n`` and a column for each entry of ``targets`` (result
    name to column), null where a column has fewer than two values. Equal
    values share the mean of their ranks. No column may hold nulls.

    Ranks are taken of the distinct values of each column, whose counts come
    from a partial aggregation. A feature's rows are summed by value before
    they meet its ranks.
    """
    columns = [*features, *targets.values()]
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("c")).select("c.*")
    counted = sum_before(long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("m")), ["column", "x"], "m", "below").checkpoint()
    starts = counted.groupBy("column").agg(F.min("below").alias("start"), F.sum("m").alias("n"))
    # Twice the distance from the middle rank: a whole number, and 0 on average.
    rank = (2 * (F.col("below") - F.col("start")) + F.col("m") - F.col("n")).cast("double")
    ranks = counted.join(F.broadcast(starts), "column").select("column", "x", "m", "n", rank.alias("rank")).checkpoint()

    def ranked(df: DataFrame, name: str, column: str) -> DataFrame:
        own = ranks.where(F.col("column") == column).select(F.col("x").alias("_x"), F.col("rank").alias(f"_{name}"))
        return df.join(own, F.col(column).cast("double") == F.col("_x")).drop("_x")

    with_targets = reduce(lambda df, t: ranked(df, *t), targets.items(), rows)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in features])).alias("c")
    sums = (with_targets.select(pairs, *[f"_{t}" for t in targets]).groupBy("c.column", "c.x")
            .agg(*[F.sum(f"_{t}").alias(f"_{t}") for t in targets]))
    spread = {t: stats_of(ranks.where(F.col("column") == c), s=F.sum(F.col("m") * F.col("rank") * F.col("rank")))["s"] for t, c in targets.items()}
    own = F.sum(F.col("m") * F.col("rank") * F.col("rank"))
    return (sums.join(ranks, ["column", "x"]).groupBy(F.col("column").alias("feature"))
            .agg(F.max("n").alias("n"), *[F.try_divide(F.sum(F.col("rank") * F.col(f"_{t}")), F.sqrt(own) * F.sqrt(spread[t])).alias(t) for t in targets]))
