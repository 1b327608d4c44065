"""Joins and statistics that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stats_of(df: DataFrame, **aggs) -> Column:
    """Whole-table aggregates of ``df`` as one struct, as a scalar subquery.

    Spark computes the subquery once and hands every task its value, so no
    join and no shuffle of the rows is needed.
    """
    return df.agg(F.struct(*[c.alias(n) for n, c in aggs.items()]).alias("_stats")).scalar()


def with_stats(df: DataFrame, **aggs) -> DataFrame:
    """Append whole-table aggregates (named by the keywords) to every row."""
    stats = stats_of(df, **aggs)
    return df.select("*", *[stats[n].alias(n) for n in aggs])


def join_key_totals(rows: DataFrame, totals: DataFrame, key: str, size_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Inner-join per-key ``totals`` onto ``rows``, splitting hot keys.

    ``totals`` holds one row per key, and ``size_col`` is the number of
    ``rows`` of that key. A key holding more than 1/partitions of all rows is
    hot; at most ``partitions`` keys can be hot, so that list is broadcast.
    The rows of a hot key are spread over ceil(size * partitions / total)
    salts and its totals row is repeated once per salt, so no task receives
    more than about 1/partitions of the rows, and the repeated totals add at
    most ``partitions`` rows.
    """
    parts = partitions or shuffle_partitions(rows)
    salted = with_stats(totals, _grand=F.sum(size_col)).withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(F.col(size_col) * F.lit(parts) / F.col("_grand")).cast("int")))
    hot = salted.where(F.col("_salts") > 1).select(key, "_salts")
    row_cols = [F.col(c) for c in rows.columns]
    spread = (rows.join(F.broadcast(hot), key, "left")
              .withColumn("_salt", F.pmod(F.xxhash64(*row_cols), F.coalesce(F.col("_salts"), F.lit(1)).cast("long")))
              .drop("_salts"))
    repeated = (salted.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          (F.col("_salts") - 1).cast("long"))))
                .drop("_salts", "_grand"))
    return spread.join(repeated, [key, "_salt"], "inner").drop("_salt")
