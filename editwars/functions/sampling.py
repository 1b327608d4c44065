"""Repeatable, partitioning-independent row sampling."""

from pyspark.sql import Column, functions as F


def unit_hash(seed: int, *keys: Column) -> Column:
    """First 8 hex digits of MD5('seed:key1:key2...') as a fraction of 2^32.

    The value depends only on the row's key, so a sample drawn with it is the
    same whatever the partitioning or the engine.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
