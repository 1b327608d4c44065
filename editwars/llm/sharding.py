"""Reproducible shuffling of a corpus into shards.

Every row gets its number in key order, and a keyed permutation of
``0 .. n-1`` turns that number into the row's place in the shuffled corpus.
The permutation is a Feistel network over the pair (row // b, row % b), so a
row's shard and slot can be computed from its number alone, in any order and
by any task, and the same seed always gives the same shuffle.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, functions as F

from editwars.operators.ordering import global_index

ROUNDS = 6


def grid(n: int) -> tuple[int, int]:
    """Sides ``a, b`` of the near-square grid with ``a * b >= n`` that wastes the fewest cells."""
    root = max(1, isqrt(n))
    a = min(range(root, 2 * root + 1), key=lambda side: (-n % side, side))
    return a, max(1, -(-n // a))


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """Place of row ``number`` (0 to n-1) in a seeded shuffle of n rows.

    The network permutes a grid of ``a * b`` cells. A value that lands on one
    of the cells beyond n is sent through it again (cycle walking) until it
    falls below n; as there are ``a * b - n`` such cells, that many repeats
    always suffice, and ``grid`` keeps their number at a handful.
    """
    a, b = grid(n)

    def mixed(half: Column, turn: Column, side: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), turn, half), F.lit(side).cast("long"))

    def turn_once(state: Column, turn: Column) -> Column:
        left = F.pmod(state["left"] + mixed(state["right"], turn, a), F.lit(a).cast("long"))
        return F.struct(left.alias("left"), state["right"].alias("right"))

    def turn_back(state: Column, turn: Column) -> Column:
        right = F.pmod(state["right"] + mixed(state["left"], turn, b), F.lit(b).cast("long"))
        return F.struct(state["left"].alias("left"), right.alias("right"))

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left") if b > 1 else x.alias("left"),
                         F.pmod(x, F.lit(b).cast("long")).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start,
                           lambda s, t: F.when(t % 2 == 1, turn_once(s, t)).otherwise(turn_back(s, t)),
                           lambda s: s["left"] * F.lit(b).cast("long") + s["right"])

    outside = a * b - n
    return F.aggregate(F.sequence(F.lit(0), F.lit(outside)), number.cast("long"),
                       lambda x, walk: F.when((walk > 0) & (x < n), x).otherwise(network(x)))


def shard(rows: DataFrame, key: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards-1) and ``slot`` (gapless from 0 within the shard).

    ``key`` should order the rows totally; rows that tie on it are told apart
    by their remaining columns, and fully equal rows are interchangeable.
    Shards differ by one row at most. An empty table stays empty.
    """
    order = [F.col(c) for c in key + [c for c in rows.columns if c not in key]]
    named = global_index(rows, order, "_row_number")
    n = named.count()
    place = permute(F.col("_row_number"), n, seed) if n else F.lit(0).cast("long")
    return (named.withColumn("_place", place)
            .withColumn("shard", F.pmod(F.col("_place"), F.lit(n_shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("_row_number", "_place"))


def shard_documents(docs: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    ``size`` is the UTF-8 length of the text plus one; a null text counts as
    no bytes, and its checksum is that of no bytes, 0. Only these few columns
    are shuffled, never the text.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32")).checkpoint()
    return shard(slim, ["doc_id"], n_shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
