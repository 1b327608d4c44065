"""Mixing the sources of a corpus to target weights.

Each source's documents form one stream of words in a seeded random order,
cut into blocks of equal length; its last block is as short as its target
needs, so a source smaller than a block still gets its share. Blocks are
awarded one by one to the highest quotient target / (2 * blocks held + 1), the
Sainte-Lague rule, and dealt to the shards in the order of their award, so
each shard has its own whole-number quota of every source.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

from editwars.llm.rows import ROW_ID, numbered, stored
from editwars.operators.skew import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, share: float = 1.5, repeat: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add each source's ``target`` words to ``totals`` (source, source_size).

    The sources, by code point with null last, weigh ``weights`` in turn and
    share ``share`` times all words. A source stops at ``repeat`` times its
    own words; what it leaves is shared among the rest by weight. One row per
    source comes in, so the windows see only that many rows.

    With sources sorted by limit / weight, the common level of the sources
    below their limit is the largest of the levels obtained by filling up the
    first 0, 1, 2, ... sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (totals.withColumn("_turn", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("_turn") + 1))
               .withColumn("_limit", F.col("source_size") * repeat))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (weighed.withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.col("weight") * F.max("_level").over(everything)).cast("double"))
            .drop("_turn", "_limit", "_level"))


def block_quotas(targets: DataFrame, blocks: int = 8192, repeat: float = 2.0, shards: int = 16) -> DataFrame:
    """Cut the mix into about ``blocks`` equal blocks: one row per block with its shard.

    Returns source, ``length`` (words of a whole block), ``block`` (0, 1, ...
    within the source), ``first_word`` and ``last_word`` in the source's
    stream, and ``shard``. The blocks of a source end at its target, rounded
    to whole words and to no more than ``repeat`` passes over its words.
    """
    quota = F.least(F.round("target"), F.floor(F.col("source_size") * repeat)).cast("long")
    sized = (targets.withColumn("_quota", quota)
             .withColumn("length", F.ceil(F.sum("_quota").over(Window.partitionBy()) / blocks).cast("long")).where("_quota > 0"))
    seats = F.ceil(F.col("_quota") / F.col("length")).cast("int")
    bids = (sized.withColumn("_seat", F.explode(F.sequence(F.lit(1), seats)))
            .withColumn("_quotient", F.col("target") / (2 * F.col("_seat") - 1)))
    by_quotient = Window.orderBy(F.desc("_quotient"), F.col("source").asc_nulls_last(), "_seat")
    return bids.select("source", "length", (F.col("_seat") - 1).alias("block"),
                       ((F.col("_seat") - 1) * F.col("length")).alias("first_word"),
                       (F.least("_quota", F.col("_seat") * F.col("length")) - 1).alias("last_word"),
                       F.pmod(F.row_number().over(by_quotient) - 1, F.lit(shards)).cast("int").alias("shard"))


def stream_draw(seed: int, doc_id: Column) -> Column:
    """Number that places a document in its source's seeded random order; equal ones follow by doc_id."""
    return F.xxhash64(F.lit(seed), doc_id)


def stream_starts(sized: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: the words before each document in its source's seeded order.

    Rows are range-partitioned by (source, seeded hash), so a source with most
    of the rows is spread over many tasks; running sums within the partitions
    are joined up by the totals of the earlier partitions of the source.
    """
    parts = (sized.withColumn("_draw", stream_draw(seed, F.col("doc_id")))
             .repartitionByRange(shuffle_partitions(sized), "source", "_draw", "doc_id")
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
               .select("source", "_part", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("source", "_part").orderBy("_draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = parts.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    o = offsets.withColumnsRenamed({"source": "_source", "_part": "_p"})
    return (local.join(o, local["source"].eqNullSafe(o["_source"]) & (local["_part"] == o["_p"]))
            .withColumn("start", F.col("_offset") + F.col("_within"))
            .drop("_draw", "_part", "_p", "_source", "_offset", "_within"))


def shard_parts(repeat: float) -> Column:
    """Shard and number of words of every piece that the mix takes of a document, in the order of the source's stream."""
    def pieces(turn: Column) -> Column:
        begin = turn * F.col("source_size") + F.col("start")
        end = F.least(begin + F.col("size"), F.col("_mixed"))
        touched = F.sequence(F.floor(begin / F.col("_length")), F.floor((end - 1) / F.col("_length")))
        piece = lambda block: F.struct(
            F.get("_shards", block.cast("int")).alias("shard"),
            (F.least(end, (block + 1) * F.col("_length")) - F.greatest(begin, block * F.col("_length"))).alias("words"))
        return F.when(end > begin, F.transform(touched, piece)).otherwise(F.array().cast("array<struct<shard:int,words:bigint>>"))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max(0, ceil(repeat) - 1))), pieces))


def mix(docs: DataFrame, share: float = 1.5, repeat: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
        blocks: int = 8192, seed: int = 0, shards: int = 16) -> DataFrame:
    """Words that the mix takes of every document (doc_id, source, text).

    Returns doc_id, source, size, source_size, target, ``taken``, repeats
    counted, and ``parts``: the shards these words go to, as an array of
    (shard, words). Words are taken from the head of the source's stream and
    start over at its end, so no document is taken more than ``repeat`` times,
    and every source gets its target to the word. Null and empty texts have
    size 0 and give nothing; a null source is a source of its own. Equal rows
    get equal shares up to the edge of the last block.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, share, repeat, weights)
    dealt = F.transform(F.array_sort(F.collect_list(F.struct("block", "shard"))), lambda b: b["shard"])
    won = (block_quotas(targets, blocks, repeat, shards).groupBy("source")
           .agg((F.max("last_word") + 1).alias("_mixed"), F.max("length").alias("_length"), dealt.alias("_shards")))
    s, w = targets.alias("s"), won.alias("w")
    plan = (s.join(w, F.col("s.source").eqNullSafe(F.col("w.source")), "left")
            .select(F.col("s.source").alias("_source"), "source_size", "target",
                    F.coalesce("_mixed", F.lit(0)).alias("_mixed"), "_length", "_shards"))
    placed = stream_starts(sized, seed)
    rest = F.pmod("_mixed", F.greatest("source_size", F.lit(1)))
    passes = F.floor(F.col("_mixed") / F.greatest("source_size", F.lit(1)))
    part = F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), rest) - F.col("start"))
    return (placed.join(plan, placed["source"].eqNullSafe(plan["_source"]))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + part).cast("long").alias("taken"), shard_parts(repeat).alias("parts")))


def repeat_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as the mix takes it.

    A document that the mix takes in part, at the edge of a block, stays
    whole. Documents without words cost nothing and stay once. Rows count one by
    one, also those with a null or repeated doc_id. See ``mix`` for the
    parameters.

    What a source's stream takes once more is its head, so the last document of
    the head tells for every other one how often it comes, and texts stay
    where they are.
    """
    columns = [c for c in docs.columns if c != ROW_ID]
    docs = numbered(docs)
    taken = mix(docs.withColumn("doc_id", F.col(ROW_ID)), **parameters)
    place = lambda row: F.struct(stream_draw(parameters.get("seed", 0), row).alias("draw"), row.alias("row"))
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    heads = stored(taken.where("size > 0").select(F.col("source").alias("_source"), times.alias("times"), place(F.col("doc_id")).alias("place"))
                   .groupBy("_source").agg(F.min("times").alias("_fewest"), F.max(F.struct("times", "place")).alias("_last")))
    in_head = place(F.col(ROW_ID)) <= F.col("_last.place")
    copies = (F.when(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)), 1)
              .when(in_head, F.col("_last.times")).otherwise(F.col("_fewest")))
    return (docs.join(heads, docs["source"].eqNullSafe(heads["_source"]), "left").withColumn("_times", copies).where("_times > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy"))
