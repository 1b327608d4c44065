"""Who fights whom, and when: edit wars in page histories and reverts between editors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

DAY = dt.timedelta(days=1)


def edit_wars(edits: DataFrame, gap: dt.timedelta = DAY) -> DataFrame:
    """Stretches of a page's history in which two or more editors revert, each revert at most ``gap`` after the one before.

    Returns entity_id, ``first_revert``, ``last_revert``, ``reverts``,
    ``editors`` (different ones among the reverts; unknown editors count for
    none) and ``edits`` (all edits of the page from the first to the last revert).

    Time is cut into cells as long as the gap. Reverts in one cell always
    belong together, so only the first and last of each cell are needed to see
    which cells connect: a page never has more rows there than its history has
    cells. A stretch has reverts in all cells that it touches, so edits find
    it by page and cell, and a page with very many edits is spread over many tasks.
    """
    limit = gap // dt.timedelta(microseconds=1)
    time = F.unix_micros("time_stamp")
    is_revert = F.col("reverts_ind") > 0
    rows = edits.select("entity_id", "time_stamp", "editor", is_revert.alias("is_revert"),
                        (time - F.pmod(time, F.lit(max(1, limit)))).alias("_cell"))
    cells = (rows.where("is_revert").groupBy("entity_id", "_cell")
             .agg(F.min("time_stamp").alias("_from"), F.max("time_stamp").alias("_to")))
    in_time = Window.partitionBy("entity_id").orderBy("_cell")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_time))
    stretch = Window.partitionBy("entity_id", "_stretch")
    stretches = (cells.withColumn("_starts", F.when(pause <= limit, 0).otherwise(1))
                 .withColumn("_stretch", F.sum("_starts").over(in_time))
                 .select("entity_id", "_cell", F.min("_from").over(stretch).alias("first_revert"),
                         F.max("_to").over(stretch).alias("last_revert")))
    return (rows.join(stretches, ["entity_id", "_cell"])
            .where(F.col("time_stamp").between(F.col("first_revert"), F.col("last_revert")))
            .groupBy("entity_id", "first_revert", "last_revert")
            .agg(F.count_if("is_revert").alias("reverts"), F.count_distinct(F.when(F.col("is_revert"), F.col("editor"))).alias("editors"),
                 F.count(F.lit(1)).alias("edits"))
            .where("editors >= 2"))


def revert_network(edits: DataFrame, authors: DataFrame) -> DataFrame:
    """Reverts between every two editors, one row for each direction that has any.

    A revert hits whoever wrote the revision it follows, its parent.
    ``authors`` (page_id, rev_id, editor) names them; if it names several
    for one revision, each is hit once. Returns reverter, reverted,
    ``reverts``, ``pages`` and ``returned``, the reverts in the other direction.
    Unknown editors and editors who revert themselves are left out.
    """
    written = authors.where("editor IS NOT NULL").select(
        F.col("page_id").alias("entity_id"), F.col("rev_id").alias("parent_id"), F.col("editor").alias("reverted")).distinct()
    hits = (edits.where(F.col("reverts_ind") > 0).select("entity_id", "parent_id", F.col("editor").alias("reverter"))
            .join(written, ["entity_id", "parent_id"]).where("reverter <> reverted"))
    # Both directions of a pair meet in one group, so they need no join.
    one, other = F.least("reverter", "reverted"), F.greatest("reverter", "reverted")
    per_page = hits.groupBy(one.alias("one"), other.alias("other"), "entity_id").agg(
        F.count_if(F.col("reverter") == one).alias("there"), F.count_if(F.col("reverter") == other).alias("back"))
    pairs = per_page.groupBy("one", "other").agg(
        F.sum("there").alias("there"), F.sum("back").alias("back"),
        F.count_if(F.col("there") > 0).alias("pages_there"), F.count_if(F.col("back") > 0).alias("pages_back"))

    def direction(*columns: str):
        return F.struct(*[F.col(c).alias(name) for c, name in
                          zip(columns, ("reverter", "reverted", "reverts", "pages", "returned"))])

    return pairs.select(F.inline(F.array(direction("one", "other", "there", "pages_there", "back"),
                                         direction("other", "one", "back", "pages_back", "there")))).where("reverts > 0")
