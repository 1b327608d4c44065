"""Edit-history operators: deduplication, per-edit revert and bot counts,
page totals and the edit facts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructType

from editwars.functions.wikitext import BOT_PATTERN, REVERT_PATTERN, bot_count, revert_count
from editwars.operators.skew import join_key_totals

DEFAULT_SINCE = dt.datetime(2002, 1, 1, tzinfo=dt.timezone.utc)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats, comparing every column including nested fields.

    Rows that share a revision id but differ anywhere are all kept. The
    shuffle is keyed on the whole row, so a page holding many rows does not
    concentrate them in one task, and partial aggregation drops repeats
    before they are shuffled.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash of all columns, to tell apart the few rows that share a revision id.

    Nested fields are hashed one by one, with whether they are null, so that
    values in different fields never look alike.
    """
    def fields(column: Column, kind: DataType) -> list[Column]:
        inner = [c for f in kind for c in fields(column[f.name], f.dataType)] if isinstance(kind, StructType) else [column]
        return [column.isNull(), *inner]

    return F.xxhash64(*[c for f in df.schema for c in fields(F.col(f.name), f.dataType)])


def main_namespace(df: DataFrame, ns_col: str = "page_ns") -> DataFrame:
    """Article namespace (0) only; redirects are kept."""
    return df.where(F.col(ns_col) == 0)


def edits_since(df: DataFrame, since: dt.datetime | str | None = DEFAULT_SINCE,
                ts_col: str = "rev_timestamp") -> DataFrame:
    """Edits strictly after ``since`` (None keeps all). Pushed to the Parquet scan."""
    if since is None:
        return df
    return df.where(F.col(ts_col) > F.lit(since).cast("timestamp"))


def editor() -> Column:
    """Who made an edit: the user name, or the address of an anonymous editor; null if neither is known."""
    return F.coalesce("contributor.username", "contributor.ip")


def kept_edits(stubs: DataFrame, since=DEFAULT_SINCE, revert_pattern: str = REVERT_PATTERN,
               bot_pattern: str = BOT_PATTERN) -> DataFrame:
    """One row per distinct article edit after ``since``, with its counts.

    Filters and counts run before deduplication (they depend on the row alone,
    so the result is the same), and a hash stands for what is not needed
    later, such as comments, to shrink the shuffle. Columns: rev_id, entity_id,
    entity_title, time_stamp, username, editor, parent_id, reverts_ind, bots_ind.
    """
    rows = edits_since(main_namespace(stubs), since)
    distinct = rows.select(
        F.col("rev_id"),
        F.col("page_id").alias("entity_id"),
        F.col("page_title").alias("entity_title"),
        F.col("rev_timestamp").alias("time_stamp"),
        F.col("contributor.username").alias("username"),
        F.when(F.col("contributor.username").isNull(), editor()).alias("_other_editor"),
        F.col("parent_id"),
        revert_count(F.col("comment._VALUE"), revert_pattern).alias("reverts_ind"),
        bot_count(F.col("contributor.username"), bot_pattern).alias("bots_ind"),
        row_digest(rows).alias("_row"),
    ).dropDuplicates()
    return distinct.select("rev_id", "entity_id", "entity_title", "time_stamp", "username",
                           F.coalesce("username", "_other_editor").alias("editor"), "parent_id", "reverts_ind", "bots_ind")


def page_totals(edits: DataFrame) -> DataFrame:
    """Per page: reverts, bots and nofedits, titled by its latest edit.

    The title is the one of the edit with the latest time, then the highest
    revision id. Partial aggregation makes this skew-proof: each task sends
    one row per page, however many edits the page has.
    """
    latest = F.struct("time_stamp", "rev_id", "entity_title")
    return edits.groupBy("entity_id").agg(
        F.max_by("entity_title", latest).alias("entity_title"),
        F.sum("reverts_ind").cast("long").alias("reverts"),
        F.sum("bots_ind").cast("long").alias("bots"),
        F.count(F.lit(1)).alias("nofedits"),
    )


def stub_totals(stubs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """``page_totals`` of the kept edits straight from history stubs, without forming the edits.

    Only ids, counts and a hash of each row are shuffled to find exact
    repeats. Titles need no such search, as a repeat never changes which edit
    is the latest, so each task sends one title per page.
    """
    rows = edits_since(main_namespace(stubs), since)
    page = F.col("page_id").alias("entity_id")
    distinct = rows.select(page, "rev_id", row_digest(rows).alias("_row"), revert_count(F.col("comment._VALUE")).alias("reverts_ind"),
                           bot_count(F.col("contributor.username")).alias("bots_ind")).dropDuplicates()
    counts = distinct.groupBy("entity_id").agg(
        F.sum("reverts_ind").cast("long").alias("reverts"), F.sum("bots_ind").cast("long").alias("bots"),
        F.count(F.lit(1)).alias("nofedits"))
    latest = F.struct("rev_timestamp", "rev_id", "page_title")
    titles = rows.groupBy(page).agg(F.max_by("page_title", latest).alias("entity_title"))
    return titles.join(counts, "entity_id")


def edit_facts(edits: DataFrame, totals: DataFrame) -> DataFrame:
    """Every edit with its page's reverts, bots and nofedits.

    The join splits the rows of very active pages over several tasks (see
    ``join_key_totals``) instead of sending one page's whole history to one.
    """
    t = totals.select("entity_id", "reverts", "bots", "nofedits")
    joined = join_key_totals(edits, t, "entity_id", "nofedits")
    return joined.select("rev_id", "entity_id", "entity_title", "time_stamp", "username",
                         "reverts_ind", "bots_ind", "reverts", "bots", "nofedits")


def editor_activity(edits: DataFrame, contested: DataFrame) -> DataFrame:
    """Per username: edits, pages, reverts, edits of ``contested`` pages, first and last edit.

    Edits without username share one row. Edits are first summed per editor
    and page, so the one row of all anonymous editors is no hot spot.
    """
    per_page = edits.groupBy("username", "entity_id").agg(
        F.count(F.lit(1)).alias("edits"), F.sum("reverts_ind").alias("reverts"),
        F.min("time_stamp").alias("first_edit"), F.max("time_stamp").alias("last_edit"))
    marked = per_page.join(contested.select("entity_id", F.lit(True).alias("is_contested")), "entity_id", "left")
    return marked.groupBy("username").agg(
        F.sum("edits").alias("edits"), F.count(F.lit(1)).alias("pages"), F.sum("reverts").cast("long").alias("reverts"),
        F.sum(F.when(F.col("is_contested"), F.col("edits")).otherwise(0)).alias("contested_edits"),
        F.min("first_edit").alias("first_edit"), F.max("last_edit").alias("last_edit"))


def explode_revisions(pages: DataFrame) -> DataFrame:
    """Flatten parsed history pages (a ``revision`` array per page) to one row per edit.

    Produces the columns of the history stubs table, so the same operators
    serve both the XML history dump and its tabular export.
    """
    rev = F.explode("page.revision").alias("rev")
    flat = pages.select(F.col("page.id").try_cast("bigint").alias("page_id"),
                        F.col("page.title").alias("page_title"),
                        F.col("page.ns").try_cast("int").alias("page_ns"),
                        F.col("page.redirect._title").alias("redirect_title"), rev, "file_name")
    return flat.select(
        F.col("rev.id").try_cast("bigint").alias("rev_id"), "page_id", "page_title", "page_ns", "redirect_title",
        F.col("rev.parentid").try_cast("bigint").alias("parent_id"),
        F.col("rev.timestamp").try_cast("timestamp").alias("rev_timestamp"),
        F.struct(F.col("rev.contributor.username").alias("username"),
                 F.col("rev.contributor.id").try_cast("bigint").alias("id"),
                 F.col("rev.contributor.ip").alias("ip"),
                 F.col("rev.contributor._deleted").alias("_deleted")).alias("contributor"),
        # An empty <minor /> element marks a minor edit.
        F.col("rev.minor").isNotNull().alias("minor"),
        F.col("rev.comment").alias("comment"),
        F.col("rev.text._bytes").try_cast("bigint").alias("text_bytes"),
        "file_name")


def nested_page_totals(pages: DataFrame, since=DEFAULT_SINCE, revert_pattern: str = REVERT_PATTERN,
                       bot_pattern: str = BOT_PATTERN) -> DataFrame:
    """Page totals computed on each parsed history page's revision array.

    The counts are folded over the array inside the row, so no shuffle is
    needed when every page arrives as one record (as in the XML history
    dump). Revisions repeated within a page are counted once; only article
    pages (namespace 0) and revisions strictly after ``since`` count.
    """
    cutoff = F.lit(since).cast("timestamp") if since is not None else None

    def kept(r):
        return r["timestamp"].try_cast("timestamp") > cutoff if cutoff is not None else F.lit(True)

    revs = F.array_distinct(F.filter("page.revision", kept))
    zero = F.lit(0).cast("long")
    return (pages.where(F.col("page.ns").try_cast("int") == 0)
            .select(F.col("page.id").try_cast("bigint").alias("entity_id"),
                    F.col("page.title").alias("entity_title"), revs.alias("_revs"))
            .where(F.size("_revs") > 0)
            .select("entity_id", "entity_title",
                    F.aggregate("_revs", zero, lambda acc, r: acc + revert_count(r["comment"]["_VALUE"], revert_pattern))
                    .alias("reverts"),
                    F.aggregate("_revs", zero, lambda acc, r: acc + bot_count(r["contributor"]["username"], bot_pattern))
                    .alias("bots"),
                    F.size("_revs").cast("long").alias("nofedits")))
