"""Article-dump operators: content pages, their facts and citations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from editwars.functions import wikitext as wt
from editwars.sources.page_xml import page_fields, parse_pages

# The pages of the current article dump are those in files of this name part.
CURRENT_DUMP = "-20190901-pages-articles-multistream"


def dump_rows(article_xml: DataFrame, name_part: str | None = CURRENT_DUMP) -> DataFrame:
    """Rows of dump files whose name contains ``name_part`` (None keeps all)."""
    if name_part is None:
        return article_xml
    return article_xml.where(F.col("file_name").contains(name_part))


@dataclass(frozen=True)
class ExtractionRules:
    """Switches of the wikitext rules; the defaults define the articles and citations tables.

    ``ignore_case`` accepts "[[category:" and "{{Infobox",
    ``infobox_any_case`` only the latter, ``strip_sort_key`` drops category
    sort keys and ``multiline_comments`` removes comments that span lines
    before citations are searched. All are advisable for real dumps.
    """
    ignore_case: bool = False
    strip_sort_key: bool = False
    multiline_comments: bool = False
    infobox_any_case: bool = False


DEFAULT_RULES = ExtractionRules()


def _fact_columns(rules: ExtractionRules, version: str = "page_xml") -> dict:
    """Named expressions of the page facts kept after parsing; ``version`` tells versions of a page apart."""
    text = F.col("text")
    return {
        "entity_id": F.col("entity_id"), "entity_title": F.col("entity_title"), "ns": F.col("ns"),
        "is_redirect": F.col("is_redirect"), "rev_id": F.col("rev_id"), "time_stamp": F.col("time_stamp"),
        "file_name": F.col("file_name"),
        "has_text": F.coalesce(F.length(text), F.lit(0)) > 0,
        "len_text": F.when(F.col("text_deleted"), F.lit(None).cast("long"))
                     .otherwise(F.coalesce(wt.article_length(text), F.lit(0).cast("long"))),
        "categories": wt.extract_categories(text, rules.ignore_case, rules.strip_sort_key),
        "infoboxes": wt.extract_infoboxes(text, rules.ignore_case or rules.infobox_any_case),
        "citation_bodies": wt.citation_bodies(text, rules.multiline_comments),
        "_version_hash": F.xxhash64(version),
    }


VERSION_COLUMNS = [
    "entity_id", "entity_title", "ns", "is_redirect", "rev_id", "time_stamp", "file_name",
    "has_text", "len_text", "categories", "infoboxes", "citation_bodies", "_version_hash"]


def page_versions(article_xml: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """One row per readable page row, reduced to the facts later steps need.

    Extraction runs here, on every row and before any shuffle, so that the
    wikitext itself (up to hundreds of kilobytes a page) never crosses the
    network: only lengths, tag lists and citation bodies do.
    """
    pages = page_fields(parse_pages(article_xml))
    return pages.select(*[c.alias(n) for n, c in _fact_columns(rules).items()])


OK, BAD = "ok", "bad"


def page_rows(article_xml: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Every dump row classified in one parse, without a shuffle.

    Readable pages keep only their facts (as ``page_versions``); rows that
    are not a readable page keep their raw columns and the reason. ``status``
    ('ok' or 'bad') tells them apart, so that one stored copy partitioned by
    it serves both the article jobs and the quarantine.
    """
    pages = page_fields(parse_pages(article_xml), keep_bad=True)
    ok = F.col("bad_reason").isNull()
    facts = [F.when(ok, c).alias(n) for n, c in _fact_columns(rules).items() if n != "file_name"]
    # One projection over the single parse: facts for readable pages, the raw
    # row and its reason for the others.
    return pages.select(F.col("file_name"), *facts,
                        F.when(~ok, F.col("stream_offset")).alias("stream_offset"),
                        F.col("bad_reason").alias("reason"),
                        F.when(~ok, F.col("page_xml")).alias("page_xml"),
                        F.when(ok, F.lit(OK)).otherwise(F.lit(BAD)).alias("status"))


def content_from_rows(rows: DataFrame, name_part: str | None = CURRENT_DUMP) -> DataFrame:
    """Current content articles from classified rows (see ``page_rows``)."""
    ok = rows.where(F.col("status") == OK)
    latest = latest_version(dump_rows(ok, name_part).select(*VERSION_COLUMNS))
    return latest.where(is_content()).select(
        "entity_id", "entity_title", "time_stamp", "len_text", "categories", "infoboxes", "citation_bodies")


def quarantine_from_rows(rows: DataFrame) -> DataFrame:
    """Distinct bad rows with their reason, from classified rows."""
    return rows.where(F.col("status") == BAD).select("file_name", "stream_offset", "reason", "page_xml") \
        .dropDuplicates()


def latest_version(versions: DataFrame, key: str = "entity_id") -> DataFrame:
    """Keep one row per page: latest revision time, then highest revision id.

    Exact repeats are identical in every column, so which copy is kept does
    not matter; the row hash only makes the choice deterministic. The
    ``row_number() == 1`` filter becomes a partial group limit, so repeats are
    dropped before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("time_stamp").desc_nulls_last(),
                                        F.col("rev_id").desc_nulls_last(),
                                        F.col("_version_hash").desc())
    return versions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def is_content() -> Column:
    """Article namespace, not a redirect, non-empty text."""
    return (F.col("ns") == 0) & ~F.col("is_redirect") & F.col("has_text")


def content_pages(article_xml: DataFrame, name_part: str | None = CURRENT_DUMP,
                  rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Current content articles with their facts and citation bodies."""
    latest = latest_version(page_versions(dump_rows(article_xml, name_part), rules))
    return latest.where(is_content()).select(
        "entity_id", "entity_title", "time_stamp", "len_text", "categories", "infoboxes", "citation_bodies")


def content_from_revisions(revisions: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Current content articles from the revisions of raw article files, as ``content_pages``.

    Deleted texts are null there, as empty ones are; neither makes a content article.
    """
    facts = _fact_columns(rules, "text")
    versions = revisions.withColumn("text_deleted", F.lit(False)).select(*[c.alias(n) for n, c in facts.items()])
    return latest_version(versions).where(is_content()).select(
        "entity_id", "entity_title", "time_stamp", "len_text", "categories", "infoboxes", "citation_bodies")


ARTICLE_COLUMNS = ["entity_id", "entity_title", "time_stamp", "len_text", "categories", "infoboxes"]


def articles(content: DataFrame) -> DataFrame:
    """The articles table: one row per content article."""
    return content.select(*ARTICLE_COLUMNS)


def citations(content: DataFrame) -> DataFrame:
    """One row per template citation, numbered from 0 within its article."""
    body = F.col("body")
    exploded = content.select("entity_id", F.posexplode("citation_bodies").alias("pos", "body"))
    original = wt.template_original(body)
    url = wt.citation_url(body)
    return exploded.select(
        "entity_id", F.col("pos").cast("int").alias("pos"),
        F.lower(original).alias("template"), original.alias("template_original"),
        url.alias("url"), wt.citation_title(body).alias("title"), wt.url_host(url).alias("host"))


def quarantine(article_xml: DataFrame) -> DataFrame:
    """Distinct rows that are not a readable page, with the reason."""
    # Parsing is per row; only the few bad rows are shuffled to drop repeats.
    return quarantine_from_rows(page_rows(article_xml))


def explode_categories(articles_df: DataFrame) -> DataFrame:
    """One row per category tag of each article, repeats kept, with its position."""
    return articles_df.select("entity_id", F.posexplode("categories").alias("pos", "category")) \
        .withColumn("pos", F.col("pos").cast("int"))


def link_count(articles_df: DataFrame, citations_df: DataFrame) -> DataFrame:
    """Citations with a non-empty url per article; 0 for articles without any."""
    links = citations_df.where(F.col("url") != "").groupBy("entity_id").agg(F.count(F.lit(1)).alias("link_count"))
    return articles_df.select("entity_id").join(links, "entity_id", "left") \
        .select("entity_id", F.coalesce("link_count", F.lit(0)).cast("long").alias("link_count"))


def wide_citation_facts(articles_df: DataFrame, citations_df: DataFrame) -> DataFrame:
    """One row per citation and infobox of its article (the article job's wide table)."""
    pages = articles_df.select("entity_id", "entity_title", "len_text", "time_stamp", "categories",
                               F.posexplode("infoboxes").alias("infobox_pos", "infobox"))
    return citations_df.join(pages, "entity_id").select(
        F.col("entity_id").alias("id"), "pos", F.col("infobox_pos").cast("int").alias("infobox_pos"),
        "entity_title", "len_text", "time_stamp", "template", "template_original", "url", "title",
        "infobox", "categories")


def distinct_articles(wide: DataFrame) -> DataFrame:
    """Collapse the wide table to one row per article with its page fields."""
    return wide.select("id", "entity_title", "len_text", "time_stamp", "categories").dropDuplicates(["id"])
