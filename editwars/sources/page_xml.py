"""Parse dump ``<page>`` elements into typed columns.

Every row of an article dump holds one page element, possibly with the dump
header before it or the closing ``</mediawiki>`` after it. Parsing is a
per-row JVM expression (``from_xml``) with one fixed schema, so it runs in
parallel over any number of rows without a shuffle, and rows that are not a
readable page are classified instead of failing the job.
"""

from pyspark.sql import Column, DataFrame, functions as F

from editwars.schemas import PAGE_XML

_OPEN, _CLOSE = "<page>", "</page>"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Keep text exactly as exported: article length counts every character.
    "ignoreSurroundingSpaces": "false",
}

MALFORMED, NO_ID = "malformed", "no_id"


# Comments, and sections whose content is text even if it looks like tags; the latter are group 1.
_COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"


def without_comments(xml: Column, keep_sections: bool = True) -> Column:
    """XML without its comments, and optionally without CDATA sections. Most pages have neither and are not searched."""
    return F.when(xml.contains("<!"), F.regexp_replace(xml, _COMMENT, "$1" if keep_sections else "")).otherwise(xml)


def page_element(page_xml: Column) -> Column:
    """The text from the first ``<page>`` to the end of the last ``</page>``.

    Null when either tag is missing or the last closing tag comes first.
    """
    start = F.instr(page_xml, _OPEN)
    end = F.length(page_xml) - F.length(F.substring_index(page_xml, _CLOSE, -1))
    length = end - start + 1
    return F.when((start > 0) & (length >= len(_OPEN) + len(_CLOSE)), page_xml.substr(start, length))


def parse_pages(rows: DataFrame, xml_col: str = "page_xml") -> DataFrame:
    """Add ``page`` (the parsed struct) and ``bad_reason`` to every row.

    ``bad_reason`` is 'malformed' when the row is not exactly one well-formed
    page element, 'no_id' when it is one but has no integer ``id`` child, and
    null for a readable page.
    """
    body = page_element(without_comments(F.col(xml_col)))
    # The parse sits under a one-element explode so that filters on its result
    # cannot be pushed below it, which would parse every row a second time.
    parsed = rows.withColumn("_body", body).select(
        "*", F.explode(F.array(F.from_xml("_body", PAGE_XML, XML_OPTIONS))).alias("page"))
    tags = without_comments(F.col("_body"), keep_sections=False)
    single = (F.regexp_count(tags, F.lit(_OPEN)) == 1) & (F.regexp_count(tags, F.lit(_CLOSE)) == 1)
    well_formed = F.col("_body").isNotNull() & single & F.col("page").isNotNull() & \
        F.col("page._corrupt_record").isNull()
    page_id = F.col("page.id").try_cast("bigint")
    reason = F.when(~well_formed, F.lit(MALFORMED)).when(page_id.isNull(), F.lit(NO_ID))
    return parsed.withColumn("bad_reason", reason)


def page_fields(parsed: DataFrame, keep_bad: bool = False) -> DataFrame:
    """Typed page-level columns of readable pages (``bad_reason`` is null).

    Keeps the input's other columns and adds entity_id, entity_title, ns,
    is_redirect, rev_id, time_stamp, text and text_deleted. The article dump
    carries one revision per page; the last one is used. With ``keep_bad``
    bad rows stay too, with their ``bad_reason``.
    """
    rev = F.try_element_at(F.col("page.revision"), F.lit(-1))
    rows = parsed if keep_bad else parsed.where(F.col("bad_reason").isNull())
    return (rows
            .withColumn("entity_id", F.col("page.id").try_cast("bigint"))
            .withColumn("entity_title", F.col("page.title"))
            .withColumn("ns", F.col("page.ns").try_cast("int"))
            .withColumn("is_redirect", F.col("page.redirect").isNotNull()
                        | F.col("_body").rlike(r"<redirect[\s/>]"))
            .withColumn("rev_id", rev["id"].try_cast("bigint"))
            .withColumn("time_stamp", rev["timestamp"].try_cast("timestamp"))
            .withColumn("text", rev["text"]["_VALUE"])
            .withColumn("text_deleted", rev["text"]["_deleted"].isNotNull())
            .drop(*(["page", "_body"] if keep_bad else ["page", "_body", "bad_reason"])))
