"""The core derived tables, each built once per Warehouse and stored.

Dependency order::

    history_stubs -> page_totals;  history_stubs -> revisions;  revisions + page_totals -> edit_facts
    article_xml   -> page_rows -> content_pages -> citations;  page_rows or content_pages -> articles
    articles + page_totals -> scores;  citations + scores -> scored_citations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editwars.operators import articles as art
from editwars.operators import history as hist
from editwars.operators import scoring
from editwars.operators.citations import scored_citations as join_scores
from editwars.warehouse import Warehouse


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def revisions(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Distinct article edits after 2002 with their revert and bot counts."""
    return wh.stored("revisions", lambda: hist.kept_edits(wh.raw("history_stubs")), rebuild)


def page_totals(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Edit totals per page, from the revisions if they are stored, else from the stubs: scores need no single edits."""
    def build() -> DataFrame:
        return hist.page_totals(revisions(wh)) if wh.holds("revisions") else hist.stub_totals(wh.raw("history_stubs"))

    return wh.stored("page_totals", build, rebuild)


def edit_facts(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    return wh.stored("edit_facts", lambda: hist.edit_facts(revisions(wh), page_totals(wh)), rebuild)


def page_rows(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Every article dump row parsed once: page facts, or the raw row and why it is bad.

    Stored partitioned by status, so the article jobs read only readable
    pages and the quarantine only bad rows.
    """
    rows = art.page_rows(wh.raw("article_xml"))
    folder = wh.ensure("page_rows", lambda path: rows.write.mode("overwrite").partitionBy("status").parquet(path), rebuild)
    # Without rows there are no files to take the schema from.
    return wh.spark.read.schema(rows.schema).parquet(folder)


def content_pages(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Content articles of the current dump with facts and citation bodies."""
    return wh.stored("content_pages", lambda: art.content_from_rows(page_rows(wh)), rebuild)


def quarantine(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Distinct article dump rows that are not a readable page, with the reason."""
    return wh.stored("page_xml_quarantine", lambda: art.quarantine_from_rows(page_rows(wh)), rebuild)


def articles(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    """Facts of the content articles, from the content pages if they are stored, else from the page rows: facts need no citations."""
    def build() -> DataFrame:
        return art.articles(content_pages(wh) if wh.holds("content_pages") else art.content_from_rows(page_rows(wh)))

    return wh.stored("articles", build, rebuild)


def citations(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    return wh.stored("citations", lambda: art.citations(content_pages(wh)), rebuild)


def scores(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    return wh.stored("scores", lambda: scoring.conflict_scores(articles(wh), page_totals(wh))
                     .select(*scoring.SCORE_COLUMNS), rebuild)


def scored_citations(wh: Warehouse, rebuild: bool = False) -> DataFrame:
    return wh.stored("scored_citations", lambda: join_scores(citations(wh), scores(wh)), rebuild)
