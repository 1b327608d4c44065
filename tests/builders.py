"""Small raw tables built by the tests, written in the layout of a dump folder."""

from __future__ import annotations

import datetime as dt
import os

from editwars import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def stub(rev_id, page_id, when, user=None, comment=None, title=None, ns=0, file_name="enwiki-20190901-stub-meta-history1.xml.gz",
         redirect=None, text_bytes=100):
    """One history stub row (all values are made up for the tests)."""
    contributor = (user, 1 if user else None, None if user else "10.0.0.1", None)
    return (rev_id, page_id, title or f"Page {page_id}", ns, redirect, None, ts(when), contributor, False,
            (comment, None), text_bytes, file_name)


def page_xml(page_id, title, text, ns=0, rev_id=None, when="2019-08-01T00:00:00Z", redirect=None,
             deleted_text=False) -> str:
    """A dump <page> element around escaped wikitext (made up for the tests)."""
    esc = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")
    red = f'<redirect title="{redirect}" />' if redirect else ""
    body = '<text deleted="deleted" />' if deleted_text else \
        f'<text bytes="{len(text)}" xml:space="preserve">{esc}</text>'
    return (f"  <page>\n    <title>{title}</title>\n    <ns>{ns}</ns>\n    <id>{page_id}</id>\n    {red}\n"
            f"    <revision>\n      <id>{rev_id or page_id * 10}</id>\n      <timestamp>{when}</timestamp>\n"
            f"      <contributor><username>Writer</username><id>1</id></contributor>\n"
            f"      <model>wikitext</model>\n      <format>text/x-wiki</format>\n      {body}\n"
            f"      <sha1>x</sha1>\n    </revision>\n  </page>\n")


CURRENT = "enwiki-20190901-pages-articles-multistream1.xml-p1p9.bz2"
OLDER = "enwiki-20190801-pages-articles-multistream1.xml-p1p9.bz2"


def write_source(spark, folder: str, history=(), articles=(), dump_files=(), host_groups=(), stopwords=()) -> str:
    """Write the given rows as the raw tables of a dump folder and return it."""
    os.makedirs(folder, exist_ok=True)
    tables = {"history_stubs": history, "article_xml": articles, "dump_files": dump_files,
              "host_groups": host_groups, "stopword_list": [(w,) for w in stopwords]}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), schemas.RAW_TABLES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
