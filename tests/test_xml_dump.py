"""Reading raw dump files: plain, gzip and bzip2 give the same page rows."""

import bz2
import gzip

from editwars.operators import articles as art
from editwars.sources import xml_dump
from tests.builders import page_xml

HEADER = '<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" version="0.10">\n  <siteinfo>\n' \
         '    <sitename>Examplepedia</sitename>\n  </siteinfo>\n'


def dump_text():
    # Made-up pages: two articles, a talk page and a redirect.
    pages = [page_xml(1, "Alpha", "{{infobox film}}<ref>{{cite web|url=https://a.example/x|title=One}}</ref>"
                                  "[[Category:A]]"),
             page_xml(2, "Talk:Alpha", "talk", ns=1), page_xml(3, "R", "#REDIRECT [[Alpha]]", redirect="Alpha"),
             page_xml(4, "Beta", "plain text\nwith lines")]
    return HEADER + "".join(pages) + "</mediawiki>\n"


def test_dump_files_read_alike(spark, tmp_path):
    text = dump_text()
    (tmp_path / "enwiki-20190901-pages-articles-multistream1.xml-p1p9").write_text(text)
    with gzip.open(tmp_path / "enwiki-20190901-pages-articles-multistream2.xml-p1p9.gz", "wt") as f:
        f.write(text)
    with bz2.open(tmp_path / "enwiki-20190901-pages-articles-multistream3.xml-p1p9.bz2", "wt") as f:
        f.write(text)
    rows = xml_dump.read_article_dump(spark, str(tmp_path))
    by_file = {}
    for r in rows.collect():
        by_file.setdefault(r.file_name, []).append(r.page_xml)
    assert len(by_file) == 3 and all(len(v) == 4 for v in by_file.values())
    arts = art.articles(art.content_pages(rows, None)).collect()
    assert sorted((r.entity_id, r.entity_title) for r in arts) == [(1, "Alpha"), (4, "Beta")]
    only_bz2 = xml_dump.read_dump_shards(spark, str(tmp_path), "articles")
    assert {r.file_name for r in only_bz2.collect()} == {"enwiki-20190901-pages-articles-multistream3.xml-p1p9.bz2"}


def test_history_dump_explodes_revisions(spark, tmp_path):
    page = ("  <page>\n    <title>Alpha</title>\n    <ns>0</ns>\n    <id>1</id>\n"
            "    <revision><id>10</id><timestamp>2019-08-01T00:00:00Z</timestamp>"
            "<contributor><username>CleanBot</username><id>5</id></contributor><comment>Reverted edits</comment>"
            "<text bytes=\"12\" /></revision>\n"
            "    <revision><id>11</id><parentid>10</parentid><timestamp>2019-08-02T00:00:00Z</timestamp>"
            "<minor /><contributor><ip>10.0.0.1</ip></contributor><comment deleted=\"deleted\" /><text bytes=\"14\" />"
            "</revision>\n  </page>\n")
    name = "enwiki-20190901-stub-meta-history1.xml.gz"
    with gzip.open(tmp_path / name, "wt") as f:
        f.write(HEADER + page + "</mediawiki>\n")
    rows = sorted(xml_dump.read_dump_shards(spark, str(tmp_path), "history").collect(), key=lambda r: r.rev_id)
    assert [(r.rev_id, r.page_id, r.parent_id, r.contributor.username, r.contributor.ip, r.comment._VALUE,
             r.comment._deleted, r.text_bytes, r.minor, r.file_name) for r in rows] == [
        (10, 1, None, "CleanBot", None, "Reverted edits", None, 12, False, name),
        (11, 1, 10, None, "10.0.0.1", None, "deleted", 14, True, name)]


def test_nested_and_flat_page_totals_agree(spark, tmp_path):
    from pyspark.sql import functions as F

    from editwars.operators import history as hist
    from editwars.sources.page_xml import XML_OPTIONS

    revs = "".join(
        f"<revision><id>{i}</id><timestamp>20{10 + i % 9:02d}-0{1 + i % 8}-01T00:00:00Z</timestamp>"
        f"<contributor><username>{'Bot' if i % 3 else 'Ann'}{i}</username></contributor>"
        f"<comment>{'revert the revert' if i % 4 == 0 else 'edit'}</comment><text bytes=\"1\" /></revision>"
        for i in range(1, 30))
    old = "<revision><id>99</id><timestamp>2001-05-01T00:00:00Z</timestamp><comment>revert</comment></revision>"
    page = f"  <page>\n    <title>Alpha</title>\n    <ns>0</ns>\n    <id>1</id>\n    {revs}{old}\n  </page>\n"
    talk = "  <page><title>Talk:A</title><ns>1</ns><id>2</id><revision><id>5</id>" \
           "<timestamp>2015-01-01T00:00:00Z</timestamp><comment>revert</comment></revision></page>\n"
    (tmp_path / "enwiki-20190901-stub-meta-history1.xml").write_text(HEADER + page + talk + "</mediawiki>\n")
    flat = hist.page_totals(hist.kept_edits(xml_dump.read_history_dump(spark, str(tmp_path)))).collect()
    recs = xml_dump.read_page_records(spark, str(tmp_path))
    body = F.regexp_extract(F.col("page_xml"), r"(?s)(<page>.*</page>)", 1)
    pages = recs.select(F.from_xml(body, xml_dump.HISTORY_PAGE_XML, XML_OPTIONS).alias("page"))
    nested = hist.nested_page_totals(pages).collect()
    assert [(r.entity_id, r.reverts, r.bots, r.nofedits) for r in nested] == \
        [(r.entity_id, r.reverts, r.bots, r.nofedits) for r in flat]
    assert flat[0].nofedits == 29
