"""Golden cases for the extraction rules and page parsing."""

import pytest
from pyspark.sql import functions as F

from editwars.functions import text as tx
from editwars.functions import wikitext as wt
from editwars.operators import articles as art
from editwars.sources.page_xml import parse_pages
from tests.builders import page_xml

CITATION_CASES = [
    ("<ref>{{Cite web |url=https://a.example/x?q=1 |title= One }}</ref>",
     [("cite web", "https://a.example/x?q=1", "One", "a.example")]),
    ('<ref name="n">{{cite book|title=Two}}</ref>', [("cite book", "", "Two", None)]),
    ('<ref name="n"/>', []),
    ("<ref>plain</ref>", []),
    ("<ref> {{cite web|url=http://a.example}}</ref>", []),
    ("<ref>{{cite web|title=x<br>y}}</ref>", []),
    ("<!-- <ref>{{cite web|title=Gone}}</ref> -->", []),
    ("<!--\n<ref>{{cite web|title=Kept}}</ref>\n-->", [("cite web", "", "Kept", None)]),
    ("<ref>{{cite web|title=Old|title=New}}</ref>", [("cite web", "", "New", None)]),
    ("<ref>{{cite web|title=[[A|B]]}}</ref>", [("cite web", "", "[[A", None)]),
    ("<ref>{{cite web|URL=http://a.example}}</ref>", [("cite web", "", None, None)]),
    ("<ref>{{cite web|url=//a.example/p}}</ref>", [("cite web", "//a.example/p", None, None)]),
    ("<ref>{{dead link}}</ref>", [("dead link", "", None, None)]),
    ("<ref>{{cite web\n|url=https://arc.example/2019/http://B.example:80/p\n}}</ref>",
     [("cite web", "https://arc.example/2019/http://B.example:80/p", None, "B.example:80")]),
    ("<ref>{{cite web|url=http://x.example|positional|title=T}}</ref><ref>{{cite news|url=ftp://y.example}}</ref>",
     [("cite web", "http://x.example", "T", "x.example"), ("cite news", "ftp://y.example", None, "y.example")]),
]


@pytest.mark.parametrize("text,expected", CITATION_CASES)
def test_citation_rules(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "entity_id long, text string")
    content = df.select("entity_id", wt.citation_bodies(F.col("text")).alias("citation_bodies"))
    rows = art.citations(content).orderBy("pos").collect()
    assert [(r.template, r.url, r.title, r.host) for r in rows] == expected
    assert [r.pos for r in rows] == list(range(len(expected)))


def test_categories_and_infoboxes(spark):
    text = ("[[Category:A|key]][[category:b]]<!--[[Category:C]]-->"
            "{{infobox musical artist}}{{Infobox person}}{{infobox  film}}{{infobox café}}")
    row = spark.createDataFrame([(text,)], "t string").select(
        wt.extract_categories(F.col("t")).alias("c"), wt.extract_infoboxes(F.col("t")).alias("i"),
        wt.article_length(F.col("t")).alias("n")).first()
    assert row.c == ["A|key", "C"]
    assert row.i == ["musical", "café"]
    assert row.n == len(text)


def test_category_needs_a_first_character_that_is_not_a_line_break(spark):
    text = "[[Category:\nX]] [[Category:Y]] [[Category:Z"
    row = spark.createDataFrame([(text,)], "t string").select(wt.extract_categories(F.col("t")).alias("c")).first()
    assert row.c == ["Y", "Z"]


def test_revert_and_bot_counts(spark):
    rows = [("Revert the revert", "Abbott"), ("Undid revision 4", "BotRobot"), (None, None),
            ("REVERTED edits by X", "Talbot"), ("révert", "cleanbot bot")]
    df = spark.createDataFrame(rows, "c string, u string")
    out = df.select(wt.revert_count(F.col("c")).alias("r"), wt.bot_count(F.col("u")).alias("b")).collect()
    assert [(r.r, r.b) for r in out] == [(2, 1), (0, 2), (0, 0), (1, 1), (0, 2)]


def test_title_tokens_and_host_words(spark):
    df = spark.createDataFrame([("Quill's Report 2019 abc1 São PAULO x",), (None,), ("2019",)], "t string")
    out = [r.k for r in df.select(tx.title_tokens(F.col("t")).alias("k")).collect()]
    assert out == [["quill", "report", "abc1", "são", "paulo"], None, []]
    words = spark.createDataFrame([("www.LedgerDaily.example",), (None,)], "h string") \
        .select(tx.host_words(F.col("h")).alias("w")).collect()
    assert [r.w for r in words] == [["www", "ledgerdaily", "example"], []]


def test_page_parsing_classifies_rows(spark):
    good = page_xml(7, "Alpha &amp; Beta", "text < here & there\n  ")
    header = '<mediawiki xmlns="x">\n  <siteinfo><sitename>S</sitename></siteinfo>\n' + page_xml(8, "H", "t")
    footer = page_xml(9, "F", "t") + "</mediawiki>\n"
    truncated = page_xml(10, "T", "some text")[:120]
    bad_id = page_xml(11, "I", "t").replace("<id>11</id>", "<id>eleven</id>")
    two = page_xml(12, "A", "t") + page_xml(13, "B", "t")
    # Tags in an XML comment or a CDATA section are no elements.
    noted = page_xml(14, "N", "t").replace("<revision>", "<!-- <page></page> --><revision>")
    quoted = page_xml(15, "Q", "x").replace(">x<", "><![CDATA[<page> <!-- kept -->]]><")
    rows = [("f", i, x) for i, x in enumerate([good, header, footer, truncated, bad_id, two, noted, quoted])]
    parsed = parse_pages(spark.createDataFrame(rows, "file_name string, stream_offset long, page_xml string"))
    reasons = [r.bad_reason for r in parsed.orderBy("stream_offset").collect()]
    assert reasons == [None, None, None, "malformed", "no_id", "malformed", None, None]
    assert parsed.where("stream_offset = 7").first().page.revision[0].text._VALUE == "<page> <!-- kept -->"
    versions = art.page_versions(spark.createDataFrame(rows[:3], "file_name string, stream_offset long, page_xml string"))
    first = versions.where("entity_id = 7").first()
    assert first.entity_title == "Alpha & Beta"
    assert first.len_text == len("text < here & there\n  ")


def test_content_pages_keep_latest_content_article(spark):
    cur = "enwiki-20190901-pages-articles-multistream1.xml-p1p9.bz2"
    rows = [
        (cur, 0, page_xml(1, "Old", "{{infobox a}} x", rev_id=10, when="2019-01-01T00:00:00Z")),
        (cur, 1, page_xml(1, "New", "{{infobox b}} y", rev_id=11, when="2019-02-01T00:00:00Z")),
        (cur, 2, page_xml(1, "New", "{{infobox b}} y", rev_id=11, when="2019-02-01T00:00:00Z")),
        (cur, 3, page_xml(2, "Talk:X", "t", ns=1)),
        (cur, 4, page_xml(3, "R", "#REDIRECT [[Q]]", redirect="Q")),
        (cur, 5, page_xml(4, "Empty", "")),
        (cur, 6, page_xml(5, "Deleted", "", deleted_text=True)),
        ("enwiki-20190801-pages-articles-multistream1.xml-p1p9.bz2", 7, page_xml(6, "Other dump", "z")),
    ]
    df = spark.createDataFrame(rows, "file_name string, stream_offset long, page_xml string")
    out = art.articles(art.content_pages(df)).collect()
    assert [(r.entity_id, r.entity_title, r.infoboxes) for r in out] == [(1, "New", ["b"])]


def test_optional_rules_for_real_dumps(spark):
    text = ("[[category:Low|k]][[Category:Up|key]]{{Infobox person}}{{infobox film}}"
            "<!--\n<ref>{{cite web|title=Hidden}}</ref>\n--><ref>{{cite web|title=Shown}}</ref>")
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(wt.extract_categories(F.col("t"), ignore_case=True, strip_sort_key=True).alias("c"),
                    wt.extract_infoboxes(F.col("t"), ignore_case=True).alias("i"),
                    wt.citation_bodies(F.col("t"), multiline_comments=True).alias("b")).first()
    assert row.c == ["Low", "Up"]
    assert row.i == ["person", "film"]
    assert row.b == ["cite web|title=Shown"]
