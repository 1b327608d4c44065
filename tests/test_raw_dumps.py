"""Raw dump files against Python's own XML parser, and one made-up dump packed in many ways."""

import bz2
import gzip
import os
import random
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import duckdb
import pytest

from editwars import schemas
from editwars.plans import raw_dumps
from editwars.sources import dump_streams
from tests.builders import page_xml

HISTORY, ARTICLES = "enwiki-20190901-stub-meta-history1.xml", "enwiki-20190901-pages-articles-multistream1.xml-p1p9"


def whole(text):
    return text if text and text.strip() else None


def plain_revisions(name, text):
    """Rows of one unpacked file by ElementTree, without kind and file name."""
    rows = set()
    for page in ElementTree.fromstring(text).findall("{*}page"):
        for rev in page.findall("{*}revision"):
            rows.add((int(page.findtext("{*}id")), page.findtext("{*}title"), int(page.findtext("{*}ns")), page.find("{*}redirect") is not None,
                      int(rev.findtext("{*}id")), datetime.fromisoformat(rev.findtext("{*}timestamp")).replace(tzinfo=None),
                      rev.findtext("{*}contributor/{*}username"), whole(rev.findtext("{*}comment")),
                      None if "history" in name else whole(rev.findtext("{*}text"))))
    return rows


def by_file(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["file_name"]].append(tuple(r)[2:])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_equals_a_plain_parser(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    files = defaultdict(bytes)
    for name, content in duckdb.sql(f"select file_name, content from '{source}/dump_streams.parquet' order by file_name, stream_offset").fetchall():
        files[name] += content
    got = by_file(raw_dumps.xml_dump_ingest(spark, source).collect())
    assert set(got) == {n for n in files if any(k in n for k in dump_streams.KINDS.values())}
    for name, rows in got.items():
        raw = files[name]
        text = gzip.decompress(raw) if name.endswith(".gz") else bz2.decompress(raw) if name.endswith(".bz2") else raw
        assert len(rows) == len(set(rows)) and set(rows) == plain_revisions(name, text.decode())


def made_up_dump():
    """A dump with a page of many revisions, a page without any, odd texts and a page written twice (all made up)."""
    many = "".join(f"<revision><id>{i}</id><timestamp>2015-01-0{1 + i % 9}T00:00:00Z</timestamp><contributor><username>Ann é {i}</username></contributor>"
                   f"<comment>{'revert ' * (i % 3)}</comment><text bytes=\"1\">t {i} &lt;page&gt; &lt;/revision&gt;</text></revision>" for i in range(60))
    pages = [page_xml(1, "Alpha", "{{Infobox film}} <ref>a</ref>\n  spaced  "),
             f"<page><title>Many</title><ns>0</ns><id>7</id>{many}</page>", "<page><title>None</title><ns>0</ns><id>8</id></page>",
             page_xml(2, "R", "#REDIRECT [[Alpha]]", redirect="Alpha"), page_xml(3, "Ünïcode 世界", "日本語 🙂"), page_xml(3, "Ünïcode 世界", "日本語 🙂"),
             page_xml(4, "Blank", " \n "), page_xml(5, "Gone", "x", deleted_text=True)]
    return "<mediawiki><siteinfo><sitename>Made up</sitename></siteinfo>\n" + "".join(pages) + "</mediawiki>\n"


@pytest.mark.parametrize("history", [True, False])
def test_packing_changes_nothing(spark, history):
    text = made_up_dump()
    raw, base, draw = text.encode(), HISTORY if history else ARTICLES, random.Random(6)
    rows = []

    def add(tag, ending, cuts, pack):
        offset = 0
        for a, b in zip([0, *cuts], [*cuts, len(raw)]):
            content = pack(raw[a:b])
            rows.append((len(rows), f"{tag}-{base}{ending}", offset, content))
            offset += len(content)

    for ending, pack in (("", bytes), (".gz", gzip.compress), (".bz2", bz2.compress)):
        add("one", ending, [], pack)
        add("two", ending, [len(raw) // 2], pack)
        add("many", ending, sorted(draw.sample(range(1, len(raw)), 300)), pack)
    # Borders within every kind of tag.
    for tag in ("<page>", "<revision>", "</revision>", "</page>"):
        at = raw.index(tag.encode(), len(raw) // 5)
        add(f"in {tag.strip('</>')} {at}", "", [at + 3], bytes)
    rows.append((len(rows), f"members-{base}.gz", 0, b"".join(gzip.compress(raw[i:i + 999]) for i in range(0, len(raw), 999))))
    streams = spark.createDataFrame(rows, schemas.DUMP_STREAMS).repartition(5)
    path = f"{spark.sparkContext.getCheckpointDir()}/packings-{history}"
    got = by_file(dump_streams.without_repeats(dump_streams.store_revisions(streams, path)).collect())
    expected = plain_revisions(base, text)
    assert len(expected) == 65 and len(got) == len({r[1] for r in rows})
    for name, found in got.items():
        assert len(found) == len(expected) and set(found) == expected, name


def test_unfinished_stream_is_an_error():
    for name, packed in (("a.gz", gzip.compress(b"text" * 99)), ("a.bz2", bz2.compress(b"text" * 99))):
        assert b"".join(dump_streams.unpacked(name, packed)) == b"text" * 99
        with pytest.raises(EOFError):
            list(dump_streams.unpacked(name, packed[:-9]))


def test_both_routes_to_page_totals_agree(spark, data_dir):
    rows = raw_dumps.history_dump_from_xml_totals(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows and all(r["agrees"] and r["nofedits"] > 0 for r in rows)


def test_report_follows_its_parameters(spark, tmp_path):
    # Made-up articles and edits: two articles of one infobox type, and files of another dump date.
    pages = [page_xml(1, "A", "{{Infobox film}}[[Category:Films|A]]<!-- \n<ref>{{cite web|url=https://no.example}}</ref> -->"
                              "<ref>{{cite web|url=https://yes.example/1}}</ref><ref>{{cite web|url=https://yes.example/2}}</ref>"),
             page_xml(2, "B", "{{infobox film}}{{infobox film}}"), page_xml(3, "No edits", "{{infobox ship}}")]
    edits = [(1, "2010", "Revert"), (1, "2011", "undo undo"), (1, "2012", "revert revert"), (2, "2012", "x"), (2, "2001", "revert")]
    history = "".join(f"<page><title>P{p}</title><ns>0</ns><id>{p}</id><revision><id>{i}</id><timestamp>{year}-05-01T00:00:00Z</timestamp>"
                      f"<comment>{comment}</comment></revision></page>" for i, (p, year, comment) in enumerate(edits))
    files = [(f"{ARTICLES}.bz2", bz2.compress("".join(pages).encode())), (f"{HISTORY}.gz", gzip.compress(history.encode())),
             (ARTICLES.replace("0901", "0801"), page_xml(9, "Old", "{{infobox old}}").encode())]
    spark.createDataFrame([(i, n, 0, c) for i, (n, c) in enumerate(files)], schemas.DUMP_STREAMS).write.parquet(str(tmp_path / "dump_streams.parquet"))

    def report(**parameters):
        return {(r["kind"], r["value"]): (r["count"], r["reverts_av"], r["ratio_av"])
                for r in raw_dumps.raw_dump_conflict_report(spark, str(tmp_path), **parameters).collect()}

    assert report() == {("infobox", "film"): (2, 1.5, 0.5), ("category", "Films"): (1, 3.0, 1.0), ("host", "yes.example"): (2, 3.0, 1.0)}
    assert report(revert_word="undo")[("host", "yes.example")] == (2, 2.0, pytest.approx(2 / 3))
    assert report(since="2011-12-31 00:00:00")[("host", "yes.example")] == (2, 2.0, 2.0)
    assert report(dump_date="20190801") == {}
