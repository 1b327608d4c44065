"""Articles and citations checked against a plain-Python version that parses
each page with ElementTree and applies the extraction rules with ``re``."""

import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from editwars.operators import articles as art
from editwars.sources.tables import article_xml

# Unicode white space, as the extraction rules use it.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
CATEGORY = re.compile(r"\[\[Category:([^\r\n][^\]]*)")
INFOBOX = re.compile(r"\{\{infobox[" + WS + r"]([^\W]+)")
COMMENT = re.compile(r"<!--[^\n]*?-->")
CITATION = re.compile(r"<ref(?:[^>]*[^>/])?>\{\{([^<]*)\}\}</ref")


def strip(s):
    return s.strip(WS)


def page_of(xml):
    start, end = xml.find("<page>"), xml.rfind("</page>")
    if start < 0 or end < 0 or end < start:
        return None
    body = xml[start:end + 7]
    if body.count("<page>") != 1 or body.count("</page>") != 1:
        return None
    try:
        el = ET.fromstring(body)
        return el, int(el.findtext("id").strip())
    except (ET.ParseError, ValueError, AttributeError):
        return None


def brute_force(rows):
    best = {}
    for file_name, xml in rows:
        if "-20190901-pages-articles-multistream" not in file_name:
            continue
        got = page_of(xml)
        if got is None:
            continue
        el, pid = got
        rev = el.findall("revision")[-1]
        ts = rev.findtext("timestamp")
        key = (ts or "", int(rev.findtext("id")))
        text_el = rev.find("text")
        text = text_el.text if text_el is not None else None
        rec = (key, el.findtext("title"), int(el.findtext("ns")), el.find("redirect") is not None, text or "")
        if pid not in best or key > best[pid][0]:
            best[pid] = rec
    arts, cits = {}, {}
    for pid, (key, title, ns, redirect, text) in best.items():
        if ns != 0 or redirect or not text:
            continue
        arts[pid] = (title, len(text), CATEGORY.findall(text), [m for m in INFOBOX.findall(text)])
        for pos, body in enumerate(CITATION.findall(COMMENT.sub("", text))):
            pieces = body.split("|")
            params = {}
            for p in pieces[1:]:
                if "=" in p:
                    k, v = p.split("=", 1)
                    params[strip(k)] = strip(v)
            url = params.get("url", "")
            host = url.rsplit("://", 1)[1].split("/", 1)[0] if "://" in url else None
            cits[(pid, pos)] = (strip(pieces[0]).lower(), url, params.get("title"), host)
    return arts, cits


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_articles_and_citations(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    raw = pd.read_parquet(os.path.join(path, "article_xml.parquet"))
    arts, cits = brute_force(zip(raw.file_name, raw.page_xml))
    content = art.content_pages(article_xml(spark, path))
    got_arts = {r.entity_id: (r.entity_title, r.len_text, r.categories, r.infoboxes)
                for r in art.articles(content).collect()}
    got_cits = {(r.entity_id, r.pos): (r.template, r.url, r.title, r.host) for r in art.citations(content).collect()}
    assert got_arts == arts
    assert got_cits == cits
