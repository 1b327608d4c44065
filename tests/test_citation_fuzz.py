"""Citation extraction on random wikitext, checked against the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editwars.functions import wikitext as wt
from editwars.operators import articles as art
from tests.test_articles_brute_force import CATEGORY, CITATION, COMMENT, strip

# Made-up wikitext fragments, including malformed and tricky ones.
PARAMS = st.sampled_from(["url=https://a.example/p", " url = http://B.example:8080/x ", "URL=http://c.example",
                          "title=One", "title= Two words ", "title=[[A|B]]", "title=", "url=//proto.example/q",
                          "url=https://arc.example/2019/http://d.example/", "positional", "access-date=1 May",
                          "title=Über São", "url=ftp://e.example", "title=x=y"])
TEMPLATE = st.tuples(st.sampled_from(["cite web", "Cite news", " cite book\n", "dead link", "citation"]),
                     st.lists(PARAMS, max_size=4)).map(lambda t: "|".join([t[0], *t[1]]))
REF_OPEN = st.sampled_from(["<ref>", '<ref name="n">', "<ref name=n >", "<ref/>", '<ref name="n"/>', "<ref >"])
FRAGMENT = st.one_of(
    st.tuples(REF_OPEN, TEMPLATE).map(lambda t: f"{t[0]}{{{{{t[1]}}}}}</ref>"),
    TEMPLATE.map(lambda b: f"<ref>{{{{{b}<br>}}}}</ref>"),
    TEMPLATE.map(lambda b: f"<!-- <ref>{{{{{b}}}}}</ref> -->"),
    TEMPLATE.map(lambda b: f"<!--\n<ref>{{{{{b}}}}}</ref>\n-->"),
    st.sampled_from(["plain text ", "\n", "[[Category:X|k]]", "<ref>plain</ref>", "{{infobox film}}", "<!-- note -->",
                     "[[Link|shown]]", " <ref> {{cite web|url=http://z.example}}</ref>"]),
)


def python_citations(text):
    out = []
    for body in CITATION.findall(COMMENT.sub("", text)):
        pieces = body.split("|")
        params = {}
        for p in pieces[1:]:
            if "=" in p:
                k, v = p.split("=", 1)
                params[strip(k)] = strip(v)
        url = params.get("url", "")
        host = url.rsplit("://", 1)[1].split("/", 1)[0] if "://" in url else None
        out.append((strip(pieces[0]).lower(), strip(pieces[0]), url, params.get("title"), host))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FRAGMENT, max_size=8).map("".join), min_size=1, max_size=8))
def test_random_wikitext(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "entity_id long, text string")
    content = df.select("entity_id", wt.citation_bodies(F.col("text")).alias("citation_bodies"))
    got = sorted((r.entity_id, r.pos, r.template, r.template_original, r.url, r.title, r.host)
                 for r in art.citations(content).collect())
    expected = sorted((i, pos, *c) for i, t in enumerate(texts) for pos, c in enumerate(python_citations(t)))
    assert got == expected
    cats = {r.entity_id: r.c for r in df.select("entity_id", wt.extract_categories(F.col("text")).alias("c")).collect()}
    assert cats == {i: CATEGORY.findall(t) for i, t in enumerate(texts)}
