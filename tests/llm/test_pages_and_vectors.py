"""Page text, vector duplicates and connected components on small made-up rows."""

import math
import random
import time

from editwars.llm.components import components
from editwars.llm.embeddings import near_duplicates
from editwars.llm.htmltext import extract_pages, main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><h1>Head&amp;line</h1><script>if (a<b) {}</script><p>First <b>bold</b>ly&nbsp;said.<p>Second<br>line.
<ul><li>one<li>two</ul><form><input name=q>Search</form><aside>More</aside>
<section id="comments"><p>Nice post!</p></section></main><div class=sidebar>Links</div><footer>&copy; us</footer>"""


def test_main_text_leaves_furniture_out():
    assert main_text(PAGE) == "Head&line First boldly said. Second line. one two"


def test_marked_elements_around_the_article_stay():
    story = "<p>" + "A long story about rivers. " * 9 + "</p>"
    text = " ".join(("A long story about rivers. " * 9).split())
    menu = "<div class=menu><a href=/>Home</a></div>"
    for page in (f'<div class="content has-sidebar">{menu}{story}<div class=sidebar>Links</div></div>',
                 f'<form id="aspnetForm">{menu}<div>{story}</div><form>Search</form></form>',
                 f'<body class="comments-open">{menu}{story}</body>'):
        assert main_text(page) == text
    for page in (f'{menu}<article><header class="entry-header"><h1>Rivers</h1></header>{story}</article>',
                 f'<article><header class="entry-header"><h2><a href=/r>Rivers</a></h2></header>{story}</article>',
                 f'<header><h1>Site</h1></header><main><div class="banner"><h1>Rivers</h1></div>{story}</main>'):
        assert main_text(page) == "Rivers " + text
    replies = f'<div id="comments">{"<p>I like rivers a lot more than you do.</p>" * 40}</div>'
    assert main_text(f"<main>{story}{replies}</main>") == text
    assert main_text(f"<div class=ad>{story}</div><article><h1>Rivers</h1><p>Short.</article>") == "Rivers Short."


def test_quotes_that_open_no_value():
    assert main_text('<article><p class="a"">First one. <p title=Don\'t>Second one. <p>It\'s third.</article>') == "First one. Second one. It's third."
    assert main_text('<article><p title="a > b" data-x = \'c > d\'>Kept</article>') == "Kept"


def test_deep_pages_take_no_longer_per_element():
    for tag in ("<div>", "<p>", "<div class=ad>", "<span>", "<ul><li>"):
        start = time.monotonic()
        assert main_text(tag * 20_000 + "deep" + "</div>" * 20_000) in ("deep", "")
        assert time.monotonic() - start < 3


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>unclosed <b>tags", "<div>" * 3000 + "deep", "<!-- only a comment", "a < b"]
    rows = extract_pages(spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    texts = [r["text"] for r in rows.orderBy("page_id").collect()]
    assert texts == ["", "", "plain text", "unclosed tags", "deep", "", "a < b"]


def test_vectors_match_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(120):
        base = [draw.gauss(0, 1) for _ in range(8)] if i % 4 == 0 else [v + draw.gauss(0, 0.25) for v in rows[-1][1]]
        rows.append((i, base, i % 40 // 20))
    rows += [(200, rows[0][1], 0), (201, [2 * v for v in rows[0][1]], 0), (202, None, 0), (203, [0.0] * 8, 0), (204, rows[0][1], None),
             (205, [math.nan] * 8, 0), (206, [None] + [1.0] * 7, 0), (207, [1.0], 0), (208, [], 1)]
    usable = {i: v for i, v, label in rows if i <= 201}
    label = {i: k for i, _, k in rows}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    links = {i: {j for j in usable if i in usable and j != i and label[i] == label[j] and cosine(usable[i], usable[j]) >= 0.93} for i in label}
    group = {i: i for i in label}
    for _ in label:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in label}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(df, tile=16).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in label}
    assert near_duplicates(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0), (4, [1.0], 0), (5, [5.0], 0), (6, [-1.0], 0)]
    rows += [(10 + i, [1.0, i / 100, 0.0, 0.5], 0) for i in range(9)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
           near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), **{10 + i: (8, 10) for i in range(9)}}


def test_components_of_a_chain_a_hub_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (300, 299), (300, 299)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}
