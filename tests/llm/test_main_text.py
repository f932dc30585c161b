"""Articles taken out of made-up pages of known content."""

from __future__ import annotations

import html as html_library
import re

import pytest

from kestrel.llm.main_text import extract_main_text, extract_text, page_articles

FIRST = "The river rose in the night, and by noon the lower fields were under water."
SECOND = "Nobody was hurt, said the mayor, but the old bridge will stay closed until spring."


@pytest.mark.parametrize(
    "page, expected",
    [
        (None, []), ("", []), ("plain words", ["plain words"]), ("<p>Ti.", ["Ti."]), ("<html><nav>Home</nav></html>", []),
        (f"<article><h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p></article>", ["Flood", FIRST, SECOND]),
        (f"<body><header>Site</header><div class='menu'><a href=/>Home</a></div><div><p>{FIRST}<p>{SECOND}</div>"
         "<div id=sidebar>Most read</div><form>Mail <input></form><div class='post-comments'><p>First, as ever!</p></div>",
         [FIRST, SECOND]),
        (f"<div><div><p>{FIRST}</p></div><div><p>{SECOND}</p></div></div><div><a>One, two</a> <a>Three, four, five</a></div>", [FIRST, SECOND]),
        (f"<article><p>a &amp; b&nbsp;&lt;c&gt; &#233;&eacute; &am<br>d\n\t e<!-- no --><script>var t='</p>';</script></p><p>{FIRST}",
         ["a & b <c> éé &am d e", FIRST]),
        (f"<article><p><b>Bold start.<br><p>{FIRST}</p><ul><li>one<li>two</ul><p>x</article><footer>end", ["Bold start.", FIRST, "one", "two", "x"]),
        (f"<article><section><p>{FIRST}</p></section><section><p>short</p></section></article>", [FIRST, "short"]),
        (f"<body><h1>Flood</h1><div>{f'<p>{FIRST}</p>' * 9}</div><h2><a href=#end>After</a></h2><div><p>Short end.</p></div>"
         "<div><a>One</a> <a>Two</a></div>", ["Flood", *[FIRST] * 9, "After", "Short end."]),
        (f"<body><form id=page><div><p>{FIRST}</p><p>{SECOND}</p></div></form><form>Your mail <input></form>", [FIRST, SECOND]),
        (f"<form><article><p>{FIRST}</p><form-like></article></form>", [FIRST]), ("<form>Name <input> Password <input></form>", []),
        *[(f"<body><div class='{name}'><p>{FIRST}</p></div><p>{SECOND}</p>", [FIRST, SECOND])
          for name in ("ad-free", "share-price", "alert-history", "notice-period", "page-with-sidebar")],
        *[(f"<body><div><p>{FIRST}</p><p>{SECOND}</p><div class='{name}'><p>{SECOND} {FIRST * 9}</p></div></div>", [FIRST, SECOND])
          for name in ("commentlist", "user-comments-list", "commentList", "comment-body", "sidebar-left", "related-posts", "ad_slot_2")],
        (f"<div class='newsletter'><h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p></div>", ["Flood", FIRST, SECOND]),
        (f"<main><article><p>{FIRST}</p></article><article><p>{SECOND}</p></article></main>", [FIRST, SECOND]),
        (f"<article><p>{FIRST}</p><ul><li><a>Home</a><li><a>News</a><li><a>About us</a></ul><p><a>Anna</a>, <a>Bo</a> and <a>Cy</a> saw it.</p>"
         f"<p>{SECOND}<span class=advert>Buy <span>now</span> or never!</span> End.</p></article>", [FIRST, "Anna, Bo and Cy saw it.", f"{SECOND} End."]),
        (f"<article><p><span class=ad>Buy!<p>{FIRST}</p><pre>x <span class=comment># one</span></pre></article>", [FIRST, "x # one"]),
        (f"<article><header class=entry-header><h1>Flood</h1><p>By A. Person</p></header><p>{FIRST}</p></article>", ["Flood", FIRST]),
        (f"<p>{FIRST}" + "<a " * 100_000, [FIRST]), (f"<p>{FIRST}</p>a < b <!-- " + "<!--" * 100_000, [FIRST, "a < b"]),
        (f"<article>{'<div>' * 20_000}<p>{FIRST}</p>", [FIRST]),
        (f"<article><p>{'long, ' * 50_000}</p></article>", [("long, " * 50_000).strip()]),
    ],
)
def test_known_pages(page, expected):
    assert extract_text(page) == "\n\n".join(expected)


def test_rows_and_columns_are_kept(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "<p>Words.</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted(extract_main_text(pages).collect())
    assert [(r.page_id, r.text) for r in got] == [(1, ""), (1, ""), (2, "Words.")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_articles_of_the_test_tables(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    for r in page_articles(spark, f"{data_root}/sf0.001").collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id] or "", re.S)
        inner = re.sub(r"<footer.*", "", article[1], flags=re.S) if article else ""
        parts = [re.sub(r"<[^>]*>", " ", p) for p in re.split(r"</?(?:p|h1)>", inner)]
        expected = [" ".join(html_library.unescape(p).split()) for p in parts]
        assert r.text == "\n\n".join(p for p in expected if p)
        assert r.n_chars == len(r.text)
