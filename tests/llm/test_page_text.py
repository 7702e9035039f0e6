"""Main text of web pages. All pages here are made up for the test, some with deliberately broken markup."""

from __future__ import annotations

import itertools
import random
import re
from html import unescape

import pytest

from punchcard.llm import page_text, queries
from punchcard.llm.page_text import START_WEIGHTS, main_text, minimum_cut

LONG = "A paragraph of the story that runs on for a while, as they do."
PAGES = {
    "parts of an article": (
        f"""<body><div class="cookie-notice"><p>{LONG}</p></div><header><h1>Site</h1></header><nav><a href=x>Home</a></nav><main>
        <article><header><h1>Head</h1></header><p>{LONG}</p><div class="ad">Buy  this now.</div><p>Short &amp; sweet<br>line.</p>
        <aside><p>{LONG}</p></aside><ul><li>one</li><li><a href=y>two</a></li></ul><script>var a = "</p>";</script>
        <section id="comments"><article class="comment"><p>{LONG}</p></article></section></article></main><footer>&copy;</footer>""",
        f"Head\n\n{LONG}\n\nShort & sweet line.\n\none\n\ntwo",
    ),
    "no hints": (
        f"""<div><a href=1>Home</a> <a href=2>News</a></div><div><h1>Head</h1><div>{LONG}</div><div>Yes.</div><div>{LONG}</div></div>
        <div><a href=4>Imprint</a> | <a href=5>Contact</a></div>""",
        f"Head\n\n{LONG}\n\nYes.\n\n{LONG}",
    ),
    "form around the page": (f"<form><h1>Head</h1><p>{LONG}</p></form><form><label>Search</label></form>", f"Head\n\n{LONG}"),
    "layout class": (f'<div class="sidebar-right"><h1>Head</h1><p>{LONG}</p><div class=sidebar><p>{LONG}</p></div></div>', f"Head\n\n{LONG}"),
    "broken tags": (f"<article><p>{LONG}<p title='a>b'>b < c<b", f"{LONG}\n\nb < c"),
    "no tags": ("just text &eacute;", "just text é"),
    "empty": ("", ""), "missing": (None, ""), "boilerplate alone": ("<nav><li><a href=x>Home</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html, START_WEIGHTS) == expected


def test_minimum_cut_against_all_divisions():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 8)
        gains = [rng.randint(-9, 9) for _ in range(n)]
        ties = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 6)) for _ in range(rng.randint(0, 14))]
        ties = [t for t in ties if t[0] != t[1]]

        def lost(kept, gains=gains, ties=ties):
            return sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gains, kept)) + sum(s for a, b, s in ties if kept[a] != kept[b])

        assert lost(minimum_cut(gains, ties)) == min(map(lost, itertools.product([False, True], repeat=n)))


def test_stored_pages(spark, small):
    """The stored pages name their article, so a pattern can find its blocks."""
    expected = {}
    for r in spark.read.parquet(f"{small}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", r.html)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        expected[r.page_id] = "\n\n".join(filter(None, blocks))
    got = queries.main_texts_of_pages(spark, small).collect()
    assert {r.page_id: r.text for r in got} == expected and all(r.n_chars == len(r.text) for r in got)


def test_odd_pages(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "u", f"<p>{LONG}", "x"), (2, "u", "<div>" * 50_000 + "</p>" * 50_000 + LONG, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.text) for r in page_text.page_texts(pages).collect())
    assert found == [(0, LONG), (1, ""), (1, ""), (2, LONG)]
    assert page_text.page_texts(pages.limit(0)).count() == 0
