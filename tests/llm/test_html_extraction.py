"""Main-text extraction on small invented pages, and the minimum cut against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tickwork.llm import html_extraction as html

LONG = "The river rose again in spring, and the town moved its market to the upper square."
SECOND = "Nobody had asked the ferryman, who kept his own list of the flood years."

PAGES = {
    "article": f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Flood &amp; market</h1>"
               f"<p>{LONG}<br>Still.</p><p>Short.</p></article><footer>&copy; Town</footer></body></html>",
    "class names": f"<body class='has-sidebar'><div id=cookie-notice>We use cookies to make this page better, please accept them all.</div>"
                   f"<div class=menu><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div class='post-content'><h2>Flood &amp; market</h2>"
                   f"<p>{LONG} Still.<p>Short.</div><div class='sidebar'><p>{SECOND}</p></div></body>",
    "comments and forms": f"<main><article><header><h1>Flood &amp; market</h1></header><p>{LONG}\n  Still.</p><div class='ad-slot ads'>Buy boots now, they are cheap today.</div>"
                          f"<p>Short.</p><section id=comments><p>{SECOND}</p></section><form><p>Your name and your mail address, please.</p></form></article></main>",
    "broken": f"<article><h1>Flood &amp; market</h1><p><b>{LONG} <i>Still.<p>Short.</article><aside>{SECOND}</aside><!-- <p>{SECOND}</p> --><script>'<p>{SECOND}</p>'</script>",
    "no marks": f"<table><tr><td><a href=a>Home</a> <a href=b>News</a><td><p>Flood & market</p><p>{LONG} Still.</p><p>Short.</p></table>",
}


@pytest.mark.parametrize("name", PAGES)
def test_content_without_boilerplate(name):
    assert html.main_text(PAGES[name]) == f"Flood & market\n{LONG} Still.\nShort."


@pytest.mark.parametrize("inside", [
    '<h2 id="market-share">Market share</h2>', '<h2 id="search-for-survivors">Search for survivors</h2>', '<h3 id="comments">Comments</h3>',
    f'<section id="privacy"><p>{SECOND}</p></section>', f'<section id="cookie-notice-2019"><h2 id="cookies">Cookies</h2><p>{SECOND}</p></section>',
    f'<div class="story-share-index"><p>{SECOND}</p></div>',
    '<h2 id="sources">Sources</h2><ul><li><a href="a">Flood records of the upper valley</a></li><li><a href="b">Market rolls, 1890</a></li></ul>',
    f"<![foo[ x ]]><p>{SECOND}</p>", f"<![if IE]><p>{SECOND}</p><![endif]>", f"<![>{SECOND}", f'<p>{SECOND} <span class="promo">Sale.</span></p>'])
def test_article_parts_stay(inside):
    text = html.main_text(f"<nav><a href=x>Home</a></nav><article><h1>Flood</h1><p>{LONG}</p>{inside}<p>{LONG}</p></article>")
    lines = text.split("\n")
    assert lines[:2] == ["Flood", LONG] and lines[-1] == LONG
    words = re.sub("<[^>]*>", " ", inside.replace("[ x ]]>", ">")).split()
    assert " ".join(lines[2:-1]).split() == words


@pytest.mark.parametrize("inside", [
    '<p><span class="advert">Buy boots now.</span></p>', f'<div class="related-links"><p>{SECOND}</p></div>', f'<div class="ad-slot"><p>{SECOND}</p></div>',
    f'<section id="comments"><p>{SECOND}</p></section>', f'<div class="newsletter signup-box"><p>{SECOND}</p></div>', "<![", "<![foo[", "<![endif]>"])
def test_article_boilerplate_goes(inside):
    assert html.main_text(f"<article><h1>Flood</h1><p>{LONG}</p>{inside}") == f"Flood\n{LONG}"


def test_pages_table(spark):
    rows = [(1, "u", PAGES["article"], "x"), (1, "u", PAGES["article"], "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<nav>a</nav>", "x"),
            (4, "u", "<article>" + "<div>" * 3000 + f"<p>{LONG}</p>" * 2000, "x"), (5, "u", "<<p>&#0;&bogus; <!", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html.extract_main_text(pages).collect()
    assert len(found) == len(rows)
    assert all(row.n_chars == len(row.text) for row in found)
    assert {row.page_id: row.text for row in found}[2] == ""
    assert {row.page_id: row.text for row in found}[4] == "\n".join([LONG] * 2000)
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_minimum_cut_equals_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        size = rng.randrange(1, 8)
        source, sink = ([rng.random() * 3 for _ in range(size)] for _ in range(2))
        ties = [(i, j, rng.random() * 2) for i, j in itertools.combinations(range(size), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(sink[i] if kept else source[i] for i, kept in enumerate(side))
                    + sum(tie for i, j, tie in ties if side[i] != side[j]))

        best = min(map(cost, itertools.product([True, False], repeat=size)))
        assert cost(html.minimum_cut(source, sink, ties)) == pytest.approx(best)
