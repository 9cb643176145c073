"""Main text of made-up web pages."""

import time

import pytest
from pyspark.sql import functions as F

from llm.html_extract import SMOOTH, cut, extract_text, main_text

LONG = "A paragraph of the article that goes on for quite a few words, as such texts do."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<", ""), ("<p", ""), ("<!-- open", ""), ("<script>var a = '<p>';", ""),
    (f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Of.<p>a &lt;b&gt;\n &amp;nbsp;</article><footer>(c)</footer>",
     f"Title\n{LONG}\nOf.\na <b> &nbsp;"),
    (f"<header><h1>Site</h1></header><div class=wrap><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
     f"<div class='left sidebar'><p>{LONG}</p></div><div id=comments><p>{LONG}</p></div><form><p>{LONG}</p></form>",
     f"Title\n{LONG}\nShort.\n{LONG}"),
    (f"<div class='has-sidebar'><main><div class=cookie-notice>{LONG}</div><p>One<br>two <b>three</b>four</p><aside>{LONG}</aside></main></div>",
     "One two threefour"),
    (f"<article><select><option>A<option>B</select><p>{LONG}</p><svg class=icon /><p>{LONG}</p></article>", f"{LONG}\n{LONG}"),
    (f"<form><div><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div></div></form>", f"Title\n{LONG}\n{LONG}"),
    (f"<div class=content-sidebar-wrap><article><p>{LONG}</p></article><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    (f"<article><p>{LONG}</p></article><div id=comments><article><p>{LONG}</p></article></div><footer><div><div>{LONG}</div></div></footer>", LONG),
    (f"<article><header class=entry-header><h1>Title</h1></header><p>{LONG}</p><h2 class=page-header>Part</h2><p>{LONG}</p></article>",
     f"Title\n{LONG}\nPart\n{LONG}"),
    (f"<div class=post><header class=entry-header><h1>Title</h1></header><p>{LONG}</p></div><header class=site-header>{LONG}</header>", f"Title\n{LONG}"),
    (f"<article><p>{LONG}</p><section id=related-work><h2>Related work</h2><p>{LONG}</p><p>Few.</p></section><div class=social-history><p>{LONG}</p></div>"
     f"</article>", f"{LONG}\nRelated work\n{LONG}\nFew.\n{LONG}"),
    (f"<article><p>{LONG}</p><ul>{'<li><a href=x>A link</a>' * 9}</ul><p>{LONG}</p></article>", "\n".join([LONG, *["A link"] * 9, LONG])),
    (f"<article><p>{LONG}</p><div class=related-posts><h3>More</h3><p>{LONG}</p></div><div class='social-share box'>{LONG}</div></article>", LONG),
    (f"<article><p>{LONG}</p><div class=related-to-this><h3>More</h3>{'<li><a href=x>Another page</a>' * 9}</div></article>", LONG),
    (f"<ul>{'<li><a href=x>A link with some words in it</a>' * 20}</ul>", ""),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_cut_is_cheapest():
    prices, ties = [5, -1, -2, 4, -9, 1, -1], [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (1, 3)]

    def cost(keep):
        wrong = sum(abs(p) for p, k in zip(prices, keep) if (p > 0) != k)
        return wrong + SMOOTH * sum(keep[a] != keep[b] for a, b in ties)

    best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
    assert cost(cut(prices, ties)) == best


def test_cut_takes_time_in_proportion():
    """Made-up prices without any clear evidence, where flow can go far."""
    def seconds(n):
        prices = [(k * 7919 % 23 - 11) // 2 for k in range(n)]
        begin = time.process_time()
        cut(prices, [(k - 1, k) for k in range(1, n)] + [(k - 5, k) for k in range(5, n, 5)])
        return time.process_time() - begin

    assert seconds(80_000) < 40 * seconds(8_000)


def test_column(spark):
    page = f"<article><p>{LONG}</p></article>"
    pages = spark.createDataFrame([(1, None), (2, page), (2, page), (3, f"<article>{f'<p>{LONG}</p>' * 3000}</article>")], "page_id long, html string")
    got = pages.select("page_id", extract_text(F.col("html"), pages).alias("t")).collect()
    assert [r.t for r in got] == ["", LONG, LONG, "\n".join([LONG] * 3000)]
    assert pages.limit(0).select(extract_text(F.col("html"), pages)).collect() == []
