"""Main texts of pages and fill-in-the-middle texts. All pages and texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from made_documents import empty_table, odd_documents, odd_table
from mergeline.llm.fill_in_middle import fill_in_middle, restore_texts
from mergeline.llm.main_text import extract_main_text, main_text_of

PROSE = "This is what the article has to say about the river and the people who live on its banks."
MORE = "Im Sommer sind die Ufer voll von Menschen, und das Wasser ist so klar wie in den Bergen."


def page(inner: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Site: river</title><style>p>a{{}}</style></head><body class='has-sidebar'>{inner}</body></html>"


NAV = '<nav><ul><li><a href="/a">The start</a><li><a href="/b">About us and the team</a></ul></nav>'
PAGES = {
    # Around a marked article everything is furniture, prose included.
    page(f"<header><h1>River News</h1></header>{NAV}<article><header><h2>Rain</h2></header><p>{PROSE}<p>Soon.</article><p>{MORE}</p>"): f"Rain\n{PROSE}\nSoon.",
    # Without one, short blocks follow what is near.
    page(f'<div><a href="/a">Start</a></div><div>Menu of the day</div><div><a href="/b">Shop</a></div><h1>Rain</h1><div>{PROSE}</div><div>Soon.</div><div>{MORE}</div>'): f"Rain\n{PROSE}\nSoon.\n{MORE}",
    # Comments, notices, adverts and forms are told by what their elements are called.
    page(f'<main class="with-comments"><div class="cookie-notice">{PROSE}</div><p>{MORE}</p><form>Search the site <input></form><section id=comments><article class="comment">{PROSE}</article></section></main>'): MORE,
    # References, line breaks, comments and scripts inside a block.
    page("<article><p>Caf&eacute; &amp; bar<br>at&nbsp;the <b>ri</b>ver &lt;3<!-- <p>no</p> --><script>var t='</p>';</script> today</p></article>"): "Café & bar at the river <3 today",
    page(f'<p title="a > b">{PROSE}</p><table><tr><td>{MORE}</td></tr></table>'): f"{PROSE}\n{MORE}",
    # Texts without stop words stay when nothing near tells otherwise.
    page("<article><h1>漢字</h1><p>東京 大阪 京都</p></article>"): "漢字\n東京 大阪 京都",
    page(NAV): "",
    "just a line": "just a line",
    "": "",
}


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_main_text(number):
    markup, text = list(PAGES.items())[number]
    assert main_text_of(markup) == text


@pytest.mark.parametrize("broken", ["<a b='", "<!--", "<div class=ad>", "</", "<script>", "<", "&", "<b></p>", "<p><a>x"])
def test_broken_pages_end_soon(broken):
    assert main_text_of(f"<article><p>{PROSE}</p></article>" + broken * 50_000).startswith(PROSE)


def test_every_page_has_one_row(spark):
    rows = [(i, f"u{i}", markup) for i, markup in enumerate(PAGES)] + [(None, None, None), (0, "again", list(PAGES)[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'extra' as text", "1 as n_chars")
    expected = Counter((i, u, PAGES.get(markup, ""), len(PAGES.get(markup, ""))) for i, u, markup in rows)
    assert Counter(map(tuple, extract_main_text(pages).collect())) == expected
    assert extract_main_text(pages.limit(0)).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def arranged_by_hand(doc_id, text, percent) -> tuple:
    """The same text put together from slices of a string."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", text, None, None, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 80:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_texts_are_rearranged_and_restored(spark, percent):
    marked = [(500, "a <P> b", "x"), (501, "<S", "x"), (502, "  <", "x"), (503, "\n\n", "x"), (504, " é 漢 \x0b", "x")]
    docs = odd_table(spark).select("doc_id", "text", "source", "id").union(spark.createDataFrame([(*r, "extra") for r in marked]))
    docs = docs.selectExpr("*", "'extra' as form", "'extra' as output")
    expected = Counter(arranged_by_hand(i, text, percent) for i, text, _ in odd_documents() + marked)
    assert Counter(map(tuple, restore_texts(fill_in_middle(docs, percent=percent)).collect())) == expected


def test_no_documents_no_texts(spark):
    assert restore_texts(fill_in_middle(empty_table(spark))).count() == 0
