"""Main text of made-up web pages."""

import time

import pytest

from rollbook.llm.main_text import main_text, with_main_text

LONG = "Long sentences about the subject of this page, with commas, fill the paragraph until it is dense."
MENU = "<ul>" + "<li><a href=/x>Some other page</a></li>" * 9 + "</ul>"

PAGES = {
    "marked parts": (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><header><h1>Site</h1></header><div class='cookie-notice'>{LONG}</div>"
                     f"<article><h1>Head &amp; line</h1><p>{LONG}</p><p>Short.</p></article><aside>{LONG}</aside><form><p>{LONG}</p></form><footer>{LONG}</footer>",
                     f"Head & line\n{LONG}\nShort."),
    "unmarked menu": (f"<div>{MENU}</div><div><h1>Headline</h1><div><p>{LONG}<p>{LONG}</div></div>", f"Headline\n{LONG}\n{LONG}"),
    "menu inside": (f"<div><p>{LONG}</p>{MENU}<p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    "comments": (f"<main><p>{LONG}</p></main><section id=comments><article><p>{LONG}</p><p>{LONG}</p></article></section>", LONG),
    "second column": (f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div>", "\n".join([LONG] * 3)),
    "page inside a form": (f"<form id=f><main><h1>Head</h1><p>{LONG}</p><button>Go</button></main></form>", f"Head\n{LONG}"),
    "inline markup": ("<p>One <b>bold\n\t word</b>,<br>a <a href='>'>link</a> &eacute;&nbsp;&#8364; a&lt;b</p>", "One bold word, a link é € a<b"),
    "open tags": (f"<div><p><b>{LONG}<br><p>Next<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></div>", f"{LONG}\nNext\none\ntwo\na b\nc"),
    "scripts and comments": ("<script>if (a<b) '</p>'</script><!-- <p>no</p> --><p>yes</p><!-- open <p>no", "yes"),
    "no markup": ("just text, 1 < 2", "just text, 1 < 2"),
    "no article": (f"<nav>{MENU}</nav>", ""),
    "single link": ("<article><p><a href=x>Only a link</a></p></article>", "Only a link"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


@pytest.mark.parametrize("html", ["<a" * 100_000, "<div>" * 50_000 + "x", "<a href=\"" * 50_000, "<b>" * 30_000 + "<p>x</p>" * 30_000, "<!--" * 50_000])
def test_broken_markup_takes_time_in_proportion_to_its_length(html):
    start = time.perf_counter()
    main_text(html)
    assert time.perf_counter() - start < 10


def test_every_page_keeps_its_row(spark):
    long_page = f"<p>{LONG}</p>" * 20_000
    rows = [(1, None, 5), (2, "", None), (3, "<p>a 🙂</p>", 1), (3, "<p>a 🙂</p>", 1), (4, long_page, 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars int")
    found = sorted((r.page_id, r.text, r.n_chars) for r in with_main_text(pages).collect())
    whole = "\n".join([LONG] * 20_000)
    assert found == [(1, "", 0), (2, "", 0), (3, "a 🙂", 3), (3, "a 🙂", 3), (4, whole, len(whole))]
    assert with_main_text(pages.limit(0)).collect() == []
