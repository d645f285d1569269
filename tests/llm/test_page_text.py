"""Main text of pages: layouts written for the test, odd markup, and pages with a known article."""

from __future__ import annotations

import html
import re

import pytest

from msgstats.llm import jobs
from msgstats.llm.page_text import extract_text, main_text

LONG = "A sentence that is long enough to look like the running text of an article. " * 2
LAYOUTS = {
    "plain": (
        "<body><div id=top><a href=/>Home</a> <a href=/a>About</a></div><div><h1>Title</h1><p>{0}</p><p>Short.</p><p>{0}</p></div>"
        "<div>Copyright 2020 Somebody</div></body>",
        ["Title", LONG, "Short.", LONG],
    ),
    "semantic": (
        "<body class='has-sidebar'><header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{0}</p><ul><li>One<li>Two</ul>"
        "<section id=comments><h2>Comments</h2><p>{0}</p></section></article></main><aside>x</aside><footer>f</footer>",
        ["Title", LONG, "One", "Two"],
    ),
    "named": (
        "<div class=cookie-banner>We use cookies. {0}</div><div id=content><h1>T</h1><p>{0}</p><div class=share-buttons>Share</div>"
        "<table><tr><td>a<td>b</table></div><div class=sidebar><p>Other stories</p></div>",
        ["T", LONG, "a", "b"],
    ),
    "short article": ("<nav><a>x</a></nav><article><h1>Be.</h1></article><footer>{0}</footer>", ["Be."]),
    "form": ("<article><p>{0}<form><label>Name</label><button>Go</button></form><p>{0}<br>next &lt;b&gt; &eacute;</article>", [LONG, f"{LONG} next <b> é"]),
    "odd markup": ("<![foo[x]]><article><p>{0}</p><!-- x --><p>a<b>c</b>d</p></article><p>{0}", [LONG, "acd"]),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_is_kept_and_furniture_left_out(name):
    page, blocks = LAYOUTS[name]
    assert main_text(page.format(LONG)) == "\n".join(" ".join(b.split()) for b in blocks)


@pytest.mark.parametrize("page", [None, "", " ", "<", "</p>", "<!--", "<script>x", "&#xFFFFFFF;", "<nav>only a menu</nav>"])
def test_pages_without_an_article_do_not_fail(page):
    """Markup that never ends may be taken as text, as the parser of some Python versions does."""
    assert main_text(page) in ("", page, "�")


def test_very_long_and_deep_pages():
    assert main_text(f"<article><p>{'word ' * 500_000}</p></article>").count("word") == 500_000
    assert main_text("<div>" * 20_000 + "text") == "text"


def _article(page: str | None) -> str:
    """The blocks of the one article element of the given pages, cut out by patterns."""
    body = re.search(r"<article>(.*)</article>", page or "<article></article>", re.S).group(1)
    blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?(?:p|h1)>", body))
    return "\n".join(b for b in blocks if b)


def test_given_pages(spark, odd_tables):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{odd_tables}/pages.parquet").collect()}
    found = jobs.page_texts(spark, str(odd_tables)).collect()
    assert {r["page_id"] for r in found} == set(pages)
    assert all(r["text"] == _article(pages[r["page_id"]]) and r["n_chars"] == len(r["text"]) for r in found)


def test_other_columns_stay_and_taken_names_are_replaced(spark):
    rows = spark.createDataFrame([("<p>a</p>", 1, "old"), (None, 2, "old")], "html string, n int, Text string")
    found = extract_text(rows)
    assert found.columns == ["html", "n", "text", "n_chars"]
    assert sorted((r["n"], r["text"], r["n_chars"]) for r in found.collect()) == [(1, "a", 1), (2, "", 0)]
    assert extract_text(rows.limit(0)).collect() == []
