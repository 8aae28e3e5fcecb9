"""All pages and reader comments in this module are synthetic test data."""

import re
from html import unescape

import pytest

from matchlake.llm import queries
from matchlake.llm.html_extraction import extract_main_text, host_paths
from matchlake.llm.html_pages import Page
from tests.llm.support import (
    random_text,
    rows_match,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import data_folder

FIRST = random_text(1, 40)
SECOND = random_text(2, 30)
OTHER = random_text(3, 25)
LINKS = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(5))


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def main_text(html):
    page = Page(html)
    return page.text_at(path) if (path := page.best_path()) else ""


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>",
        f"<main><article><header><h1>Title</h1></header><div class='body'><p>{FIRST}</p><div class='ad-slot'>{OTHER}"
        f"</div><p>{SECOND}</p></div><footer>{OTHER}</footer><section id=comments><article>{OTHER * 9}</article>",
        f"<div class='page has-sidebar'><div id=content><h1>Title</h1><div class=entry><p>{FIRST}</p><p>{SECOND}</p>"
        f"<ul>{LINKS}</ul></div></div><div class=sidebar>{OTHER * 9}</div></div><div class=cookieBanner>{OTHER}</div>",
        f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{FIRST}</p><p>{SECOND}</p></div><div><p>Small print</p></div>",
        f"<form id=all><table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{FIRST}<hr>{SECOND}<form>{OTHER}</form></table>",
        f"<TITLE>Site</TITLE><H1>Title</H2><script>'<p>no</p>'</script><P title='a>b'>{FIRST}<!-- <p>no -->"
        f"<span hidden>no</span><button>no</button></div><p><b>{SECOND}<br><style>p {{}}",
    ],
)
def test_extracts_main_text_across_layouts(html):
    assert main_text(html) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<article><p> a &lt;b&gt;\n\t&amp;amp; <i>c</i>d<br>e &#233;&#x20AC; 1 < 2 </p><p> </p><p><a href=x>link</a>"
    assert main_text(html) == "a <b> &amp; cd e é€ 1 < 2\n\nlink"


@pytest.mark.parametrize(
    "html",
    ["", "<p></p>", f"<nav>{OTHER}</nav><footer>{OTHER}</footer>", "<a href='", "<!--"],
)
def test_page_without_article_returns_empty_text(html):
    assert main_text(html) == ""


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 30_000 + "deep" + "</span>" * 30_000) == "deep"
    assert main_text("<article>" + "<p><b>line" * 50_000) == "\n\n".join(
        ["line"] * 50_000
    )


def test_host_level_path_overrides_page_level_path(spark):
    def build_page(post_id, article, comments):
        return f"<div class='story post-{post_id}'><p>{article}</p></div><div class=talk><p>{comments}</p></div>"

    typical_rows = [
        (n, f"https://a.example/{n}", build_page(n, FIRST * 3, "ok")) for n in range(5)
    ]
    comment_heavy_html = build_page(9, "Brief.", OTHER * 3)
    rows = [
        *typical_rows,
        (5, "http://user@A.example:80?x", comment_heavy_html),
        (6, "https://b.example/", comment_heavy_html),
        (7, "https://a.example/other", f"<section><p>{SECOND}</p></section>"),
        (8, "https://a.example/empty", build_page(8, "", "")),
    ]
    expected = [
        *((n, FIRST * 3) for n in range(5)),
        (5, "Brief."),
        (6, OTHER * 3),
        (7, SECOND),
        (8, ""),
    ]
    assert rows_match(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )
    assert rows_match(
        host_paths(pages(spark, rows)),
        [("a.example", 8, ["body/div.story"]), ("b.example", 1, [])],
    )


def test_handles_edge_cases_tied_paths_and_host_skew(spark):
    skewed_rows = [
        (n, "https://hot.example/", f"<div class={'ab'[n % 2]}>{n}</div>")
        for n in range(3000)
    ]
    edge_cases = [
        (None, None, None),
        (1, "", ""),
        (1, "no url", "😀 plain"),
        (1, "no url", "😀 plain"),
    ]
    pages_df = with_clashing_columns(
        pages(spark, skewed_rows + edge_cases), "text", "path"
    )
    expected = [
        (page_id, url, text := re.sub("<.*?>", "", html or ""), len(text))
        for page_id, url, html in skewed_rows + edge_cases
    ]
    assert rows_match(extract_main_text(pages_df).drop("path"), expected)
    assert host_paths(pages_df).filter("host = 'hot.example'").first().paths == [
        "body/div.a",
        "body/div.b",
    ]


def test_query_extracts_articles_from_sample_pages(spark):
    def extract_article(html):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(html))
        for page_id, html in read_parquet_rows("pages", "page_id", "html")
    ]
    assert rows_match(
        queries.html_extraction(spark, data_folder("sf0.01")).select("page_id", "text"),
        expected,
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
