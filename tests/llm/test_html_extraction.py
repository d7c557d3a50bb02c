"""Test article extraction across synthetic page layouts, including per-host consensus overrides."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from stocksieve.llm import html_extraction, jobs
from stocksieve.llm.html_page import Page
from tests.llm import corpus
from tests.support import final_plan, collect_sorted_tuples

FIRST = corpus.prose(1, 40)
SECOND = corpus.prose(2, 60)
CHATTER = corpus.prose(3, 300)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\n{SECOND}"
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>Menu</nav><main><article><header><h1>Title"
    f"</h1></header>{BODY}<footer>Tags</footer></article><aside>{CHATTER}</aside></main>",
    "named": f"<div id=header><h1>Site</h1></div><div class='post has-comments'><h1>Title</h1>"
    f"{BODY}</div><div class=commentList><article><p>{CHATTER}</article></div><p class=cookies>OK",
    "nameless": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div>{BODY}</div></div>"
    f"<div><p>{corpus.prose(4, 30)}</div><div>All rights reserved</div>",
    "furniture within": f"<article><h1>Title</h1><p>{FIRST}<span class=ad>Buy</span><script>'<p>x'"
    f"</script><div class=ad-slot-3>Buy</div><ul>{LINKS}</ul><form><p>Subscribe<input></form>"
    f"<p hidden>x<p style='display: none'>x<p>{SECOND}<section id=comments>{CHATTER}</section>",
    "sections": f"<div><h1>Title</h1><section>{FIRST}</section><section>{SECOND}</section></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{FIRST}<br><br>{SECOND}"
    "<tr><td>Legal",
    "wrapped in a form": f"<form><div class=menu>Home</div><div><h2>Title</h2>{BODY}</div></form>",
    "wrapper named like furniture": f"<div class=sidebar-layout><div><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar>{CHATTER}</div></div>",
    "bare": f"<head><title>Site</title><body><h1>Title</h1>{BODY}<!-- cut <p>short",
}


def text_of(page_html: str) -> str:
    page = Page(page_html)
    return page.text_of(page.best()) if page.best() else ""


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert text_of(LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_preserves_content_blocks():
    page = (
        "<article><h1> A &amp;amp; B\n</h1><p>un<b>break</b>able&nbsp;&#233;&#xE9; 1 < 2 &lt;p&gt;"
        "<p>Same<p>Same<p><a href=/x>Only a link</a><ul><li>one<li>two</ul><pre> a\n  b</pre>"
        "<table><tr><th>x<td>y</table><blockquote>q</blockquote><![if x]><h2 id=comments>End</h2>"
    )
    lines = [
        "A &amp; B",
        "unbreakable éé 1 < 2 <p>",
        "Same",
        "Same",
        "Only a link",
        "one",
        "two",
    ]
    assert text_of(page).split("\n") == [*lines, "a b", "x", "y", "q", "End"]


def test_link_dense_sentence_is_not_treated_as_navigation():
    links = [f"<a href=/{n}>source number {n}</a>" for n in range(3)]
    page = f"<article><p>{' | '.join(links)}<p>See {', '.join(links)}."
    assert text_of(page) == "See source number 0, source number 1, source number 2."


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert text_of("<div>" * 20_000 + FIRST + "</b>" * 20_000) == FIRST
    assert text_of(f"<article>{BODY * 5000}").count("\n") == 9999
    assert text_of(f"<p>a&#{'9' * 5000};") == "a\N{REPLACEMENT CHARACTER}"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ <!-- <? & &# = ' div p a td nav svg h1 class x".split()
        )
        | st.sampled_from(
            [" ", "<p>", "<div>", "</div>", "<a href>", "<li>", "<tr>", "<button>"]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in text_of("".join(fragments)).split("\n")
    )


def test_host_consensus_overrides_page_level_selection(spark):
    def build_page(n: int, article: str, comments: str) -> str:
        return f"<div class='a item-{n}'><p>{article}</div><div class=b><p>{comments}</div>"

    outlier_html = build_page(99, "Brief.", CHATTER)
    rows = [
        (n, f"https://News.test:80/{n}", build_page(n, FIRST, "Nice."))
        for n in range(5)
    ]
    rows += [
        (5, "http://news.test?x", outlier_html),
        (6, "http://other.test/", outlier_html),
    ]
    rows += [(7, None, outlier_html), (8, "//news.test/8", LAYOUTS["semantic"])]
    pages_df = pages(spark, rows)
    assert collect_sorted_tuples(html_extraction.select_content_paths(pages_df)) == [
        ("news.test", "body>div.a.item-#", 5)
    ]
    result_df = html_extraction.extract_main_text(pages_df).select(
        "page_id", "text", "by_consensus"
    )
    expected = [
        (5, "Brief.", True),
        (6, CHATTER, False),
        (7, CHATTER, False),
        (8, ARTICLE, False),
    ]
    assert collect_sorted_tuples(result_df) == [
        *[(n, FIRST, True) for n in range(5)],
        *expected,
    ]
    assert "hashpartitioning" not in final_plan(result_df)


def test_pages_without_content_return_empty_text(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<nav>a</nav><div class=ad>b</div>"),
    ]
    pages_df = corpus.with_conflicting_columns(
        pages(spark, rows * 2), "host", "winners", "found", "text"
    )
    result_df = html_extraction.extract_main_text(pages_df)
    assert [row.text for row in result_df.collect()] == [""] * 6
    corpus.assert_conflicting_columns_preserved(result_df, "host", "winners", "found")
    assert html_extraction.extract_main_text(pages(spark, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, small_dir):
    expected = []
    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = jobs.page_texts(spark, small_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)
