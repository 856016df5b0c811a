from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm.html_text import extract_article, extract_main_text
from filmkin.llm.queries import page_articles
from tests.llm.corpus import prose, read_parquet_rows, table, with_conflicting_columns
from tests.support import rows_of

A, B, C, OTHER = (" ".join(prose(seed, 40).split()) for seed in range(4))
MENU_HTML = "".join(f'<a href="/{n}">Section {n}</a> | ' for n in range(30))
STORY_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
STORY_TEXT = f"Title\n{A}\nShort.\n{B}"
REPLIES_HTML = f"<div class=q><b>reader</b><p>{OTHER}</p></div>" * 5


def wrap_in_boilerplate(content: str) -> str:
    return f"<nav>{MENU_HTML}</nav>{content}<footer>{OTHER}</footer>"


LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU_HTML}</nav><main><article>{STORY_HTML}</article>"
    f"<section><article>{OTHER}</article></section></main><aside>{OTHER}</aside><footer>x</footer>",
    "named": f'<div id="cookie-notice">{OTHER}</div><div class="page has-sidebar">'
    f'<div>{STORY_HTML}</div><div class="comments">{REPLIES_HTML}</div><div class="sidebar">{OTHER}</div>',
    "nameless": f"<div class=a>{MENU_HTML}</div><div class=b>{OTHER}</div><div class=c>{STORY_HTML}</div>"
    f"<div class=d>{REPLIES_HTML}</div><div class=e>All rights reserved</div>",
    "bare": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{STORY_HTML}</div><div>Imprint</div>",
    "table": f"<table><tr><td class=l>{MENU_HTML}<td class=m>{STORY_HTML}<td class=r>Buy now</table>",
    "in a form": f"<form><article>{STORY_HTML}</article><p>Search <input></form>",
    "misnamed": f"<div class=sidebar-left><div>{STORY_HTML}</div><div class=sidebar>{OTHER}</div></div>",
    "title apart": f"<div class=a><h1>Title</h1></div><div class=b>{A}<br>Short.<br>{B}</div>"
    f"<div class=c>{OTHER}</div>",
    "numbered divs": f"<div><h1>Title</h1><div id=p1>{A}</div><div id=p2>Short.</div>"
    f"<div id=p3>{B}</div></div><div>{OTHER}</div>",
    "interrupted": f"<div class=c><h1>Title</h1><p>{A}</p><div class=x><div><div>Buy</div></div>"
    f"</div><p>Short.</p><div class=ad>{OTHER}</div><p>{B}</p></div>",
    "unclosed": f"<ARTICLE><H1>Title</H1><P><B>{A}<BR><P>Short.<P>{B}<FOOTER>{OTHER}",
    "scripted": f'<script>let a = "<p>{OTHER}</p>"</script><!-- <p>{OTHER}</p> -->{STORY_HTML}'
    f'<p hidden>{OTHER}<p style="display: none">{OTHER}</p><style>p > a {{}}</style>',
    "bare cells": f"<table><tr><td>{OTHER}<td>{STORY_HTML}<td>{C}<tr><td>Imprint</table>",
    "teasers": f"<div class=c>{STORY_HTML}</div><div>{f'<article><p>{OTHER}</article>' * 4}</div>",
    "two articles": f"<article>{STORY_HTML}</article><article><h3>reader</h3><p>{OTHER}</article>",
    "loose footer": f"<article>{STORY_HTML}</article><p>{OTHER}</p>",
    "nested replies": f"<div class=c>{STORY_HTML}<div class=d><h3>5 readers</h3>{REPLIES_HTML}</div></div>",
    "long thread": f"<div class=c>{STORY_HTML}</div><div class=d>{REPLIES_HTML * 20}</div>",
    "wrapped paragraphs": f"<div><h1>Title</h1><div><p>{A}</div><div><p>Short.</div>"
    f"<div><p>{B}</div></div><div><div><p>{OTHER}</div></div>",
    "nested body": f"<div><h1>Title</h1><p>{A}<div class=b><h2>Short.</h2><div class=p>{B}</div>",
    "listed links": f'<div>{STORY_HTML}<ul><li><a href="/1">{C}</a><li><a href="/2">b</a></ul>',
    "related links": f'<article>{STORY_HTML}<ul class=related-posts><li><a href="/1">{C}</a></ul>',
    "open to comments": wrap_in_boilerplate(
        f'<article class="post comments-open">{STORY_HTML}</article>'
    ),
    "beside a sidebar": wrap_in_boilerplate(
        f"<div class=content-sidebar-wrap><article>{STORY_HTML}</article></div>"
    ),
    "nested articles": wrap_in_boilerplate(
        f"<article><article>{STORY_HTML}</article></article>"
    ),
    "page-wide form": f"<form>{MENU_HTML}<div>{STORY_HTML}</div></form><footer>{OTHER * 9}</footer>",
    "unnamed thread": wrap_in_boilerplate(
        f"<article>{STORY_HTML}<div><h3>5 readers</h3>{REPLIES_HTML}</div></article>"
    ),
    "unwrapped thread": wrap_in_boilerplate(
        f"<article>{STORY_HTML}{REPLIES_HTML}</article>"
    ),
    "unsigned thread": f"<article>{STORY_HTML}<section>{f'<div><p>{OTHER}</div>' * 3}</section>",
    "articles as replies": f"<article>{STORY_HTML}<article><h3>reader</h3>{OTHER}</article></article>",
    "advert as a lead": f"<article><h1>Title</h1><div class=ad-slot>{OTHER}</div><p>{A}"
    f"<aside>{OTHER}</aside><p>Short.<form>Sign up <input></form><p>{B}</article>",
    "code in replies": f"<div class=c>{STORY_HTML}<div class=d><h3>5 readers</h3>"
    + f"<div class=q><b>reader</b><pre>x = 1</pre><p>{OTHER}</p></div>" * 5,
    "section of replies": f"<main>{STORY_HTML}<section id=talk><h2>5 readers</h2>{REPLIES_HTML}</section>",
    "named section": f"<main>{STORY_HTML}<section class=newsletter><h2>News</h2><p>{OTHER}</section>",
    "cells under a site name": f"<h2>Site</h2><div><table><tr><td>{MENU_HTML}<td>{STORY_HTML}<td>Buy now",
    "deep": "<div>" * 300
    + f"<div class=c>{STORY_HTML}</div><div class=d>{OTHER}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
    )
    assert extract_article(page) == STORY_TEXT


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "part, text",
    [
        (
            f'<section id="side-effects"><h2>Effects</h2><p>{C}</section>',
            f"Effects\n{C}",
        ),
        (f'<section id="related-work"><p>{C}</section>', C),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', "x = 1 # one"),
        ("<ul><li>one<li><a href=x>two</a></ul>", "one\ntwo"),
        ("<ul>" + "<li><a href=x>source</a>" * 6 + "</ul>", "\n".join(["source"] * 6)),
    ],
)
def test_preserves_all_article_content(wrapper, part, text):
    page = wrap_in_boilerplate(f"<{wrapper}>{STORY_HTML}{part}<p>{A}</p></{wrapper}>")
    assert extract_article(page) == f"{STORY_TEXT}\n{text}\n{A}"
    assert (
        extract_article(wrap_in_boilerplate(f"<article>{STORY_HTML}{part}</article>"))
        == f"{STORY_TEXT}\n{text}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "body"])
@pytest.mark.parametrize(
    "part, text",
    [
        (
            "<table><tr><th>a<th>b<tr><td>1<td>2<tr><td>3<td>4</table>",
            "a\nb\n1\n2\n3\n4",
        ),
        (
            "<div class=wide><table><tr><td><p>1</td><td><p>2</td><td>3</table></div>",
            "1\n2\n3",
        ),
        (
            "<div class=python><div class=highlight><pre>x = 1</pre></div></div>",
            "x = 1",
        ),
        (f"<div class=embed><div><blockquote><p>{C}</blockquote></div></div>", C),
        (
            f"<section id=a><h2>A</h2><section id=b><h3>B</h3><p>{C}<table><td>1<td>2</table>"
            f"</section></section><section id=c><h2>C</h2><p>{A}</section>",
            f"A\nB\n{C}\n1\n2\nC\n{A}",
        ),
    ],
    ids=["table", "wrapped table", "code", "quotation", "sections"],
)
def test_tables_code_and_sections_do_not_split_article(wrapper, part, text):
    for ending in ("", A):
        page = wrap_in_boilerplate(
            f"<{wrapper}>{STORY_HTML}{part}<p>{ending}</p></{wrapper}>"
        )
        assert extract_article(page) == f"{STORY_TEXT}\n{text}\n{ending}".strip()


def test_includes_wrapped_paragraphs_and_nested_sections_under_headline():
    texts = [A, "Short.", B]
    blocks = "".join(
        f"<div id=b{n}><div><p>{text}</div></div>" for n, text in enumerate(texts)
    )
    assert (
        extract_article(wrap_in_boilerplate(f"<div><h1>Title</h1>{blocks}</div>"))
        == STORY_TEXT
    )
    open_tag = "<div class=section>"
    nested = f"{open_tag}<h1>Title</h1>{open_tag * 2}<p>{A}</div></div>{open_tag}<h2>Short.</h2><p>{B}</div>"
    assert extract_article(wrap_in_boilerplate(f"{nested}</div>")) == STORY_TEXT


@pytest.mark.parametrize(
    "wrapper", ["article class=comments-open", "div class=sidebar", "form"]
)
def test_boilerplate_tag_or_class_alone_does_not_drop_article(wrapper):
    page = f"<footer>{OTHER}</footer><{wrapper}><h2>Title</h2><p>Short.</p>"
    assert extract_article(page) == "Title\nShort."


def test_tied_candidates_resolve_to_first():
    assert (
        extract_article(f"<div class=a><p>{A}</div><div class=b><p>{A[::-1]}</div>")
        == A
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 5, 30, 90]), min_size=1), st.integers(1, 4))
def test_flat_page_matches_reference_sliding_window(lengths, window):
    """A length of 0 represents a line that consists of a single link."""
    texts = [
        chr(0x4E00 + index) * max(length, 1) for index, length in enumerate(lengths)
    ]
    window_sums = [
        sum(lengths[max(0, end - window) : end])
        for end in range(1, len(lengths) + window + 1)
    ]
    expected, run_start = [], 0
    for index, total in enumerate(window_sums):
        if total == 0:
            if index > run_start and max(window_sums[run_start:index]) >= min(
                80, max(window_sums)
            ):
                expected += texts[run_start : index - window + 1]
            run_start = index + 1
    page = "".join(
        f"<p>{t}" if n else f"<p><a href=x>{t}</a>" for t, n in zip(texts, lengths)
    )
    assert extract_article(page, window) == "\n".join(expected)


def test_oversized_window_keeps_boilerplate_on_every_sample_page(sample_dir):
    for page in (row["html"] for row in read_parquet_rows(sample_dir, "pages")):
        assert len(extract_article(page, window=1000)) > len(extract_article(page))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b &#233;&#x1F600; &copy;&nbsp;x &am</p>",
            "a &lt; b é😀 © x &am",
        ),
        ("<p>  one\n\t<b>tw</b>o <a href=x>three</a> </p><p> </p>", "one two three"),
        ('<p title="a > b">1 < 2 <3</p>', "1 < 2 <3"),
        ("<ul><li>one<li>two</ul>", "one\ntwo"),
        (f"<div>{A}</div><div>Short.</div><div>{B}</div>", f"{A}\nShort.\n{B}"),
        (f"<p>{A}</p><p><a href=x>A link</a></p><p>{B}</p>", f"{A}\nA link\n{B}"),
        (f"<article>{'<p>Hi.' * 9}<p>{A}</article>", "Hi.\n" * 9 + A),
        (f"<nav>{MENU_HTML}</nav><div>{MENU_HTML}</div><footer>{OTHER}</footer>", ""),
        (wrap_in_boilerplate(f"<div class=ad>{OTHER}</div><article></article>"), ""),
        (
            wrap_in_boilerplate(
                f"<div class=ad>{OTHER}<br>{C}</div><article><h1>A</h1><p>A</article>"
            ),
            "A\nA",
        ),
        (
            f"<div class=header><h1>Site</h1></div><div><h2>Title</h2><p>{A}</div>",
            f"Title\n{A}",
        ),
        (f"<main><h1>Title</h1><article><p>{A}</article></main>", f"Title\n{A}"),
        ("no markup", "no markup"),
        ("<p>cut <a hre", "cut"),
    ],
)
def test_handles_blocks_entities_and_whitespace(page, text):
    assert extract_article(page) == text


HTML_FRAGMENTS = [
    *"<>/ a=\"'&;#1\n",
    *"<p> </p> <div> </div> <h1> <nav> <article>".split(),
    "<a href>",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<article><div>x",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<b>",
        "</p>",
        "1",
    ]
    + ["<section>" + "x" * 80],
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    extract_article("&#" + unit * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_page = f"<article>{f'<p>{A}</p>' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (4, STORY_HTML),
        (4, STORY_HTML),
        (None, "<p>x"),
    ]
    pages = with_conflicting_columns(table(spark, rows, "page_id long, html string"))
    expected = [
        (1, ""),
        (2, ""),
        (3, "\n".join([A] * 5000)),
        *[(4, STORY_TEXT)] * 2,
        (None, "x"),
    ]
    assert rows_of(pages.select("page_id", extract_main_text("html"))) == expected
    assert pages.limit(0).select(extract_main_text("html")).collect() == []


def test_sample_pages_match_article_element_text(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(page_articles(spark, sample_dir)) == sorted(expected)
