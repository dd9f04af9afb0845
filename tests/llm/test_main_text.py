"""Tests for article text extraction. All pages and reader comments are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import collect_by_id, generate_text, read_rows
from voltlake.llm.main_text import extract_article_text
from voltlake.llm.queries import page_articles

A = generate_text(1, 70)
B = generate_text(2, 50)
C = generate_text(3, 40)
LINKS_HTML = "".join(f'<li><a href="/{n}">{generate_text(n, 8)}</a>' for n in range(30))
PARAGRAPHS_HTML = "".join(f"<p>{generate_text(n, 90)}</p>" for n in range(10, 16))


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><article><p>{A}<p>{B}<p>{C}</article><footer>{PARAGRAPHS_HTML}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div><p>{A}</p><p>{B}</p><p>{C}</p></div><div>Made by us, 2020</div>",
        f'<div class="post has-sidebar"><p>{A}<p>{B}<p>{C}</div><div id="userComments">{PARAGRAPHS_HTML}</div>',
        f"<div><div><div><p>{A}</p><p>{B}</p></div></div><div><div><p>{C}</p></div></div><div>{LINKS_HTML}</div></div>",
        f'<main><p>{A}</p><div class="ad-slot">{PARAGRAPHS_HTML}</div><p>{B}</p><form>{PARAGRAPHS_HTML}</form><ul>{LINKS_HTML}</ul>{C}</main>',
        f"<article><section><p>{A}</section><aside>{PARAGRAPHS_HTML}</aside><section><ul><li>{B}<li>{C}</ul></section></article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{A}<br><br>{B}<br>{C}</table>",
        f'<form><div class="sidebar-layout"><main><p>{A}<p>{B}<p>{C}</main></div></form>',
        f'<head><title>{C}</title><p>{A}<script>"</p>{PARAGRAPHS_HTML}"</script><p hidden>{C}<p>{B}<!-- {PARAGRAPHS_HTML} --><p>{C}',
        f'</div></p><p>{A}<![odd]></span><div style="display: none">{PARAGRAPHS_HTML}</div><p><i>{B}<p>{C}</html>',
    ],
    ids=range(10),
)
def test_extracts_article_across_layouts(page):
    assert extract_article_text(page) == f"{A}\n{B}\n{C}"


def test_preserves_short_blocks_links_and_entities_in_article():
    page = f"""<article><h1>Fish &amp; chips</h1><p>{A}</p><p>Yes.</p><p>Yes.</p>
        <p> See\n<a href="/x">this <b>pa</b>ge</a>,&nbsp;&#233;&#x1F600; &lt;p&gt; &amp;amp;</p></article>"""
    assert (
        extract_article_text(page)
        == f"Fish & chips\n{A}\nYes.\nYes.\nSee this page, é😀 <p> &amp;"
    )


@pytest.mark.parametrize(
    "header", ["<header>{}</header>", '<div class="entry-header">{}</div>']
)
def test_keeps_headline_and_drops_byline_from_article_header(header):
    article_header = header.format(
        '<h1>Fish <i>and</i> chips</h1><p>By <a href="/us">us</a></p><nav><h2>Contents</h2></nav>'
    )
    page = f"{header.format('<h1>Our site</h1>')}<article>{article_header}<p>{A}<p>{B}</article>"
    assert extract_article_text(page) == f"Fish and chips\n{A}\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html><body></body></html>",
        f"<nav>{PARAGRAPHS_HTML}</nav>",
        f"<ul>{LINKS_HTML}</ul>",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_text("<div>" * 20_000 + A) == A
    assert extract_article_text(
        f"<article>{f'<p><b>{C}' * 5000}</article>"
    ) == "\n".join([C] * 5000)


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    results = collect_by_id(page_articles(spark, sample_dir))
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert tuple(results[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            expected,
            len(expected),
        )
