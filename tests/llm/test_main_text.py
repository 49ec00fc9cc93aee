"""Tests for main-text extraction on synthetic page layouts."""

import html
import re

import pytest

from shelfword.llm import queries
from shelfword.llm.main_text import main_text
from tests.llm.corpus import generate_prose, read_stored_rows
from tests.support import to_dicts

ONE = generate_prose(60, 1)
TWO = generate_prose(40, 2)
OTHER = generate_prose(150, 3)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"
NAV_LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 12 + "</ul>"
COMMENT_THREAD = (
    f"<div><div><a href='/u'>reader</a> 3 May 2024</div><p>{OTHER}</p></div>" * 12
)
BODY_WITHOUT_H1 = BODY.replace("h1", "h2")

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "named divs": f"<div id='cookieNotice'>{OTHER}</div><div class='post'>{BODY}</div>"
    f"<div class='side-widget'><p>{OTHER}</p></div>",
    "unnamed divs": f"<div class='a'>{NAV_LINKS}</div><div class='b'>{BODY}</div>"
    "<div class='c'><p>Call us today.</p><p>Open 9 to 5.</p></div><div>© 2024 Example.</div>",
    "comments": f"<article>{BODY}<section id='comments'>"
    f"<article><p>{OTHER}</p></article></section>",
    "unmarked comments": f"<article>{BODY}</article><div><p>{OTHER}</p></div>",
    "nothing marked": f"<div class='a'>{BODY}</div><div class='b'><p>{OTHER}<p>{OTHER}</div>",
    "marked teasers": f"<div>{BODY}</div><div class='b'><article><p>{TWO}</article></div>",
    "advert inside": f"<article><h1>Title</h1><p>{ONE}<div class='ad'>{OTHER}</div>"
    f"<p>{TWO}</article>",
    "wrapped in a form": f"<form><div class='with-sidebar'><div>{BODY}</div>{NAV_LINKS}</div></form>",
    "title in a header": f"<article><header><h1>Title</h1></header><div><div><p>{ONE}<p>{TWO}",
    "title above": f"<div><h1>Title</h1><div class='text'><p>{ONE}<p>{TWO}</div></div>{NAV_LINKS}",
    "table": f"<table><tr><td class='l'>{NAV_LINKS}<td class='r'>{BODY}</table>",
    "unseen": f"<title>Tab</title><style>p{{}}</style><script>'</p>'</script>"
    f"<!-- <p>x</p> -->{BODY}<p hidden>{OTHER}</p>"
    "<noscript>Enable scripts.</noscript><form><p>Your name:</p></form>",
    "unclosed hidden text": f"<div><span style='display:none'>Skip</div>{BODY}",
    "unclosed button": f"<nav><button><div>Menu</div></nav>{BODY}",
    "unclosed drawing": f"<header><svg><path d='x'></header>{BODY}",
    "markup in a template": f"<div>{BODY}<template></div><p>{OTHER}</template></div>",
    "inline adverts": f"<h1>Title</h1><p>{ONE}</p> <ins class='adsbygoogle'>Buy now.</ins>"
    f"<span class='sponsored'><span>Paid</span> for by us.</span><p>{TWO}</p>",
    "custom tags": f"<cookie-banner><p>{OTHER}</p></cookie-banner><my-page>{BODY}</my-page>",
    "decoration": f"{BODY}<div aria-hidden='true'>Ornament.</div><label>Your name:</label>",
    "labelled box": f"<article>{BODY}<section aria-label='Reader comments'><p>{OTHER}",
    "item property": f"<article>{BODY}<div itemprop='comment'><p>{OTHER}",
    "headed box": f"<main>{BODY}<section><h2>Comments (1)</h2><p>{OTHER}</section></main>",
    "long thread": f"<div class='a'>{BODY}</div><div class='b'>{COMMENT_THREAD}</div>",
    "long remarks": f"<main><article>{BODY}</article><div>{f'<p>{OTHER}' * 20}</div></main>",
    "traits": f"<article class='tag-search has-comments'>{BODY}</article><aside>{OTHER}</aside>",
    "site name": f"<div><h1><a href='/'>Site</a></h1></div><div class='a'>{BODY_WITHOUT_H1}</div>",
    "main by role": f"<div role='main'>{BODY_WITHOUT_H1}</div><div><p>{OTHER}</p></div>",
    "header of a post": "<div class='post'><div class='post-header'><h1>Title</h1></div>"
    f"<div><p>{ONE}<p>{TWO}</div></div>",
    "untitled in a form": f"<form>{NAV_LINKS}<div>{BODY_WITHOUT_H1}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}") == TEXT


def test_keeps_short_blocks_within_article():
    short_blocks = (
        "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Quoted</blockquote><p>Yes"
    )
    assert (
        main_text(f"{NAV_LINKS}<div>{BODY}{short_blocks}</div>")
        == f"{TEXT}\nPart\none\ntwo\nQuoted\nYes"
    )


def test_extracts_article_split_across_containers():
    page = (
        f"<article><div class='a'>{BODY}</div><div class='b'><p>{OTHER}</div></article>"
    )
    assert main_text(page) == f"{TEXT}\n{OTHER}"


def test_keeps_content_that_resembles_boilerplate():
    sections = f"<section><h2 id='search'>Search</h2><p>{ONE}</section>"
    sections += "<section><h2>Comments</h2><pre><span class='comment'># Note</span></pre></section>"
    rows = "<tr><td>Built by <a href='/x'>us</a> in 1999<td>Still stands" * 2
    lines = [
        "Search",
        ONE,
        "Comments",
        "# Note",
        *["Built by us in 1999", "Still stands"] * 2,
    ]
    assert main_text(f"<article>{BODY}{sections}<table>{rows}") == "\n".join(
        [TEXT, *lines]
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> Fish &amp;amp;\n\t<b>chi</b>ps&nbsp;&lt;b&gt; "
    page += "&#x1F525; <a href=x>here</a> 1 < 2 </p>"
    assert main_text(page) == "Fish &amp; chips <b> 🔥 here 1 < 2"


@pytest.mark.parametrize(
    "page", ["", "</p></div>", "<![if x", "<script>x", NAV_LINKS, "<nav>a</nav>"]
)
def test_returns_empty_text_for_pages_without_article(page):
    assert main_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "<p>Deep.") == "Deep."
    assert main_text(f"<p>{TWO}" * 5000) == "\n".join([TWO] * 5000)


def test_corpus_page_texts_match_article_blocks(spark, medium_dir):
    pages = {
        row["page_id"]: row["html"] for row in read_stored_rows(medium_dir, "pages")
    }
    for row in to_dicts(queries.page_texts(spark, medium_dir)):
        article = re.search(
            "<article>(.*)</article>", pages.pop(row["page_id"]), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])
    assert not pages
