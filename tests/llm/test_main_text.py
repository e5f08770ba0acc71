"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import pytest

from orderwake.llm.main_text import extract_main_text, main_text
from tests.comparing import rows
from tests.llm.corpus import LONG_TEXT, pages

ONE, TWO, THREE = (
    f"Part {name} of the story runs on, and on, with some commas, for a good while."
    for name in "abc"
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
BOILERPLATE_HTML = "<p>Something else, which is long, has commas, and is not, in any way, a part of the story.</p>"
MENU_HTML = (
    "<ul>"
    + "<li><a href='/x'>A link, with a comma, to some other page of the site</a>" * 9
    + "</ul>"
)

LAYOUTS = [
    f"<header>{BOILERPLATE_HTML}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML * 9}</aside><footer>{BOILERPLATE_HTML}",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>Copyright, all rights</div>",
    f"<div id='content'>{ARTICLE_HTML}<div class='ad-slot'>{BOILERPLATE_HTML}</div></div><div id='userComments'>{BOILERPLATE_HTML * 20}</div>",
    f"<article>{ARTICLE_HTML}<section class='comments'><article>{BOILERPLATE_HTML * 9}</article></section><form>{BOILERPLATE_HTML}</form></article>",
    f"<article><section><p>{ONE}</section><section><div><p>{TWO}<p>{THREE}</div></section>{MENU_HTML}</article>",
    f"<div class='part'><p>{ONE}<p>{TWO}</div><div>{MENU_HTML}</div><div class='part'><p>{THREE}</div>",
    f"<div><h1>{ONE}</h1><div><p>{TWO}</p><p>{THREE}</p></div></div><div role='dialog'>{BOILERPLATE_HTML * 5}</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Contact</table>",
    f"<form><div class='layout-sidebar'><div class='post'>{ARTICLE_HTML}</div><div class='sidebar'>Hi</div></div></form>",
    f"<body class='menu'><div class='has-comments'><main>{ARTICLE_HTML}<p hidden>x<p style='display: none'>y</main></div>",
    f"<head><title>T</title><style>p {{}}</style><script>a = '</p>'</script><body><!-- {BOILERPLATE_HTML} -->{ARTICLE_HTML}",
    f"<article><header><h1>{ONE}</h1><p>By Ann</header><ul><li>{TWO}<li>{THREE}</ul><footer>Tags</footer></article>",
    f"<main><div class='cookie-notice'>{BOILERPLATE_HTML}</div><article>{ARTICLE_HTML}</article><div>{BOILERPLATE_HTML}</div></main>",
    "<div>" * 5_000 + ARTICLE_HTML,
]


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_extracts_article_without_boilerplate(number):
    assert main_text(LAYOUTS[number]) == f"{ONE} {TWO} {THREE}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&#33; &eacute;\n\t c </p>", "a &lt; b! é c"),
        (
            "<p>un<b>bro</b>ken<br>line<p><b>open<p>next</b> one",
            "unbroken line open next one",
        ),
        (
            "<article><p>Short.<p>See <a href=x>this</a>.<p><a href=y>Link</a></article>",
            "Short. See this. Link",
        ),
        ("<div class='ad'>Buy it, now, please</div><article><h1></h1></article>", ""),
        (MENU_HTML, ""),
        ("1 < 2 <![weird]> plain", "1 < 2 plain"),
    ],
)
def test_text_is_decoded_and_joined(html, text):
    assert main_text(html) == text


def test_extracts_text_for_every_edge_case_row(spark):
    crawl = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>x"),
        (3, "u", "y"),
        (3, "u", "y"),
        (4, "u", LONG_TEXT),
    ]
    expected = [
        (None, "u", "x"),
        (1, "u", ""),
        (2, None, ""),
        (3, "u", "y"),
        (3, "u", "y"),
        (4, "u", LONG_TEXT),
    ]
    assert rows(extract_main_text(pages(spark, crawl))) == expected
