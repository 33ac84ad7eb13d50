"""Main text of pages with unfamiliar layouts and broken tags.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from starwright.llm import html_text

LINE = "The river rose by two metres overnight, and the bridge was closed to all traffic until the afternoon."
MENU = "<ul><li><a href='/'>Start</a></li><li><a href='/b'>Sport</a></li></ul>"
ARTICLE = f"<h1>Flood</h1><p>{LINE} {LINE}</p><p>Short.</p>"
TEXT = f"Flood\n\n{LINE} {LINE}\n\nShort."


@pytest.mark.parametrize(
    "body",
    [
        f"<div class=wrapper><div class=story>{ARTICLE}</div></div>",
        f"<div class=page><div class='entry-content'>{ARTICLE}</div></div>",
        f"<main><div class=row><div class=col>{ARTICLE}</div></div></main>",
        f"<div class=kiosk><div class=zebra>{ARTICLE}</div></div>",
        f"<div>{ARTICLE}</div>",
        f"<article>{ARTICLE}<div class=replies><p>{LINE}</p><p>Me too</p></div></article>",
    ],
)
def test_article_is_found_in_any_layout(body):
    page = f"<html><body><header><a href='/'>Site</a></header><nav>{MENU}</nav>{body}<footer><p>Imprint. {LINE}</p></footer></body></html>"
    assert html_text.main_text(page, html_text.trained_weights()) == TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>One.</p><p title=Bob's>Two.</p><p>It's three.</p><p>Four.</p></article>", "One.\n\nTwo.\n\nIt's three.\n\nFour."),
        ('<article><p>One.</p><p title="abc>Two.</p></article>', "One.\n\nTwo."),
        ("<article><p title='a > b'>One.</p><p title = \"it's\">Two.</p></article>", "One.\n\nTwo."),
        ("<article><p>One.</p></article>", "One."),
        ("", ""),
        (None, ""),
    ],
)
def test_odd_tags(page, text):
    assert html_text.main_text(page, html_text.trained_weights()) == text


def test_time_grows_with_the_page():
    def seconds(size: int) -> float:
        start = time.process_time()
        html_text.read_page("<article>" + "<b>x</i></em> " * size + "<b><p>y</p>" * size)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.01)


def test_no_pages(spark):
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).collect() == []
