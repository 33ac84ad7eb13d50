"""Main text of web pages by a tree-structured graphical model over DOM nodes.

A page is read into a tree of elements.  Each element has a hidden label, main
content or not.  Its tag and its parent's, class and id words, the share of its text inside
links and the length of its text speak for a label, and so does its parent's:
pairs of parent and child labels have potentials of their own.  Sum-product
messages, first from the leaves up and then from the root down, give every
element's exact probability of being content, in time proportional to the page.

The weights are trained on the labelled pages in ``labelled_pages.py`` by
gradient ascent on the likelihood, whose gradient is observed minus expected
counts, the latter from the same messages.

Text is returned in blocks: character references decoded, white space inside a
block turned into one space, blocks in page order.

Defined cases: a null or empty page, and one without content, give an empty
text; unclosed and misnested tags are closed as browsers do in the common
cases; a tag or comment cut off by the end of the page is dropped; repeated rows
give equal results; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame

from starwright.llm.labelled_pages import LABELLED_PAGES

#: A quote mark in a tag only matters after an equals sign, and only if it is closed.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup and never text of the page.
HIDDEN = frozenset("script style noscript template iframe textarea select option title svg head button".split())
RAW = frozenset("script style textarea title".split())
#: Elements that run inside a line of text; every other one starts a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of these, up to the nearest of the boundary.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDARY = frozenset("ul ol dl table".split())
WORD = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("tag", "parent", "features", "text", "linked", "main")

    def __init__(self, tag: str, parent: int, words: list[str], main: bool | None):
        self.tag, self.parent, self.main = tag, parent, main
        self.features = [f"tag:{tag}", *[f"word:{w}" for w in words]]
        self.text = self.linked = 0


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its text blocks with the element each stands in."""
    nodes = [Node("page", -1, [], None)]
    blocks: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int]] = []  # every open element and the block element it belongs to
    opened: Counter[str] = Counter()  # how many of each are open
    outer: list[int] = []  # places of the block elements among them
    now, links, at, pieces, linked = 0, 0, 0, [], 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append((now, text))
                nodes[now].text += len(text)
                nodes[now].linked += min(linked, len(text))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if links else 0

    def close(depth: int) -> None:
        nonlocal now, links
        if outer and outer[-1] >= depth:
            end_block()
        while outer and outer[-1] >= depth:
            outer.pop()
        for tag, _ in open_tags[depth:]:
            opened[tag] -= 1
            links -= tag == "a"
        del open_tags[depth:]
        now = open_tags[-1][1] if open_tags else 0

    size = len(html)
    while at < size:
        found = TOKEN.search(html, at)
        if not found:
            add(html[at:])
            break
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = found[2]
        if not tag or not found[4]:
            continue
        tag = tag.lower()
        if found[1]:
            if opened[tag]:
                close(next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag))
            elif tag not in INLINE:
                end_block()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag in VOID:
            if tag in ("br", "hr", "img", "input"):
                add(" ")
            continue
        if tag in INLINE:
            open_tags.append((tag, now))
            opened[tag] += 1
            links += tag == "a"
            continue
        end_block()
        ended = CLOSES.get(tag, frozenset()) | {"p"}
        for k in reversed(outer.copy() if any(opened[t] for t in ended) else []):
            if open_tags[k][0] in ended:
                close(k)
            elif open_tags[k][0] in BOUNDARY or tag not in CLOSES:
                break
        given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(found[3])} if found[3] else {}
        main = given.pop("data-main", None)
        nodes.append(Node(tag, now, WORD.findall(" ".join(given.values()).lower()), None if main is None else main == "yes"))
        now = len(nodes) - 1
        outer.append(len(open_tags))
        open_tags.append((tag, now))
        opened[tag] += 1
    end_block()
    hidden = [False]
    for n in nodes[1:]:
        hidden.append(hidden[n.parent] or n.tag in HIDDEN)
    return nodes, [(n, t) for n, t in blocks if not hidden[n]]


def _features(nodes: list[Node]) -> list[list[str]]:
    """Features of every element; text length and link share count everything below it."""
    text, linked = [n.text for n in nodes], [n.linked for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        text[nodes[k].parent] += text[k]
        linked[nodes[k].parent] += linked[k]
    inside = [nodes[max(n.parent, 0)].tag for n in nodes]
    return [[*n.features, f"in:{inside[k]}", "linked" if linked[k] * 2 > text[k] else "plain", "long" if text[k] > 80 else "short"] for k, n in enumerate(nodes)]


def marginals(parents: list[int], scores: list[float], pair: tuple[float, float, float, float]) -> tuple[list[float], list[float]]:
    """Each element's log odds of being content, and the probability that it and its parent both are.

    ``scores`` are the log odds an element has by itself; ``pair`` the log
    potentials of (parent, child) labels: neither, only child, only parent, both.
    """
    neither, child, parent, both = map(exp, pair)
    up, down = list(scores), [0.0] * len(scores)
    message = [0.0] * len(scores)

    def passed(odds: float, off_off: float, off_on: float, on_off: float, on_on: float) -> float:
        """Log odds for the receiver of (receiver, sender) potentials, given the sender's."""
        if odds > 0:
            rest = exp(-odds)
            return _log_ratio(on_off * rest + on_on, off_off * rest + off_on)
        weight = exp(odds)
        return _log_ratio(on_off + on_on * weight, off_off + off_on * weight)

    for k in range(len(scores) - 1, 0, -1):
        message[k] = passed(up[k], neither, child, parent, both)
        up[parents[k]] += message[k]
    total, together = list(up), [0.0] * len(scores)
    for k in range(1, len(scores)):
        above = total[parents[k]] - message[k]
        down[k] = passed(above, neither, parent, child, both)
        total[k] = up[k] + down[k]
        # Probability that both are content, from the four joint weights.
        a, b = above, up[k]
        weights = [pair[0], pair[1] + b, pair[2] + a, pair[3] + a + b]
        top = max(weights)
        weights = [exp(w - top) for w in weights]
        together[k] = weights[3] / sum(weights)
    return total, together


def _log_ratio(a: float, b: float) -> float:
    return log(a) - log(b)


def _probability(odds: float) -> float:
    return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


@cache
def trained_weights(rounds: int = 800, rate: float = 0.5, decay: float = 0.001) -> dict[str, float]:
    """Feature weights and the three pair weights, learned from the labelled pages."""
    pages = []
    for html in LABELLED_PAGES:
        nodes, _ = read_page(html)
        labels = []
        for n in nodes:
            labels.append(n.main if n.main is not None else n.parent >= 0 and labels[n.parent])
        pages.append(([n.parent for n in nodes], _features(nodes), labels))
    weights: dict[str, float] = {}
    for _ in range(rounds):
        change: dict[str, float] = {}
        for parents, features, labels in pages:
            scores = [sum(weights.get(f, 0.0) for f in fs) for fs in features]
            odds, together = marginals(parents, scores, _pair(weights))
            p = [_probability(o) for o in odds]
            for k, fs in enumerate(features):
                for f in fs:
                    change[f] = change.get(f, 0.0) + labels[k] - p[k]
                if k:
                    up = parents[k]
                    for f, seen, expected in (
                        ("pair:child", labels[k] and not labels[up], p[k] - together[k]),
                        ("pair:parent", labels[up] and not labels[k], p[up] - together[k]),
                        ("pair:both", labels[k] and labels[up], together[k]),
                    ):
                        change[f] = change.get(f, 0.0) + seen - expected
        for f, g in change.items():
            weights[f] = weights.get(f, 0.0) * (1 - decay) + rate * g / len(pages)
    return weights


def _pair(weights: dict[str, float]) -> tuple[float, float, float, float]:
    return 0.0, weights.get("pair:child", 0.0), weights.get("pair:parent", 0.0), weights.get("pair:both", 0.0)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The page's content blocks, joined by an empty line."""
    if not html:
        return ""
    nodes, blocks = read_page(html)
    scores = [sum([weights.get(f, 0.0) for f in fs]) for fs in _features(nodes)]
    odds, _ = marginals([n.parent for n in nodes], scores, _pair(weights))
    return "\n\n".join([text for n, text in blocks if odds[n] > 0])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text."""
    weights = trained_weights()

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": [main_text(h, weights) for h in part["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")
