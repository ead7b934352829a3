"""Web pages as trees of blocks, many pages to a forest.

A node is a block element, such as a section or a paragraph, or a leaf with
the text that stands between two block tags.  Inline tags only shape the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np

#: Where a comment, a tag or a declaration begins.
MARK = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*)|[!?/])", re.I)
#: Elements whose text is not shown.
UNSHOWN = re.compile(r"<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b", re.I)
TAG_STOP = re.compile(r"[>\"']")
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output picture progress q ruby rp rt "
    "s samp small span strike strong sub sup time tt u var wbr base link meta source track param col area embed".split()
)
#: Closed by the next tag of the same group, or by the end of their parent.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

TAG_KINDS = {
    "article": "article", "main": "main", "nav": "nav", "menu": "nav", "header": "header", "footer": "footer", "aside": "aside",
    "form": "form", "fieldset": "form", "button": "form", "dialog": "aside", "head": "head", "p": "p", "blockquote": "p", "pre": "p",
    "h1": "heading", "h2": "heading", "h3": "heading", "h4": "heading", "h5": "heading", "h6": "heading",
    "li": "item", "ul": "list", "ol": "list", "dl": "list", "table": "table", "body": "body", "html": "body",
}
#: Words in the class, id or role of an element that tell its purpose.
HINTS = {
    "content": "article content post entry story main text prose body",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs",
    "header": "header masthead topbar logo branding toolbar",
    "footer": "footer copyright colophon legal imprint contentinfo",
    "side": "sidebar aside side widget related recommended trending popular rail complementary teaser",
    "notice": "cookie cookies notice consent gdpr banner alert modal popup overlay paywall warning disclaimer",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo promotion promoted affiliate",
    "form": "form search login signin signup register subscribe newsletter share sharing social contact",
    "comments": "comment comments reply replies discussion respond responses reviews disqus",
    "hidden": "hidden invisible",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
UNSEEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.I)

FEATURES = [
    "element", "leaf", *(f"tag:{k}" for k in dict.fromkeys([*TAG_KINDS.values(), "other"])), *(f"hint:{h}" for h in HINTS),
    "words<3", "words<8", "words<20", "words<60", "words>=60", "mostly links", "some links", "ends a sentence", "copyright",
    *(f"in:{k}" for k in ("p", "heading", "item", "table")),
]
NUMBER = {name: i for i, name in enumerate(FEATURES)}
LENGTHS = ((3, "words<3"), (8, "words<8"), (20, "words<20"), (60, "words<60"))


@lru_cache(maxsize=50_000)
def element_features(tag: str, attributes: str) -> tuple[int, ...]:
    """The features of a block element, from its tag and the words of its class, id and role."""
    names = {"element", "tag:" + TAG_KINDS.get(tag, "other")}
    for value in NAMED.findall(attributes):
        names |= {"hint:" + HINT_OF[w] for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()) if w in HINT_OF}
    if UNSEEN.search(re.sub(r"\"[^\"]*\"", lambda m: m[0] if "none" in m[0] else "", attributes)):
        names.add("hint:hidden")
    return tuple(NUMBER[n] for n in names)


def leaf_features(text: str, linked: int, kind: str) -> tuple[int, ...]:
    """The features of a text of which ``linked`` characters lie in links, in an element of ``kind``."""
    n = text.count(" ") + 1
    names = ["leaf", next((name for most, name in LENGTHS if n < most), "words>=60")]
    if linked:
        names.append("mostly links" if 2 * linked > len(text) else "some links")
    if text[-1] in ".!?…\"”»":
        names.append("ends a sentence")
    if "©" in text:
        names.append("copyright")
    if "in:" + kind in NUMBER:
        names.append("in:" + kind)
    return tuple(NUMBER[n] for n in names)


@dataclass
class Forest:
    """Pages as trees: arrays over nodes, parents first."""

    parent: np.ndarray
    depth: np.ndarray
    leaf: np.ndarray
    #: Pairs of a node and one of its features.
    feature_node: np.ndarray
    feature: np.ndarray
    #: For each leaf its page, its node and its text.
    leaves: list[tuple[int, int, str]]


def markup(html: str) -> Iterator[tuple[int, int, str | None, str, str]]:
    """``(start, end, tag, slash, attributes)`` of each piece of markup in turn; ``tag`` is None if all of it is left out.

    A ``>`` in quotes does not end a tag, unless the tag has no other end.
    The time grows with the length of the page, however broken it is: where a
    tag ends is kept for every quote on the way, and no tag begins behind the
    last ``>``.
    """
    ends: dict[int, int] = {}

    def end_of_tag(at: int) -> int:
        passed = []
        while True:
            stop = TAG_STOP.search(html, at)
            place = stop.start() if stop else -1
            if place < 0 or html[place] == ">":
                break
            if place in ends:
                place = ends[place]
                break
            passed.append(place)
            at = html.find(html[place], place + 1) + 1
            if not at:
                place = -1
                break
        ends.update(dict.fromkeys(passed, place))
        return place

    last, mark = html.rfind(">"), MARK.search(html)
    while mark:
        start, end = mark.span()
        comment, slash, tag = mark.groups()
        if comment:
            end = html.find("-->", end) + 3
            end = end if end > 2 else len(html)
            yield start, end, None, "", ""
        elif end <= last:
            place = end_of_tag(end) if tag else -1
            unshown = UNSHOWN.match(html, start) if place >= 0 else None
            if unshown:
                close = re.compile(rf"</{unshown[1]}\s*>", re.I).search(html, place + 1)
                end = close.end() if close else len(html)
                yield start, end, None, "", ""
            else:
                place = place if place >= 0 else html.find(">", end)
                yield start, place + 1, tag and tag.lower(), slash or "", html[end:place]
                end = place + 1
        mark = MARK.search(html, end)


def parse_pages(pages: Iterable[str]) -> Forest:
    """The forest of ``pages``; the root of each page has depth 0 and is its own parent."""
    parents, depths, is_leaf, features, leaves = [], [], [], [], []

    def node(parent: int | None, found: tuple[int, ...], leaf: bool) -> int:
        number = len(parents)
        parents.append(number if parent is None else parent)
        depths.append(0 if parent is None else depths[parent] + 1)
        is_leaf.append(leaf)
        features.append(found)
        return number

    for page, html in enumerate(pages):
        stack = [("html", node(None, element_features("html", ""), False))]
        opened: Counter[str] = Counter()
        texts: list[str] = []
        linked, in_link, at = 0, False, 0

        def close() -> str:
            tag = stack.pop()[0]
            opened[tag] -= 1
            return tag

        def end_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(texts)).split())
            if text:
                tag, parent = stack[-1]
                found = leaf_features(text, linked, TAG_KINDS.get(tag, "table" if tag in ("td", "th") else "other"))
                leaves.append((page, node(parent, found, True), text))
            texts.clear()
            linked = 0

        for begin, end, tag, closing, attributes in markup(html):
            if begin > at:
                texts.append(html[at:begin])
                linked += in_link * (begin - at)
            at = end
            if tag is None:
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not closing
                continue
            if tag in ("br", "hr"):
                texts.append(" ")
                continue
            end_block()
            if closing:
                while opened[tag] and close() != tag:
                    pass
                continue
            if tag in ("html", "body"):
                continue
            if stack[-1][0] == "p":
                close()
            if tag in CLOSES and stack[-1][0] in CLOSES[tag]:
                close()
                if tag == "tr" and stack[-1][0] == "tr":
                    close()
            stack.append((tag, node(stack[-1][1], element_features(tag, attributes), False)))
            opened[tag] += 1
        texts.append(html[at:])
        end_block()
    counts = [len(f) for f in features]
    return Forest(
        np.array(parents, np.int64),
        np.array(depths, np.int64),
        np.array(is_leaf, bool),
        np.repeat(np.arange(len(parents)), counts),
        np.array([i for f in features for i in f], np.int64),
        leaves,
    )
