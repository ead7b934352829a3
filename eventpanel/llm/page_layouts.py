"""Labelled pages to train the page model on.

Pages are laid out in the ways common on the web: an article in a marked or
unmarked element, with menus, headers, sidebars, notices, adverts, forms,
reader comments and footers around and inside it.  Words of the article begin
with ``c``, all others with ``x``, so that every text carries its label.
"""

from __future__ import annotations

import random

#: For each kind of surroundings: its own tag, words for its class, and how its texts look.
SURROUNDINGS = {
    "menu": ("nav", "nav navigation menu navbar breadcrumb pagination", "links"),
    "header": ("header", "header masthead topbar branding", "short"),
    "footer": ("footer", "footer copyright legal", "closing"),
    "sidebar": ("aside", "sidebar aside widget related recommended trending", "teasers"),
    "notice": ("div", "cookie notice consent banner alert popup disclaimer", "sentences"),
    "advert": ("div", "ad ads advert sponsored promo advertisement", "sentences"),
    "form": ("form", "form search login subscribe newsletter share", "labels"),
    "comments": ("section", "comment comments replies discussion responses", "replies"),
}
ARTICLE_NAMES = "article content post entry story main post-content article-body entry-content"


class PageWriter:
    """Writes random labelled pages; the same seed gives the same pages."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int, letter: str = "x", stop: str = ".") -> str:
        n = self.random.randint(least, most)
        return " ".join(letter + "a" * self.random.randint(1, 8) for _ in range(n)) + (stop if self.random.random() < 0.9 else "")

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="/">{self.words(1, 4, stop="")}</a>' for _ in range(self.random.randint(least, most))]
        return self.random.choice(["<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>", "<div>" + " ".join(items) + "</div>"])

    def paragraphs(self, least: int, most: int, longest: int) -> str:
        return "".join(f"<p>{self.words(1, longest)}</p>" for _ in range(self.random.randint(least, most)))

    def surrounding(self, kind: str) -> str:
        tag, names, look = SURROUNDINGS[kind]
        name = self.random.choice(names.split())
        if tag not in ("div", "section") and self.random.random() < 0.5:
            start = f"<{tag}>"
        else:
            tag = self.random.choice(["div", "section", tag])
            start = f'<{tag} {self.random.choice(["class", "id"])}="{name}">'
        if look == "links":
            text = self.links(2, 8)
        elif look == "short":
            text = self.random.choice([self.words(1, 8, stop=""), f"<p>{self.words(2, 12)}</p>", f"<h2>{self.words(1, 6, stop='')}</h2>" + self.links(1, 5)])
        elif look == "closing":
            text = f"{self.random.choice(['&copy; ', ''])}{self.words(2, 25)}" + self.random.choice(["", self.links(1, 6)])
        elif look == "teasers":
            text = f"<h3>{self.words(1, 5, stop='')}</h3>" + self.random.choice([self.links(2, 8), self.paragraphs(1, 4, 40)])
        elif look == "labels":
            text = f"<label>{self.words(1, 4, stop='')}</label><input><p>{self.words(1, 25)}</p><button>{self.words(1, 2, stop='')}</button>"
        elif look == "replies":
            reply = lambda: f'<div class="{self.random.choice(["comment", "comment-body", "reply", "comment-text", "body"])}">{self.paragraphs(1, 3, 80)}</div>'
            text = f"<h3>{self.words(1, 4, stop='')}</h3>" + "".join(reply() for _ in range(self.random.randint(1, 4)))
        else:
            text = self.random.choice([self.words(2, 40), self.paragraphs(1, 2, 40)])
        return f"{start}{text}</{tag}>"

    def article(self) -> str:
        text = lambda least, most, stop=".": self.words(least, most, "c", stop)
        parts = [f"<h1>{text(1, 14, self.random.choice(['', '.']))}</h1>"] if self.random.random() < 0.9 else []
        for _ in range(self.random.randint(1, 14)):
            kind = self.random.random()
            if kind < 0.8:
                inner = text(1, self.random.choice([3, 15, 60, 300]))
                if self.random.random() < 0.15:
                    inner = f'{inner} <a href="/">{text(1, 4, "")}</a> {text(1, 20)}'
                parts.append(f"<p>{inner}</p>")
            elif kind < 0.86:
                parts.append(f"<h2>{text(1, 8, '')}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{text(1, 20)}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>")
            elif kind < 0.96:
                parts.append(f"<blockquote>{text(3, 50)}</blockquote>")
            else:
                parts.append("<table>" + "".join(f"<tr><td>{text(1, 3, '')}</td><td>{text(1, 6, '')}</td></tr>" for _ in range(3)) + "</table>")
        for kind in ("advert", "sidebar", "form", "comments", "notice", "menu", "footer"):
            if self.random.random() < 0.12:
                place = len(parts) if kind in ("comments", "footer") else self.random.randint(0, len(parts))
                parts.insert(place, self.surrounding(kind))
        inner, shape = "".join(parts), self.random.random()
        if shape < 0.45:
            return f"<article>{inner}</article>"
        if shape < 0.6:
            return f"<main>{inner}</main>"
        if shape < 0.9:
            return f'<div class="{self.random.choice(ARTICLE_NAMES.split())}">{inner}</div>'
        return f"<div>{inner}</div>" if shape < 0.95 else inner

    def page(self) -> str:
        around = [k for k in SURROUNDINGS if self.random.random() < 0.55]
        before = [self.surrounding(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if k in around]
        after = [self.surrounding(k) for k in ("sidebar", "comments", "form", "advert", "notice", "footer") if k in around and self.random.random() < 0.8]
        inner = "".join(before) + self.article() + "".join(after)
        if self.random.random() < 0.3:
            inner = f'<div class="{self.random.choice(["wrapper", "container", "page", "main-wrapper"])}">{inner}</div>'
        return f"<html><body>{inner}</body></html>"


def labelled_pages(n: int, seed: int) -> list[str]:
    """``n`` pages whose article words begin with ``c``."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(n)]
