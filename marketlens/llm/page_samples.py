"""Labelled pages to learn page structure from.

Pages are put together from common ways to mark up an article and the things
around it, filled with invented words. Text of the article starts with ``MARK``,
so every block knows its label after parsing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MARK = "\ue000"

# Element and names that enclose an article; an empty tag stands for none.
ARTICLES = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "article body"), ("div", "post entry"),
    ("div", "story text"), ("section", "article"), ("div", "main content"), ("div", "page"), ("", ""),
]
# Other parts of a page by what they are, each with its usual elements and names.
SURROUNDINGS = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "navigation nav"), ("div", "navbar"), ("ol", "breadcrumb breadcrumbs"), ("div", "pagination pager"), ("nav", "toc")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead site top"), ("header", "banner site"), ("div", "topbar logo")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "copyright legal"), ("footer", "site bottom"), ("div", "contentinfo imprint")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("aside", "related"), ("div", "recommended more popular"), ("div", "side rail complementary"), ("div", "tags"), ("div", "author bio")],
    "notice": [("div", "cookie"), ("div", "notice"), ("div", "consent banner"), ("div", "alert message"), ("div", "popup modal"), ("dialog", ""), ("div", "gdpr privacy"), ("section", "cookies notification"), ("p", "warning disclaimer")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert advertisement"), ("div", "sponsored promo"), ("section", "promotion sponsor"), ("ins", "adsbygoogle"), ("aside", "ad"), ("p", "ad")],
    "form": [("form", ""), ("form", "search"), ("div", "newsletter signup subscribe"), ("form", "login"), ("fieldset", ""), ("div", "share social")],
    "comments": [("div", "comments"), ("section", "comments"), ("ul", "comment list commentlist"), ("ol", "comments replies"), ("div", "comment reply"), ("div", "discussion responses"), ("article", "comment"), ("div", "disqus thread")],
}
SYLLABLES = "an be co du el fi go hu in ka lo mi no or pa qui ra sa te un va wo ze".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice(["", ".", ".", ".", "!"])


def _enclosed(tag: str, names: str, inner: str, rng: random.Random) -> str:
    if not tag:
        return inner
    name = names.replace(" ", rng.choice([" ", "-", "_"]))
    return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"


def _surrounding(kind: str, rng: random.Random) -> str:
    tag, names = rng.choice(SURROUNDINGS[kind])
    count = rng.randint(1, 6)
    if kind in ("menu", "sidebar", "footer") and rng.random() < 0.7:
        links = [f'<a href="/{i}">{_words(rng, 1, 4)}</a>' for i in range(count)]
        inner = "".join(f"<li>{link}</li>" for link in links)
        inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>" if rng.random() < 0.6 else " ".join(links)
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input><button>{_words(rng, 1, 2)}</button><p>{_words(rng, 2, 20)}</p>"
    elif kind == "comments":
        item = "li" if tag in ("ul", "ol") else rng.choice(["div", "p", "article"])
        inner = "".join(f"<{item}><p>{_words(rng, 1, 60)}</p></{item}>" for _ in range(count))
        inner = inner if tag in ("ul", "ol") else f"<h3>{_words(rng, 1, 3)}</h3>{inner}"
    elif kind == "header" and rng.random() < 0.5:
        inner = f"<h1>{_words(rng, 1, 4)}</h1><p>{_words(rng, 2, 8)}</p>"
    else:
        inner = rng.choice([_words(rng, 1, 40), f"<p>{_words(rng, 1, 40)}</p>", f"<h4>{_words(rng, 1, 4)}</h4><p>{_words(rng, 3, 40)}</p>"])
    return _enclosed(tag, names, inner, rng)


def _article(rng: random.Random) -> str:
    text = lambda least, most: MARK + _words(rng, least, most)
    parts = []
    for _ in range(rng.randint(0, 9)):
        kind = rng.random()
        if kind < 0.7:
            parts.append(f"<p>{text(1, rng.choice([4, 60]))}</p>")
        elif kind < 0.78:
            parts.append(f"<h2>{text(1, 8)}</h2>")
        elif kind < 0.84:
            parts.append("<ul>" + "".join(f"<li>{text(1, 20)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.88:
            parts.append(f"<blockquote>{text(3, 30)}</blockquote>")
        elif kind < 0.92:
            parts.append(f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>")
        else:
            parts.append(_surrounding(rng.choice(["advert", "sidebar", "notice", "form"]), rng))
    title = f"<h1>{text(1, 12)}</h1>"
    parts.insert(0, f"<header>{title}</header>" if rng.random() < 0.2 else title)
    if rng.random() < 0.2:
        parts.append(_surrounding("comments", rng))
    tag, names = rng.choice(ARTICLES)
    return _enclosed(tag, names, "".join(parts), rng)


def labelled_pages(count: int, seed: int = 0) -> Iterator[str]:
    """``count`` pages; every text of an article starts with ``MARK``."""
    rng = random.Random(seed)
    for _ in range(count):
        pick = lambda *kinds: "".join(_surrounding(kind, rng) for kind in kinds if rng.random() < 0.5)
        before = pick("notice", "header", "menu", "advert", "form", "sidebar")
        after = pick("advert", "comments", "sidebar", "form", "notice", "footer")
        body = before + _article(rng) + after
        if rng.random() < 0.4:
            body = _enclosed("div", rng.choice(["wrapper", "container", "page"]), body, rng)
        yield body if rng.random() < 0.3 else f"<html><body>{body}</body></html>"
