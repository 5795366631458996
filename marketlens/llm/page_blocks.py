"""HTML pages as a sequence of text blocks with the elements around them."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Elements whose content is never text of the page.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg|object|select"
# Elements that stay within a block of text. All others end it.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An opened element ends an open one of the same family, up to its container.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = {"table", "td", "th", "ul", "ol", "dl", "tr"}

# Of the hidden elements only a drawing can be closed by the slash of its own tag.
_CLOSED_DRAWING = r"""<svg(?=[\s/])(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?<=/)>"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_CLOSED_DRAWING}|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open element. Elements of equal ancestry and names are the same object."""

    __slots__ = ("tag", "names", "parent", "children", "linked", "known")

    def __init__(self, tag: str, names: tuple[str, ...], parent: Element | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.children: dict[tuple[str, str], Element] = {}
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.known: tuple[frozenset[str], float] | None = None

    def open(self, tag: str, attributes: str) -> Element:
        child = self.children.get((tag, attributes))
        if child is None:
            values = " ".join("".join(found) for found in _NAMES.findall(attributes))
            names = tuple(sorted({word.lower() for word in _WORDS.findall(values)}))
            child = self.children[tag, attributes] = Element(tag, names, self)
        return child

    def added_features(self) -> set[str]:
        """What this element adds to the features of its parent, for all text in it."""
        return {f"in {self.tag}", f"in {self.parent.tag} {self.tag}", *(f"named {name}" for name in self.names)}

    def features(self) -> set[str]:
        """The tags and names around a text, with each tag's closest block ancestor."""
        found, at = {f"own {self.tag}"}, self
        while at.parent is not None:
            found |= at.added_features()
            at = at.parent
        return found


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float


def text_blocks(page: str, root: Element) -> list[Block]:
    """The blocks of text of a page in order, white space runs as single spaces.

    Inline elements do not split a block, a line break in it counts as white
    space, and character references are decoded once. ``root`` collects the
    elements seen and may be used for many pages.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    linked, block_element, done = 0, root, 0
    # The open elements, and the places of each tag among them.
    path, places = [root], defaultdict(list)

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, block_element, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def take(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if path[-1].linked:
            linked += len(text)

    def innermost(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    def leave(tags: tuple[str, ...], barriers: set[str]) -> None:
        place = innermost(tags)
        if place and place > innermost(barriers):
            for element in path[place:]:
                places[element.tag].pop()
            del path[place:]

    for match in _MARKUP.finditer(page):
        if match.start() > done:
            take(page[done : match.start()])
        done = match.end()
        if match[3] is None:
            continue
        tag = match[3].lower()
        if tag not in INLINE:
            finish()
        if match[2]:
            leave((tag,), set())
        else:
            if tag == "br":
                pieces.append(" ")
            if tag not in INLINE:
                leave(("p",), CONTAINERS)
                if tag in SIBLINGS:
                    leave(SIBLINGS[tag], CONTAINERS - set(SIBLINGS[tag]))
            if tag not in EMPTY and not match[4].endswith("/"):
                places[tag].append(len(path))
                path.append(path[-1].open(tag, match[4]))
        if tag not in INLINE:
            block_element = path[-1]
    take(page[done:])
    finish()
    return blocks
