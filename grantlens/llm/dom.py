"""A small tolerant HTML reader: text, elements and their parents.

It keeps what main-text extraction needs and nothing of the markup. Elements
are numbered in page order, so a parent always comes before its children.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: A quote opens a value only behind an equals sign, and only if it is closed again.
VALUE = r"""=\s*+(?:"[^"]*"|'[^']*')"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:{VALUE}|[^>])*+)>", re.S)
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!?].*", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
TOKEN = re.compile("[a-z]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
HIDDEN = frozenset("script style head title noscript template iframe svg math object canvas audio video".split())
#: What can stand in a head; anything else ends it, as its closing tag is optional.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Of the raw elements, only these can be closed by a slash in their own tag.
FOREIGN = frozenset({"svg", "math"})
SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'>]*/\Z""")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
# An opening tag of these ends an open element of the second set, up to the nearest of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass
class Page:
    """Elements as parallel lists, and ``texts``: (element, text) in page
    order. An element that is not inline also has an empty text where it
    starts, which parts the text before it from the text after it."""

    tag: list[str] = field(default_factory=lambda: ["#page"])
    parent: list[int] = field(default_factory=lambda: [-1])
    tokens: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    texts: list[tuple[int, str]] = field(default_factory=list)
    #: For each element the nearest one around it, or itself, that is not inline.
    block: list[int] = field(default_factory=lambda: [0])

    def add(self, tag: str, parent: int, tokens: frozenset[str]) -> int:
        """The number of a new element."""
        self.tag.append(tag)
        self.parent.append(parent)
        self.tokens.append(tokens)
        self.block.append(self.block[parent] if tag in INLINE else len(self.tag) - 1)
        return len(self.tag) - 1


def read_page(html: str) -> Page:
    """The page in one pass, in time that grows with its length however broken its
    markup is: tags are looked for up to the last ``>``, and open elements are
    counted by name, so that none is looked for in vain."""
    page, at, stop = Page(), 0, len(html)
    last_tag = html.rfind(">") + 1
    current, still_open = 0, Counter()

    def leave(element: int) -> None:
        """End ``element`` and all that is open inside it."""
        nonlocal current
        while current != page.parent[element]:
            still_open[page.tag[current]] -= 1
            current = page.parent[current]

    def close(names: set[str], until: set[str]) -> None:
        element, found = current, 0
        if any(still_open[name] for name in names):
            while element and page.tag[element] not in until:
                if page.tag[element] in names:
                    found = element
                element = page.parent[element]
        if found:
            leave(found)

    while at < stop:
        match = TAG.search(html, at, last_tag) if at < last_tag else None
        text = html[at : match.start()] if match else CUT_OFF_TAG.sub("", html[at:])
        if page.tag[current] == "head" and text.strip():
            leave(current)
        if text:
            page.texts.append((current, unescape(text)))
        if not match or match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            if still_open[name]:
                element = current
                while page.tag[element] != name:
                    element = page.parent[element]
                leave(element)
            continue
        if page.tag[current] == "head" and name not in IN_HEAD:
            leave(current)
        if name not in INLINE and name != "br" and page.tag[page.block[current]] == "p":
            leave(page.block[current])
        if name in ENDS:
            close(*ENDS[name])
        if name == "br":
            page.texts.append((current, " "))
            continue
        named = " ".join(a or b or c for k, a, b, c in ATTRIBUTE.findall(match[3]) if k.lower() in ("class", "id", "role"))
        element = page.add(name, current, frozenset(TOKEN.findall(named.lower())))
        if name not in INLINE:
            page.texts.append((element, ""))
        closed = name in FOREIGN and match[3].endswith("/") and not SLASH_IN_VALUE.search(match[3])
        if name in RAW and not closed:
            end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            if name not in HIDDEN:
                page.texts.append((element, unescape(html[at : end.start() if end else stop])))
            at = end.end() if end else stop
        elif name not in EMPTY and not match[3].endswith("/"):
            current = element
            still_open[name] += 1
    return page
