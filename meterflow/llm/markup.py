"""Reading HTML into text blocks and element subtrees, whatever its faults."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    # a quote opens a value only right after "="; elsewhere it is a character like others
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is text for a machine, not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th br hr".split())
# A new one of these ends an open one of the listed kinds.
ENDS = {
    "li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}


@dataclass
class Element:
    """An open or closed element: where it starts and which text blocks it holds."""

    tag: str
    names: str  # class, id and role in lower case
    start: int
    first: int
    inside: frozenset[str] = frozenset()  # labels given to it and its ancestors


@dataclass
class Page:
    """Text blocks in page order and the elements closed so far."""

    blocks: list[str] = field(default_factory=list)
    labels: list[frozenset[str]] = field(default_factory=list)
    elements: list[tuple[Element, int, int]] = field(default_factory=list)  # with end offset and end block
    links: list[str] = field(default_factory=list)
    title: str = ""


def attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name."""
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def read_page(html: str, label=lambda tag, names, inside, start: inside) -> Page:
    """Split a page into blocks of text with white space collapsed.

    ``label`` gives an element's labels from its tag, its class, id and role,
    the labels of the element around it, and its place in the page. Missing end tags are supplied
    where a new element implies them, stray ones are skipped, and text cut off
    inside a tag is dropped.
    """
    page, open_elements, text, at = Page(), [Element("", "", 0, 0)], [], 0

    def flush() -> None:
        if text:
            if words := " ".join(unescape("".join(text)).split()):
                page.blocks.append(words)
                page.labels.append(open_elements[-1].inside)
            text.clear()

    def close(depth: int, end: int) -> None:
        if any(e.tag not in INLINE for e in open_elements[depth:]):
            flush()
        while len(open_elements) > depth:
            page.elements.append((open_elements.pop(), end, len(page.blocks)))

    while at < len(html):
        m = _MARKUP.search(html, at)
        if m is None:
            text.append(html[at:])
            break
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), 0)
            if depth:
                close(depth, at)
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(html, at)
            if tag == "title" and not page.title:
                page.title = " ".join(unescape(html[at : end.start() if end else len(html)]).split())
            at = end.end() if end else len(html)
            continue
        values = attributes(m[3]) if "=" in m[3] else {}
        if tag == "a" and values.get("href"):
            page.links.append(values["href"])
        if tag not in INLINE:
            ended = ENDS.get(tag, ()) if tag != "br" else ()
            top = len(open_elements) - 1
            while top and open_elements[top].tag in INLINE:
                top -= 1
            if top and tag not in VOID and (open_elements[top].tag in ended or open_elements[top].tag == "p"):
                close(top, m.start())
            elif tag == "br":
                text.append("\n")
            else:
                flush()
        if tag in VOID or m[3].endswith("/"):
            continue
        names = " ".join(values[k] for k in ("class", "id", "role") if k in values).lower()
        inside = label(tag, names, open_elements[-1].inside, m.start())
        open_elements.append(Element(tag, names, m.start(), len(page.blocks), inside))
    close(1, len(html))
    flush()
    return page


def subtree_id(html: str, start: int, end: int) -> int:
    """A 64-bit fingerprint of an element with all it holds."""
    raw = html[start:end].encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)
