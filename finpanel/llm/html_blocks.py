"""Text blocks of a web page with the path of elements that leads to each."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, and elements that a new one of the same kind ends.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Different names of path parts that the network can tell apart.
PATH_SLOTS = 4096

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    #: Slots of the names in the path: elements, classes, ids and roles.
    path: frozenset[int]
    #: Share of the characters inside links.
    linked: float


def _slots(tag: str, rest: str) -> list[int]:
    """Slots of an element's name and of the words in its class, id and role."""
    names = [tag]
    if rest:
        for match in _NAMES.finditer(rest):
            names += ["." + x.lower() for x in _PART.findall(match[1] or match[2] or match[3] or "")]
    return [zlib.crc32(x.encode()) % PATH_SLOTS for x in names]


def _tokens(page: str) -> Iterator[re.Match]:
    """All tags, comments and raw elements; what is open at the end of the page is looked through once."""
    at, last = 0, page.rfind(">")
    while (start := page.find("<" if at <= last else "<!--", at)) >= 0:
        if start > last and not page.startswith("<!--", start):
            at = start
            continue
        token = _TOKEN.match(page, start)
        if token:
            yield token
        at = token.end() if token else start + 1


def text_blocks(page: str) -> list[Block]:
    """All blocks of a page in order: character references decoded, white space made single spaces.

    Comments, scripts, styles and the title are no text.  Unclosed elements end
    with the element around them; a block without letters or other signs is left out.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[int]]] = [("", frozenset())]
    pieces: list[str] = []
    in_link = linked = at = 0
    #: How many elements of each name are open.
    opened: Counter[str] = Counter()

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) * in_link

    for token in _tokens(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = int(not token["end"])
            elif tag == "br":
                pieces.append(" ")
            continue
        if not tag:
            continue
        finish()
        if token["end"]:
            while opened[tag]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p" or tag in SELF_ENDING and stack[-1][0] == tag:
                opened[stack.pop()[0]] -= 1
            above = stack[-1][1]
            slots = _slots(tag, token["rest"])
            opened[tag] += 1
            stack.append((tag, above if above.issuperset(slots) else above.union(slots)))
    add(page[at:])
    finish()
    return blocks
