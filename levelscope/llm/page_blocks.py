"""The leaf blocks of a web page: pieces of text with the elements they stand in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|title|iframe|textarea|select|object|math)\b"
    r".*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that continue the text they stand in; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: a new one ends the open one, unless a container stands between.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("div section article main aside nav header footer form ul ol dl table td th body".split())
_ENDS_PARAGRAPH = frozenset("div section article main aside nav header footer form ul ol dl table p h1 h2 h3 h4 h5 h6 "
                            "blockquote pre figure hr address".split())


@dataclass(frozen=True)
class PageBlock:
    """``path`` names the elements around the text and the words of their classes, ids and roles."""

    text: str
    path: tuple[str, ...]
    linked: int


def _name(tag: str, attrs: str) -> str:
    words = [w.lower() for found in _NAMES.findall(attrs) for w in _WORDS.findall("".join(found))] if attrs else []
    return " ".join([f"<{tag}>", *words])


def page_blocks(html: str) -> list[PageBlock]:
    """All blocks with text in page order: character references decoded, white space made single spaces."""
    out: list[PageBlock] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(PageBlock(text, tuple(name for tag, name in stack if tag not in INLINE), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += len(text.strip())

    last = 0
    for piece in _PIECE.finditer(html):
        add(html[last: piece.start()])
        last = piece.end()
        tag = piece["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif piece["end"]:
                for i in range(len(stack) - 1, max(-1, len(stack) - 6), -1):
                    if stack[i][0] == tag:
                        del stack[i]
                        break
                    if stack[i][0] not in INLINE:
                        break
            elif tag not in VOID:
                stack.append((tag, ""))
            continue
        flush()
        if piece["end"]:
            if any(open_ == tag for open_, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            closes = SELF_CLOSING.get(tag, set()) | ({"p"} if tag in _ENDS_PARAGRAPH else set())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                    break
                if stack[i][0] in _CONTAINERS:
                    break
            if tag not in VOID and not piece["attrs"].endswith("/"):
                stack.append((tag, _name(tag, piece["attrs"])))
    add(html[last:])
    flush()
    return out
