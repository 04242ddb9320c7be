"""Web pages as sequences of text blocks, each with the names on its path of elements."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements whose content is never text of the page.
_RAW = "script|style|template|noscript|textarea|select|svg|iframe|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code em font i img kbd label mark q s small span strike strong sub sup time tt u "
                    "var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())


@dataclass
class PageBlock:
    text: str
    names: frozenset[str]  # element names, and words of class, id and role, from the root to the block
    linked: float  # share of the text that lies in links


def _words(attributes: str) -> list[str]:
    found = " ".join(filter(None, (part for match in _NAME.findall(attributes) for part in match)))
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower())


def page_blocks(page: str) -> list[PageBlock]:
    """All text blocks in page order; character references decoded, white space made single, empty blocks left out."""
    blocks: list[PageBlock] = []
    path: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    in_link, linked, position = False, 0, 0

    def close_block() -> None:
        nonlocal linked
        raw = "".join(parts)
        if text := " ".join(html.unescape(raw).split()):
            blocks.append(PageBlock(text, path[-1][1], min(1.0, linked / len(raw))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        parts.append(page[position:token.start()])
        linked += in_link * len(parts[-1])
        position = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4]
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        elif name and name not in _INLINE:
            close_block()
            if closing:
                depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == name), None)
                if depth:
                    del path[depth:]
            elif name not in _VOID and not attributes.endswith("/>"):
                if path[-1][0] == "p" or path[-1][0] == name and name in _CLOSES_ITSELF:
                    path.pop()
                path.append((name, path[-1][1] | {name, *_words(attributes)}))
    parts.append(page[position:])
    close_block()
    return blocks
