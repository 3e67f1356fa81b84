"""Text blocks of raw HTML, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from collections import Counter

#: Elements whose content is never text of the page.
DROPPED = {"script", "style", "template", "noscript", "textarea", "select", "title", "svg", "iframe", "object"}
#: Elements within a line; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that the start of another of the same kind, or of any block for a paragraph, closes.
CLOSED_BY_NEXT = {"li", "dt", "dd", "tr", "td", "th", "option", "p"}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPLIT = re.compile(r"[^a-z]+")

#: Names that a block adds to those above it, and the path above; the top has none. Blocks share the paths above them.
Path = tuple[tuple[str, ...], "Path"] | tuple[()]


def _labels(name: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id and role."""
    if "=" not in attributes:
        return (name,)
    words = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower()
    return (name, *(f".{w}" for w in _SPLIT.split(words) if w))


def text_blocks(page: str) -> list[tuple[Path, str, int]]:
    """``(path, text, characters in links)`` of every non-empty block, in page order.

    Character references are decoded and white space becomes single spaces. A
    line break counts as white space. Unclosed elements end where a browser would
    end them, at the latest with the element around them. Time and memory grow with
    the length of the page, however deep its elements are.
    """
    blocks: list[tuple[Path, str, int]] = []
    stack: list[tuple[str, Path]] = []  # open elements, each with the path above it
    outer: list[int] = []  # where on the stack the elements are that are no part of a line
    parts: list[str] = []
    open_: Counter[str] = Counter()  # of each name on the stack
    named: set[str] = set()  # all names in the path
    path: Path = ()
    linked = at = 0
    last = page.rfind(">") + 1  # no tag ends later, so none is looked for there

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((path, text, linked))
        parts.clear()
        linked = 0

    def leave() -> str:
        """End the innermost element."""
        nonlocal path
        closed, above = stack.pop()
        if path is not above:
            named.difference_update(path[0])
            path = above
        if outer and outer[-1] == len(stack):
            outer.pop()
        open_[closed] -= 1
        return closed

    while at < len(page):
        tag = _TAG.search(page, at, last) if at < last else None
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if open_["a"] else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break  # a comment without an end hides the rest
            continue
        name = tag[2].lower()
        if name in DROPPED:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            while open_[name] and leave() != name:
                pass
        elif name not in VOID and not tag[3].endswith("/"):
            above = path
            if name not in INLINE:
                # an open paragraph ends before any block, an open item before the next one
                if outer and (stack[outer[-1]][0] == "p" or stack[outer[-1]][0] == name and name in CLOSED_BY_NEXT):
                    for _ in range(len(stack) - outer[-1]):
                        leave()
                outer.append(len(stack))
                above = path
                new = tuple(x for x in dict.fromkeys(_labels(name, tag[3])) if x not in named)
                if new:
                    named.update(new)
                    path = (new, path)
            stack.append((name, above))
            open_[name] += 1
    close()
    return blocks
