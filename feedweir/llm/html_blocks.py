"""Parse an HTML page into text blocks, each with its containing element.

Parsing takes linear time and tolerates the same errors as browsers: missing or unmatched end tags,
tags inside scripts, and truncated pages. Only block-level elements become part of the tree.
"""

import html
import re

_WHITESPACE = " \t\n\r\f\v"
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f\v]{2,}|[\t\n\r\f\v]")

# HTML element categories.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WIDGET_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class Element:
    """A block-level element. ``names`` holds its class, id and role; ``hidden`` omits its text."""

    __slots__ = ("tag", "names", "hidden", "parent")

    def __init__(self, tag: str, names: str, hidden: bool, parent: "Element | None"):
        self.tag = tag
        self.names = names
        self.hidden = hidden
        self.parent = parent


class Block:
    """Text between two block boundaries. ``linked`` is the number of characters inside links."""

    __slots__ = ("text", "linked", "element")

    def __init__(self, text: str, link_chars: int, element: Element):
        self.text = text
        self.linked = min(link_chars, len(text))
        self.element = element


class Page:
    """A parsed page: its ``elements``, parents first, and visible ``blocks`` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("body", "", False, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

        pos = 0
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._text(source[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
                )
            else:
                self._start(tag, attributes)
        self._text(source[pos:])
        self._flush()

    def _text(self, raw: str) -> None:
        if not self._current.hidden:
            text = html.unescape(raw)
            self._parts.append(text)
            self._linked += len(text) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _flush(self) -> None:
        if self._parts and not self._current.hidden:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._parts)).strip(
                _WHITESPACE + "\ufeff"
            )
            if text and not text.isspace():
                self.blocks.append(Block(text, self._linked, self._current))
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._flush()
            elif tag == "br":
                self._text(" ")
                self._after_break = True
            return
        if tag in ("html", "head", "body") or (
            tag in _WIDGET_TAGS and attributes.endswith("/")
        ):
            return
        names, hidden, is_link = _parse_attributes(attributes)
        hidden = hidden or tag in _WIDGET_TAGS
        if tag in _BLOCK_TAGS:
            self._flush()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        elif not hidden and not self._current.hidden:
            self._in_link = is_link if tag == "a" else self._in_link
            return
        self._current = Element(
            tag, names, hidden or self._current.hidden, self._current
        )
        self._open[tag] = self._open.get(tag, 0) + 1
        self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        if self._open.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._flush()

    def _close(self) -> str:
        tag = self._current.tag
        self._flush()
        self._in_link = self._in_link and tag not in ("li", "nav", "td")
        self._open[tag] -= 1
        self._current = self._current.parent
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's names, whether it is hidden, and whether it has an ``href``."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "").lower())
    return names, bool(hidden), "href" in values
