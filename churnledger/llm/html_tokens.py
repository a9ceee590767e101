"""Parse possibly malformed HTML into an element tree and a sequence of tag and text tokens."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by their role in the text flow.
PARAGRAPH_TAGS = frozenset(
    "blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head "
    "header hgroup hr html main menu nav ol section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Containers whose text is attributed to the enclosing container.
_INSET_TAGS = frozenset("dl figure hgroup ol ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": (PARAGRAPH_TAGS | CONTAINER_TAGS) - {"br"},
    "head": PARAGRAPH_TAGS | CONTAINER_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements that contain controls, graphics or fallback content rather than readable text.
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TITLE_PATTERN = re.compile(r"<title[^<>]*>([^<]*)", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element with its nearest block-level element (`block`) and container (`box`)."""

    def __init__(self, name: str, parent: Element | None, attributes: str = ""):
        self.name = name
        self.parent = parent
        self.values = _parse_attributes(attributes)
        self.block = (
            self if name in PARAGRAPH_TAGS or name in CONTAINER_TAGS else parent.block
        )
        self.box = (
            self if name in CONTAINER_TAGS and name not in _INSET_TAGS else parent.box
        )
        self.is_link = name == "a" and "href" in self.values
        self.in_link = self.is_link or (parent is not None and parent.in_link)
        is_hidden = "hidden" in self.values or _HIDDEN_STYLE_PATTERN.search(
            self.values.get("style", "")
        )
        is_ignored = name in _IGNORED_TAGS or (
            bool(is_hidden) and name not in ("html", "body")
        )
        self.is_unread = is_ignored or (parent is not None and parent.is_unread)


class Token(NamedTuple):
    """A tag or text token, with its enclosing element and line number in the extracted text."""

    element: Element
    tag: str | None
    line: int
    text: str = ""
    words: int = 0


class Page:
    """A page's `title`, `elements` and `tokens`. Tokens omit scripts, styles and hidden content."""

    def __init__(self, source: str):
        self._current = Element("html", None)
        self.elements = [self._current]
        self.tokens = []
        self._open = Counter()
        title_match = _TITLE_PATTERN.search(source)
        self.title = " ".join(_unescape(title_match[1]).split()) if title_match else ""

        parts = _MARKUP_PATTERN.split(source)
        line_number = 0
        self._add_text(parts[0], line_number)
        for closing_slash, name, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if name:
                name = name.lower()
                line_number += name in PARAGRAPH_TAGS or name in CONTAINER_TAGS
                element = (
                    self._close(name)
                    if closing_slash
                    else self._start(name, attributes)
                )
                if not element.is_unread:
                    self.tokens.append(
                        Token(element.parent or element, name, line_number)
                    )
            if text:
                self._add_text(text, line_number)

    def _add_text(self, text: str, line_number: int) -> None:
        if text and not self._current.is_unread:
            text = _unescape(text)
            self.tokens.append(
                Token(self._current, None, line_number, text, len(text.split()))
            )

    def _start(self, name: str, attributes: str) -> Element:
        while name in _IMPLICITLY_CLOSED_BY.get(self._current.block.name, ()):
            self._close(self._current.block.name)
        self.elements.append(element := Element(name, self._current, attributes))
        if name not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._current = element
            self._open[name] += 1
        return element

    def _close(self, name: str) -> Element:
        """Close the innermost `name` element and its descendants. Unmatched tags close nothing."""
        if not self._open[name]:
            return Element(name, self._current)
        while True:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            if element.name == name:
                return element


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric entities too long for Python to parse become U+FFFD, like any out-of-range value.
        return html.unescape(re.sub(r"&#\d{640,};?", "\ufffd", text))


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
