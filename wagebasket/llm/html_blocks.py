"""Parse HTML into leaf blocks: runs of visible text between block-level tags and line breaks.

An inline or custom element whose name suggests boilerplate becomes a separate block *within* its
line, so it can be dropped or kept without splitting the line.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from wagebasket.llm.html_names import RoleSignals, parse_role_signals

BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu
    nav ol option p pre section select summary table tbody td textarea tfoot th thead tr
    ul""".split()
)
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
CLOSED_BY = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_BARE_TAG_ROLE_SIGNALS = {
    (tag, ""): parse_role_signals(tag, "") for tag in [*BLOCK_TAGS, "a", "html"]
}
_SEPARATORS = ("", " ", "\n")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, or an inline element whose name suggests boilerplate."""

    tag: str
    naming: RoleSignals
    parent: "Element | None"
    is_inline: bool = False


@dataclass(slots=True)
class Block:
    """Text directly inside ``element``, with character references decoded and whitespace collapsed.

    ``glue`` is the separator from the previous block: a newline, a space or an empty string.
    """

    text: str
    link_share: float
    element: Element
    glue: str = "\n"
    is_in_sentence: bool = False


@dataclass
class Page:
    """A parsed page. Blocks and elements are in document order, so parents precede children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse ``html`` into blocks, tolerating bad nesting, unclosed tags and truncation."""
    parser = _PageParser()
    # HTMLParser fails on unknown marked sections and overlong numeric character references.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD;", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    return parser.page


def joined(blocks: Iterable[Block], kept: Iterable[bool]) -> str:
    """Join the ``blocks`` selected by ``kept``, using the strongest separator between each pair."""
    parts, separator = [], ""
    for block, is_kept in zip(blocks, kept):
        separator = max(separator, block.glue, key=_SEPARATORS.index)
        if is_kept:
            parts += [separator, block.text]
            separator = ""
    return "".join(parts[1:])


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._namings, self._glue = {}, "\n"
        self.page = Page(elements=[Element("html", self._naming("html", {}), None)])
        # Stack of open tags as (tag name, innermost block element, is hidden).
        self._open = [("", self.page.elements[0], False)]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in INVISIBLE_TAGS or (
            bool(attributes) and _is_hidden(tag, attributes)
        )
        _, element, parent_hidden = self._open[-1]
        if tag in BLOCK_TAGS and not (parent_hidden and self._is_in_invisible_tag()):
            while element.tag == "p" or element.tag in CLOSED_BY.get(tag, ()):
                self.handle_endtag(element.tag)
                _, element, parent_hidden = self._open[-1]
            element = self._begin(Element(tag, self._naming(tag, attributes), element))
        elif (
            (attributes or "-" in tag)
            and not (parent_hidden or is_hidden)
            and self._may_be_set_aside(tag)
        ):
            if (signals := self._naming(tag, attributes)).is_suspect:
                element = self._begin(Element(tag, signals, element, is_inline=True))
        self._open.append((tag, element, parent_hidden or is_hidden))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag == "p" and not self._open[-1][2]:
                self.end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block(ends_line=not self._open[-1][1].is_inline)
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        tag, _, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._linked.append(data)
        elif tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def end_block(self, ends_line: bool = True) -> None:
        """Flush the buffered text as a new block, unless it is blank."""
        raw_text = "".join(self._pieces)
        blocks = self.page.blocks
        separator = self._glue or " " * raw_text[:1].isspace()
        if text := " ".join(raw_text.split()):
            link_chars = len(" ".join("".join(self._linked).split()))
            blocks.append(
                Block(text, link_chars / len(text), self._open[-1][1], separator)
            )
            if (
                separator != "\n"
                and blocks[-2].text[-1] not in ".!?:"
                and not text[0].isupper()
            ):
                blocks[-2].is_in_sentence = blocks[-1].is_in_sentence = True
            separator = " " * raw_text[-1].isspace()
        self._pieces, self._linked, self._glue = (
            [],
            [],
            "\n" if ends_line else separator,
        )

    def _begin(self, element: Element) -> Element:
        self.end_block(ends_line=not element.is_inline)
        self.page.elements.append(element)
        return element

    def _naming(self, tag: str, attributes: dict[str, str]) -> RoleSignals:
        key = tag, " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        if key not in self._namings:
            self._namings[key] = _BARE_TAG_ROLE_SIGNALS.get(key) or parse_role_signals(
                *key
            )
        return self._namings[key]

    def _may_be_set_aside(self, tag: str) -> bool:
        """Check if ``tag`` can be boilerplate. In code, ``comment`` is only syntax highlighting."""
        return tag != "html" and not (
            self._open_counts["pre"] or self._open_counts["code"]
        )

    def _is_in_invisible_tag(self) -> bool:
        return any(self._open_counts[tag] for tag in INVISIBLE_TAGS)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the attributes hide the element.

    ``html`` and ``body`` are exempt, since pages only hide them until a script has run.
    """
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(is_hidden) and tag not in ("html", "body")
