"""Parses a page's HTML into a tree of layout elements and the text blocks they contain."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Container tags always create a layout element. Text block tags only do so if they are hidden or have a class, id or role.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset figure footer form header main menu nav ol section td ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary table
    tbody tfoot th thead tr""".split()
)
_BREAK_TAGS = frozenset({"body", "br", "hr"})
# Tags whose content is markup but not prose, and is therefore skipped.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Open tags that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numeric character references long enough to exceed Python's digit limit for int conversion.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """A layout element. `names` holds the words in its class, id and role, excluding digits, which vary by page."""

    tag: str
    names: tuple[str, ...] = ()
    parent: int = 0
    hidden: bool = False
    has_headline: bool = False
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def label(self) -> str:
        """The key used to match equivalent elements across a host's pages."""
        return ".".join((self.tag, *self.names))


class Outline:
    """A parsed page: `elements` lists parents before children, and `blocks` holds (element index, text) pairs.

    Malformed HTML is tolerated: unclosed elements close with their parent, and unmatched end tags only end a block.
    """

    def __init__(self, page_html: str) -> None:
        self.elements = [Element("body")]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._open_tags = [("", 0)], Counter()
        self._pending: list[str] = []
        self._silenced_by, self._in_link = "", False

        parts = _MARKUP_RE.split(page_html.removeprefix("\ufeff"))
        self._text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag and not self._silenced_by:
                self._start(tag.lower(), attributes)
            if text and not self._silenced_by:
                self._text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._open.append((tag, self._element_for(tag, attributes)))
            self._open_tags[tag] += 1
            self.elements[self._open[-1][1]].has_headline |= tag == "h1"
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._silenced_by = tag

    def _end(self, tag: str) -> None:
        if tag == self._silenced_by:
            self._silenced_by = ""
        elif self._silenced_by == "template":
            return
        elif tag == "a":
            self._in_link = False
        elif tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                self._silenced_by, self._in_link = "", False
                while self._pop() != tag:
                    pass

    def _element_for(self, tag: str, attributes: str) -> int:
        """Create an element for a start tag and return its index. Plain text blocks reuse the current element."""
        parent = self._open[-1][1]
        names, hidden = (), False
        if attributes:
            attr_values = {
                name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)
            }
            identifiers = " ".join(
                attr_values.get(name, "") for name in ("class", "id", "role")
            )
            names = tuple(
                sorted({part.lower() for part in _NAME_PART_RE.findall(identifiers)})
            )
            hidden = "hidden" in attr_values or bool(
                _HIDDEN_STYLE_RE.search(attr_values.get("style", ""))
            )
        if tag not in _CONTAINER_TAGS and not names and not hidden:
            return parent
        self.elements[parent].children.append(len(self.elements))
        self.elements.append(Element(tag, names, parent, hidden))
        return len(self.elements) - 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _text(self, text: str) -> None:
        self._pending.append(html.unescape(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", text)))
        if self._in_link:
            self.elements[self._open[-1][1]].link_chars += len(
                self._pending[-1].strip()
            )

    def _end_block(self) -> None:
        if self._pending:
            block, self._pending = " ".join("".join(self._pending).split()), []
            if block:
                self.blocks.append((self._open[-1][1], block))
                self.elements[self._open[-1][1]].chars += len(block)
