"""Parses HTML, including malformed markup, into a tree of block-level elements and plain-text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Tags that never start or end a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp"
    " small source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that always start or end a block. Tags that are neither block nor inline do so only outside running text.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
# Tags that are treated as having no content of their own.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Tags, and class, id or role keywords, that mark non-content elements embedded in running text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_NON_CONTENT_NAMES = frozenset("ad ads advert advertisement hidden sponsored".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)
# As in browsers, elements beyond the maximum nesting depth become siblings. Their text is preserved.
_MAX_DEPTH = 64

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names unrelated to an element's role in the page: topic labels, overflow classes, and hashes such as "9ad2".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|overflow|tag|topic)-\S*+|(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+"
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class TextBlock:
    """Whitespace-normalised text, with its index in document order (``number``) and its link character count."""

    number: int
    text: str
    link_chars: int


@dataclass
class Element:
    """A block-level element. ``names`` holds the words in its class, id and role, without page-specific numbers."""

    tag: str
    names: str = ""
    children: list[Element | TextBlock] = field(default_factory=list)


def parse_html(html: str | None) -> tuple[Element, list[TextBlock]]:
    """Parse a page and return its root element and text blocks.

    Comments, scripts, styles and inline markup are stripped, as are controls and hidden elements in running text.
    """
    builder = _TreeBuilder()
    html = html or ""
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["tag"]:
            builder.add_tag(
                markup["tag"].lower(), bool(markup["closing"]), markup["attributes"]
            )
    builder.add_text(html[position:])
    builder.end_block()
    return builder.open[0], builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.open, self.blocks = [Element("body")], []
        self.pieces, self.link_chars = [], 0
        self.in_link = self.after_break = self.has_text = False
        self.skipped: list[str] = []

    def add_text(self, text: str) -> None:
        if not text or self.skipped:
            return
        text = unescape(
            _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
        )
        self.pieces.append(text)
        self.link_chars += len(text.strip()) if self.in_link else 0
        if not text.isspace():
            self.after_break, self.has_text = False, True

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        opens_element = (
            not is_end_tag
            and tag not in _VOID_TAGS
            and not _is_self_closing(attributes)
        )
        if self.skipped and self._skips(tag, is_end_tag, opens_element):
            return
        names = (
            _extract_element_names(tag, attributes)
            if opens_element and _NAME_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        )
        if self._parts_blocks(tag, is_end_tag):
            self.end_block()
            if is_end_tag:
                self._close(tag)
            elif opens_element:
                self._open(Element(tag, names))
        elif opens_element and (
            tag in _NON_CONTENT_TAGS or not _NON_CONTENT_NAMES.isdisjoint(names.split())
        ):
            self.skipped.append(tag)
        elif tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(TextBlock(len(self.blocks), text, self.link_chars))
            self.open[-1].children.append(self.blocks[-1])
            self.in_link = False
        self.pieces, self.link_chars = [], 0
        self.after_break = self.has_text = False

    def _parts_blocks(self, tag: str, is_end_tag: bool) -> bool:
        if tag in _BLOCK_TAGS or tag in _INLINE_TAGS or tag == "br":
            return tag in _BLOCK_TAGS
        if is_end_tag:
            return any(element.tag == tag for element in self.open)
        return not (
            self.has_text
            or self.open[-1].tag == "p"
            or self.open[-1].tag in _HEADING_TAGS
        )

    def _skips(self, tag: str, is_end_tag: bool, opens_element: bool) -> bool:
        """Update the stack of skipped tags and return whether ``tag`` is part of the element being skipped.

        A skipped element that is never closed ends with its enclosing block.
        """
        if is_end_tag and tag in self.skipped:
            del self.skipped[-1 - self.skipped[::-1].index(tag) :]
        elif tag in _BLOCK_TAGS and (
            is_end_tag or tag != "div" and self._is_closed_by(tag)
        ):
            self.skipped.clear()
            return False
        elif opens_element and len(self.skipped) < _MAX_DEPTH:
            self.skipped.append(tag)
        return True

    def _is_closed_by(self, tag: str) -> bool:
        return self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _open(self, element: Element) -> None:
        while self._is_closed_by(element.tag) or len(self.open) > _MAX_DEPTH:
            self.open.pop()
        self.open[-1].children.append(element)
        self.open.append(element)

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


def _extract_element_names(tag: str, attributes: str) -> str:
    names = set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        # Ignore heading ids because they just repeat the heading text.
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            names.update(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _IGNORED_NAME_PATTERN.sub(" ", value)
                )
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            names.add("hidden")
    return " ".join(sorted(names))
