"""Wrapper induction with union-free regular expressions over HTML tags (after Crescenzi, Mecca and Merialdo, 2001).

A wrapper consists of elements, text slots, optional nodes and repeated groups, with no alternation. Each page yields
an initial wrapper. Aligning two wrappers produces one that matches the pages of both: text mismatches make a slot
variable, consecutive repeats of a tag sequence become a repeated group, and tags missing on one side become optional.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

from txnrisk.llm.html_tree import TextBlock, Element

TEXT, GROUP = "#text", "#group"

_MAX_GROUP_LENGTH = 4
# Without a class or id, these tags do not indicate their role in the page, so they are identified by their first child.
_GENERIC_TAGS = frozenset({"div", "section", "table"})


class SlotStats(NamedTuple):
    """Text statistics for a slot across the pages containing it. ``constant`` is the text hash, or None if it varies."""

    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None

    def plus(self, other: SlotStats, same_page: bool) -> SlotStats:
        return SlotStats(
            max(self.pages, other.pages) if same_page else self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.constant if self.constant == other.constant else None,
        )


class Node(NamedTuple):
    """An element, a text slot or a group of siblings. Nodes with the same ``symbol`` can be aligned.

    ``blocks`` holds the numbers of the current page's text blocks under this node, as nested tuples.
    """

    symbol: str
    children: tuple[Node, ...] = ()
    seen: SlotStats = SlotStats()
    optional: bool = False
    repeated: bool = False
    blocks: tuple = ()

    @property
    def tag(self) -> str:
        return self.symbol.partition(" ")[0]

    @property
    def names(self) -> list[str]:
        return [] if self.tag == GROUP else self.symbol.split()[1:]

    def expression(self) -> str:
        """Render the node as a regular expression, e.g. ``<ul>(<li>#text</li>)+</ul>(<p>#text</p>)?``."""
        body = "".join(child.expression() for child in self.children)
        if self.tag != GROUP:
            body = TEXT if self.tag == TEXT else f"<{self.symbol}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)


def wrapper_of(part: Element | TextBlock) -> Node:
    """Build the wrapper for a single page or subtree, skipping elements that contain no text."""
    if isinstance(part, TextBlock):
        stats = SlotStats(
            1, len(part.text), part.link_chars, zlib.crc32(part.text.encode())
        )
        return Node(TEXT, (), stats, blocks=(part.number,))
    children = [node for node in map(wrapper_of, part.children) if node.blocks]
    symbol = f"{part.tag} {part.names}" if part.names else part.tag
    if symbol in _GENERIC_TAGS and children:
        first_child = children[0]
        symbol += (
            " >links"
            if 2 * first_child.seen.link_chars > first_child.seen.chars
            else f" >{first_child.tag}"
        )
    return Node(
        symbol,
        _collapse_repeats(children),
        blocks=tuple(child.blocks for child in children),
    )


def align(left: Node, right: Node, same_page: bool = False) -> Node:
    """Merge two nodes with the same symbol into a wrapper that matches everything either one matches."""
    pairs = _align_siblings(left.children, right.children)
    return Node(
        left.symbol,
        tuple(
            align(a, b, same_page) if a and b else (a or b)._replace(optional=True)
            for a, b in pairs
        ),
        left.seen.plus(right.seen, same_page),
        left.optional or right.optional,
        left.repeated or right.repeated,
        (
            (left.blocks, right.blocks)
            if left.blocks and right.blocks
            else left.blocks or right.blocks
        ),
    )


def match_wrapper(wrapper: Node, page: Node) -> Node:
    """Return the page's tree, annotating each node that matches ``wrapper`` with the wrapper's statistics and flags."""
    pairs = _align_siblings(wrapper.children, page.children)
    children = tuple(
        match_wrapper(learned, child) if learned else child
        for learned, child in pairs
        if child
    )
    return Node(
        page.symbol,
        children,
        wrapper.seen,
        wrapper.optional,
        wrapper.repeated or page.repeated,
        page.blocks,
    )


def collect_block_numbers(node: Node) -> list[int]:
    """Return the numbers of the text blocks under a node, in no particular order."""
    numbers, stack = [], [node.blocks]
    while stack:
        item = stack.pop()
        if isinstance(item, int):
            numbers.append(item)
        else:
            stack.extend(item)
    return numbers


def dumps(wrapper: Node) -> str:
    """Serialize a wrapper and its slot statistics to JSON."""

    def to_list(node: Node) -> list:
        return [
            node.symbol,
            list(map(to_list, node.children)),
            node.seen,
            node.optional,
            node.repeated,
        ]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def loads(text: str) -> Node:
    def build_node(
        symbol: str, children: list, stats: list, optional: bool, repeated: bool
    ) -> Node:
        return Node(
            symbol,
            tuple(build_node(*child) for child in children),
            SlotStats(*stats),
            optional,
            repeated,
        )

    return build_node(*json.loads(text))


def _symbols(nodes: Sequence[Node]) -> tuple[str, ...]:
    return tuple(node.symbol for node in nodes)


def _group(nodes: Sequence[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    return Node(
        f"{GROUP} {'|'.join(_symbols(nodes))}",
        tuple(nodes),
        blocks=tuple(node.blocks for node in nodes),
    )


def _collapse_repeats(nodes: list[Node]) -> tuple[Node, ...]:
    """Collapse consecutive repeats of a sibling sequence into one repeated group, shortest sequences first."""
    for length in range(1, _MAX_GROUP_LENGTH + 1):
        if len(nodes) < 2 * length:
            break
        symbols, collapsed, start = _symbols(nodes), [], 0
        while start < len(nodes):
            end = start + length
            while symbols[end : end + length] == symbols[start : start + length]:
                end += length
            if end == start + length:
                collapsed.append(nodes[start])
                start += 1
            else:
                repeats = (
                    _group(nodes[offset : offset + length])
                    for offset in range(start, end, length)
                )
                collapsed.append(
                    reduce(lambda a, b: align(a, b, same_page=True), repeats)._replace(
                        repeated=True
                    )
                )
                start = end
        nodes = collapsed
    return tuple(nodes)


def _group_matching_runs(nodes: Sequence[Node], other: Sequence[Node]) -> list[Node]:
    """Group each run of ``nodes`` that matches a single occurrence of a repeated group in ``other``."""
    patterns = sorted({_symbols(node.children) for node in other if node.tag == GROUP})
    symbols, grouped, start = _symbols(nodes), [], 0
    while start < len(nodes):
        length = next(
            (
                len(pattern)
                for pattern in patterns
                if symbols[start : start + len(pattern)] == pattern
            ),
            1,
        )
        grouped.append(_group(nodes[start : start + length]))
        start += length
    return grouped


def _align_siblings(
    left: Sequence[Node], right: Sequence[Node]
) -> Iterable[tuple[Node | None, Node | None]]:
    """Align two sibling sequences into pairs. Unmatched nodes are paired with None."""
    if _symbols(left) == _symbols(right):
        return zip(left, right)
    left, right, pairs = (
        _group_matching_runs(left, right),
        _group_matching_runs(right, left),
        [],
    )
    matcher = SequenceMatcher(a=_symbols(left), b=_symbols(right))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_nodes, right_nodes = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            pairs += zip(left_nodes, right_nodes)
        else:
            pairs += [(node, None) for node in left_nodes] + [
                (None, node) for node in right_nodes
            ]
    return pairs
