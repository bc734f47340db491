"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host.

The wrapper provides statistics that a single page cannot: which text is constant across pages, which slots contain
mostly links, and where most of the host's variable text appears. Inference shuffles only wrappers, never pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    zeroifnull,
)

from txnrisk.llm import wrappers
from txnrisk.llm.arrays import slice_batch
from txnrisk.llm.frames import (
    MaterializedTable,
    limit_arrow_batch_size,
    map_arrow_slices,
)
from txnrisk.llm.html_tree import parse_html
from txnrisk.llm.wrappers import GROUP, TEXT, Node
from txnrisk.storage import materialize

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus foot footer form header hidden masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply search share sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
# Elements that can contain a whole article, as opposed to the paragraphs, lists and quotations within one.
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_MIN_TEMPLATE_PAGES = 3
_DOMINANT_SHARE = 2 / 3
_MAX_BUFFERED_SHAPES = 2_000
_ALIGNED_SCHEMA = "host string, lane long, shape long, wrapper string"
_WRAPPER_PARTS_SCHEMA = "host string, part long, wrapper string, shapes array<long>"
_PAGE_SHAPE_SCHEMA = "page_id long, url string, host string, html string, shape long"


def learn_wrappers(
    pages: DataFrame, lanes: int = 64, max_nodes: int = 4_000
) -> DataFrame:
    """Infer each host's wrapper and return ``host``, ``part``, ``wrapper`` (as JSON) and ``shapes``.

    The result is independent of the input partitioning. Each task first pre-aggregates pages with the same shape
    (structure hash). A host's shapes are then aligned sequentially in up to ``lanes`` tasks, and one final task
    merges the results. A wrapper with more than ``max_nodes`` nodes is too large to join to every page, so it is
    split into parts. Each part contains the nodes of its own ``shapes``, with statistics from all the host's pages.
    """
    shapes = _with_host(pages).select("host", "html").filter("host IS NOT NULL")
    shapes = limit_arrow_batch_size(shapes).mapInArrow(
        partial(_aggregate_by_shape, lanes), _ALIGNED_SCHEMA
    )
    sorted_shapes = shapes.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "shape"
    )
    parts = sorted_shapes.mapInArrow(
        partial(_align_lanes, lanes, max_nodes), _WRAPPER_PARTS_SCHEMA
    )
    return (
        parts.repartition("host")
        .sortWithinPartitions("host", "part")
        .mapInArrow(partial(_merge_host_wrappers, max_nodes), _WRAPPER_PARTS_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: each page's article blocks in order, separated by blank lines.

    Wrappers are learned from ``pages`` unless ``host_wrappers`` is provided. A page with no host, or whose host has
    no wrapper, is used as its own wrapper. Null or empty HTML and pages without an article produce empty text. Every
    input row, including duplicates, produces one output row.
    """
    wrapper_parts = materialize(
        learn_wrappers(pages) if host_wrappers is None else host_wrappers
    )
    join_key = struct("host", "part")
    wrapper_lookup = MaterializedTable.store(
        wrapper_parts.select(join_key.alias("key"), "wrapper")
    )
    pages_with_wrapper = wrapper_lookup.add_to(
        _with_wrapper_part(_with_host(pages), wrapper_parts), join_key
    )
    return map_arrow_slices(
        pages_with_wrapper, _extract_text_batch, "page_id long, url string, text string"
    )


def _with_wrapper_part(pages: DataFrame, wrapper_parts: DataFrame) -> DataFrame:
    """Add the ``part`` of the host's wrapper that contains each page's shape, defaulting to the first part."""
    extra_parts = wrapper_parts.filter("part > 0")
    join_key = struct("host", "shape")
    if extra_parts.isEmpty():
        return pages.withColumn("part", lit(0).cast("long"))
    extra_part_counts = MaterializedTable.store(extra_parts.groupBy("host").count())
    part_lookup = MaterializedTable.store(
        extra_parts.withColumn("shape", explode("shapes")).select(
            join_key.alias("key"), "part"
        )
    )
    pages_with_shape = map_arrow_slices(
        extra_part_counts.add_to(pages, "host"),
        _compute_page_shapes,
        _PAGE_SHAPE_SCHEMA,
    )
    return part_lookup.add_to(pages_with_shape, join_key).withColumn(
        "part", zeroifnull("part")
    )


def _compute_page_shapes(pages: pa.RecordBatch) -> list:
    """Return the page columns plus a shape hash, computed only for hosts with a nonzero ``count`` of extra parts."""
    rows = zip(pages["html"].to_pylist(), pages["count"].to_pylist())
    shapes = [
        _hash_shape(wrappers.wrapper_of(parse_html(html)[0])) if count else None
        for html, count in rows
    ]
    return [pages["page_id"], pages["url"], pages["host"], pages["html"], shapes]


def _hash_shape(page: Node) -> int:
    return xxhash.xxh3_64_intdigest(page.expression().encode()) >> 1


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long"),
        "url",
        _extract_host(col("url")).alias("host"),
        "html",
    )


def _extract_host(url: Column) -> Column:
    return nullif(
        lower(regexp_extract(url, r"^(?:[^/?#:]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*+)", 1)),
        lit(""),
    )


def _aggregate_by_shape(
    lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple[str, int], Node] = {}

    def flush_buffer() -> pa.RecordBatch:
        rows = [
            (host, shape % lanes, shape, wrappers.dumps(node))
            for (host, shape), node in buffer.items()
        ]
        buffer.clear()
        return _build_aligned_batch(rows)

    for host, html in _iter_rows(batches):
        page = wrappers.wrapper_of(parse_html(html)[0])
        if page.blocks:
            key = host, _hash_shape(page)
            page = _strip_blocks(page)
            buffer[key] = wrappers.align(buffer[key], page) if key in buffer else page
        if len(buffer) >= _MAX_BUFFERED_SHAPES:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _strip_blocks(node: Node) -> Node:
    return Node(
        node.symbol,
        tuple(map(_strip_blocks, node.children)),
        node.seen,
        node.optional,
        node.repeated,
    )


def _align_lanes(
    lanes: int, max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align the sorted shapes of each lane, starting a new part whenever the current one would exceed ``max_nodes``."""
    for (host, lane), rows in groupby(_iter_rows(batches), key=lambda row: row[:2]):
        part, wrapper, shapes = lane, None, []
        for shape, shape_rows in groupby(rows, key=lambda row: row[2]):
            shape_wrapper = reduce(
                wrappers.align, (wrappers.loads(row[3]) for row in shape_rows)
            )
            merged = wrappers.align(wrapper, shape_wrapper) if shapes else shape_wrapper
            if shapes and merged.size() > max_nodes:
                yield _build_part_batch(host, part, wrapper, shapes)
                part = part + lanes
                merged = shape_wrapper
                shapes = []
            wrapper = merged
            shapes.append(shape)
        yield _build_part_batch(host, part, wrapper, shapes)


def _merge_host_wrappers(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each host's parts. If the result exceeds ``max_nodes``, emit the parts with the merged statistics."""
    for host, rows in groupby(_iter_rows(batches), key=lambda row: row[0]):
        parts = [row[2:] for row in rows]
        merged = reduce(
            wrappers.align, (wrappers.loads(wrapper) for wrapper, _ in parts)
        )
        if merged.size() <= max_nodes:
            yield _build_part_batch(host, 0, merged, [])
        else:
            for part, (wrapper, shapes) in enumerate(parts):
                yield _build_part_batch(
                    host,
                    part,
                    wrappers.match_wrapper(merged, wrappers.loads(wrapper)),
                    shapes,
                )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in slice_batch(batch):
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def _build_aligned_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows))), names=["host", "lane", "shape", "wrapper"]
    )


def _build_part_batch(
    host: str, part: int, wrapper: Node, shapes: list[int]
) -> pa.RecordBatch:
    columns = [
        [host],
        [part],
        [wrappers.dumps(wrapper)],
        pa.array([shapes], pa.list_(pa.int64())),
    ]
    return pa.record_batch(columns, names=["host", "part", "wrapper", "shapes"])


def _extract_text_batch(pages: pa.RecordBatch) -> list:
    cached_loads = lru_cache(wrappers.loads)
    texts = []
    for html, wrapper in zip(pages["html"].to_pylist(), pages["wrapper"].to_pylist()):
        root, blocks = parse_html(html)
        page = wrappers.wrapper_of(root)
        matched = (
            wrappers.match_wrapper(cached_loads(wrapper), page) if wrapper else page
        )
        block_indices = sorted(
            index
            for slot in _find_article_slots(matched)
            for index in wrappers.collect_block_numbers(slot)
        )
        texts.append("\n\n".join(blocks[index].text for index in block_indices))
    return [pages["page_id"], pages["url"], texts]


def _find_article_slots(page: Node) -> list[Node]:
    """Return the text slots that contain the article, given a page annotated with its host's statistics."""
    content = _remove_boilerplate(page, _text_weight(page))
    region = _find_semantic_article(content) or content
    region = _remove_template_slots(region, page.seen.pages)
    while region.tag != "article":
        heaviest_child = max(region.children, key=_text_weight, default=None)
        is_container = (
            heaviest_child
            and heaviest_child.tag in _CONTAINER_TAGS
            and not heaviest_child.repeated
        )
        if (
            not is_container
            or _text_weight(heaviest_child) < _DOMINANT_SHARE * _text_weight(region)
            or _has_paragraphs(region)
        ):
            break
        region = heaviest_child
    slots = _find_outermost(region, TEXT)
    if slots and not _find_outermost(region, "h1"):
        # The headline is often outside the article body. Skip constant headlines, which are the site name.
        slots += [
            slot
            for h1 in _find_outermost(content, "h1")
            for slot in _find_outermost(h1, TEXT)
            if slot.seen.constant is None
        ]
    return slots


def _text_weight(node: Node) -> float:
    """Return the average number of non-link characters per page in the node's subtree."""
    return (node.seen.chars - node.seen.link_chars) / node.seen.pages + sum(
        map(_text_weight, node.children)
    )


def _find_outermost(node: Node, tag: str) -> list[Node]:
    """Return the outermost nodes with the given tag."""
    return (
        [node]
        if node.tag == tag
        else [match for child in node.children for match in _find_outermost(child, tag)]
    )


def _has_paragraphs(node: Node) -> bool:
    return any(
        child.tag == "p" or child.tag == GROUP and _has_paragraphs(child)
        for child in node.children
    )


def _find_semantic_article(content: Node) -> Node | None:
    main = max(_find_outermost(content, "main"), key=_text_weight, default=None)
    return max(
        _find_outermost(main or content, "article"), key=_text_weight, default=main
    )


def _remove_boilerplate(
    node: Node, page_weight: float, in_article: bool = False
) -> Node:
    content_children = []
    for child in node.children:
        has_boilerplate_name = child.tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(
            child.names
        )
        # Keep page-level layout containers, which may have a boilerplate-like name such as "with-sidebar".
        is_page_container = (
            has_boilerplate_name
            and 2 * _text_weight(child) > page_weight
            and (_find_outermost(child, "h1") or _find_outermost(child, "main"))
        )
        if child.tag not in _BOILERPLATE_TAGS and (
            is_page_container or not has_boilerplate_name
        ):
            content_children.append(
                _remove_boilerplate(
                    child, page_weight, in_article or child.tag == "article"
                )
            )
        elif in_article:
            content_children += _find_outermost(child, "h1")
    return node._replace(children=tuple(content_children)) if node.children else node


def _remove_template_slots(region: Node, host_page_count: int) -> Node:
    """Remove link-heavy slots and, if the host has more than one distinct article, slots with constant text."""
    has_variable_text = any(
        slot.seen.constant is None for slot in _find_outermost(region, TEXT)
    )
    min_pages = max(_MIN_TEMPLATE_PAGES, host_page_count / 2)

    def is_template(node: Node) -> bool:
        is_constant = (
            has_variable_text
            and node.seen.constant is not None
            and node.seen.pages >= min_pages
        )
        return is_constant or 2 * node.seen.link_chars > node.seen.chars

    def prune(node: Node) -> Node:
        if node.tag in (TEXT, "h1"):
            return node
        return node._replace(
            children=tuple(
                prune(child) for child in node.children if not is_template(child)
            )
        )

    return prune(region)
