"""Main-text extraction from web pages using wrapper induction.

All pages of a host are aligned into one wrapper, which records the constant text and the amount of varying text in
each layout slot. Each page is then aligned with its host's wrapper. The article is the subtree where varying text is
concentrated, and constant blocks are treated as template. Ads and comments also vary, so markup hints identify them.

Wrapper induction does not shuffle HTML. Each task pre-aggregates pages of the same shape, and a host's shapes are
merged in two stages. This spreads a skewed host, such as one with a third of all pages or shapes, across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.batches import (
    annotate,
    attach,
    slice_batches,
    sanitize_text,
    unique_column_name,
)
from drawlake.llm.dom import CONTAINER_TAGS, TEXT, Node, parse_html
from drawlake.llm.urls import url_host
from drawlake.llm.wrappers import (
    Slot,
    absorb,
    absorb_alike,
    align,
    checksum,
    build_layout,
    prune_single_page_slots,
)
from drawlake.scratch import materialize

# Tags and class, id or role tokens that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_NAMES = frozenset(("article", "entry", "post"))

# Descend into a container if it holds `_MOST` of the varying text, or `_MUCH` of it plus the title.
_MOST, _MUCH = 0.7, 0.2
# With fewer pages than this, a block inside the article may be constant by chance.
_MIN_TEMPLATE_PAGES = 4

_LAYOUT_SCHEMA = "host string, part bigint, shape bigint, wrapper string"
_PARTS_PER_HOST = 256
_LAYOUTS_PER_BATCH = 500


def induce_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Learn a JSON `wrapper` for each `host` from all its pages, independent of row order and partitioning."""
    layouts = pages.select(
        url_host(sanitize_text(url_column)), sanitize_text(html_column)
    ).mapInArrow(_aggregate_layouts, _LAYOUT_SCHEMA)
    partial_wrappers = _merge_layouts(layouts).withColumns(
        {"part": F.lit(0).cast("bigint"), "shape": F.col("part")}
    )
    return materialize(
        _merge_layouts(partial_wrappers, is_last=True).select("host", "wrapper")
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    trust_markup: bool = True,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add `text` (each page's article blocks joined by newlines) and `n_chars` (its length in code points).

    `wrappers` is the output of `induce_wrappers` and may come from an earlier crawl; by default it is learned from
    `pages`. If `trust_markup` is false, only the wrappers are used to separate template from content.

    Null or empty HTML produces empty text, and malformed or very long HTML is parsed in full. A page with no host,
    or the only page of its host, is extracted using its own markup and text lengths. No rows are dropped, and
    duplicate pages keep their article. Ties go to the first candidate. Existing `text` and `n_chars` columns are
    overwritten, and other columns pass through. Empty input produces empty output.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages, url_column, html_column)
    wrapper_column = unique_column_name(pages, "_wrapper")
    joined = attach(
        pages,
        wrappers.select("host", F.col("wrapper").alias(wrapper_column)),
        host=url_host(sanitize_text(url_column)),
    )
    # With a large wrapper, few pages fit in a slice, so cache each slice's parsed wrappers for the next one.
    cache: dict[str, Slot] = {}

    def extract_batch(htmls: pa.Array, wrapper_jsons: pa.Array) -> list[pa.Array]:
        nonlocal cache
        wrapper_jsons = wrapper_jsons.to_pylist()
        cache = {
            raw: cache.get(raw) or Slot.from_json(raw)
            for raw in set(wrapper_jsons)
            if raw
        }
        texts = (
            main_text(html, cache.get(raw), trust_markup)
            for html, raw in zip(htmls.to_pylist(), wrapper_jsons)
        )
        return [pa.array(texts, pa.string())]

    extracted = annotate(
        joined,
        extract_batch,
        [sanitize_text(html_column), F.col(wrapper_column)],
        "text string",
    ).drop(wrapper_column)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str, wrapper: Slot | None = None, trust_markup: bool = True) -> str:
    """Extract the article text from a single page."""
    layout = build_layout([parse_html(html)])
    layout, alignment = _unpool_containers(
        layout, align(layout, wrapper) if wrapper else {}
    )
    page = _AlignedPage(layout, alignment, trust_markup)
    if wrapper and not page.weights[layout]:
        # No text varies, so the host only has duplicates of this article. Retry without the wrapper.
        page = _AlignedPage(layout, {}, trust_markup)
    return "\n".join(page.blocks(page.article(layout)))


def _unpool_containers(
    layout: Slot, alignment: dict[Slot, Slot]
) -> tuple[Slot, dict[Slot, Slot]]:
    """Give each container its own slot so a pooled slot can't be mistaken for the article. Blocks stay aligned."""
    if not any(slot.pooled for slot in layout.walk()):
        return layout, alignment
    node_alignment = {
        node: wrapper_slot
        for slot, wrapper_slot in alignment.items()
        for node in slot.nodes
    }
    layout = build_layout(layout.nodes, pool_boxes=False)
    return layout, {
        slot: node_alignment[slot.nodes[0]]
        for slot in layout.walk()
        if slot.nodes[0] in node_alignment
    }


def _varying_chars(slot: Slot) -> float:
    return slot.chars / slot.pages - (
        sum(slot.constants.values()) if slot.pages > 1 else 0
    )


class _AlignedPage:
    """A page's slots, weighted by their average amount of varying text across the host's pages.

    A pooled slot's average doesn't describe any single container, so the container's own varying text is used instead.
    """

    def __init__(self, layout: Slot, alignment: dict[Slot, Slot], trust_markup: bool):
        self._partners = alignment
        self._trust_markup = trust_markup
        self._left_out: set[Slot] = set()
        self._titled: set[Slot] = set()
        # Aggregates over each slot's subtree: character count, tags and title weight.
        self._chars: dict[Slot, int] = {}
        self._tags: dict[Slot, set[str]] = {}
        self._titles: dict[Slot, float] = {}
        self.weights: dict[Slot, float] = {}
        for slot in reversed(list(layout.walk())):
            self._chars[slot] = slot.chars + sum(map(self._chars.get, slot.children))
            self._tags[slot] = {slot.nodes[0].tag}.union(
                *map(self._tags.get, slot.children)
            )
        self._page_chars = self._chars[layout]
        for slot in reversed(self._down_to_furniture(layout)):
            self._weigh(slot)

    def article(self, slot: Slot) -> Slot:
        """Descend while one container holds the varying text, keeping the title and stopping at an `article`."""
        while container := self._way_down(slot):
            slot = container
        return slot

    def blocks(self, article: Slot) -> Iterator[str]:
        content_nodes = set(self._content(article))
        return (
            node.text
            for root in article.nodes
            for node in root.walk()
            if node in content_nodes
        )

    def _way_down(self, slot: Slot) -> Slot | None:
        containers = [
            child
            for child in slot.children
            if child.nodes[0].tag in CONTAINER_TAGS and self.weights[child]
        ]
        if not containers or (slot.nodes[0].tag == "article" and self._trust_markup):
            return None
        with_title = [
            c
            for c in containers
            if c in self._titled and self.weights[c] >= _MUCH * self.weights[slot]
        ]
        best = max(with_title or containers, key=self.weights.get)
        contains_article = self.weights[best] >= _MOST * self.weights[slot]
        if slot in self._titled:
            contains_article = best in with_title and (
                contains_article or self._has_body(best)
            )
        elif self._starts_unclosed_run(best):
            return None
        if contains_article and not (
            best.nodes[0].tag == "section" and self._has_twin(best, containers)
        ):
            return best
        return None

    def _content(self, article: Slot) -> Iterator[Node]:
        stack = [(article, False)]
        while stack:
            slot, in_title = stack.pop()
            if slot.label == TEXT:
                aligned = self._partners.get(slot, slot)
                # Mostly constant text with a little variation means the pages are revisions of one article.
                is_revised = (
                    0 < _varying_chars(aligned) < sum(aligned.constants.values())
                )
                template = (
                    {}
                    if in_title or is_revised or aligned.pages < _MIN_TEMPLATE_PAGES
                    else aligned.constants
                )
                yield from (
                    node
                    for node in slot.nodes
                    if not template or checksum(node) not in template
                )
            elif slot not in self._left_out:
                stack += ((child, slot.nodes[0].tag == "h1") for child in slot.children)

    def _down_to_furniture(self, layout: Slot) -> list[Slot]:
        """Mark boilerplate slots as excluded and return all slots except their descendants, parents first."""
        slots, stack = [], [(layout, False)]
        while stack:
            slot, in_article = stack.pop()
            slots.append(slot)
            if self._trust_markup and self._is_furniture(slot, in_article):
                self._left_out.add(slot)
            else:
                stack += (
                    (child, in_article or slot.nodes[0].tag in _ARTICLE_TAGS)
                    for child in slot.children
                )
        return slots

    def _weigh(self, slot: Slot) -> None:
        is_title = slot.nodes[0].tag == "h1"
        title_weight = 0
        if slot.label == TEXT:
            aligned = self._partners.get(slot, slot)
            if aligned.pooled:
                constants = aligned.constants if aligned.pages > 1 else {}
                weight = sum(
                    chars
                    for key, chars in slot.constants.items()
                    if key not in constants
                )
            else:
                weight = _varying_chars(aligned)
        elif slot in self._left_out:
            weight = 0
        else:
            weight = sum(map(self.weights.get, slot.children))
            title_weight = sum(
                map(self._titles.get, slot.children), weight if is_title else 0
            )
            if weight and (is_title or not self._titled.isdisjoint(slot.children)):
                self._titled.add(slot)
        self.weights[slot], self._titles[slot] = weight, title_weight

    def _is_furniture(self, slot: Slot, in_article: bool) -> bool:
        node = slot.nodes[0]
        markers = _BOILERPLATE_NAMES.intersection(node.names) | (
            _BOILERPLATE_TAGS & {node.tag}
        )
        if in_article or _ARTICLE_NAMES.intersection(node.names):
            markers -= {"header"}
        if not markers:
            return False
        # A form, or an element with a class such as `has-sidebar`, may wrap the article itself.
        tags = self._tags[slot]
        has_most_text = 2 * self._chars[slot] > self._page_chars
        return not (
            "main" in tags
            or (
                "h1" in tags
                and ("article" in tags or has_most_text)
                and "header" not in markers
            )
        )

    def _has_body(self, container: Slot) -> bool:
        """Return whether a container with the title is a full article rather than just its header."""
        return (
            not _ARTICLE_TAGS.isdisjoint(self._tags[container])
            or self._titles[container] < _MUCH * self.weights[container]
        )

    def _starts_unclosed_run(self, container: Slot) -> bool:
        """Return whether missing end tags nest a same-label slot 1-2 levels inside a container with its own text."""
        run = [container]
        while len(run) < 3 and not run[-1].nodes[0].closed and run[-1].children:
            run.append(run[-1].children[-1])
        nested = (
            slot
            for slot in run[1:]
            if slot.label == container.label and not slot.nodes[0].closed
        )
        return any(
            0 < self.weights.get(slot, 0) < self.weights[container] for slot in nested
        )

    @staticmethod
    def _has_twin(container: Slot, siblings: list[Slot]) -> bool:
        return any(
            other.label == container.label
            for other in siblings
            if other is not container
        )


def _aggregate_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's page layouts by host and shape."""
    buffer: dict[tuple[str, int], Slot] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        yield from _layouts_to_batches(
            (host, shape % _PARTS_PER_HOST, shape, slot)
            for (host, shape), slot in buffer.items()
        )
        buffer.clear()

    for host, html in _iter_rows(batches):
        if host and html:
            layout = build_layout([parse_html(html)])
            key = host, xxhash.xxh3_64_intdigest(layout.shape()) >> 1
            if key in buffer:
                absorb_alike(buffer[key], layout)
            else:
                buffer[key] = Slot.from_json(layout.to_json())
            if len(buffer) == _LAYOUTS_PER_BATCH:
                yield from flush()
    yield from flush()


def _merge_layouts(layouts: DataFrame, is_last: bool = False) -> DataFrame:
    """Merge layouts by host and part, aligning shapes one at a time in a deterministic order."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (host, part), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            shape_groups = (
                map(itemgetter(3), group) for _, group in groupby(rows, itemgetter(2))
            )
            wrapper = reduce(
                absorb,
                (
                    reduce(absorb_alike, map(Slot.from_json, group))
                    for group in shape_groups
                ),
            )
            yield host, part, 0, (
                prune_single_page_slots(wrapper) if is_last else wrapper
            )

    sorted_layouts = layouts.repartition("host", "part").sortWithinPartitions(
        "host", "part", "shape"
    )
    return sorted_layouts.mapInArrow(
        lambda batches: _layouts_to_batches(merge(batches)), _LAYOUT_SCHEMA
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns))
        for batch in slice_batches(batches)
    )


def _layouts_to_batches(
    layouts: Iterator[tuple[str, int, int, Slot]],
) -> Iterator[pa.RecordBatch]:
    while rows := [
        (*key, slot.to_json()) for *key, slot in islice(layouts, _LAYOUTS_PER_BATCH)
    ]:
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["host", "part", "shape", "wrapper"]
        )
