"""Wrapper induction: learn the layout shared by a host's pages using simple tree matching (Yang, 1991).

Unclosed elements can nest arbitrarily deep, so all traversals are iterative to avoid Python's recursion limit.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Generator, Iterator
from operator import itemgetter

from drawlake.llm.dom import CONTAINER_TAGS, TEXT, Node

# From this occurrence on, sibling containers with the same label are pooled into one slot, like paragraphs or items.
_MAX_DISTINCT_CONTAINERS = 16

_PLACE, _SCORE = itemgetter(0), itemgetter(1)


class Slot:
    """A node in a layout tree, with statistics aggregated over the `pages` that contain it.

    For a text slot, `chars` counts non-link characters, and `constants` maps checksum to length for the blocks
    common to all its pages. In a single-page layout, `nodes` holds the slot's DOM elements.
    A slot is `pooled` if it is within pooled containers on any page, in which case `chars` may span several containers.
    """

    __slots__ = ("chars", "children", "constants", "label", "nodes", "pages", "pooled")

    def __init__(
        self, label: str, pages: int = 1, chars: int = 0, pooled: bool = False
    ):
        self.label = label
        self.pages = pages
        self.chars = chars
        self.pooled = pooled
        self.constants: dict[int, int] = {}
        self.children: list[Slot] = []
        self.nodes: list[Node] = []

    def walk(self) -> Iterator[Slot]:
        stack = [self]
        while stack:
            slot = stack.pop()
            yield slot
            stack += reversed(slot.children)

    def shape(self) -> str:
        return ",".join(f"{slot.label}:{len(slot.children)}" for slot in self.walk())

    def to_json(self) -> str:
        """Serialize the tree as a flat preorder list of slots, each with its child count."""
        return json.dumps(
            [slot._fields() for slot in self.walk()], separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> Slot:
        stack = []
        for *fields, constants, num_children in reversed(json.loads(text)):
            slot = cls(*fields)
            slot.constants, slot.children = dict(constants), [
                stack.pop() for _ in range(num_children)
            ]
            stack.append(slot)
        return stack.pop()

    def _fields(self) -> list:
        return [
            self.label,
            self.pages,
            self.chars,
            self.pooled,
            sorted(self.constants.items()),
            len(self.children),
        ]


def checksum(block: Node) -> int:
    return zlib.crc32(block.text.encode(errors="replace"))


def build_layout(nodes: list[Node], pool_boxes: bool = True) -> Slot:
    """Build the wrapper for one page. Repeated elements like paragraphs and items share a slot, as their count varies.

    With `pool_boxes`, sibling containers with the same label also share one from `_MAX_DISTINCT_CONTAINERS` on.
    """
    root = Slot("body")
    root.nodes = nodes
    for slot in root.walk():
        if slot.label == TEXT:
            slot.constants = {
                checksum(node): len(node.text) - node.link_chars for node in slot.nodes
            }
            slot.chars = sum(slot.constants.values())
            continue
        for (key, ordinal), members in _group_children(slot.nodes, pool_boxes).items():
            child = Slot(
                " ".join(key),
                pooled=slot.pooled
                or (pool_boxes and ordinal == _MAX_DISTINCT_CONTAINERS),
            )
            child.nodes = members
            slot.children.append(child)
    return root


def _group_children(nodes: list[Node], pool_boxes: bool) -> dict[tuple, list[Node]]:
    groups: dict[tuple, list[Node]] = {}
    for node in nodes:
        container_counts = None
        for child in node.children:
            key, ordinal = (child.tag, *child.names), 0
            if child.tag in CONTAINER_TAGS:
                container_counts = container_counts or Counter()
                container_counts[key] += 1
                ordinal = (
                    min(container_counts[key], _MAX_DISTINCT_CONTAINERS)
                    if pool_boxes
                    else container_counts[key]
                )
            groups.setdefault((key, ordinal), []).append(child)
    return groups


def match(page: Slot, wrapper: Slot) -> tuple[int, dict[Slot, Slot]]:
    """Return the score and page-to-wrapper slot mapping of the best matching that preserves labels, parents and order.

    A matched pair scores 1, or 2 if it shares a text block, which disambiguates siblings of the same shape.
    """
    call_stack = [_match_children(page, wrapper)]
    result = None
    while call_stack:
        try:
            call_stack.append(_match_children(*call_stack[-1].send(result)))
            result = None
        except StopIteration as exc:
            call_stack.pop()
            result = exc.value

    score, pairs = result
    matches, stack = {page: wrapper}, [pairs]
    while stack:
        if pairs := stack.pop():
            page_slot, wrapper_slot, child_pairs, prev_pairs = pairs
            matches[page_slot] = wrapper_slot
            stack += child_pairs, prev_pairs
    return score, matches


def _match_children(
    page: Slot, wrapper: Slot
) -> Generator[tuple[Slot, Slot], tuple, tuple]:
    """Return the score and matched descendants of two slots. Yields child pairs; the caller sends back each result."""
    indices_by_label: dict[str, list[int]] = {
        page_child.label: [] for page_child in page.children
    }
    for index, wrapper_child in enumerate(wrapper.children):
        if wrapper_child.label in indices_by_label:
            indices_by_label[wrapper_child.label].append(index)

    # Sparse DP row: the best score and pairs (a linked list) for the page children so far against the wrapper children
    # up to each index. Only indices where the score changes are stored, so children with different labels cost nothing.
    best = [(-1, 0, None)]
    for page_child in page.children:
        candidates = []
        for index in indices_by_label[page_child.label]:
            wrapper_child = wrapper.children[index]
            score, child_pairs = yield page_child, wrapper_child
            _, prev_score, pairs = best[bisect_left(best, index, key=_PLACE) - 1]
            candidates.append(
                (
                    index,
                    prev_score + score,
                    (page_child, wrapper_child, child_pairs, pairs),
                )
            )
        for candidate in candidates:
            index, score, _ = candidate
            if score > _SCORE(best[bisect_right(best, index, key=_PLACE) - 1]):
                best[
                    bisect_left(best, index, key=_PLACE) : bisect_left(
                        best, score, key=_SCORE
                    )
                ] = [candidate]

    _, score, pairs = best[-1]
    return (
        score + (1 if page.constants.keys().isdisjoint(wrapper.constants) else 2),
        pairs,
    )


def align(page: Slot, wrapper: Slot) -> dict[Slot, Slot]:
    """Map page slots to wrapper slots with `match`, then pair unmatched slots that have a class, id or role by label.

    Slots that never co-occur on a page are ordered arbitrarily in the wrapper, which must not split their counts.
    """
    matches = match(page, wrapper)[1]
    for slot in page.walk():
        unmatched = [
            child
            for child in slot.children
            if child not in matches and " " in child.label
        ]
        if not unmatched or slot not in matches:
            continue
        used = set(map(matches.get, slot.children))
        available = {page_child.label: [] for page_child in unmatched}
        for wrapper_child in reversed(matches[slot].children):
            if wrapper_child.label in available and wrapper_child not in used:
                available[wrapper_child.label].append(wrapper_child)
        for page_child in unmatched:
            if available[page_child.label]:
                matches.update(match(page_child, available[page_child.label].pop())[1])
    return matches


def absorb(wrapper: Slot, other: Slot) -> Slot:
    """Merge `other` into `wrapper` in place, combining the statistics of matched slots and inserting the rest."""
    matches = align(other, wrapper)
    for other_slot, wrapper_slot in matches.items():
        _insert_unmatched_children(wrapper_slot, other_slot, matches)
    return wrapper


def absorb_alike(wrapper: Slot, other: Slot) -> Slot:
    """Merge like `absorb`, skipping alignment. Both trees must have the same shape."""
    for wrapper_slot, other_slot in zip(wrapper.walk(), other.walk()):
        _merge_slot_stats(wrapper_slot, other_slot)
    return wrapper


def prune_single_page_slots(wrapper: Slot) -> Slot:
    """Drop single-page slots from a fully merged wrapper, unless a sibling with the same label spans several pages.

    These slots are redundant: a page falls back to its own statistics wherever it has no match in the wrapper.
    """
    for slot in wrapper.walk():
        if slot.pages > 1 or slot is wrapper:
            shared_labels = {child.label for child in slot.children if child.pages > 1}
            slot.children = [
                child for child in slot.children if child.label in shared_labels
            ]
    return wrapper


def _merge_slot_stats(slot: Slot, other: Slot) -> None:
    slot.pages, slot.chars = slot.pages + other.pages, slot.chars + other.chars
    slot.pooled |= other.pooled
    shared_checksums = slot.constants.keys() & other.constants.keys()
    slot.constants = {
        key: min(slot.constants[key], other.constants[key]) for key in shared_checksums
    }


def _insert_unmatched_children(
    slot: Slot, other: Slot, matches: dict[Slot, Slot]
) -> None:
    _merge_slot_stats(slot, other)
    child_indices = {child: index for index, child in enumerate(slot.children)}
    index = num_inserted = 0
    for child in other.children:
        if child in matches:
            index = max(index, child_indices[matches[child]] + 1)
        else:
            slot.children.insert(index + num_inserted, child)
            num_inserted += 1
