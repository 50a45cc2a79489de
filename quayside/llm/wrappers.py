"""Wrapper induction: merge a site's DOM trees into one tree with statistics for each text slot.

Trees are aligned by simple tree matching (Yang, 1991). Slot statistics are additive, so wrappers
learned by different tasks can be merged in the same way as individual pages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import count, takewhile
from operator import itemgetter
from string import digits

import numpy as np
import xxhash

from quayside.llm.dom import TEXT_SHAPE, Shape

# A slot is constant if it occurs on at least _MIN_PAGES pages and the probability that two of them
# have the same text in it is at least _MIN_AGREEMENT.
_MIN_PAGES = 3
_MIN_AGREEMENT = 0.6

# Layout of a slot's statistics: counts of pages, blocks, characters and link characters, then 64
# sums of hash-derived signs whose squares estimate pairwise page agreement (an AMS sketch).
PAGES = 0
BLOCKS = 1
CHARS = 2
LINK_CHARS = 3
_SIGNS = slice(4, 68)
# A slot summary replaces the sketch with a flag for whether the slot is constant and the digest
# of its majority text.
CONSTANT, DIGEST, _SUMMARY_WIDTH = 4, 5, 6


class Node:
    """An element with ``children``, or a text slot with its statistics in ``tally``."""

    __slots__ = ("label", "tag", "words", "children", "tally")

    def __init__(
        self, label: str, children: list[Node], tally: np.ndarray | None = None
    ):
        self.label = label
        self.children = children
        self.tally = tally
        self.tag, *words = label.split()
        self.words = {word.rstrip(digits) for word in words}

    def slots(self) -> Iterator[Node]:
        if self.tally is not None:
            yield self
        for child in self.children:
            yield from child.slots()

    def find(self, *tags: str) -> list[Node]:
        """Return the outermost elements matching any of ``tags``, starting from this node."""
        if self.tag in tags:
            return [self]
        return [element for child in self.children for element in child.find(*tags)]


def build_tree(shape: Shape, slot_stats: Iterator[np.ndarray]) -> Node:
    label, children = shape
    stats = next(slot_stats) if label == TEXT_SHAPE[0] else None
    return Node(label, [build_tree(child, slot_stats) for child in children], stats)


def measure_slots(
    slots: list[list[int]], blocks: list[str], link_chars: list[int]
) -> np.ndarray:
    """Compute one summary per slot for a single page."""
    summaries = []
    for slot in slots:
        text = "".join([blocks[index] for index in slot])
        n_link_chars = sum([link_chars[index] for index in slot])
        digest = xxhash.xxh3_64_intdigest(text.encode(errors="replace"))
        summaries.append((1, len(slot), len(text), n_link_chars, False, digest))
    return unpack_summaries(np.array(summaries, "<u8").tobytes())


def unpack_summaries(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i8").reshape(-1, _SUMMARY_WIDTH)


def aggregate_slot_stats(page_summaries: Sequence[np.ndarray]) -> np.ndarray:
    """Aggregate the slot summaries of pages with the same shape into per-slot statistics."""
    summaries = np.stack(page_summaries)
    bits = np.unpackbits(summaries[:, :, DIGEST:].copy().view(np.uint8), axis=2)
    sign_sums = 2 * bits.sum(axis=0, dtype=np.int64) - len(page_summaries)
    return np.hstack([summaries[:, :, :CONSTANT].sum(axis=0), sign_sums])


def unpack_slot_stats(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64).reshape(-1, _SIGNS.stop)


def to_json(wrapper: Node) -> str:
    def serialize(node: Node) -> list:
        if node.tally is not None:
            return node.tally.tolist()
        return [node.label, *map(serialize, node.children)]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    def deserialize(data: list) -> Node:
        if isinstance(data[0], str):
            return Node(data[0], [deserialize(child) for child in data[1:]])
        return Node(TEXT_SHAPE[0], [], np.array(data))

    return deserialize(json.loads(text))


def summarize_slots(wrapper: Node, shape: Shape) -> np.ndarray:
    """Return the matching wrapper slot's summary for each slot in ``shape``; zeros if unmatched."""
    tree = build_tree(shape, count())
    summaries = np.zeros((len(list(tree.slots())), _SUMMARY_WIDTH), "<i8")
    for wrapper_node, slot in _match_unordered(wrapper, tree):
        if (stats := wrapper_node.tally) is not None:
            summaries[slot.tally, :DIGEST] = *stats[:CONSTANT], _is_constant(stats)
            # A majority text determines the sign of every sum, so the signs recover its digest.
            summaries[slot.tally, DIGEST:] = np.packbits(stats[_SIGNS] > 0).view("<i8")
    return summaries


def _is_constant(stats: np.ndarray) -> bool:
    n_pages = float(stats[PAGES])
    if n_pages < _MIN_PAGES:
        return False
    agreeing_pairs = np.mean(stats[_SIGNS].astype(float) ** 2) - n_pages
    return agreeing_pairs >= _MIN_AGREEMENT * n_pages * (n_pages - 1)


def match_trees(ours: Node, theirs: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the score and node pairs of the best alignment that preserves order and ancestry.

    Nodes can match if their tags are equal and their labels are equal or share a word besides the
    tag. Equal labels score higher.
    """
    if ours.label != theirs.label and (
        ours.tag != theirs.tag or not ours.words & theirs.words
    ):
        return 0, []
    # Matching a common prefix of identical subtrees is optimal, and unmatchable children do not
    # affect the score. Only the remaining children need the quadratic dynamic programming table.
    matched, prefix_len = [(ours, theirs)], 0
    for pairs in takewhile(
        bool, map(_pair_equal_trees, ours.children, theirs.children)
    ):
        matched += pairs
        prefix_len += 1
    base_score = 2 * len(matched) - (ours.label != theirs.label)
    our_candidates = _filter_matchable_nodes(
        ours.children[prefix_len:], theirs.children[prefix_len:]
    )
    their_candidates = _filter_matchable_nodes(
        theirs.children[prefix_len:], our_candidates
    )
    # Each cell holds a score and a linked list of the child alignments that produce it.
    row = [(0, None)] * (len(their_candidates) + 1)
    for our_child in our_candidates:
        prev_row, row = row, [(0, None)]
        for j, their_child in enumerate(their_candidates):
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if our_child.tag == their_child.tag:
                score, pairs = match_trees(our_child, their_child)
                if prev_row[j][0] + score > best[0]:
                    best = (prev_row[j][0] + score, (pairs, prev_row[j][1]))
            row.append(best)
    score, backpointer = row[-1]
    while backpointer:
        pairs, backpointer = backpointer
        matched += pairs
    return base_score + score, matched


def _pair_equal_trees(ours: Node, theirs: Node) -> list[tuple[Node, Node]]:
    """Return all corresponding node pairs, or an empty list if the trees differ."""
    pairs = [(ours, theirs)]
    for our_node, their_node in pairs:
        if our_node.label != their_node.label or len(our_node.children) != len(
            their_node.children
        ):
            return []
        pairs.extend(zip(our_node.children, their_node.children))
    return pairs


def _filter_matchable_nodes(nodes: list[Node], candidates: list[Node]) -> list[Node]:
    if not nodes or not candidates:
        return []
    labels = {candidate.label for candidate in candidates}
    words = {word for candidate in candidates for word in candidate.words}
    return [
        node
        for node in nodes
        if node.label in labels or not words.isdisjoint(node.words)
    ]


def _match_unordered(ours: Node, theirs: Node) -> list[tuple[Node, Node]]:
    """Extend the pairs from `match_trees` by matching the remaining children in any order."""
    _, pairs = match_trees(ours, theirs)
    matched = {node for pair in pairs for node in pair}
    for our_node, their_node in pairs:
        unmatched = [child for child in their_node.children if child not in matched]
        candidates = [
            node
            for node in _filter_matchable_nodes(our_node.children, unmatched)
            if node not in matched
        ]
        for child in unmatched:
            alignments = (
                match_trees(node, child) for node in candidates if node not in matched
            )
            _, best_pairs = max(alignments, key=itemgetter(0), default=(0, []))
            pairs.extend(best_pairs)
            matched.update(node for pair in best_pairs for node in pair)
    return pairs


def merge(wrapper: Node, other: Node, any_order: bool = False) -> Node:
    """Merge ``other`` into ``wrapper`` in place.

    Statistics of matching slots are summed, and missing nodes are inserted in order. Set
    ``any_order`` when merging two wrappers, because nodes that never occur on the same page are
    ordered arbitrarily in each.
    """
    pairs = (
        _match_unordered(wrapper, other)
        if any_order
        else match_trees(wrapper, other)[1]
    )
    node_map = {theirs: ours for ours, theirs in pairs}
    for ours, theirs in pairs:
        if ours.tally is not None:
            ours.tally = ours.tally + theirs.tally
        anchor, insert_after = None, {}
        for child in theirs.children:
            if child in node_map:
                anchor = node_map[child]
            else:
                insert_after.setdefault(anchor, []).append(child)
        if insert_after:
            merged = [
                new
                for old in ours.children
                for new in (old, *insert_after.get(old, ()))
            ]
            ours.children = insert_after.get(None, []) + merged
    return wrapper


def empty_wrapper() -> Node:
    return Node("body", [])
