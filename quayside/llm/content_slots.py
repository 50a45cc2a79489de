"""Separate a page's main content from boilerplate using site-wide slot statistics.

Constant slots belong to the template. Varying slots are content if they lie in the main prose
region. Menus, ads and comments also vary, and are detected by label, link density, structure and
position.
"""

from __future__ import annotations

from collections.abc import Mapping

from quayside.llm.dom import HEADINGS, PROSE_TAGS
from quayside.llm.wrappers import BLOCKS, CHARS, CONSTANT, LINK_CHARS, PAGES, Node

# Slot -> average number of non-link characters per page.
ProseWeights = Mapping[Node, float]

# Tags, and keywords in class, id or role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies footer form header invisible masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related share sidebar social"
    " sponsor sponsored subscribe widget".split()
)

# Below this ratio of varying prose, the pages are duplicates and constant slots may be content.
_MIN_VARYING_RATIO = 0.1
# Link density (link characters / all characters) above which a slot is treated as a menu.
_MAX_LINK_DENSITY = 0.7
# Maximum length of the byline (author and date) at the start of a comment.
_BYLINE_CHARS = 60
# Minimum share of the parent's prose needed to descend into a container: the first applies if it
# is the only one with an article or a title, the second otherwise.
_MARKED_SHARE, _UNMARKED_SHARE = 0.2, 0.6


def find_content_slots(tree: Node) -> list[int]:
    """Return content slot indices based on slot statistics, pruning ``tree`` in place."""
    slot_indices = {slot: index for index, slot in enumerate(tree.slots())}
    weights = {
        slot: (slot.tally[CHARS] - slot.tally[LINK_CHARS]) / slot.tally[PAGES]
        for slot in slot_indices
    }
    varying_weights = {
        slot: weight for slot, weight in weights.items() if not slot.tally[CONSTANT]
    }
    if varying_weights:
        # A constant slot missing from most pages of this layout belongs to a duplicated article.
        typical_page_count = max(varying_weights, key=varying_weights.get).tally[PAGES]
        varying_weights |= {
            slot: weight
            for slot, weight in weights.items()
            if slot.tally[PAGES] < typical_page_count / 2
        }

    remove_boilerplate(tree, varying_weights, _prose_weight(tree, varying_weights))
    if _prose_weight(tree, varying_weights) < _MIN_VARYING_RATIO * _prose_weight(
        tree, weights
    ):
        varying_weights = weights
    _remove_comments_and_teasers(tree, varying_weights)
    return [
        slot_indices[slot]
        for slot in _find_main_region(tree, varying_weights).slots()
        if slot in varying_weights
    ]


def _prose_weight(node: Node, weights: ProseWeights) -> float:
    return sum(weights.get(slot, 0) for slot in node.slots())


def _is_link_heavy(slot: Node) -> bool:
    return slot.tally[LINK_CHARS] > _MAX_LINK_DENSITY * slot.tally[CHARS]


def remove_boilerplate(node: Node, weights: ProseWeights, total_weight: float) -> None:
    def is_boilerplate(child: Node) -> bool:
        if child.tally is not None:
            return _is_link_heavy(child) and (
                node.tag == "li" or node.tag not in PROSE_TAGS
            )
        words = {child.tag, *child.words}
        if child.tag in _BOILERPLATE_TAGS or not words & _BOILERPLATE_WORDS:
            return child.tag in _BOILERPLATE_TAGS
        # The article's own container may have a label such as "with-sidebar".
        if child.tag in ("article", "main") and child.find("h1"):
            return False
        content_tags = (
            ("main", "h1") if words & _COMMENT_WORDS else ("main", "h1", "article")
        )
        return not (
            child.find(*content_tags)
            and _prose_weight(child, weights) >= total_weight / 2
        )

    retained_children = []
    for child in node.children:
        if not is_boilerplate(child):
            remove_boilerplate(child, weights, total_weight)
            retained_children.append(child)
        elif node.tag in ("article", "main") and "header" in {child.tag, *child.words}:
            retained_children += child.find("h1")
    node.children = retained_children


def _remove_comments_and_teasers(tree: Node, weights: ProseWeights) -> None:
    """Remove comments and teasers that follow prose. They are detected as containers that repeat
    within a page and start with a byline or a link.
    """
    seen_prose = False

    def is_comment_or_teaser(node: Node) -> bool:
        if node.tag not in ("article", "div", "li", "section") or node.find("h1"):
            return False
        first_slot, *other_slots = list(node.slots()) or [None]
        if not other_slots or first_slot.tally[BLOCKS] <= first_slot.tally[PAGES]:
            return False
        leading_node = node
        while leading_node.children and leading_node.tag not in HEADINGS | {
            "ul",
            "ol",
            "dl",
            "table",
        }:
            leading_node = leading_node.children[0]
        is_short = first_slot.tally[CHARS] <= _BYLINE_CHARS * first_slot.tally[BLOCKS]
        return _is_link_heavy(first_slot) or is_short and leading_node is first_slot

    def prune(node: Node) -> None:
        nonlocal seen_prose
        seen_prose = seen_prose or weights.get(node, 0) > 2 * _BYLINE_CHARS
        for child in list(node.children):
            if seen_prose and is_comment_or_teaser(child):
                node.children.remove(child)
            else:
                prune(child)

    prune(tree)


def _find_main_region(node: Node, weights: ProseWeights) -> Node:
    """Find the content root by following article markup or the container with most of the prose."""
    while node.tag != "article" and (total_weight := _prose_weight(node, weights)):
        shares = {
            child: _prose_weight(child, weights) / total_weight
            for child in node.children
        }
        containers = [
            child for child in shares if child.children and child.tag not in PROSE_TAGS
        ]
        candidates = [child for child in containers if shares[child] >= _MARKED_SHARE]
        article_containers = [
            child for child in candidates if child.find("article", "main")
        ] or [child for child in candidates if _has_title_and_text(child, weights)]
        if len(article_containers) == 1:
            node = article_containers[0]
            continue
        largest_child = max(shares, key=shares.get)
        siblings = [
            child for child in shares if shares[child] and child is not largest_child
        ]
        spans_siblings = any(
            child.tag in PROSE_TAGS or child.find("h1") for child in siblings
        )
        if (
            shares[largest_child] < _UNMARKED_SHARE
            or spans_siblings
            or largest_child not in containers
        ):
            break
        node = largest_child
    return node


def _has_title_and_text(node: Node, weights: ProseWeights) -> bool:
    """Check for a title and multiple paragraphs. A single lead paragraph is not an article."""
    multi_block_slots = (
        slot for slot in node.slots() if slot.tally[BLOCKS] >= 2 * slot.tally[PAGES]
    )
    has_title = any(_prose_weight(title, weights) for title in node.find("h1"))
    return has_title and any(
        weights.get(slot, 0) > 2 * _BYLINE_CHARS for slot in multi_block_slots
    )
