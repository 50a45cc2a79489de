"""Deduplicate a site's pages so that a repeated article is not mistaken for template text.

Each page gets several dedup keys (``marks``). Pages are duplicates if they share a key that has
multiple versions. One key hashes all of the page's non-boilerplate text, and every row counts as a
separate version of it. The others are MinHash bands of a main slot, seeded with the page title and
versioned by the slot's exact text: an edited article has many versions, while a long static notice
has only one.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.content_slots import remove_boilerplate
from quayside.llm.dom import HEADINGS, Page
from quayside.llm.wrappers import CHARS, DIGEST, LINK_CHARS, build_tree
from quayside.operators.lookup import lookup_join

# Two texts that share 80% of their shingles share a band with probability 0.998.
_BANDS, _BAND_ROWS = 12, 4
_SHINGLE_BYTES, _SHINGLES_AT_ONCE = 16, 4096
_MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        1 << 32, size=_BANDS * _BAND_ROWS, dtype=np.uint32
    )
    | 1
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum fraction of a page's non-link text for a main slot. The largest slot always qualifies.
_MAIN_SHARE = 0.25


def compute_dedup_keys(
    page: Page, slot_stats: np.ndarray
) -> list[tuple[int, int | None]]:
    """Return the page's (key, version) pairs; a None version makes each row its own version."""
    tree = build_tree(page.shape, iter(slot_stats.tolist()))
    blocks_by_slot = dict(zip(tree.slots(), page.slots))
    non_link_chars = {
        slot: slot.tally[CHARS] - slot.tally[LINK_CHARS] for slot in blocks_by_slot
    }
    remove_boilerplate(tree, non_link_chars, sum(non_link_chars.values()))
    if not (sizes := {slot: non_link_chars[slot] for slot in tree.slots()}):
        return []
    keys = [(_digest(np.array([slot.tally[DIGEST] for slot in sizes])), None)]
    heading_slots = (
        slot for heading in tree.find(*HEADINGS) for slot in heading.slots()
    )
    title_digest = next((slot.tally[DIGEST] for slot in heading_slots), 0)
    min_size = min(_MAIN_SHARE * sum(sizes.values()), max(sizes.values()))
    for slot, size in sizes.items():
        if size >= min_size:
            text = " ".join([page.blocks[block] for block in blocks_by_slot[slot]])
            keys += [
                (_digest(band, title_digest), slot.tally[DIGEST])
                for band in _minhash_bands(text)
            ]
    return keys


def deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Keep one page per duplicate group, chosen by content hash. ``row`` must be unique."""
    keys = outlines.select(
        "host", "row", F.xxhash64("shape", "measured").alias("rank"), F.inline("marks")
    ).select(
        *("row", "rank"),
        F.xxhash64("host", "mark").alias("mark"),
        F.coalesce("version", "row").alias("version"),
    )
    duplicate_keys = (
        keys.groupBy("mark")
        .agg(
            F.min(F.struct("rank", "row"))["row"].alias("first"),
            (F.min("version") < F.max("version")).alias("has_versions"),
        )
        .filter("has_versions")
        .select("mark", "first")
    )
    duplicates = lookup_join(keys, duplicate_keys, ["mark"], "row", "inner").filter(
        F.col("row") != F.col("first")
    )
    rows_to_drop = duplicates.select("row").distinct()
    return lookup_join(
        outlines.drop("marks"), rows_to_drop, ["row"], "row", "left_anti"
    )


def _minhash_bands(text: str) -> np.ndarray:
    data = text.encode(errors="replace").ljust(_SHINGLE_BYTES)
    # Sliding 8-byte windows at every offset; a shingle combines two windows 8 bytes apart.
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    mixed = windows[:-8] * _HASH_MULTIPLIER
    shingles = ((mixed ^ (mixed >> 32) ^ windows[8:]) * _HASH_MULTIPLIER >> 32).astype(
        np.uint32
    )
    min_hashes = [
        np.outer(_MINHASH_MULTIPLIERS, shingles[start : start + _SHINGLES_AT_ONCE]).min(
            axis=1
        )
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE)
    ]
    return np.min(min_hashes, axis=0).reshape(_BANDS, _BAND_ROWS)


def _digest(values: np.ndarray, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes(), abs(seed)) >> 1
