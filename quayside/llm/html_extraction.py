"""Extract the main text of web pages by wrapper induction.

All pages from a host are aligned and merged into one wrapper, which records what is constant across
the site and what varies. Each layout is then aligned with its wrapper, and text is extracted from
the content slots of its pages. Each page is joined only to the summaries of its own slots,
regardless of the wrapper's size.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.columns import column
from quayside.llm import wrappers
from quayside.llm.batches import split_batches
from quayside.llm.content_slots import find_content_slots
from quayside.llm.dom import parse_page
from quayside.llm.page_copies import compute_dedup_keys, deduplicate_pages
from quayside.llm.wrappers import CONSTANT, DIGEST, PAGES
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize

_NUM_SALTS = 256
_BATCH_BYTES = 1 << 20
_LAYOUT_CACHE_SIZE = 512
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.string(),
        "measured": pa.binary(),
        "marks": pa.list_(pa.struct({"mark": pa.int64(), "version": pa.int64()})),
    }
)
_PARSED_SCHEMA = (
    "shape string, slots array<array<int>>, blocks array<string>, link_chars array<int>"
)


def induce_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Learn one JSON ``wrapper`` per ``host``. ``site_pages`` is the deduplicated page count.

    Each task pre-aggregates its pages by layout, and the layouts are merged in two stages. This
    avoids shuffling HTML and handles skewed hosts. A wrapper grows with the number of distinct
    nodes on its host and must fit in a single task. Pages without a host or text are ignored.
    """
    return _induce_from_outlines(_build_outlines(pages, url_column, html_column))


def extract_main_text(
    pages: DataFrame,
    site_wrappers: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, ``url``, extracted article ``text`` and ``n_chars`` for each input row.

    Blocks are separated by a blank line. ``site_wrappers`` may come from an earlier crawl; by
    default they are induced from ``pages``. A slot is removed as boilerplate only from pages where
    it contains the site's usual text.

    Null or empty HTML produces empty text. Long or deeply nested pages are not truncated. Pages
    without a host, or from a site with fewer than three pages, have no template, so extraction uses
    only their layout. The same applies to sites with almost no variation, such as those made up of
    duplicates. Null and duplicate ids pass through. Empty input returns no rows.
    """
    outlines = _build_outlines(pages, url_column, html_column)
    if site_wrappers is None:
        site_wrappers = _induce_from_outlines(outlines)
    input_df = pages.select(
        column(id_column).alias("id"),
        column(url_column).cast("string").alias("url"),
        _extract_host(url_column).alias("host"),
        _html_or_empty(html_column),
    )
    passthrough_ddl = input_df.select("id", "url").schema.toDDL()
    parsed = input_df.mapInArrow(
        _parse_batches, f"{passthrough_ddl}, host string, {_PARSED_SCHEMA}"
    )
    summaries = _summarize_layouts(outlines, site_wrappers)
    return (
        lookup_join(
            parsed.withColumn("layout", _layout_hash()),
            summaries,
            ["host", "layout"],
            "id",
        )
        .mapInArrow(_extract_text_batches, f"{passthrough_ddl}, text string")
        .select(
            F.col("id").alias(id_column),
            *("url", "text"),
            F.length("text").cast("bigint").alias("n_chars"),
        )
    )


def _extract_host(url_column: str) -> Column:
    url = F.coalesce(column(url_column).cast("string"), F.lit(""))
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def _html_or_empty(html_column: str) -> Column:
    return F.coalesce(column(html_column).cast("string"), F.lit("")).alias("html")


def _layout_hash() -> Column:
    return F.unhex(F.md5("shape"))


def _salt() -> Column:
    return F.pmod(F.xxhash64("shape"), F.lit(_NUM_SALTS))


def _build_outlines(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Reduce each page to a JSON ``shape``, slot metrics (``measured``) and dedup keys (``marks``)."""
    input_df = pages.select(
        _extract_host(url_column).alias("host"), _html_or_empty(html_column)
    )
    outlines = input_df.where(F.col("host") != "").mapInArrow(
        _outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    return materialize(outlines.withColumn("row", F.monotonically_increasing_id()))


def _induce_from_outlines(outlines: DataFrame) -> DataFrame:
    """Merge layouts into one wrapper per host, in an order independent of input partitioning."""
    schema = "host string, site_pages bigint, wrapper string"
    return (
        deduplicate_pages(outlines)
        .select("host", "shape", "measured")
        .mapInArrow(_aggregate_by_layout, "host string, shape string, tallies binary")
        .withColumn("salt", _salt())
        .repartition("host", "salt")
        .sortWithinPartitions("host", "salt", "shape")
        .mapInArrow(_merge_layouts, schema)
        .repartition("host")
        .sortWithinPartitions("host", F.desc("site_pages"), "wrapper")
        .mapInArrow(_merge_by_host, schema)
    )


def _summarize_layouts(outlines: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    """Compute the slot ``summaries`` for each ``host`` and ``layout``.

    Layouts are partitioned by host and salt. The wrapper is replicated once per salt and sorted
    ahead of that salt's layouts.
    """
    layouts = outlines.select("host", "shape").distinct().withColumn("salt", _salt())
    salts = layouts.groupBy("host").agg(F.collect_set("salt").alias("salts"))
    wrappers_with_salts = site_wrappers.join(salts.hint("merge"), "host")
    return (
        wrappers_with_salts.select("host", F.explode("salts").alias("salt"), "wrapper")
        .unionByName(
            layouts.withColumn("layout", _layout_hash()), allowMissingColumns=True
        )
        .repartition("host", "salt")
        .sortWithinPartitions("host", "salt", F.asc_nulls_first("layout"))
        .mapInArrow(_summarize_batches, "host string, layout binary, summaries binary")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], large_column: str) -> Iterator[dict]:
    return (
        row
        for batch in split_batches(batches, large_column)
        for row in batch.to_pylist()
    )


def _batch_rows(rows: Iterable[tuple], *column_names: str) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, using the length of each row's last value as its size."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[-1])
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), list(column_names))
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), list(column_names))


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        outlines = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            if (page := parse_page(html)).blocks:
                metrics = wrappers.measure_slots(
                    page.slots, page.blocks, page.link_chars
                )
                dedup_keys = compute_dedup_keys(page, metrics)
                outlines.append(
                    (host, json.dumps(page.shape), metrics.tobytes(), dedup_keys)
                )
        if outlines:
            yield pa.record_batch(
                list(map(list, zip(*outlines))), schema=_OUTLINE_SCHEMA
            )


def _aggregate_by_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate slot statistics by host and shape within each batch.

    Pages with the same shape align one-to-one, so only distinct shapes need tree matching.
    """
    for batch in split_batches(batches, "measured"):
        layouts = defaultdict(list)
        for row in batch.to_pylist():
            layouts[row["host"], row["shape"]].append(
                wrappers.unpack_summaries(row["measured"])
            )
        aggregated = (
            (*key, wrappers.aggregate_slot_stats(metrics).tobytes())
            for key, metrics in layouts.items()
        )
        yield from _batch_rows(aggregated, "host", "shape", "tallies")


def _merge_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_wrappers() -> Iterator[tuple]:
        for (host, _), rows in groupby(
            _iter_rows(batches, "tallies"), itemgetter("host", "salt")
        ):
            wrapper, site_pages = wrappers.empty_wrapper(), 0
            for shape, shape_rows in groupby(rows, itemgetter("shape")):
                slot_stats = sum(
                    wrappers.unpack_slot_stats(row["tallies"]) for row in shape_rows
                )
                wrappers.merge(
                    wrapper, wrappers.build_tree(json.loads(shape), iter(slot_stats))
                )
                site_pages += int(slot_stats[0, PAGES])
            yield host, site_pages, wrappers.to_json(wrapper)

    return _batch_rows(iter_partial_wrappers(), "host", "site_pages", "wrapper")


def _merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_host_wrappers() -> Iterator[tuple]:
        for host, rows in groupby(_iter_rows(batches, "wrapper"), itemgetter("host")):
            wrapper, site_pages = wrappers.empty_wrapper(), 0
            for row in rows:
                wrappers.merge(
                    wrapper, wrappers.from_json(row["wrapper"]), any_order=True
                )
                site_pages += row["site_pages"]
            yield host, site_pages, wrappers.to_json(wrapper)

    return _batch_rows(iter_host_wrappers(), "host", "site_pages", "wrapper")


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_summaries() -> Iterator[tuple]:
        host = wrapper = None
        for row in _iter_rows(batches, "wrapper"):
            if row["wrapper"] and row["host"] != host:
                host = row["host"]
                wrapper = wrappers.from_json(row["wrapper"])
            elif row["shape"] and row["host"] == host:
                summaries = wrappers.summarize_slots(wrapper, json.loads(row["shape"]))
                yield host, row["layout"], summaries.tobytes()

    return _batch_rows(iter_summaries(), "host", "layout", "summaries")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_list_type = pa.list_(pa.int32())
    for batch in split_batches(batches, "html"):
        shapes, slots, blocks, link_chars = zip(
            *map(parse_page, batch["html"].to_pylist())
        )
        parsed = {
            **{name: batch[name] for name in ("id", "url", "host")},
            "shape": pa.array(map(json.dumps, shapes), pa.string()),
            "slots": pa.array(slots, pa.list_(int_list_type)),
            "blocks": pa.array(blocks, pa.list_(pa.string())),
            "link_chars": pa.array(link_chars, int_list_type),
        }
        yield pa.record_batch(parsed)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def select_slots(shape: str, summaries: np.ndarray) -> list[int]:
        return find_content_slots(
            wrappers.build_tree(json.loads(shape), iter(summaries))
        )

    @lru_cache(_LAYOUT_CACHE_SIZE)
    def select_slots_cached(shape: str, summaries: bytes) -> list[int]:
        return select_slots(shape, wrappers.unpack_summaries(summaries))

    def extract_text(row: dict) -> str:
        shape, summaries = row["shape"], row["summaries"]
        page_stats = wrappers.measure_slots(
            row["slots"], row["blocks"], row["link_chars"]
        )
        site_stats = wrappers.unpack_summaries(summaries) if summaries else page_stats
        differs_from_template = (site_stats[:, CONSTANT] == 1) & (
            site_stats[:, DIGEST] != page_stats[:, DIGEST]
        )
        use_page_stats = differs_from_template | (site_stats[:, PAGES] == 0)
        if summaries and not use_page_stats.any():
            slots = select_slots_cached(shape, summaries)
        else:
            slots = select_slots(
                shape, np.where(use_page_stats[:, None], page_stats, site_stats)
            )
        block_indices = sorted(idx for slot in slots for idx in row["slots"][slot])
        return "\n\n".join([row["blocks"][idx] for idx in block_indices])

    for batch in batches:
        chunk_rows = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            texts = pa.array(map(extract_text, chunk.to_pylist()), pa.string())
            yield chunk.select(["id", "url"]).append_column("text", texts)
