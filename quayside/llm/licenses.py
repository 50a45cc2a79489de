"""Scan every paragraph of a corpus for license statements."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    offsets_to_parent_indices,
    broadcast_resource,
    split_batches,
)
from quayside.llm.license_model import LicenseModel, train
from quayside.llm.license_templates import FAMILIES, UNKNOWN
from quayside.llm.rows import bounded_sample, select_id_and_text

# Matching paragraphs may be license text, so they are excluded from the negative examples.
_LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights|rechte|droits|derechos|public domain|creative ?commons"
    r"|\bcc[ -]?(by|0)|gpl|\bmpl|apache|\bbsd|under mit|permission|redistribut|proprietary"
    r"|unauthori[sz]ed"
)
# Longer paragraphs are still scanned, but are not collected for training.
_MAX_BACKGROUND_CHARS = 5000
_FINDING_TYPE = pa.struct(
    {
        "paragraph_no": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "coverage": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_FINDINGS_SCHEMA = (
    "findings array<struct<paragraph_no: int, family: string, probability: double,"
    " coverage: double, confirmed: boolean>>"
)


def train_license_classifier(
    docs: DataFrame,
    max_background: int = 3000,
    separator: str = "\n",
    text_column: str = "text",
) -> np.ndarray:
    """Train the license family classifier on the templates and return its weights.

    Up to ``max_background`` paragraphs are sampled from ``docs`` as negative examples. Each
    document contributes one candidate paragraph, selected by the hash of its text.
    """
    texts = select_id_and_text(docs, text_column, text_column).select("text")
    text, delimiter = F.col("text"), F.lit(separator)
    n_separators = (F.length(text) - F.length(F.replace(text, delimiter))) / len(
        separator
    )
    part_num = F.pmod(F.hash(text), n_separators.cast("int") + 1) + 1
    paragraph = F.col("paragraph")
    candidates = texts.select(
        F.xxhash64(text).alias("text_hash"),
        F.split_part(text, delimiter, part_num).alias("paragraph"),
    )
    # Null out long paragraphs: Spark would evaluate a filter on every document before sampling.
    is_short = F.length(paragraph) <= _MAX_BACKGROUND_CHARS
    short_paragraphs = candidates.withColumn("paragraph", F.when(is_short, paragraph))
    sample = bounded_sample(
        short_paragraphs, texts.count(), max_background, "text_hash"
    )
    background = sample.filter(~paragraph.rlike(_LICENSE_CUE_PATTERN))
    return train(sorted({row.paragraph for row in background.collect()}))


def scan_licenses(
    docs: DataFrame,
    weights: np.ndarray | None = None,
    separator: str = "\n",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Classify all paragraphs, and confirm each prediction against the family's templates.

    Returns one row per input row: id; ``findings``, one per paragraph with a license statement
    (zero-based ``paragraph_no``, ``family``, ``probability``, template ``coverage``,
    ``confirmed``); the confirmed ``families``, strictest first; ``license``, the strictest family;
    and its ``usage``: permissive, copyleft or restricted. ``license`` and ``usage`` are ``unknown``
    if all findings are unconfirmed, and null if there are no findings. If ``weights`` is omitted,
    the classifier is trained with negative examples from ``docs``.

    Null and empty texts have no findings; long texts and paragraphs are not truncated. Null and
    duplicate ids pass through. Empty input returns no rows. Scanning requires no shuffle.
    """
    if weights is None:
        weights = train_license_classifier(
            docs, separator=separator, text_column=text_column
        )
    model = broadcast_resource(docs.sparkSession, LicenseModel, weights)
    texts = select_id_and_text(docs, id_column, text_column)
    schema = f"{texts.select('id').schema.toDDL()}, {_FINDINGS_SCHEMA}"
    confirmed_families = F.filter("findings", lambda finding: finding.confirmed)[
        "family"
    ]
    strictest_first = F.array(*(F.lit(family.name) for family in FAMILIES))
    usage_by_family = F.map_from_arrays(
        strictest_first, F.lit([family.usage for family in FAMILIES])
    )
    strictest = F.get("families", 0)
    fallback = F.when(F.size("findings") > 0, UNKNOWN)
    return (
        texts.mapInArrow(partial(_scan, model, separator), schema)
        .withColumn("families", F.array_intersect(strictest_first, confirmed_families))
        .select(
            F.col("id").alias(id_column),
            F.coalesce(strictest, fallback).alias("license"),
            F.coalesce(F.try_element_at(usage_by_family, strictest), fallback).alias(
                "usage"
            ),
            *("families", "findings"),
        )
    )


def _scan(
    model: Callable[[], LicenseModel], separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        paragraphs = pc.split_pattern(batch["text"], separator)
        offsets = paragraphs.offsets.to_numpy()
        doc_indices = offsets_to_parent_indices(offsets)
        findings = [[] for _ in range(len(batch))]
        for index, finding in model().findings(paragraphs.flatten()):
            findings[doc_indices[index]].append(
                (index - offsets[doc_indices[index]], *finding)
            )
        yield batch.select(["id"]).append_column(
            "findings", pa.array(findings, pa.list_(_FINDING_TYPE))
        )
