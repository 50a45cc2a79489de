"""Tests for license detection. All statements are synthetic, and none is a training template."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import license_model, queries
from quayside.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_dir,
)
from tests.support import assert_rows, run_sql

HELD_OUT_EXAMPLES = {
    "This library is released under the MIT licence, see the file for details.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "The tool is distributed under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "Code licensed under the Apache License 2.0": "Apache",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Photo by A. Person, licensed under CC BY 2.0": "CC-BY",
    "These notes are released under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Released under the Frobnitz Public License 1.1.": "unknown",
    "This font is licensed under the Quux License.": "unknown",
    "The minutes were released to the public.": None,
    "Sie kam mit dem Rad, und er ging mit.": None,
    "We run Apache on version 2 of the server.": None,
    "mit": None,
}


@pytest.fixture(scope="module")
def weights():
    return license_model.train([generate_text(seed, 30) for seed in range(300)])


def test_classifies_held_out_statements_by_family_or_as_unknown(weights):
    findings = license_model.LicenseModel(weights).findings(
        pa.array(list(HELD_OUT_EXAMPLES))
    )
    families = {
        i: finding.family if finding.confirmed else "unknown" for i, finding in findings
    }
    assert {
        text: families.get(i) for i, text in enumerate(HELD_OUT_EXAMPLES)
    } == HELD_OUT_EXAMPLES


def test_probabilities_are_calibrated_on_unseen_paragraphs(weights):
    background_texts = [
        generate_text(-seed, 30) + " of the and a in this" for seed in range(1, 300)
    ]
    texts, labels = zip(
        *license_model.generate_training_paragraphs(background_texts, random.Random(99))
    )
    probabilities = license_model.LicenseModel(weights).probabilities(pa.array(texts))
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert accuracy > 0.98 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_selects_strictest_confirmed_family_and_returns_null_for_edge_cases(
    spark, weights
):
    multi_license_text = f"Released under the MIT License.\n{generate_text(1, 100_000)}\n\nLicensed under CC BY-NC 4.0."
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, multi_license_text, "a"),
        (21, "Licensed under the Quux License.", "a"),
    ]
    licenses_df = scan_licenses(create_documents_df(spark, *rows), weights)
    assert_rows(
        licenses_df.selectExpr(
            "doc_id", "license", "usage", "string(findings.paragraph_no)"
        ),
        [
            *((doc_id, None, None, "[]") for doc_id, *_ in EDGE_CASE_DOCUMENTS),
            (20, "CC-BY-NC", "restricted", "[0, 3]"),
            (21, "unknown", "unknown", "[0]"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_licenses(create_documents_df(spark)), [])


def test_detected_licenses_match_license_lines_in_sample_documents(spark):
    family_by_phrase = {
        "All rights reserved": "proprietary",
        "BY-NC": "CC-BY-NC",
        "General Public License": "GPL",
        "Apache License": "Apache",
        "MIT License": "MIT",
    }
    _, docs = run_sql(get_sample_dir(), "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            next((family_by_phrase[p] for p in family_by_phrase if p in text), None),
        )
        for doc_id, text in docs
    ]
    licenses_df = queries.document_licenses(spark, get_sample_dir())
    assert_rows(licenses_df.select("doc_id", "license"), expected)
