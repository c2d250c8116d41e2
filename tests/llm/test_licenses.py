"""Tests that license notices are detected at any position, with no false positives."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    make_prose,
    with_conflicting_columns,
)
from tillwatch.llm.licenses import STANDARD_NOTICES, Retrieval, scan_licenses


def test_detects_every_notice_at_every_offset(spark):
    cases = [
        (
            name,
            offset,
            f"{make_prose(offset, offset)}\n{notice.upper()} {make_prose(0, 3 * (offset % 2))}",
        )
        for name, notices in STANDARD_NOTICES.items()
        for notice in notices
        for offset in (0, 1, 2, 3, 30)
    ]
    matches_df = scan_licenses(documents(spark, [text for *_, text in cases]))
    assert_native_plan(matches_df)
    assert [
        (row.license, row.start_word, row.containment)
        for row in collect_sorted_by_id(matches_df)
    ] == [(name, offset, 1.0) for name, offset, _ in cases]


def test_containment_is_exact_and_local(spark):
    notice = " ".join(f"term{i}" for i in range(62))
    edited_notice = notice.replace("term30", "other")
    split_notice = notice.replace("term30 ", f"term30 {make_prose(1, 500)} ")
    texts = [
        f"{make_prose(2, 40_000)} {edited_notice}",
        apply_random_edits(notice, 1, 8),
        split_notice,
        *EDGE_CASE_TEXTS,
    ]
    (row,) = scan_licenses(documents(spark, texts), {"Made-Up": [notice]}).collect()
    assert tuple(row) == (0, "Made-Up", 57 / 60, 40_000, 40_062, edited_notice)


def test_handles_edge_case_inputs(spark):
    two_license_text = (
        "Released under the MIT License. All rights reserved. All rights reserved."
    )
    texts = [
        two_license_text,
        two_license_text,
        "CC BY-SA 4.0",
        "GNU General Public License, version 1. Rights reserved.",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 2]), "license", "words", "at"
    )
    assert {(row.doc_id, row.license) for row in scan_licenses(docs).collect()} == {
        (1, "MIT"),
        (1, "LicenseRef-All-Rights-Reserved"),
        (None, "CC-BY-SA-4.0"),
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_lsh_band_count_meets_miss_probability_bound():
    retrieval = Retrieval()
    for n_shingles in (1, 2, 4, 100):
        collision_probability = min(n_shingles, retrieval.stride) / retrieval.window
        assert (1 - collision_probability) ** retrieval.n_bands(
            n_shingles
        ) <= retrieval.miss_probability


def test_rejects_notice_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, ["text"]), {"Short": ["too short"]})
