"""Test that license scanning reports embedded licenses with their spans and ignores near misses."""

import random

import pytest

from perkwise.llm import licenses
from perkwise.llm.license_templates import LICENSE_TEXTS, standard_templates
from perkwise.llm.licenses import align, scan_licenses, winnow
from perkwise.llm.texts import TokenizedTexts
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def templates(spark):
    return standard_templates(spark)


def test_detects_every_template_at_the_expected_span(spark, templates):
    rows, expected = [], []
    for i, (name, template_text) in enumerate(templates.collect()):
        (
            prefix,
            license_text,
        ) = f"😀 é {generate_text(i, i % 40)}\n# ", template_text.upper().replace(
            " ", "\n * "
        )
        rows.append((i, prefix + license_text + "\n" + generate_text(-i, i % 30)))
        expected.append(
            (i, name, 1.0, len(prefix), len(prefix) + len(license_text.rstrip("./")))
        )
    results = scan_licenses(documents(spark, rows), templates)
    assert to_multiset(results.drop("matched_words")) == to_multiset(expected)


def test_reports_coverage_for_edited_licenses(spark, templates):
    words = LICENSE_TEXTS["ISC"].replace("and/or", "and or").split()
    edited = " ".join(
        [*words[:5], "zz", "zz", *words[5:12], *words[14:20], "yy", *words[21:]]
    )
    docs = documents(spark, [(1, f"lo ka {edited} mi"), (2, " ".join(words[:20]))])
    n_matched = len(words) - 3
    expected = (1, "ISC", n_matched / len(words), n_matched, 6, 5 + len(edited))
    assert to_multiset(scan_licenses(docs, templates).dropna()) == to_multiset(
        [expected]
    )
    assert scan_licenses(docs, templates, min_coverage=0.5).dropna().count() == 2


def test_handles_edge_case_documents(spark, templates):
    notice = "All rights reserved."
    texts = [
        None,
        "",
        "Released under the Zed License.",
        "All rights",
        "reserved for you",
    ]
    texts += [
        generate_text(0, 150_000) + " Licensed under CC BY-NC 4.0.",
        f"{notice} " * 2_000,
    ]
    rows = [*enumerate(texts), (None, notice), (None, notice)]
    results = scan_licenses(with_conflicting_columns(documents(spark, rows)), templates)
    reserved_license_id = "LicenseRef-All-Rights-Reserved"
    expected = [(i, None) for i in range(5)] + [(5, "CC-BY-NC-4.0")]
    expected += [(6, reserved_license_id)] * 2_000 + [(None, reserved_license_id)] * 2
    assert to_multiset(results.select("doc_id", "license")) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows, name",
    [
        ([], None),
        (
            [(None, "our very own terms apply"), ("A", None), ("A", ""), ("A", "our")],
            None,
        ),
        (
            [("B", "our very own terms apply"), ("A", "Our very own terms apply!")] * 2,
            "A",
        ),
    ],
)
def test_handles_edge_case_templates(spark, rows, name):
    custom_templates = spark.createDataFrame(rows, "license string, text string")
    results = scan_licenses(
        documents(spark, [(1, "So our very own terms apply.")]), custom_templates
    )
    assert [row.license for row in results.collect()] == [name]


def test_texts_with_a_common_15_letter_substring_share_a_fingerprint():
    for seed in range(200):
        substring = generate_text(seed, 10).replace(" ", "")[:15]
        texts = [
            f"{generate_text(seed + i, seed % 7)} {substring} {generate_text(i, seed % 5)}"
            for i in (1, 2)
        ]
        hashes, text_indices, _ = winnow(
            TokenizedTexts.of([substring.encode(), *(text.encode() for text in texts)])
        )
        (fingerprint,) = hashes[text_indices == 0]
        assert set(text_indices[hashes == fingerprint]) == {0, 1, 2}


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(0)
    for _ in range(100):
        left, right = (rng.choices([b"a", b"b", b"c"], k=12) for _ in range(2))
        scores = [[0] * 13 for _ in range(13)]
        for i in range(12):
            for j in range(12):
                substitution_score = (
                    licenses.MATCH_SCORE
                    if left[i] == right[j]
                    else -licenses.EDIT_PENALTY
                )
                gap_score = (
                    max(scores[i][j + 1], scores[i + 1][j]) - licenses.EDIT_PENALTY
                )
                scores[i + 1][j + 1] = max(
                    0, scores[i][j] + substitution_score, gap_score
                )
        assert align(left, [None] * 12 + right + [None] * 12, 12).score == max(
            map(max, scores)
        )
