"""Tests for locally consistent parsing and fingerprint-based near-duplicate detection."""

import numpy as np

from perkwise.llm import fingerprints
from perkwise.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)
from perkwise.llm.texts import decode_code_points
from tests.llm.support import documents, generate_text, with_conflicting_columns


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(0, 600)
    prefixes = [generate_text(i, 3 * i)[: 7 * i] for i in range(12)]
    rows = [
        (i, prefix + passage + generate_text(-i, i))
        for i, prefix in enumerate(prefixes)
    ]
    phrases = fingerprints.phrase_signatures(
        documents(spark, [*rows, (-1, None)]), 1
    ).collect()

    interior_phrases = [set() for _ in rows]
    text_by_signature = {}
    for doc_id, level, signature, start, end in phrases:
        assert (
            text_by_signature.setdefault(signature, rows[doc_id][1][start:end])
            == rows[doc_id][1][start:end]
        )
        start = start - len(prefixes[doc_id])
        end = end - len(prefixes[doc_id])
        if level <= 4 and start > 500 and end < len(passage) - 500:
            interior_phrases[doc_id].add((level, signature, start, end))
    assert all(doc_phrases == interior_phrases[0] for doc_phrases in interior_phrases)
    assert {level for level, *_ in interior_phrases[0]} == {1, 2, 3, 4}


def test_each_level_covers_the_text_with_at_most_half_the_phrases():
    text = generate_text(1, 5_000) + "ab" * 500 + "z" * 300
    phrase_counts = [len(text)]
    for _, starts, ends in fingerprints.parse_phrases(
        *decode_code_points([text.encode()])
    ):
        assert (
            starts[0] == 0 and ends[-1] == len(text) and (starts[1:] == ends[:-1]).all()
        )
        phrase_counts.append(len(starts))
    assert (
        phrase_counts[-1] == 1
        and (np.divide(phrase_counts[1:], phrase_counts[:-1]) <= 0.5).all()
    )


def test_only_equal_texts_have_equal_fingerprints(spark):
    long_text = generate_text(2, 150_000)
    texts = [
        "",
        "a",
        "aa",
        "aaa",
        "ab",
        "ba",
        "\0",
        "\0\0",
        "é😀",
        "a b",
        long_text,
        long_text[:-1] + "!",
    ]
    texts += [generate_text(seed, seed) for seed in range(1, 60)]
    rows = [
        *enumerate(texts),
        *reversed([*enumerate(texts)]),
        (0, None),
        (None, "no id"),
    ]
    results = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    assert (
        len(set(results)) == len({row.fingerprint for row in results}) == len(texts) + 1
    )


def test_similarity_increases_with_text_overlap(spark):
    text = generate_text(3, 2_000)
    unrelated_text = generate_text(4, 2_000)
    pairs = [
        (text, unrelated_text[:offset] + text[offset:])
        for offset in (0, 1_000, 3_000, 8_000, len(text))
    ]
    pairs += [("", None), ("", text), ("ab", "ab"), ("ab", "ba")]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    results = fingerprints_df.select(
        estimate_similarity("one", "other"), estimate_similarity("other", "one")
    ).collect()
    similarities = [row[0] for row in results]
    assert similarities == [row[1] for row in results]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[2]
        > 0.4
        > similarities[3]
        > 0.05
        > similarities[4]
    )
    assert similarities[5:] == [1, 0, 1, 0]
