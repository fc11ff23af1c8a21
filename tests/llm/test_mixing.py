"""Test that source targets respect weights and caps and that sampling approximates each target."""

import random

import pytest
from pyspark.sql import functions as F

from perkwise.llm import mixing
from perkwise.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIX_CONFIG = MixConfig((3, 1, 2), total_share=1.5, max_repeats=2)


def make_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["b", "Z", "é", "\U0001f600", "Ａ", "", None] * 25
    rows = [
        (i, generate_text(i, rng.randint(1, 200)), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "b"),
        (901, " \n", None, "wordless"),
        (None, "a\xa0b c", None, "b"),
    ]
    return [*rows, rows[0], rows[0], (902, generate_text(0, 30_000), None, "hot")]


def reference_targets(sizes, weights, total_share, max_repeats):
    targets, remaining, uncapped = {}, total_share * sum(sizes.values()), set(sizes)
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        shares = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= {source: max_repeats * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def test_sampled_sizes_are_within_one_document_of_targets(shuffling_spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 50)
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(shuffling_spark, rows))
    allocations = allocate_copies(docs, MIX_CONFIG).collect()
    doc_sizes = [(row[0], row[3], len((row[1] or "").encode().split())) for row in rows]
    assert to_multiset(row[:3] for row in allocations) == to_multiset(doc_sizes)

    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source or "")
    )
    sizes = {
        source: sum(x[2] for x in doc_sizes if x[1] == source) for source in sources
    }
    targets = reference_targets(
        sizes, dict(zip(sources, MIX_CONFIG.weights * 3)), 1.5, 2
    )
    for source in sources:
        source_rows = [row for row in allocations if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        rate = targets[source] / max(sizes[source], 1)
        assert all(abs(row.copies - rate) < 1 for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )

    mixed = mix_sources(docs.repartition(5), MIX_CONFIG)
    assert mixed.dtypes == docs.dtypes
    expected_ids = [(row.doc_id,) for row in allocations for _ in range(row.copies)]
    assert to_multiset(mixed.select("doc_id")) == to_multiset(expected_ids)


def test_allocation_respects_named_weights_and_seed(spark):
    rows = [
        (i, "one two", None, source) for i, source in enumerate(["a", "b", None] * 40)
    ]
    docs = documents(spark, rows)
    first, second = (
        allocate_copies(docs, MixConfig({"a": 3, None: 1}, 0.5, seed=seed))
        for seed in (1, 2)
    )
    totals = dict(first.groupBy("source").agg(F.sum("copies")).collect())
    assert totals == {"a": 45, "b": 0, None: 15}
    assert to_multiset(first) != to_multiset(second)


def test_copies_are_capped_at_max_repeats(spark):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert {
        row.copies for row in allocate_copies(docs, MixConfig((1,), 9.0, 3)).collect()
    } == {3}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weight"):
        allocate_copies(documents(spark, [(1, "a")]), MixConfig((1, -1)))
