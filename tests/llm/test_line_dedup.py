"""Test that the line index matches a full recount after document insertions and deletions."""

import random
from collections import Counter

import numpy as np
import pytest

from perkwise.llm import cuckoo
from perkwise.llm.line_dedup import LineIndex
from tests.llm.support import to_multiset, documents, with_conflicting_columns


def key_of(line):
    return line.encode().strip().lower()


def reference_review(rows, indexed_rows, min_docs):
    """Compute the expected `LineIndex.review` output for `rows`, given an index of `indexed_rows`."""
    keys_per_doc = (
        set(map(key_of, (text or "").split("\n"))) for _, text in set(indexed_rows)
    )
    doc_counts = Counter(key for keys in keys_per_doc for key in keys if key)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i for i, line in enumerate(lines) if doc_counts[key_of(line)] >= min_docs
        ]
        cleaned_text = "\n".join(
            line for line in lines if doc_counts[key_of(line)] < min_docs
        )
        results.append((doc_id, len(lines), dropped_indices, text and cleaned_text))
    return to_multiset(results)


def make_random_rows(ids):
    rng = random.Random(ids[0])
    return [(i, "\n".join(f"line {rng.randrange(150)}" for _ in range(8))) for i in ids]


@pytest.mark.parametrize("broadcast_bytes", [0, cuckoo.MAX_BROADCAST_BYTES])
def test_handles_edge_case_documents(shuffling_spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(cuckoo, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        "Menu\nown\n\n",
        " MENU\t\r\n \nÉ",
        "menu\nmenu",
        "é\n\n",
        "é\n\xa0menu",
        None,
        "",
    ]
    texts += ["twice\ntwice\ntwice", "\n".join(f"menu\n{i}" for i in range(30_000))]
    rows = [
        *enumerate(texts),
        *[(7, texts[7])] * 3,
        (None, "own\nmenu"),
        (None, "own\nx"),
    ]
    docs = with_conflicting_columns(documents(shuffling_spark, rows))
    index = LineIndex.of(docs, 3)
    expected = reference_review(rows, rows, 3)
    assert to_multiset(index.review(docs)) == expected

    cleaned = index.clean(docs)
    assert cleaned.dtypes == docs.dtypes
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        (row[0], row[3]) for row in expected.elements()
    )


def test_insertions_are_reversed_by_deletions(spark, tmp_path):
    old_rows = make_random_rows(range(40))
    new_rows = make_random_rows(range(40, 80))
    docs = documents(spark, old_rows + new_rows)
    initial = LineIndex.of(documents(spark, old_rows), 4)
    initial.insert(documents(spark, new_rows + old_rows[:5])).save(
        str(tmp_path / "index")
    )
    after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert to_multiset(after_insert.review(docs)) == reference_review(
        old_rows + new_rows, old_rows + new_rows, 4
    )

    after_delete = after_insert.delete(
        documents(spark, [*new_rows, *new_rows, (999, ""), (None, "")])
    )
    assert to_multiset(after_delete.review(docs)) == reference_review(
        old_rows + new_rows, old_rows, 4
    )
    tags = [
        np.frombuffer(index.common.shards.first().tags, "<u2")
        for index in (initial, after_insert, after_delete)
    ]
    assert [np.count_nonzero(x) for x in tags] == [
        initial.n_common,
        after_insert.n_common,
        initial.n_common,
    ]
    assert (
        sorted(tags[0]) == sorted(tags[2]) and initial.n_common < after_insert.n_common
    )


def test_undersized_filter_grows_and_false_positives_drop_no_lines(spark, monkeypatch):
    for name, value in {
        "BUCKETS": 4,
        "SHARD_BYTES": 4 * cuckoo.SLOTS_PER_BUCKET * 2,
        "TAG_VALUES": 3,
    }.items():
        monkeypatch.setattr(cuckoo, name, value)
    old_rows = make_random_rows(range(20))
    new_rows = make_random_rows(range(20, 90))
    docs = documents(spark, old_rows + new_rows)
    index = (
        LineIndex.of(documents(spark, old_rows), 4)
        .insert(docs)
        .delete(documents(spark, old_rows))
    )
    assert index.common.n_shards > 4
    assert to_multiset(index.review(docs)) == reference_review(
        old_rows + new_rows, new_rows, 4
    )


def test_shard_at_max_load_supports_lookup_and_deletion():
    n_keys = int(cuckoo.MAX_LOAD_FACTOR * cuckoo.BUCKETS * cuckoo.SLOTS_PER_BUCKET)
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, n_keys)
    shard = cuckoo.Shard()
    for key in keys.tolist():
        shard.insert(key)
    for key in keys[::2].tolist():
        shard.delete(key)
    is_present = cuckoo._contains(np.array([shard.buckets]), shard.stash, 0, keys)
    assert is_present[1::2].all() and is_present[::2].mean() < 1e-3 and not shard.stash
