"""Test the corpus queries and stages on sample tables, edge-case rows and empty tables."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from perkwise.llm import queries, stages, statements
from perkwise.llm.fingerprints import fingerprint_documents, phrase_signatures
from perkwise.sources.filesystem import list_child_names
from perkwise.workspace import materialize, get_shared_folder
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "pages", "embeddings")
STAGES = [
    stages.keep_known_languages,
    stages.drop_common_lines,
    stages.keep_one_of_near_duplicates,
    stages.mix_to_weights,
    stages.tokenize,
]


@pytest.fixture(scope="module")
def sample_docs(sample_tables):
    return {
        x["doc_id"]: x
        for x in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def empty_tables(sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.common_line_removal, statements.COMMON_LINE_REMOVAL_SQL),
        (queries.best_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        assert to_multiset(query(spark, sample_tables)) == to_multiset(
            connection.sql(statement).fetchall()
        )


def test_language_accuracy_on_held_out_set(spark, sample_tables, sample_docs):
    rows = queries.document_languages(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == sample_docs[row.doc_id]["lang"] for row in held_out])
        > 0.95
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark, large_sample_tables):
    scores = queries.toxicity_scores(spark, large_sample_tables).where("held_out")
    labelled = scores.join(
        queries.read_table(spark, large_sample_tables, "labels"), "doc_id"
    )
    counts = to_multiset(labelled.select("toxic", "predicted"))
    assert counts[1, 1] > 9 * counts[1, 0] and counts[1, 1] > 9 * counts[0, 1]


def test_token_digests_match_reference_tokenizer(spark, sample_tables, sample_docs):
    tokenizer = Tokenizer.from_str(queries.load_tokenizer().definition)
    expected = []
    for doc_id, doc in sample_docs.items():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert to_multiset(queries.token_round_trip(spark, sample_tables)) == to_multiset(
        expected
    )


def test_detects_license_lines_without_false_positives(
    spark, sample_tables, sample_docs
):
    matches = queries.license_matches(spark, sample_tables).dropna().collect()
    markers = "icense", "All rights reserved"
    expected = {
        i for i, doc in sample_docs.items() if any(x in doc["text"] for x in markers)
    }
    assert expected and {row.doc_id for row in matches} == expected


def test_mixing_plan_has_no_python_operators(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables, "documents")
    mixed = stages.mix_to_weights(spark, docs, sample_tables)
    for result in (queries.source_mixture(spark, sample_tables), mixed):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.source_mixture,
        queries.simhash_components,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.common_line_removal,
        queries.token_round_trip,
        queries.license_matches,
        queries.best_inner_products,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert not query(spark, empty_tables).collect()


def test_empty_input_produces_no_fingerprints(spark):
    docs = documents(spark, [])
    assert (
        not fingerprint_documents(docs).collect()
        and not phrase_signatures(docs).collect()
    )


def test_stages_handle_empty_input_and_leave_no_temp_files(spark, empty_tables):
    initial_count = len(list_child_names(spark, get_shared_folder(spark)))
    named_stages = [(stage.__name__, stage) for stage in STAGES]
    assert not stages.run_stages(spark, named_stages, empty_tables).collect()
    assert len(
        list_child_names(spark, get_shared_folder(spark))
    ) == initial_count + len(STAGES)


def test_each_stage_transforms_edge_case_rows(shuffling_spark):
    clean_rows = [(i, generate_text(i, 80), "xx", "abc"[i % 3]) for i in range(30)]
    rows = [(i, f"Ka lo mi\n{text}", *rest) for i, text, *rest in clean_rows]
    rows += [
        rows[0],
        (40, rows[1][1].upper()),
        (41, None, "xx"),
        (42, "", "xx"),
        (43, "1 + 2"),
    ]
    rows += [(None, generate_text(50, 80)), (44, generate_text(51, 60_000))]
    docs = with_conflicting_columns(documents(shuffling_spark, rows))
    results = [docs]
    for stage in STAGES:
        results.append(materialize(stage(shuffling_spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    _, filtered, cleaned, deduplicated, mixed, tokenized = (
        to_multiset(x.select("doc_id", "text")) for x in results
    )
    assert filtered == to_multiset(
        row[:2] for row in rows if row[0] not in (41, 42, 43)
    )
    assert cleaned == to_multiset(
        (i, text.split("\n")[-1]) for i, text in filtered.elements()
    )
    assert results[2].where("n_chars != length(text)").isEmpty()
    assert deduplicated == to_multiset(row[:2] for row in clean_rows + rows[-2:])
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    assert tokenized == mixed
