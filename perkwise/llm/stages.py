"""Corpus operators as pipeline stages, each taking a session, documents and a table directory.

Documents have `doc_id`, `text`, `lang`, `source` and `n_chars`. Every stage except `tokenize`
preserves the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from perkwise.llm import queries
from perkwise.llm.language import LanguageModel
from perkwise.llm.line_dedup import LineIndex
from perkwise.llm.mixing import mix_sources
from perkwise.llm.simhash import drop_near_duplicates
from perkwise.workspace import materialize_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Filter to documents written in one or more of the languages in the `lang` column.

    Drops texts that are null, have no letters or mostly do not match these languages. Remaining
    rows are unchanged. Documents with a null `lang` are classified like any others.
    """
    return LanguageModel.fit(docs).keep_recognized(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines shared by many documents from each text and recompute `n_chars`.

    All rows are kept, even if their text becomes empty. Null texts remain null.
    """
    cleaned = LineIndex.of(docs, queries.COMMON_LINE_DOCS).clean(docs)
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate component; texts with no words share a component."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Resample to the target source weights, emitting each document up to twice with its own id."""
    return mix_sources(docs, queries.SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and decoded `text` per row, including duplicates."""
    tokenizer = queries.load_tokenizer()
    decoded = tokenizer.decode(tokenizer.encode(docs))
    n_tokens = array_size("token_ids").cast("bigint").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "token_ids", "text")


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], tables: str
) -> DataFrame:
    """Run the named stages in order on the documents table in the `tables` directory.

    Each result is checkpointed as Parquet in the shared directory, so executor loss never reruns
    an earlier stage. A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = queries.read_table(spark, tables, "documents")
    for _, stage in stages:
        docs = materialize_result(spark, stage, spark, docs, tables)
    return docs
