"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lower, lpad, sha2

from perkwise.llm.bpe import ByteBpe
from perkwise.llm.language import LanguageModel
from perkwise.llm.license_templates import standard_templates
from perkwise.llm.licenses import scan_licenses
from perkwise.llm.line_dedup import LineIndex
from perkwise.llm.mixing import MixConfig, allocate_copies
from perkwise.llm.search import quantize, top_inner_products
from perkwise.llm.simhash import near_duplicates
from perkwise.llm.toxicity import ToxicityModel
from perkwise.llm.url_filter import ALLOW, BLOCK, UrlRules

SOURCE_MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
COMMON_LINE_DOCS = 10
TOKENIZER_FILE = "byte_bpe_50k.json"
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, tables, "documents")
    predictions = LanguageModel.fit(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    allocated = allocate_copies(read_table(spark, tables, "documents"), SOURCE_MIX)
    size_exprs = "size", "source_size", "target", "size * copies AS taken"
    return allocated.selectExpr("doc_id", *size_exprs, "source", "copies")


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    docs = read_table(spark, tables, "documents")
    components = near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~is_held_out())
    scored = ToxicityModel.fit(docs, labels).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "margin"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return UrlRules.of(rules).judge(read_table(spark, tables, "pages"))


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its cleaned text."""
    docs = read_table(spark, tables, "documents")
    reviewed = LineIndex.of(docs, COMMON_LINE_DOCS).review(docs)
    return reviewed.selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(array_size(dropped)) AS n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    decoded = tokenizer.decode(tokenizer.encode(read_table(spark, tables, "documents")))
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Find all standard license texts and notices in each document, with coverage and span."""
    return scan_licenses(
        read_table(spark, tables, "documents"), standard_templates(spark)
    )


def best_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for every fiftieth embedding."""
    vector = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, tables, "embeddings").select("vec_id", vector)
    query_vectors = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(query_vectors, vectors, NUM_NEIGHBOURS)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named Parquet table from the `tables` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the classifiers' 25% test split; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the corpus tokenizer from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return ByteBpe.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
