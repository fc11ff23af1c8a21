"""Corpus preprocessing: language filtering, line and near-duplicate removal, source mixing, BPE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkwise.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_common_lines),
    ("simhash_near_dedup", stages.keep_one_of_near_duplicates),
    ("source_mixing", stages.mix_to_weights),
    ("bpe_tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the retained documents' token ids."""
    return stages.run_stages(spark, STAGES, sf_dir)
