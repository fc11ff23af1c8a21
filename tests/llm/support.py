"""Helpers for building test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The operators' internal column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key id_key text_key label size draw slice start copies target fingerprint root leader "
    "number range digest digests position dropped lines words word ids score guess fit fold found "
    "host path rule verdict length copy bar rank a.b"
).split()


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add non-orderable map columns whose names collide with the operators' internal columns."""
    map_column = create_map(lit("kept"), lit(1))
    return df.select(
        "*", *(map_column.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ro", "si", "tu", "va", "ze"),
):
    """Generate a text of `n_words` random words, each with one to four syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )
