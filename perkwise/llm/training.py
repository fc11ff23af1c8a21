"""Shared classifier utilities: bounded sampling of labelled texts and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)

from perkwise.llm.rows import DOCUMENT_KEY, document_key
from perkwise.operators.ranking import with_running_total
from perkwise.workspace import materialize

# Minimum cost per text, so that a byte budget also bounds the number of texts.
MIN_BYTES_CHARGED = 256
MAX_LABELS = 512


def sample_training_texts(
    docs: DataFrame,
    label_col: str,
    bytes_per_label: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample distinct, untruncated texts for each label in hash order, up to a byte budget.

    Sampling uses only hashes and lengths, so only the selected texts are shuffled and the result
    is independent of partitioning. Empty texts and null labels are excluded. Texts larger than
    an eighth of the budget are considered last.

    Args:
        label_col: the target column, from `labels` (joined on `doc_id`) if given, else from `docs`.
        bytes_per_label: the byte budget, which only the last text of a label may exceed.

    Returns:
        A DataFrame with `label` and `text` columns.
    """
    metadata_cols = [*document_key(), octet_length("text").alias("size")]
    target = col(label_col).alias("label")
    if labels is None:
        candidates = docs.select(*metadata_cols, target)
    else:
        candidates = docs.select("doc_id", *metadata_cols).join(
            labels.select("doc_id", target), "doc_id"
        )
    grouped = candidates.where("label IS NOT NULL AND size > 0").groupBy(
        "label", "text_key", "size"
    )
    sampled_keys = _sample_within_budget(
        materialize(grouped.agg(F.min("id_key").alias("id_key"))), bytes_per_label
    )
    sample = docs.select(*document_key(), "text").join(
        broadcast(sampled_keys), DOCUMENT_KEY
    )
    return materialize(sample.select("label", "text").distinct())


def _sample_within_budget(candidates: DataFrame, budget: int) -> DataFrame:
    """Sample at most `budget / MIN_BYTES_CHARGED` rows per label, for up to `MAX_LABELS` labels."""
    counts = candidates.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    if not counts:
        return candidates
    # Downsample first, so the sort sees only about twice as many texts as a label's budget allows.
    target_rows = 2 * budget / MIN_BYTES_CHARGED + 32
    fractions = create_map(
        *(lit(x) for label, n in counts for x in (label, target_rows / n))
    )
    normalized_hash = col("text_key") / 2.0**64 + 0.5
    downsampled = candidates.where(normalized_hash <= fractions[col("label")])
    sort_key = struct("label", (col("size") > budget / 8).alias("is_long"), "text_key")
    cost = greatest("size", lit(MIN_BYTES_CHARGED))
    with_cost = downsampled.withColumns({"turn": sort_key, "charge": cost})
    totals = materialize(with_running_total(with_cost, "turn", "charge", "total"))
    offsets = totals.groupBy("label").agg(expr("min(total - charge) AS start"))
    return totals.join(broadcast(offsets), "label").where(
        expr("total - charge - start") < budget
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
