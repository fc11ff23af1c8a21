"""Document key and Arrow batching helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, xxhash64

# Composite key derived from a document's id and text. Both columns are non-null and distinguish
# documents even when ids are missing or reused; duplicate rows have the same key.
DOCUMENT_KEY = ["id_key", "text_key"]


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        coalesce(col("doc_id").cast("bigint"), xxhash64("text")).alias("id_key"),
        xxhash64("text", isnull("doc_id")).alias("text_key"),
    ]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    is_group_start: Callable[[pa.RecordBatch], np.ndarray],
    min_rows: int = 1,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so that no group of consecutive rows spans two batches.

    `is_group_start` marks the first row of each group. Each batch is yielded with an array of its
    group offsets, ending with the batch length. Input is buffered to roughly `min_rows` rows.
    """
    buffer = []
    n_buffered = 0
    flush_threshold = min_rows
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= flush_threshold:
            rows = pa.concat_batches(buffer)
            offsets = np.flatnonzero(is_group_start(rows))
            if len(offsets) > 1:
                yield rows[: offsets[-1]], offsets
            buffer = [rows[offsets[-1] :]]
            n_buffered = n_buffered - offsets[-1]
            flush_threshold = max(min_rows, 2 * n_buffered)
    if n_buffered:
        rows = pa.concat_batches(buffer)
        yield rows, np.append(np.flatnonzero(is_group_start(rows)), n_buffered)
