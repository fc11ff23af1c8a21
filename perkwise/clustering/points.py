"""User feature vectors, with helpers to run NumPy aggregations and predictions in Spark tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from perkwise.clustering.matrices import as_matrix
from perkwise.operators.summaries import numeric_columns

# Above this many tasks, partial results are tree-reduced on the executors before collection.
MAX_COLLECTED_RESULTS = 64
_PICKLED_SCHEMA = "packed binary"

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """A batch of a few thousand users: id hashes, vectors and one label array per clustering."""

    hashes: np.ndarray
    vectors: np.ndarray
    labels: Sequence[np.ndarray]


class LinearTransform(Protocol):
    """A fitted transform that maps vectors into another feature space."""

    @property
    def output_columns(self) -> Sequence[str]: ...

    def apply(self, vectors: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True, eq=False)
class Points:
    """A DataFrame of users that tasks read as `Block`s. Evaluation is lazy until `aggregate`."""

    frame: DataFrame
    columns: tuple[str, ...]
    read: Callable[[Batches], Iterable[Block]]
    tasks: int

    @classmethod
    def of(
        cls,
        users: DataFrame,
        columns: Iterable[str] | None = None,
        labels: Sequence[str] = (),
    ) -> Points:
        """Build points from the non-null `columns` (default: all numeric) of materialized users.

        Each column in `labels` holds the integer cluster labels of one clustering.
        """
        columns = tuple(columns or numeric_columns(users, ("user_id", *labels)))
        feature_exprs = (f"double(`{name}`)" for name in columns)
        df = users.selectExpr("xxhash64(user_id)", *feature_exprs, *labels)
        n_features = len(columns)

        def read_blocks(batches: Batches) -> Iterator[Block]:
            for batch in filter(len, batches):
                hashes, *values = (column.to_numpy() for column in batch.columns)
                yield Block(
                    hashes.view(np.uint64),
                    np.array(values[:n_features]).T,
                    values[n_features:],
                )

        return cls(df, columns, read_blocks, df.rdd.getNumPartitions())

    def through(self, step: LinearTransform) -> Points:
        """Return the points with `step` applied to their vectors."""
        transformed = self._changed(
            lambda block: block._replace(vectors=step.apply(block.vectors))
        )
        return replace(transformed, columns=tuple(step.output_columns))

    def labelled(self, label: Callable[[np.ndarray], Sequence[np.ndarray]]) -> Points:
        """Relabel the points with `label`, which maps vectors to one array per clustering."""
        return self._changed(lambda block: block._replace(labels=label(block.vectors)))

    @contextmanager
    def cached(self) -> Iterator[Points]:
        """Persist the blocks on the executors for repeated passes; lost blocks are recomputed."""
        read_blocks = self.read
        blocks_df = self.frame.mapInArrow(
            lambda batches: _serialize(map(tuple, read_blocks(batches))),
            _PICKLED_SCHEMA,
        )
        try:
            yield replace(self, frame=blocks_df.persist(), read=_deserialize_blocks)
        finally:
            blocks_df.unpersist()

    def aggregate(
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T]
    ) -> T | None:
        """Summarize each block and merge the results in one pass. Return None for empty input."""
        read_blocks = self.read

        def merge_all(results: Iterable[T]) -> list[T]:
            results = iter(results)
            first = next(results, None)
            return [] if first is None else [reduce(merge, results, first)]

        partials_df = self.frame.mapInArrow(
            lambda batches: _serialize(merge_all(map(summarize, read_blocks(batches)))),
            _PICKLED_SCHEMA,
        )
        n_partitions = self.tasks
        while n_partitions > MAX_COLLECTED_RESULTS:
            n_partitions = math.ceil(n_partitions / MAX_COLLECTED_RESULTS)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                lambda batches: _serialize(merge_all(_deserialize(batches))),
                _PICKLED_SCHEMA,
            )
        return next(
            iter(merge_all(pickle.loads(row.packed) for row in partials_df.collect())),
            None,
        )

    def sum(self, summarize: Callable[[Block], T]) -> T | None:
        """Sum the per-block results, which may be numbers, arrays or nested lists of them."""
        return self.aggregate(summarize, _add)

    def _changed(self, transform_block: Callable[[Block], Block]) -> Points:
        read_blocks = self.read
        return replace(
            self, read=lambda batches: map(transform_block, read_blocks(batches))
        )


def assemble_vector(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return array(*columns).cast("array<double>")


def with_predictions(
    users: DataFrame,
    columns: Iterable[str],
    predict: Callable[[np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns of `schema`, which `predict` computes from a matrix of user vectors."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        return pa.record_batch(predict(as_matrix(vectors))).to_struct_array()

    predictions_df = users.withColumn(
        "_predicted", arrow_udf(predict_batch, schema)(assemble_vector(columns))
    )
    return predictions_df.select("*", "_predicted.*").drop("_predicted")


def _serialize(values: Iterable) -> Batches:
    return (
        pa.record_batch({"packed": [pickle.dumps(value, protocol=5)]})
        for value in values
    )


def _deserialize(batches: Batches) -> Iterator:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["packed"]
    )


def _deserialize_blocks(batches: Batches) -> Iterator[Block]:
    return (Block(*fields) for fields in _deserialize(batches))


def _add(left, right):
    if isinstance(left, list | tuple):
        return [_add(x, y) for x, y in zip(left, right, strict=True)]
    return left + right
