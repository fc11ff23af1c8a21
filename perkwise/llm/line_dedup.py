"""Corpus-wide line deduplication with an index that supports incremental inserts and deletes.

Each line is normalized to a key by stripping ASCII whitespace and lowercasing A-Z, then hashed to
a 128-bit digest. A count table stores each key's exact document frequency, and a sharded cuckoo
filter stores the keys that have reached the threshold. Cleaning checks every line against the
filter and verifies only the few hits against the table. Texts are never modified in place, so
deleting documents restores exactly the lines that fall back below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from perkwise.llm.cuckoo import CuckooFilter
from perkwise.llm.rows import DOCUMENT_KEY, document_key
from perkwise.llm.texts import make_text_udf
from perkwise.operators.skew import HotKeys, salted_join
from perkwise.workspace import materialize

DIGEST_BYTES = 16
MEMBER_SCHEMA = "id_key bigint, text_key bigint, digests array<binary>"
COUNT_SCHEMA = "digest binary, n_docs bigint"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the common lines in a set of documents. Updates return a new index.

    Documents are identified by id and text: duplicate rows count once, while rows with the same or
    a null id count separately if their texts differ. A line counts once per document, and blank
    lines are ignored.

    Attributes:
        min_docs: minimum document frequency for a line to be considered common.
        members: each document's key and its distinct line digests.
        counts: signed deltas that sum to each digest's document frequency. An update only
            appends deltas for the affected lines; `save` compacts them.
        common: cuckoo filter of the common digests.
        n_common: number of common digests.
    """

    min_docs: int
    members: DataFrame
    counts: DataFrame
    common: CuckooFilter
    n_common: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int) -> LineIndex:
        """Create an empty index."""
        if min_docs < 1:
            raise ValueError("A line must be in at least one document to be common.")
        tables = (
            spark.createDataFrame([], x).limit(0) for x in (MEMBER_SCHEMA, COUNT_SCHEMA)
        )
        return cls(min_docs, *tables, CuckooFilter.with_room_for(spark, 0), 0)

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int) -> LineIndex:
        """Build an index from the given documents."""
        return cls.empty(docs.sparkSession, min_docs).insert(docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Insert documents keyed by `doc_id` and `text`, skipping those already indexed."""
        incoming = docs.select(*document_key(), _line_digests(_distinct_keys))
        incoming = incoming.dropDuplicates(DOCUMENT_KEY)
        added = materialize(incoming.join(self.members, DOCUMENT_KEY, "left_anti"))
        return replace(
            self._recounted(added, 1), members=self.members.unionByName(added)
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Delete documents by `doc_id`, ignoring null and unknown ids."""
        ids = materialize(docs.selectExpr("bigint(doc_id) AS id_key").distinct())
        removed = self.members.join(ids, "id_key", "left_semi")
        remaining = self.members.join(ids, "id_key", "left_anti")
        return replace(self._recounted(removed, -1), members=remaining)

    def review(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_lines`, `dropped` and `kept_text` for each row of `docs`.

        `dropped` lists the zero-based positions of common lines. A null or empty text counts as
        one empty line and is unchanged; a text with only common lines becomes empty. The
        documents need not be in the index. Other columns are ignored.
        """
        return self._review(docs, col("doc_id"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from `text` as in `review`, preserving all rows and columns."""
        payload = struct("*").withField("text", lit("")).alias("row")
        reviewed = self._review(docs, payload)
        rows = reviewed.select(
            col("row").withField("text", col("kept_text")).alias("row")
        )
        return rows.select("row.*")

    def save(self, path: str) -> None:
        """Write the index to a new directory that `load` can read in any later session."""
        self.members.write.parquet(f"{path}/members")
        _sum_doc_counts(self.counts).where("n_docs > 0").write.parquet(f"{path}/counts")
        self.common.shards.write.parquet(f"{path}/shards")
        sizes = [(self.min_docs, self.common.n_shards, self.n_common)]
        columns = ["min_docs", "n_shards", "n_common"]
        self.members.sparkSession.createDataFrame(sizes, columns).write.parquet(
            f"{path}/sizes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by `save`."""
        min_docs, n_shards, n_common = spark.read.parquet(f"{path}/sizes").first()
        members, counts, shards = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("members", "counts", "shards")
        )
        return cls(min_docs, members, counts, CuckooFilter(shards, n_shards), n_common)

    def _recounted(self, members: DataFrame, sign: int) -> LineIndex:
        """Apply count deltas for `members` and update the filter for keys crossing the threshold."""
        lines = members.select(explode("digests").alias("digest"))
        deltas = materialize(
            lines.groupBy("digest").agg((sign * count("*")).alias("n_docs"))
        )
        previous = _sum_doc_counts(self.counts.join(deltas, "digest", "left_semi"))
        joined = deltas.join(
            previous.withColumnRenamed("n_docs", "before"), "digest", "left"
        )
        old_count = coalesce("before", lit(0))
        crossed = (old_count >= self.min_docs) != (
            old_count + col("n_docs") >= self.min_docs
        )
        updates = materialize(
            joined.where(crossed).select(_filter_key(), lit(sign).alias("step"))
        )

        counts = self.counts.unionByName(deltas)
        n_common = self.n_common + sign * updates.count()
        common = self.common
        if n_common > common.capacity:
            common = CuckooFilter.with_room_for(counts.sparkSession, 2 * n_common)
            updates = self._common_digests(counts).select(
                _filter_key(), lit(1).alias("step")
            )
        return replace(
            self, counts=counts, common=common.changed(updates), n_common=n_common
        )

    def _common_digests(self, counts: DataFrame) -> DataFrame:
        return (
            _sum_doc_counts(counts)
            .where(col("n_docs") >= self.min_docs)
            .select("digest")
        )

    def _dropped_positions(self, docs: DataFrame) -> DataFrame:
        digests = docs.select(*document_key(), _line_digests(_keys))
        lines = digests.select(
            *DOCUMENT_KEY, posexplode("digests").alias("position", "digest")
        )
        lines = lines.where("digest IS NOT NULL").select("*", _filter_key())
        hits = materialize(self.common.screen(lines, spread_by="id_key").drop("key"))
        hit_counts = self.counts.join(
            hits.select("digest").distinct(), "digest", "left_semi"
        )
        hot_keys = HotKeys.find(hits.select("digest"), hits.count())
        confirmed = salted_join(
            hits,
            "digest",
            [self._common_digests(hit_counts)],
            hot_keys,
            "inner",
            "id_key",
        )
        positions = sort_array(collect_set("position")).alias("dropped")
        return confirmed.groupBy(DOCUMENT_KEY).agg(positions)

    def _review(self, docs: DataFrame, payload: Column) -> DataFrame:
        rows = docs.select(payload, *document_key(), "text")
        payload_col = rows.columns[0]
        joined = rows.join(
            materialize(self._dropped_positions(docs)), DOCUMENT_KEY, "left"
        )
        split_docs = joined.select(
            payload_col,
            split("text", "\n").alias("lines"),
            coalesce("dropped", array()).alias("dropped"),
        )
        kept_positions = array_except(
            sequence(lit(0), array_size("lines") - 1), "dropped"
        )
        return split_docs.select(
            payload_col,
            coalesce(array_size("lines"), lit(1)).alias("n_lines"),
            "dropped",
            array_join(
                transform(kept_positions, lambda i: col("lines")[i]), "\n"
            ).alias("kept_text"),
        )


def _keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _distinct_keys(text: bytes) -> list[bytes]:
    return [key for key in dict.fromkeys(_keys(text)) if key]


def _line_digests(extract_keys: Callable[[bytes], list[bytes]]) -> Column:
    """Build the `digests` column by hashing each text's line keys; empty keys map to null."""

    def hash_lines(texts: list[bytes]) -> pa.Array:
        doc_keys = map(extract_keys, texts)
        digests = [
            [sha256(k).digest()[:DIGEST_BYTES] if k else None for k in keys]
            for keys in doc_keys
        ]
        return pa.array(digests, pa.list_(pa.binary()))

    return make_text_udf(hash_lines, "array<binary>")("text").alias("digests")


def _filter_key() -> Column:
    return xxhash64("digest").alias("key")


def _sum_doc_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("digest").agg(F.sum("n_docs").alias("n_docs"))
