"""Allow or block URLs by host and path rules, stored in a memory-mapped index sorted by digest.

A rule is a host concatenated with a path, such as `example.com/en/`. Spark sorts the rules by
XXH64 digest into Arrow shards, which each executor fetches once and its workers memory-map, so a
large rule set uses no heap and is never joined with the pages. A URL is looked up by every host
suffix and path prefix whose length matches some rule. Each lookup binary-searches for the digest
and then compares the stored string, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    left,
    lit,
    pmod,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from perkwise.sources.filesystem import StagingFolder
from perkwise.workspace import materialize, get_shared_folder

ALLOW, BLOCK = "allow", "block"
# Shards are built one at a time, so this bounds the memory needed to build the index.
BYTES_PER_FILE = 2**26
# Every executor keeps a full copy of the index on local disk.
MAX_INDEX_BYTES = 2**35
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRules:
    """An index of URL rules, distributed to the executors of the session that built it.

    Attributes:
        files: the shard file names; a rule's shard is its digest modulo the number of files.
        host_depths: the distinct label counts of the rules' hosts.
        path_lengths: the distinct lengths of the rules' paths.
    """

    files: list[str]
    host_depths: list[int]
    path_lengths: list[int]

    @classmethod
    def of(cls, rules: DataFrame) -> UrlRules:
        """Build the index from rows of `host`, `path` and `verdict` (allow or block).

        A null path is treated as empty and matches every path. If a rule has both verdicts, block
        takes precedence. Rows without a host or with any other verdict are ignored.
        """
        valid = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        key_cols = _ascii_lower("host").alias("host"), coalesce("path", lit("")).alias(
            "path"
        )
        deduped = valid.groupBy(*key_cols).agg(
            F.max(col("verdict") == BLOCK).alias("blocks")
        )
        deduped = materialize(deduped.withColumn("rule", concat("host", "path")))
        index_bytes, depths, lengths = deduped.selectExpr(
            "coalesce(sum(octet_length(rule) + 13), 1)",
            "collect_set(array_size(split(host, '[.]')))",
            "collect_set(length(path))",
        ).first()
        if index_bytes > MAX_INDEX_BYTES:
            raise ValueError(
                f"The rules take over {MAX_INDEX_BYTES} bytes; apply them in parts."
            )

        spark = rules.sparkSession
        folder = StagingFolder(spark, get_shared_folder(spark))
        entries = deduped.select(xxhash64("rule").alias("digest"), "rule", "blocks")
        files = [
            f"{uuid.uuid4().hex}.arrow"
            for _ in range(math.ceil(index_bytes / BYTES_PER_FILE))
        ]
        for shard_id, name in enumerate(files):
            shard = entries.where(pmod("digest", len(files)) == shard_id).orderBy(
                "digest"
            )
            spark.sparkContext.addFile(
                folder.write(name, _serialize_entries(shard.toArrow()))
            )
        folder.remove_at_exit()
        return cls(files, sorted(depths), sorted(lengths))

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return `page_id`, `host`, `path`, matching `rule` and `verdict` for each row of `pages`.

        The host runs from the first `://` in `url` to the next `/`, `?` or `#`, with A-Z
        lowercased, and the path continues to `?` or `#`. Both are empty if the URL is null or has
        no `://`. A rule matches its host and all subdomains when its path is a prefix of the URL's
        path. The longest rule wins, with ties broken by the longer host. If no rule matches,
        `rule` is null and the verdict is `default`. Other columns are ignored.
        """
        url, pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
        host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
        parsed = pages.select(
            "page_id", _ascii_lower(host).alias("host"), path.alias("path")
        )
        files = self.files

        def match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = [_memory_map_entries(SparkFiles.get(name)) for name in files]
            for batch in batches:
                rules, blocks = _find_longest_matches(batch["keys"], shards)
                rows = batch.drop_columns("keys")
                yield rows.append_column("rule", rules).append_column("blocks", blocks)

        schema = f"{parsed.schema.toDDL()}, rule string, blocks boolean"
        matched = parsed.withColumn("keys", self._keys()).mapInArrow(
            match_rules, schema
        )
        verdict = (
            when(col("blocks"), BLOCK).when(~col("blocks"), ALLOW).otherwise(default)
        )
        return matched.withColumn("verdict", verdict).drop("blocks")

    def _keys(self) -> Column:
        """Build the lookup keys and their digests for `host` and `path`, shorter hosts first."""
        depths = lit(self.host_depths).cast("array<int>")
        lengths = lit(self.path_lengths).cast("array<int>")
        host_suffixes = transform(depths, lambda depth: _host_suffix("host", depth))
        prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
        keys = transform(
            array_distinct(host_suffixes),
            lambda host: transform(
                prefix_lengths, lambda n: concat(host, left("path", n))
            ),
        )
        return transform(
            flatten(keys),
            lambda x: struct(x.alias("rule"), xxhash64(x).alias("digest")),
        )


def find_rule_indices(
    entries: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> np.ndarray:
    """Return each rule's index in `entries`, which must be sorted by `digest`, or -1 if absent."""
    stored = entries["digest"].to_numpy()
    indices = np.full(len(digests), -1)
    pending = np.arange(len(digests))
    probes = np.searchsorted(stored, digests)
    while len(pending) and len(stored):
        is_hit = (probes < len(stored)) & (
            stored.take(probes, mode="clip") == digests[pending]
        )
        pending, probes = pending[is_hit], probes[is_hit]
        is_exact_match = np.asarray(
            pc.equal(entries["rule"].take(probes), rules.take(pending))
        )
        indices[pending[is_exact_match]] = probes[is_exact_match]
        pending = pending[~is_exact_match]
        probes = probes[~is_exact_match] + 1
    return indices


def _find_longest_matches(
    keys: pa.ListArray, shards: list[pa.RecordBatch]
) -> tuple[pa.Array, pa.Array]:
    """Return the longest matching rule and its block flag per key list, or nulls if none match."""
    rules, digests = keys.flatten().flatten()
    digests = digests.to_numpy()
    is_match, blocks = np.zeros((2, len(digests)), bool)
    for shard_id, entries in enumerate(shards):
        key_indices = np.flatnonzero(digests % len(shards) == shard_id)
        positions = find_rule_indices(
            entries, digests[key_indices], rules.take(key_indices)
        )
        is_match[key_indices] = positions >= 0
        blocks[key_indices[positions >= 0]] = entries["blocks"].take(
            positions[positions >= 0]
        )

    match_indices = np.flatnonzero(is_match)
    url_indices = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())[
        match_indices
    ]
    order = np.lexsort(
        [pc.utf8_length(rules.take(match_indices)).to_numpy(), url_indices]
    )
    longest = order[np.diff(url_indices[order], append=-1) != 0]
    best_indices = np.full(len(keys), -1)
    best_indices[url_indices[longest]] = match_indices[longest]
    best_indices = pa.array(best_indices, mask=best_indices < 0)
    return rules.take(best_indices), pa.array(blocks).take(best_indices)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _host_suffix(host_col: str, depth: Column) -> Column:
    return call_function("substring_index", col(host_col), lit("."), -depth)


def _serialize_entries(entries: pa.Table) -> bytes:
    batch = pa.record_batch(
        [column.combine_chunks() for column in entries.columns], entries.schema
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _memory_map_entries(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
