"""Byte-level BPE using a lookup table of distinct words, so each word is tokenized only once.

Spark splits the texts into words and encodes each distinct word once. Two joins then map the token
ids back to word positions. The most frequent words, up to a fixed byte limit, are broadcast so that
hot keys are never shuffled; the rest use a shuffle join. Raw text is not shuffled: each document is
reduced to compressed frequent-word indices before it is joined to its rare words. Decoding joins
each token id to its vocabulary entry.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from perkwise.llm.rows import DOCUMENT_KEY, document_key, rebatch_by_group
from perkwise.operators.ranking import with_global_row_number
from perkwise.workspace import materialize, materialize_result

# Broadcast size limit for frequent words. Each costs its text, one id per byte, and ENTRY_BYTES.
FREQUENT_WORD_BYTES = 2**26
ENTRY_BYTES = 48
# Sample one in N documents to find frequent words. This only affects a word's join strategy.
COUNT_SAMPLE_INTERVAL = 5
# Number of words or token ids per row in a broadcast join.
CHUNK_SIZE = 16
MAX_VOCABULARY = 2**21
SPLICE_BATCH_SIZE = 128
# Characters with the Unicode White_Space property, for use in a regex character class.
WHITESPACE_CHARS = r"\x20\t-\r\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, defined by a JSON string in the `tokenizers` library format."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> ByteBpe:
        """Load a tokenizer file. It must use GPT-2-style pre-tokenization and no normalizer."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = "single_word", "lstrip", "rstrip"
        is_supported = (
            config["model"]["type"] == "BPE"
            and len(config["model"]["vocab"]) <= MAX_VOCABULARY
            and not (config["normalizer"] or config["model"].get("dropout"))
            and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            == ("ByteLevel", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[option] for token in config["added_tokens"] for option in options
            )
        )
        if not is_supported:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        return cls(definition)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `token_ids` for each input row, even with duplicate or null doc ids.

        Null or empty text yields no tokens. No tokens are added and there is no truncation or
        padding. Special token strings are encoded as those tokens. Other columns are ignored.
        """
        doc_words = docs.select(
            "doc_id", *document_key(), self.words("text").alias("words")
        )
        frequent_words = self._frequent_words(doc_words)
        word_indices = broadcast(
            frequent_words.selectExpr("word", "int(number) + 1 AS number")
        )
        rare_ids = materialize_result(
            docs.sparkSession, self._rare_ids, doc_words, word_indices
        )

        chunks, col_pairs = _join_elements(doc_words, "words", word_indices)
        indices = [
            expr(f"if(isnull({word}), 0, coalesce({index}, -1))")
            for word, index in col_pairs
        ]
        chunks = chunks.select(
            "doc_id", *DOCUMENT_KEY, "strip", array(indices).alias("numbers")
        )
        schema = chunks.drop("strip").withColumn("numbers", lit(b"")).schema
        packed = chunks.mapInArrow(_pack_word_indices, schema).join(
            rare_ids, DOCUMENT_KEY, "left"
        )
        frequent_ids = (
            frequent_words.select("number", "ids").toArrow().sort_by("number")["ids"]
        )
        return _splice_token_ids(
            packed.select("doc_id", "numbers", "rare"), frequent_ids
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id`, `token_ids` and the decoded `text` for each input row.

        The ids are also returned as `packed_ids`, the little-endian 32-bit format that training
        jobs read. Null ids are dropped, unknown ids produce no text, invalid UTF-8 is replaced with
        U+FFFD, and a null array is treated as empty. Other columns are ignored.
        """
        vocab = broadcast(
            materialize(encoded.sparkSession.createDataFrame(self._pieces()))
        )
        doc_tokens = encoded.select("doc_id", col("token_ids").cast("array<int>"))
        chunks, col_pairs = _join_elements(doc_tokens, "token_ids", vocab)
        ids = array([token_id for token_id, _ in col_pairs]).alias("ids")
        text = concat(*(coalesce(piece, lit(b"")) for _, piece in col_pairs)).alias(
            "text"
        )
        schema = (
            f"{doc_tokens.schema.toNullable().toDDL()}, packed_ids binary, text string"
        )
        return chunks.select("doc_id", "strip", ids, text).mapInArrow(
            _concat_chunks, schema
        )

    def words(self, text: Column | str) -> Column:
        """Pre-tokenize text into words, such that no token spans a word boundary.

        The JVM may recognize fewer Unicode characters than the tokenizer. A word containing an
        unrecognized character extends to the next whitespace, and the tokenizer splits it further.
        """
        special_tokens = [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]
        escaped = [
            "".join(rf"\x{{{ord(c):X}}}" for c in s)
            for s in sorted(special_tokens, key=len)[::-1]
        ]
        special = "|".join(escaped) or "(?!)"
        symbols = rf"(?:(?!{special})[^{WHITESPACE_CHARS}\p{{L}}\p{{N}}\p{{Cn}}])++"
        unassigned = rf"\p{{Cn}}(?:(?!{special})[^{WHITESPACE_CHARS}])*+"
        word = rf" ?(?:(?:\p{{L}}++|\p{{N}}++|{symbols})(?:{unassigned})?|{unassigned})"
        whitespace = rf"[{WHITESPACE_CHARS}]+(?=[{WHITESPACE_CHARS}]|{special}|\z)|[{WHITESPACE_CHARS}]+"
        # The second alternative is a fast path for the common case: a space followed by letters.
        pattern = rf"{special}| \p{{L}}++(?!\p{{Cn}})|'(?:[stmd]|re|ve|ll)|{word}|{whitespace}"
        return regexp_extract_all(text, lit(pattern), 0)

    def word_table(self, words: DataFrame) -> DataFrame:
        """Add a column of token `ids` to a DataFrame of distinct `word` values."""
        definition = self.definition

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Spark allocates one core per task, so disable the tokenizer's own threading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            for batch in batches:
                batch_words = batch["word"].to_pylist()
                encodings = tokenizer.encode_batch_fast(
                    batch_words, add_special_tokens=False
                )
                ids = pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )
                yield batch.append_column("ids", ids)

        return words.mapInArrow(encode_words, f"{words.schema.toDDL()}, ids array<int>")

    def _frequent_words(self, doc_words: DataFrame) -> DataFrame:
        """Encode the top words that fit the broadcast limit, with frequency rank as `number`."""
        # Sample by id as well as text; otherwise a large duplicate group would usually be missed.
        sample = doc_words.where(xxhash64(*DOCUMENT_KEY) % COUNT_SAMPLE_INTERVAL == 0)
        counts = _explode_words(sample).groupBy("word").agg(count("*").alias("uses"))
        word_counts = materialize(counts, release_shuffles=True)
        top_words = word_counts.where(
            col("uses") >= _compute_frequency_cutoff(word_counts)
        )
        return materialize(
            self.word_table(with_global_row_number(top_words, desc("uses"), "word"))
        )

    def _rare_ids(self, doc_words: DataFrame, frequent_words: DataFrame) -> DataFrame:
        """Collect the token ids of each document's rare words into `rare`, ordered by position."""
        words = materialize(
            _explode_words(doc_words).join(frequent_words, "word", "left_anti")
        )
        lookup = materialize(
            self.word_table(words.select("word").distinct()), release_shuffles=True
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        return (
            words.join(lookup, "word")
            .groupBy(DOCUMENT_KEY)
            .agg(ordered_ids.alias("rare"))
        )

    def _pieces(self) -> pa.Table:
        """Map each token `id` to its bytes. The vocabulary stores unprintable bytes from U+0100."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unprintable = [byte for byte in range(0x100) if byte not in printable]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        config = json.loads(self.definition)
        pieces = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for piece, token_id in config["model"]["vocab"].items():
            if token_id not in pieces:
                pieces[token_id] = piece.translate(byte_decoder).encode("latin-1")
        return pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )


def _explode_words(doc_words: DataFrame) -> DataFrame:
    # Without `outer`, Spark would split every text a second time to filter out empty arrays.
    words = doc_words.select(
        *DOCUMENT_KEY, posexplode_outer("words").alias("position", "word")
    )
    return words.where("word IS NOT NULL")


def _compute_frequency_cutoff(word_counts: DataFrame) -> float:
    """Return the lowest count threshold at which the selected words fit `FREQUENT_WORD_BYTES`."""
    size = F.sum(5 * octet_length("word") + ENTRY_BYTES)
    buckets = (
        word_counts.groupBy(floor(16 * log2("uses"))).agg(F.min("uses"), size).collect()
    )
    cutoff, total_bytes = float("inf"), 0
    for _, min_count, bucket_bytes in sorted(buckets, reverse=True):
        if (total_bytes := total_bytes + bucket_bytes) <= FREQUENT_WORD_BYTES:
            cutoff = min_count
    return cutoff


def _join_elements(
    rows: DataFrame, array_col: str, lookup: DataFrame
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Left-join each array element to a broadcast key-value lookup table.

    Regrouping a row costs far more than joining it, so arrays are split into chunks of `CHUNK_SIZE`
    elements. Each chunk is one row, indexed by `strip`, and is joined once per element. Returns the
    chunks (at least one per input row) and the (element, value) column name pairs.
    """
    last_index = greatest(array_size(array_col) - 1, lit(0))
    starts = posexplode_outer(sequence(lit(0), last_index, lit(CHUNK_SIZE))).alias(
        "strip", "start"
    )
    col_pairs = [(f"element_{i}", f"value_{i}") for i in range(CHUNK_SIZE)]
    elements = (
        f"get({array_col}, start + {i}) AS element_{i}" for i in range(CHUNK_SIZE)
    )
    chunks = rows.select("*", starts).selectExpr(
        *rows.drop(array_col).columns, "strip", *elements
    )
    for element_col, value_col in col_pairs:
        chunks = chunks.join(lookup.toDF(element_col, value_col), element_col, "left")
    return chunks, col_pairs


def _is_document_start(rows: pa.RecordBatch) -> np.ndarray:
    """Flag each document's first chunk, relying on broadcast joins to preserve row order."""
    chunk_indices = rows["strip"].to_numpy()
    if ((np.diff(chunk_indices, prepend=-1) != 1) & (chunk_indices != 0)).any():
        raise RuntimeError(
            "The rows of a document were reordered on their way through a join."
        )
    return chunk_indices == 0


def _pack_word_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each document's word indices into one row; 0 marks padding and -1 a rare word."""
    for rows, offsets in rebatch_by_group(batches, _is_document_start):
        # Split into byte planes for better compression, since high-order bytes are mostly equal.
        planes = (
            rows["numbers"]
            .flatten()
            .to_numpy()
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        packed = [
            zlib.compress(planes[:, start:end].tobytes(), 1)
            for start, end in pairwise(CHUNK_SIZE * offsets)
        ]
        doc_keys = rows.select(["doc_id", *DOCUMENT_KEY]).take(offsets[:-1])
        yield doc_keys.append_column("numbers", pa.array(packed, pa.binary()))


def _splice_token_ids(docs: DataFrame, frequent_ids: pa.ChunkedArray) -> DataFrame:
    """Map the packed word indices in `numbers` to token ids, filling gaps from `rare` in order."""
    lookup = pa.concat_arrays([pa.array([[]], frequent_ids.type), *frequent_ids.chunks])

    def splice_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        planes = [
            np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
            for packed in rows["numbers"].to_pylist()
        ]
        indices = np.ascontiguousarray(np.hstack(planes).T).view("<i4").ravel()
        is_rare = indices < 0
        positions = np.where(
            is_rare, len(indices) - 1 + np.cumsum(is_rare), np.arange(len(indices))
        )
        id_arrays = [
            lookup.take(np.maximum(indices, 0)),
            rows["rare"].flatten().cast(lookup.type),
        ]
        word_tokens = pa.concat_arrays(id_arrays).take(positions)
        offsets = word_tokens.offsets.take(
            np.cumsum([0, *(plane.shape[1] for plane in planes)])
        )
        token_ids = pa.ListArray.from_arrays(offsets, word_tokens.values)
        return pa.record_batch({"doc_id": rows["doc_id"], "token_ids": token_ids})

    def splice_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SPLICE_BATCH_SIZE):
                yield splice_batch(batch.slice(start, SPLICE_BATCH_SIZE))

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids array<int>"
    return docs.mapInArrow(splice_partition, schema)


def _concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, _is_document_start):
        text_chunks = pa.ListArray.from_arrays(offsets, rows["text"])
        texts = pc.binary_join(
            text_chunks, pa.scalar(b"", rows["text"].type)
        ).to_pylist()
        ids = rows["ids"].flatten()
        counts = np.asarray(ids.is_valid()).reshape(-1, CHUNK_SIZE).sum(axis=1)
        id_offsets = np.append(0, np.cumsum(counts))[offsets]
        ids = ids.drop_null().to_numpy().astype("<i4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(offsets[:-1]),
                "token_ids": pa.ListArray.from_arrays(id_offsets, ids),
                "packed_ids": [
                    ids[start:end].tobytes() for start, end in pairwise(id_offsets)
                ],
                "text": pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                ),
            }
        )
