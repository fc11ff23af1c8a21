"""Test that the distinct-word encoder and the decoder match the tokenizers library on full texts."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from perkwise.llm import bpe
from perkwise.llm.queries import load_tokenizer
from perkwise.llm.rows import document_key
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Symbols, whitespace variants, a special token, and letters added in recent Unicode versions.
FRAGMENTS = [
    *"ab Z9'.<|é中😀\u0301\0",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x85",
    "\xa0",
    " ",
    "\x1c",
]
FRAGMENTS += [
    "'s",
    "'LL",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "٣",
    "\U0001e290",
    "\ua7c0",
    "\u0378",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


@pytest.mark.parametrize("frequent_bytes", [0, 3_000, bpe.FREQUENT_WORD_BYTES])
def test_edge_case_texts_match_library_and_round_trip(
    shuffling_spark, tokenizer, library, monkeypatch, frequent_bytes
):
    monkeypatch.setattr(bpe, "FREQUENT_WORD_BYTES", frequent_bytes)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    texts += [
        None,
        "",
        " ",
        "x" * 30_000,
        "-" * 30_000,
        " " * 30_000,
        generate_text(1, 150_000),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "the same id"),
        (None, "no id"),
        (None, "nor"),
    ]
    docs = with_conflicting_columns(documents(shuffling_spark, rows))

    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, token_ids, struct.pack(f"<{len(token_ids)}I", *token_ids), text or "")
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    ]
    assert to_multiset(
        tokenizer.decode(with_conflicting_columns(tokenizer.encode(docs)))
    ) == to_multiset(expected)


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(100, 260), 50_256, 99_999], k=20) for _ in range(200)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 64])]
    encoded = spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>")
    texts = {row.doc_id: row.text for row in tokenizer.decode(encoded).collect()}
    expected = {
        i: library.decode(ids, skip_special_tokens=False)
        for i, ids in enumerate(id_sequences)
    }
    assert texts == {**expected, -1: "", -2: "a"}


def test_word_table_maps_words_to_token_ids(spark, tokenizer):
    words = spark.createDataFrame([(" the",), ("a",)], "word string")
    assert to_multiset(tokenizer.word_table(words)) == to_multiset(
        [(" the", [262]), ("a", [64])]
    )


def test_words_from_heavily_duplicated_texts_are_broadcast(spark, tokenizer):
    texts = [f"copied{letter}" for letter in "abcdefghijkl"]
    docs = documents(spark, enumerate(texts * 100))
    pretokenized = docs.select(*document_key(), tokenizer.words("text").alias("words"))
    assert (
        sorted(row.word for row in tokenizer._frequent_words(pretokenized).collect())
        == texts
    )


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
