import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedweir.llm.bpe import BytePairCodec, decode, encode, tokenizer_file
from feedweir.llm.corpus import read_table
from feedweir.llm.queries import VOCABULARY_FILE, bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "'ll",
    "'S",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u0558",
    "aaa",
    "12",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_file(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))

    def encode_and_pack(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_and_pack


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)
def test_encoding_matches_tokenizers_library_and_round_trips(codec, expected_ids, text):
    assert codec.encode(text) == expected_ids(text)
    assert codec.decode([codec.encode(text)]) == [text]


def test_preserves_edge_case_long_and_duplicate_rows(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, "word " * 600_000]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = encode(
        with_conflicting_columns(make_documents(spark, rows), "ids", "n_tokens"), codec
    )
    actual = (
        decode(encoded_df, codec)
        .select("doc_id", "ids", "n_tokens", "decoded", "row")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (doc_id, expected_ids(text), len(expected_ids(text)) // 4, text or "", "extra")
        for doc_id, text in rows
    ]
    assert encode(make_numbered_documents(spark, []), codec).count() == 0


def test_decode_skips_unknown_ids_and_replaces_incomplete_characters(codec):
    truncated_ids = codec.encode("🙂")[:4]
    assert codec.decode([struct.pack("<I", 9_999_999) + truncated_ids, b""]) == [
        "\ufffd",
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_file("word_bpe_49k.json"))


def test_sample_digests_match_tokenizers_library(spark, corpus_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(bpe_round_trip(spark, corpus_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in documents
    ]
