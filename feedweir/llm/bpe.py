"""Byte-level byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file."""

import json
import os
import struct
import unicodedata
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from tokenizers import pre_tokenizers

from feedweir.llm.batches import broadcast, counts_to_offsets, map_slices

# Byte-level pre-tokenization splits a text into pieces. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32
_TOMBSTONE = -1


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


class BytePairCodec:
    """A BPE encoder and decoder for one vocabulary. Only the driver reads the tokenizer file.

    Token ids are packed as little-endian unsigned 32-bit integers, which training data loaders can
    memory-map directly.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        id_to_bytes = {n: bytes(map(alphabet.get, token)) for token, n in vocab.items()}
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._strings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {
            token["content"]: _pack_ids([token["id"]]) for token in spec["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids. Added tokens in the text map to their own ids."""
        if not any(token in text for token in self._added):
            return self._encode_plain(text)
        parts = self._added_pattern.split(text)
        return b"".join(
            self._added.get(part) or self._encode_plain(part) for part in parts
        )

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode each sequence of packed token ids to a string.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = np.frombuffer(b"".join(packed), "<u4")
        tokens = self._strings.take(pa.array(ids, mask=ids >= len(self._strings)))
        _, offsets, data = tokens.buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            counts_to_offsets([len(seq) // 4 for seq in packed])
        ]
        data = data.to_pybytes()
        return [data[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece, lowest rank first, breaking ties from left to right.

        Symbols are stored in a doubly linked list and candidate merges in a heap. Stale entries,
        whose symbols have since changed, are skipped, so merging n bytes takes O(n log n).
        """
        get_merge = self._merges.get
        # The trailing sentinel guards both ends: it is at index len(piece) and at index -1.
        symbols = [*map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        candidates = map(get_merge, zip(symbols, symbols[1:]))
        heap = [(*merge, pos) for pos, merge in enumerate(candidates) if merge]
        heapify(heap)
        while heap:
            rank, merged_id, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_merge((symbols[pos], symbols[second_pos])) != (rank, merged_id):
                continue
            symbols[pos], symbols[second_pos] = merged_id, _TOMBSTONE
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if merge := get_merge((symbols[left], merged_id)):
                heappush(heap, (*merge, left))
            if merge := get_merge((merged_id, symbols[right])):
                heappush(heap, (*merge, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _encode_plain(self, text: str) -> bytes:
        pieces = _PRETOKENIZE_PATTERN.findall(text)
        get_cached = self._known.get
        encoded = [get_cached(piece) or self._learn(piece) for piece in pieces]
        if all(encoded):
            return b"".join(encoded)
        # Whether a newly assigned character is a letter depends on the Unicode version, so fall
        # back to the tokenizers library to pre-tokenize such a text.
        splits = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return b"".join(
            _pack_ids(self.merge(text[a:b].encode())) for _, (a, b) in splits
        )

    def _learn(self, piece: str) -> bytes | None:
        """Encode and cache a piece, within cache limits. Return None on an unassigned character."""
        if not piece.isprintable() and "Cn" in map(unicodedata.category, piece):
            return None
        packed = _pack_ids(self.merge(piece.encode()))
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self._known) >= _MAX_CACHE_ENTRIES:
                self._known.clear()
            self._known[piece] = packed
        return packed


def encode(
    docs_df: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding the packed ``ids`` and their count, ``n_tokens``.

    ``and_decode`` also adds the round-tripped text as ``decoded``, in the same task. Null text is
    treated as empty. All rows are preserved, including duplicates, and existing columns with these
    names are overwritten. There is no shuffle, and only the vocabulary is broadcast.
    """
    codec_bc = broadcast(docs_df.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        packed = [codec_bc.value.encode(text) for text in texts.to_pylist()]
        decoded = codec_bc.value.decode(packed) if and_decode else [None] * len(packed)
        fields = [pa.array(packed, pa.binary()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    result = map_slices(encode_batch, _valid_text(), "ids binary, decoded string")
    new_cols = {
        "ids": result["ids"],
        "n_tokens": (octet_length(result["ids"]) / 4).cast("bigint"),
    }
    return docs_df.withColumns(
        new_cols | ({"decoded": result["decoded"]} if and_decode else {})
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column. Null is treated as an empty sequence."""
    codec_bc = broadcast(df.sparkSession, codec)

    def decode_batch(packed: pa.Array) -> pa.Array:
        return pa.array(
            codec_bc.value.decode(packed.fill_null(b"").to_pylist()), pa.string()
        )

    return df.withColumn("decoded", map_slices(decode_batch, col("ids"), "string"))


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    kind = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if kind != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affix or dropout"
        )
