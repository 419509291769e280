"""Count greedy longest-match WordPiece tokens in linear time, without materializing the tokens.

Uses the LinMaxMatch automaton (Song, Salcianu, Song, Dopson and Zhou, 2021), storing only the
number of failure pops for each failure link.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedweir.llm.batches import (
    TokenizedTexts,
    as_bytes,
    broadcast,
    map_slices,
    segment_sums,
)
from feedweir.llm.bpe import byte_alphabet

WORD_START = b" "

_ROOT, _NOWHERE = 0, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a vocabulary file, prefixing word-initial pieces with a space.

    The file is either a WordPiece list with one piece per line and a ``##`` continuation prefix, or
    a ``tokenizer.json`` with a WordPiece or byte-level BPE vocabulary.
    """
    text = Path(path).read_text(encoding="utf-8")
    model = (
        json.loads(text)["model"]
        if path.endswith(".json")
        else {"vocab": text.split("\n")}
    )
    if model.get("type") == "BPE":
        if model.get("end_of_word_suffix"):
            raise ValueError("Pieces that mark the ends of words are not supported")
        alphabet = byte_alphabet()
        return [bytes(map(alphabet.get, piece)) for piece in model["vocab"]]
    prefix = (model.get("continuing_subword_prefix") or "##").encode()
    pieces = (piece.encode() for piece in model["vocab"] if piece)
    return [
        p[len(prefix) :] if p.startswith(prefix) and p != prefix else WORD_START + p
        for p in pieces
    ]


class WordPieceCounter:
    """Counts word pieces using a vocabulary trie with failure links.

    ``_popped[node]`` is the number of pieces greedy matching removes from the front of the node's
    string until the remaining suffix is in the trie. ``_failure[node]`` is that suffix's node.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        self._edges = {
            n << 8 | b: child
            for n, edges in enumerate(children)
            for b, child in edges.items()
        }
        self._failure = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._popped[node] = (
                        children[fallback][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching fails."""
        get_child = self._edges.get
        failure = self._failure
        popped = self._popped
        node, n_pieces = _ROOT, 0
        for byte in WORD_START + word:
            while not (child := get_child(node << 8 | byte)):
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _ROOT:
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _ROOT else 0


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns computed over the full ``text``.

    Words are split on ASCII whitespace and have no length limit. An unmatched word counts as one
    unknown token. Null or empty text gives counts of 0. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. No shuffle is needed, and
    only the trie is broadcast.
    """
    counter_bc = broadcast(docs.sparkSession, counter)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        vocab_piece_counts = np.fromiter(
            map(counter_bc.value.count, as_bytes(words.vocabulary)), np.int64
        )
        piece_counts = vocab_piece_counts[words.codes]
        n_unknown = segment_sums(piece_counts == 0, words.offsets)
        counts = [
            words.counts,
            segment_sums(piece_counts, words.offsets) + n_unknown,
            n_unknown,
        ]
        return pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)

    counts_col = map_slices(
        count_batch, col("text"), ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    return docs.withColumns({name: counts_col[name] for name in _COUNT_COLUMNS})
