"""Task-local data structures for a distributed probabilistic suffix tree.

Hot contexts, which are too frequent for a single shard, are replicated to every task, and their
next-token counts are sharded. Each subtree below them is stored entirely in one shard, including
both its contexts and its counts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedweir.llm.batches import (
    TokenizedTexts,
    combine_hashes,
    factorize,
    hashes,
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
    run_starts,
)

ROOT = 0

# End-of-text marker. Within a context, it marks the start of a text.
_END_TOKEN = np.uint64(0xE7037ED1A0B428DB)
# Padding for history positions before the start of a text.
_NULL_TOKEN = np.uint64(0)


class Tokens:
    """A batch of texts flattened to token hashes: ASCII-lowercased words, then an end token."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.ascii_lower(texts))
        self.vocabulary = np.append(hashes(words.vocabulary), _END_TOKEN)
        self.codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        self.hashes = self.vocabulary[self.codes]
        self.counts = words.counts + 1
        self.offsets = counts_to_offsets(self.counts)
        self._places = concat_ranges(np.zeros_like(self.counts), self.counts)

    def extend(
        self, idx: np.ndarray, contexts: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Extend the contexts at positions ``idx`` to ``depth``, where there is enough history.

        Returns the remaining positions, their original contexts and their extended contexts.
        """
        has_history = self._places[idx] >= depth - 1
        idx = idx[has_history]
        contexts = contexts[has_history]
        return idx, contexts, combine_hashes(contexts, self.hashes[idx - depth])

    def history(
        self, symbols: np.ndarray, idx: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return the ``depth`` symbols preceding each position in ``idx``, most recent first."""
        text_positions = self._places[idx]
        return [
            np.where(
                text_positions >= lag - 1,
                symbols.take(idx - lag, mode="wrap"),
                _NULL_TOKEN,
            )
            for lag in range(1, depth + 1)
        ]

    def frequent_contexts(
        self, max_depth: int, min_support: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield contexts with their suffixes and counts, one batch per depth.

        Contexts longer than one token need a relative frequency of at least ``min_support``.
        """
        n_tokens = len(self.hashes)
        idx = np.arange(n_tokens)
        contexts = np.zeros(n_tokens, np.uint64)
        suffixes = contexts
        for depth in range(max(max_depth, 1) + 1):
            if depth:
                idx, suffixes, contexts = self.extend(idx, contexts, depth)
            distinct, codes = factorize(contexts)
            counts = np.bincount(codes)
            suffix = np.zeros_like(distinct)
            suffix[codes] = suffixes
            is_frequent = counts >= (min_support * n_tokens if depth > 1 else 0)
            columns = {
                "depth": np.full(len(distinct), depth, np.int32),
                "context": distinct.view(np.int64),
                "suffix": suffix.view(np.int64),
                "seen": counts,
            }
            yield pa.record_batch(columns).filter(is_frequent)
            idx = idx[is_frequent[codes]]
            contexts = contexts[is_frequent[codes]]


class ContextTree:
    """Tree of hot contexts, indexed in depth order. A node's parent omits its oldest token.

    Fitting populates ``totals`` and ``types``, the total and distinct counts of tokens following
    each context, and ``retained``, a mask of the nodes that are model states. The ``frequent``
    tokens get ids starting at 1, and ``overall`` holds their counts indexed by id.
    """

    def __init__(
        self, hot: pa.Table, frequent: pa.Table, discount: float, strength: float
    ):
        self.discount, self.strength = discount, strength
        frequent = frequent.sort_by([("seen", "descending"), ("context", "ascending")])
        self._vocabulary = frequent["context"].to_numpy().view(np.uint64)
        self.overall = np.append(0, frequent["seen"].to_numpy())
        self._levels = [np.zeros(1, np.uint64)]
        parents = [np.zeros(1, np.int64)]
        branches = [np.zeros(1, np.int64)]
        for depth in range(1, max(hot["depth"].to_pylist() + [1]) + 1):
            level = hot.filter(pc.field("depth") == depth).sort_by("context")
            parent_idx = lookup_indices(
                self._levels[-1], level["suffix"].to_numpy().view(np.uint64)
            )
            contexts = level["context"].to_numpy()[parent_idx >= 0]
            parent_idx = parent_idx[parent_idx >= 0]
            offset = len(self)
            parents.append(parent_idx + offset - len(self._levels[-1]))
            branches.append(
                branches[-1][parent_idx]
                if depth > 1
                else offset + np.arange(len(parent_idx))
            )
            self._levels.append(contexts.view(np.uint64))
        self.parents = np.concatenate(parents)
        self._branches = np.concatenate(branches)
        self.depths = np.arange(len(self._levels)).repeat([*map(len, self._levels)])
        self.totals, self.types = np.zeros((2, len(self)), np.int64)
        self.retained = np.ones(len(self), bool)

    def __len__(self) -> int:
        return sum(map(len, self._levels))

    @property
    def frequent(self) -> range:
        return range(1, len(self.overall))

    def retain(self, passed: np.ndarray) -> None:
        """Retain the contexts that passed the pruning tests, along with all their suffixes."""
        self.retained = passed.copy()
        for _ in self._levels:
            self.retained[self.parents[self.retained]] = True
        self.retained[ROOT] = True

    def retained_suffixes(self, states: np.ndarray) -> np.ndarray:
        """Return the longest retained suffix of each node in ``states``."""
        nodes = np.arange(len(self))
        for _ in self._levels:
            nodes = np.where(self.retained[nodes], nodes, self.parents[nodes])
        return nodes[states]

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the node of the longest hot context preceding each position."""
        states = np.full(len(tokens.hashes), ROOT)
        idx = np.arange(len(states))
        contexts = np.zeros(len(states), np.uint64)
        offset = 1
        for depth, level in enumerate(self._levels[1:], 1):
            idx, _, contexts = tokens.extend(idx, contexts, depth)
            level_idx = lookup_indices(level, contexts)
            is_hot = level_idx >= 0
            idx, contexts = idx[is_hot], contexts[is_hot]
            states[idx] = offset + level_idx[is_hot]
            offset += len(level)
        return states

    def symbols(self, tokens: Tokens) -> np.ndarray:
        """Encode frequent tokens as their ids and all other tokens as their hashes."""
        token_ids = (lookup_indices(self._vocabulary, tokens.vocabulary) + 1).astype(
            np.uint64
        )
        return np.where(token_ids > 0, token_ids, tokens.vocabulary)[tokens.codes]

    def is_frequent(self, symbols: np.ndarray) -> np.ndarray:
        return symbols <= len(self.frequent)

    def shard_keys(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return shard keys that co-locate all counts needed for one prediction.

        A rare token has a single key. A frequent token is salted with the preceding token to
        reduce skew; its root count is stored in the tree.
        """
        branches = self._branches[states] * self.is_frequent(symbols)
        return combine_hashes(symbols, branches.astype(np.uint64))

    def subtrees(self, states: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
        """Return the key of each position's shortest non-hot context, or 0 if all are hot."""
        keys = contexts = np.zeros(len(states), np.uint64)
        depths = self.depths[states]
        for depth, symbols in enumerate(history):
            contexts = combine_hashes(contexts, symbols)
            keys = np.where(
                (depths == depth) & (symbols != _NULL_TOKEN), contexts, keys
            )
        return keys

    def smoothed(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        left_out: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol's discounted probability in a state, and the state's backoff weight."""
        counts = counts - left_out
        total_mass = totals - left_out + self.strength
        backoff_mass = self.strength + self.discount * (
            types - left_out * (counts == 0)
        )
        return (
            np.maximum(counts - self.discount, 0) / total_mass,
            backoff_mass / total_mass,
        )

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities at the root. Unknown tokens have a count of 0."""
        return (counts + 1) / (self.totals[ROOT] + self.types[ROOT] + 1)


class Counts:
    """Counts of each symbol following each hot context, for the symbols in one shard."""

    def __init__(
        self,
        tree: ContextTree,
        symbols: np.ndarray,
        states: np.ndarray,
        counts: np.ndarray,
    ):
        self._tree = tree
        self._symbols, codes = factorize(symbols)
        keys = codes * len(tree) + states
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        self._keys = keys[order[starts]]
        self.counts = np.add.reduceat(counts[order], starts)
        self.symbols = symbols[order[starts]]
        self.states = states[order[starts]]

    @property
    def columns(self) -> list[np.ndarray]:
        return [self.symbols, self.states, self.counts]

    def with_suffixes(self) -> "Counts":
        """Return the counts with each entry rolled up to every suffix of its context."""
        layers = [self.columns]
        while (non_root := layers[-1][1] != ROOT).any():
            symbols, states, counts = (column[non_root] for column in layers[-1])
            layers.append([symbols, self._tree.parents[states], counts])
        return Counts(self._tree, *map(np.concatenate, zip(*layers)))

    def predict(
        self, symbols: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's smoothed probability in its state, and its total training count.

        A state subtracts ``discount`` from each count, adds ``strength`` to the freed mass, and
        redistributes that mass using its parent's distribution. ``left_out=1`` gives leave-one-out
        estimates by first removing the predicted occurrence from the counts.
        """
        tree = self._tree
        codes = lookup_indices(self._symbols, symbols)
        probability = np.zeros(len(symbols))
        weight = np.ones(len(symbols))
        idx = np.arange(len(symbols))
        while (non_root := states != ROOT).any():
            idx, states = idx[non_root], states[non_root]
            counts = self._count(codes[idx], states)
            state_prob, backoff = tree.smoothed(
                counts, tree.totals[states], tree.types[states], left_out
            )
            probability[idx] += weight[idx] * state_prob
            weight[idx] *= backoff
            states = tree.parents[states]
        root_counts = np.append(self.counts[self.states == ROOT], 0)[codes]
        is_frequent = tree.is_frequent(symbols)
        root_counts[is_frequent] = tree.overall[symbols[is_frequent]]
        return probability + weight * tree.base(root_counts - left_out), root_counts

    def _count(self, codes: np.ndarray, states: np.ndarray) -> np.ndarray:
        keys = codes * len(self._tree) + states
        if not len(self._keys):
            return np.zeros_like(keys)
        idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[idx] == keys, self.counts[idx], 0)


class Subtrees:
    """One shard's states below the hot contexts. Input counts must be contiguous per context."""

    def __init__(
        self,
        tree: ContextTree,
        contexts: np.ndarray,
        symbols: np.ndarray,
        counts: np.ndarray,
    ):
        starts = run_starts(contexts)
        self._tree = tree
        self._contexts = pd.Index(contexts[starts])
        self._totals = np.add.reduceat(counts, starts)
        self._types = np.diff(starts, append=len(contexts))
        self._entries = pd.Index(combine_hashes(contexts, symbols))
        self._counts = np.append(counts, 0)

    def predict(
        self, symbols: np.ndarray, history: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each symbol's subtree probability, and the backoff weight for its hot state."""
        probability = np.zeros(len(symbols))
        weight = np.ones(len(symbols))
        contexts = np.zeros(len(symbols), np.uint64)
        for preceding in history:
            contexts = combine_hashes(contexts, preceding)
            idx = np.flatnonzero(preceding != _NULL_TOKEN)
            state_idx = self._contexts.get_indexer(contexts[idx])
            idx = idx[state_idx >= 0]
            state_idx = state_idx[state_idx >= 0]
            counts = self._counts[
                self._entries.get_indexer(combine_hashes(contexts[idx], symbols[idx]))
            ]
            state_prob, backoff = self._tree.smoothed(
                counts, self._totals[state_idx], self._types[state_idx]
            )
            probability[idx] = state_prob + backoff * probability[idx]
            weight[idx] *= backoff
        return [probability, weight]


class StateFilter:
    """Single-hash Bloom filter of sharded states. Allows false positives but no false negatives."""

    _SLOT_BITS, _PIECE_BITS = 26, 20

    def __init__(self) -> None:
        shape = (2 ** (self._SLOT_BITS - self._PIECE_BITS), 2**self._PIECE_BITS // 8)
        self.pieces = np.zeros(shape, np.uint8)

    @classmethod
    def piece_of(cls, contexts: np.ndarray) -> np.ndarray:
        return cls._slots(contexts) >> cls._PIECE_BITS

    def add(self, contexts: np.ndarray) -> None:
        slots = self._slots(contexts)
        np.bitwise_or.at(
            self.pieces.reshape(-1), slots >> 3, (1 << (slots & 7)).astype(np.uint8)
        )

    def trim(self, history: list[np.ndarray], hot_depths: np.ndarray) -> None:
        """Null out each history in place from the first context that is definitely not a state."""
        idx = np.arange(len(hot_depths))
        contexts = np.zeros(len(hot_depths), np.uint64)
        for depth, preceding in enumerate(history, 1):
            symbols = preceding[idx]
            contexts = combine_hashes(contexts, symbols)
            slots = self._slots(contexts)
            is_set = self.pieces.take(slots >> 3) >> (slots & 7).astype(np.uint8) & 1
            candidates = np.flatnonzero(is_set | (hot_depths[idx] >= depth))
            idx = idx[candidates]
            contexts = contexts[candidates]
            preceding.fill(_NULL_TOKEN)
            preceding[idx] = symbols[candidates]

    @classmethod
    def _slots(cls, contexts: np.ndarray) -> np.ndarray:
        return (
            combine_hashes(contexts, np.uint64(0)) >> np.uint64(64 - cls._SLOT_BITS)
        ).view(np.int64)


def grow_subtrees(
    tree: ContextTree,
    token_columns: list[np.ndarray],
    min_count: int,
    min_divergence: float,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow subtrees, retaining the contexts that meet both thresholds and all their suffixes.

    ``token_columns`` must cover every training token in these subtrees. It holds the leave-one-out
    probability in the hot state, that state, the symbol and its history. Returns the columns for
    :class:`Subtrees`, and the hot contexts that are suffixes of its states.
    """
    parent_prob, states, symbols, *history = token_columns
    parent_prob = parent_prob.copy()
    hot_depths = tree.depths[states]
    levels = []
    contexts = np.zeros(len(symbols), np.uint64)
    active = np.ones(len(symbols), bool)
    for depth, preceding in enumerate(history, 1):
        contexts = combine_hashes(contexts, preceding)
        idx = np.flatnonzero(active & (hot_depths < depth) & (preceding != _NULL_TOKEN))
        keys, codes = factorize(contexts[idx])
        totals = np.bincount(codes)
        active[idx] = meets_min_count = totals[codes] >= min_count
        idx = idx[meets_min_count]
        codes = codes[meets_min_count]

        _, entry_codes = factorize(combine_hashes(contexts[idx], symbols[idx]))
        counts = np.bincount(entry_codes)
        example_idx = np.zeros_like(counts)
        example_idx[entry_codes] = np.arange(len(idx))
        context_idx = codes[example_idx]
        example_idx = idx[example_idx]
        prob, backoff = tree.smoothed(
            counts,
            totals[context_idx],
            np.bincount(context_idx)[context_idx],
            left_out=1,
        )
        prob += backoff * parent_prob[example_idx]
        divergences = np.bincount(
            context_idx, counts * np.log(prob / parent_prob[example_idx])
        )
        parent_prob[idx] = prob[entry_codes]
        columns = [keys[context_idx], symbols[example_idx], counts]
        levels.append((idx, codes, divergences >= min_divergence, context_idx, columns))

    has_retained_context = np.zeros(len(symbols), bool)
    retained_columns = []
    for idx, codes, passed, context_idx, columns in reversed(levels):
        passed[codes[has_retained_context[idx]]] = True
        has_retained_context[idx] = passed[codes]
        order = np.flatnonzero(passed[context_idx])
        order = order[np.argsort(context_idx[order])]
        retained_columns.append([column[order] for column in columns])
    return [*map(np.concatenate, zip(*retained_columns))], np.unique(
        states[has_retained_context]
    )
