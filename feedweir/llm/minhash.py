"""Word shingles, MinHash signatures, and Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import numpy as np
import pyarrow as pa

from feedweir.llm.batches import (
    TokenizedTexts,
    combine_hashes,
    hashes,
    counts_to_offsets,
    slice_by_cost,
    concat_ranges,
)

_VALUES_PER_STEP = 32
_SHINGLES_IN_CACHE = 40_000
_GRID_SIZE = 4000
# A pruning step's false negative rate at the threshold can be up to this multiple of the posterior.
_POSTERIOR_MARGIN = 4


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ``shingle_size``-word shingle, and per-text offsets.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = TokenizedTexts(texts)
    padded_counts = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    starts = counts_to_offsets(padded_counts)
    word_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(starts[:-1], words.counts)] = hashes(words.vocabulary)[
        words.codes
    ]
    shingle_hashes = word_hashes[:-shingle_size]
    for shift in range(1, shingle_size):
        shingle_hashes = combine_hashes(
            shingle_hashes, word_hashes[shift : shift - shingle_size]
        )
    counts = np.maximum(padded_counts - shingle_size + 1, 0)
    return shingle_hashes[concat_ranges(starts[:-1], counts)], counts_to_offsets(counts)


class MinHashSketcher:
    """Build MinHash signatures of ``n_hashes`` values for LSH banding and candidate pruning.

    Uses the longest bands for which a pair at ``threshold`` shares no band with probability at
    most ``tolerance``. Pruning has its own false negative budget of the same size, split across
    its steps. Values are truncated to the fewest bytes that keep bands distinguishable, and the
    posterior accounts for the resulting collisions.
    """

    def __init__(self, threshold: float, tolerance: float, n_hashes: int):
        band_sizes = range(1, n_hashes + 1)
        valid_sizes = [
            r for r in band_sizes if (1 - threshold**r) ** (n_hashes // r) <= tolerance
        ]
        if not valid_sizes or not 0 < threshold <= 1:
            raise ValueError(
                f"{n_hashes} hashes cannot find the pairs at similarity {threshold}"
            )
        self._band_values = max(valid_sizes)
        self.n_bands = n_hashes // max(valid_sizes)
        self._type = np.dtype(
            "<u1"
            if max(valid_sizes) >= 6
            else "<u2" if max(valid_sizes) >= 3 else "<u4"
        )
        self.band_bytes = self._band_values * self._type.itemsize
        self._multipliers = (
            np.random.default_rng(0).integers(2**32, size=n_hashes, dtype="u4") | 1
        )
        steps = [*range(_VALUES_PER_STEP, n_hashes, _VALUES_PER_STEP), n_hashes]
        step_tolerance = tolerance / len(steps) / _POSTERIOR_MARGIN
        self.least_matches = {
            n: self._least_matches(n, threshold, step_tolerance) for n in steps
        }

    def signatures(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per text from the output of :func:`hash_shingles`.

        Texts with no shingles get an all-zero signature.
        """
        values = (shingle_hashes >> np.uint64(32)).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        ends = offsets[non_empty + 1]
        min_hashes = np.empty((len(self._multipliers), len(non_empty)), np.uint32)
        for chunk in slice_by_cost(ends - starts, _SHINGLES_IN_CACHE):
            chunk_values = values[starts[chunk][0] : ends[chunk][-1]]
            chunk_offsets = starts[chunk] - starts[chunk][0]
            for row, multiplier in zip(min_hashes, self._multipliers):
                row[chunk] = np.minimum.reduceat(
                    chunk_values * multiplier, chunk_offsets
                )
        signatures = np.zeros((len(offsets) - 1, len(self._multipliers)), self._type)
        signatures[non_empty] = min_hashes.T >> 1
        return signatures

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        """Deserialize packed signatures into a matrix."""
        return np.frombuffer(b"".join(packed), self._type).reshape(
            -1, len(self._multipliers)
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that pass pruning.

        Signatures are compared in steps so that pairs with too few matches are dropped early.
        """
        candidates = np.arange(len(left))
        matches = 0
        start = 0
        for end, min_matches in self.least_matches.items():
            values = signatures[:, start:end]
            matches = matches + np.count_nonzero(
                values[left[candidates]] == values[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming one exists."""
        equal = (left == right)[:, : self.n_bands * self._band_values]
        equal_by_position = (
            equal[:, i :: self._band_values] for i in range(self._band_values)
        )
        return np.logical_and.reduce(list(equal_by_position)).argmax(axis=1)

    def _least_matches(
        self, n_compared: int, threshold: float, tolerance: float
    ) -> int:
        """Return the minimum match count for which P(similarity >= threshold) >= ``tolerance``.

        The posterior assumes a uniform prior on the similarity.
        """
        edges = np.linspace(0, 1, _GRID_SIZE + 1)
        similarity = (edges[:-1] + edges[1:]) / 2
        match_prob = similarity + (1 - similarity) / 256.0**self._type.itemsize
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        weights = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = weights[:, edges[1:] >= threshold].sum(axis=1) / weights.sum(axis=1)
        return int(np.argmax(posterior >= tolerance))
