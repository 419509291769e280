"""Helpers for tasks that process Arrow batches of whole texts."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024

_BYTES_PER_ROW = 64


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array into slices of about ``target_bytes`` to bound a task's memory usage.

    Individual values are never split, so a slice exceeds the target by at most its last value.
    """
    return slice_by_cost(
        pc.binary_length(values).fill_null(0).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def slice_by_cost(costs: np.ndarray, target_cost: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total cost of about ``target_cost`` each."""
    starts = run_starts(counts_to_offsets(costs)[:-1] // target_cost).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, in size-bounded slices."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[row_slice]) for row_slice in slice_by_bytes(batch))

    return arrow_udf(process_batches, return_type)(column)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain Spark broadcast pickles its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded words. A null text has no words.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``, so per-word values can
    be computed once per batch instead of once per occurrence.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading and trailing whitespace produces empty tokens.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = np.delete(codes, empty_indices)
        self.offsets = offsets - np.searchsorted(empty_indices, offsets)
        self.counts = np.diff(self.offsets)


def as_bytes(texts: pa.Array) -> Iterable[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed + second


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. An empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in ``keys``, or -1 if it is not found."""
    return (
        pc.index_in(queries, pa.array(keys)).fill_null(-1).to_numpy().astype(np.int64)
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
