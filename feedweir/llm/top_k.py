"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is a term whose postings are the rows' weights in that dimension. Rows are
hash-partitioned into shards and queries into blocks, both of bounded size, and every shard is
cogrouped with every block. Nothing is broadcast or collected, and a task emits only k rows per
query. Within a task, MaxScore runs term-at-a-time over shard segments for a batch of queries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from feedweir.cluster import materialize_with_metrics, write_aside
from feedweir.llm.batches import concat_ranges
from feedweir.operators.ordered import top_n_per_group

_QUERIES_PER_BATCH = 256
_FIRST_SEGMENT, _LONGEST_SEGMENT = 64, 4096
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 16384,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller ``vec_id``. Rows with a null id, vector or component are dropped, and ids are
    deduplicated by keeping the minimum vector. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. If either input is empty, the result is empty.
    """
    corpus, n_shards = _materialize_vectors(corpus, shard_rows)
    queries, n_blocks = _materialize_vectors(queries, block_queries)

    def partition_and_replicate(
        df: DataFrame,
        hash_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        group_keys = {
            hash_col: pmod(F.hash("vec_id"), lit(n_partitions)),
            replica_col: explode(sequence(lit(0), lit(n_replicas - 1))),
        }
        return df.withColumns(group_keys).groupBy("shard", "block")

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard.sort_by("vec_id"), k, skip_own_id)

    candidates = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    merged = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return merged.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def find_pairs_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of every pair above its query's threshold.

    ``weights`` has one row per query and ``postings`` one row per term. A query's lowest-bound
    terms are non-essential as long as their combined upper bound does not exceed the threshold.
    Only essential postings are traversed. The rest are probed in descending order of upper bound,
    and only for candidates that could still exceed the threshold with the remaining terms.
    """
    upper_bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    )
    order = np.argsort(upper_bounds, axis=1, kind="stable")
    cum_bounds = np.cumsum(
        np.maximum(np.take_along_axis(upper_bounds, order, axis=1), 0), axis=1
    )
    n_non_essential = (cum_bounds <= thresholds[:, None]).sum(axis=1)
    cutoffs = thresholds[:, None] - np.hstack(
        [np.zeros_like(cum_bounds[:, :1]), cum_bounds]
    )

    is_essential = np.argsort(order, axis=1) >= n_non_essential[:, None]
    partial_scores = np.where(is_essential, weights, 0) @ postings
    query, row = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, n_non_essential[:, None], axis=1)
    )
    score = partial_scores[query, row]
    n_remaining = n_non_essential[query]

    matches = []
    while True:
        done = n_remaining == 0
        matches.append((query[done], row[done], score[done]))
        if done.all():
            return tuple(np.concatenate(column) for column in zip(*matches))
        n_remaining -= 1
        term = order[query, n_remaining]
        score += weights[query, term] * postings[term, row]
        active = np.flatnonzero(~done & (score > cutoffs[query, n_remaining]))
        query = query[active]
        row = row[active]
        score = score[active]
        n_remaining = n_remaining[active]


def _materialize_vectors(df: DataFrame, partition_size: int) -> tuple[DataFrame, int]:
    """Materialize valid vectors, deduplicated by id, and return them with their partition count."""
    valid_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = valid_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    materialized_df, metrics = materialize_with_metrics(
        deduped_df, write_aside, count=count("*")
    )
    return materialized_df, max(1, math.ceil(metrics["count"] / partition_size))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width, in a dtype that keeps sums exact."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    values = [column.flatten().to_numpy() for column in vectors]
    width = max(int(arr.max(initial=1)) for arr in lengths)
    score_bound = width * math.prod(
        np.abs(arr.astype(float)).max(initial=1) for arr in values
    )
    matrices = []
    for row_lengths, flat_values in zip(lengths, values):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
        matrices.append(matrix.astype(float if score_bound < 2**51 else object))
    return matrices


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    weights, vectors = _to_padded_matrices(query_block, shard)
    query_ids = query_block["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(weights), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        query, row, score = _top_k_rows(weights[batch], vectors, k + skip_own_id)
        matches.append(
            np.stack([query_ids[batch][query], row_ids[row], score.astype(np.int64)])
        )
    query_id, vec_id, score = np.concatenate(matches, axis=1)
    result = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return result.filter(query_id != vec_id) if skip_own_id else result


def _top_k_rows(
    weights: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and score of each query's top ``k`` rows.

    Rows are sorted by id, so a later row must strictly exceed the k-th score. Segments double in
    length because the thresholds rise quickly at first.
    """
    top_k = (np.empty(0, int), np.empty(0, int), np.empty(0, weights.dtype))
    thresholds = -1 - np.abs(weights).sum(axis=1) * np.abs(vectors).max(initial=0)
    start, length = 0, max(k, _FIRST_SEGMENT)
    while start < len(vectors):
        postings = np.ascontiguousarray(vectors[start : start + length].T)
        query, row, score = find_pairs_above_threshold(weights, postings, thresholds)
        candidates = (query, row + start, np.clip(score, _LONG.min, _LONG.max))
        query, row, score = map(np.concatenate, zip(top_k, candidates))
        start = start + postings.shape[1]
        length = min(2 * length, _LONGEST_SEGMENT)

        order = np.lexsort((row, -score, query))
        query_starts = np.searchsorted(query[order], np.arange(len(weights)))
        top_idx = order[
            concat_ranges(query_starts, np.full(len(weights), min(k, start)))
        ]
        top_k = (query[top_idx], row[top_idx], score[top_idx])
        thresholds = top_k[2].reshape(len(weights), -1)[:, -1]
    return top_k
