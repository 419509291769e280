import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from feedweir.llm.corpus import read_table
from feedweir.llm.plain_sql import NEAREST_VECTORS_SQL
from feedweir.llm.queries import nearest_vectors
from feedweir.llm.top_k import find_pairs_above_threshold, quantize, top_k_search
from tests.llm.support import run_duckdb, make_df, with_conflicting_columns
from tests.support import assert_df_equal, collect_sorted_rows

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force(queries, rows, k):
    def rank_neighbors(query_id, query):
        scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return sorted(hit for query in queries for hit in rank_neighbors(*query))


def test_pruning_keeps_all_pairs_above_threshold():
    rng = np.random.default_rng(1)
    weights = rng.integers(-9, 10, (40, 12))
    postings = rng.integers(-9, 10, (12, 500))
    thresholds = rng.integers(-50, 300, 40)
    query_indices, row_indices, pair_scores = find_pairs_above_threshold(
        weights, postings, thresholds
    )
    all_scores = weights @ postings
    assert sorted(zip(query_indices, row_indices)) == sorted(
        zip(*np.nonzero(all_scores > thresholds[:, None]))
    )
    assert (pair_scores == all_scores[query_indices, row_indices]).all()


def test_sharded_search_matches_brute_force_with_ties_and_skew(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(6)] if n % 3 else [1] * 6)
        for n in range(-50, 850)
    ]
    queries = [*rows[::29], (5000, [0] * 6), (5001, [-3]), (5002, [])]
    input_dfs = [make_df(spark, VECTOR_SCHEMA, vectors) for vectors in (queries, rows)]
    result_df = top_k_search(*input_dfs, k=5, shard_rows=300, block_queries=10)
    assert collect_sorted_rows(result_df) == brute_force(queries, rows, 5)


def test_handles_duplicate_ids_nulls_and_empty_input(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, [2**30 + 1, 2**30 + 3, 7]),
        (4, [2**30 + 5]),
    ]
    edge_case_rows = [(1, [1, 2]), (2, [9]), (None, [1]), (8, None), (9, [1, None])]
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, valid_rows + edge_case_rows),
        "shard",
        "block",
        "score",
        "rank",
    )
    assert collect_sorted_rows(top_k_search(df, df, k=5)) == brute_force(
        valid_rows, valid_rows, 5
    )
    assert top_k_search(df, df.limit(0), k=5).collect() == []
    assert top_k_search(df.limit(0), df, k=5).collect() == []


def test_score_saturates_on_int64_overflow(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    result_df = top_k_search(df.filter("vec_id = 1"), df, k=2)
    assert collect_sorted_rows(result_df, "rank", "score") == [
        (1, 2**63 - 1),
        (2, -(2**63)),
    ]


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf], [3e38]]
    df = make_df(spark, pa.schema({"x": pa.list_(pa.float32())}), zip(vectors))
    actual = [row[0] for row in df.select(quantize(col("x"), 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None, [2**63 - 1]]


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, corpus_dir):
    expected = run_duckdb(
        NEAREST_VECTORS_SQL, embeddings=read_table(spark, corpus_dir, "embeddings")
    )
    assert_df_equal(nearest_vectors(spark, corpus_dir), expected)
