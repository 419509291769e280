import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedweir.llm import jaccard_join
from feedweir.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from feedweir.llm.minhash import MinHashSketcher, hash_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    make_prose,
    with_conflicting_columns,
    make_words,
)
from tests.support import collect_sorted_rows


def brute_force(texts, threshold=0.8):
    def get_shingles(text):
        tokens = (text or "").encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = list(map(get_shingles, texts))
    degrees = [0] * len(texts)
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (overlap := len(shingle_sets[a] & shingle_sets[b])) and overlap / len(
            shingle_sets[a] | shingle_sets[b]
        ) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees))


def apply_random_edits(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"new{seed}"
    return " ".join(edited_words)


def make_mixed_corpus():
    base_words = make_words("base", 200)
    chain_words = [f"w{n}" for n in range(400)]
    shared_prefix = make_prose("shared", 70)
    variants = [apply_random_edits(base_words, seed, seed % 7) for seed in range(90)]
    chain = [" ".join(chain_words[i : i + 104]) for i in range(0, 250, 10)]
    threshold_texts = [
        " ".join(f"e{n}" for n in range(length)) for length in (104, 84, 67)
    ]
    prefixed_texts = [
        f"{shared_prefix} {make_prose(seed, 10 + seed)}" for seed in range(40)
    ]
    texts = [
        *variants,
        *variants[:9],
        *chain,
        *threshold_texts,
        *prefixed_texts,
        *EDGE_CASE_TEXTS * 2,
        " one\n",
        "One",
    ]
    random.Random(4).shuffle(texts)
    return texts


def test_small_blocks_without_broadcast_find_each_pair_exactly_once(spark, as_if_large):
    settings = JoinSettings(block_texts=8, block_shingles=1000)
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, make_mixed_corpus()), settings
    )
    assert collect_sorted_rows(clusters_df) == brute_force(make_mixed_corpus())


def test_deduplication_keeps_one_document_per_cluster_when_clusters_exceed_block_size(
    spark,
):
    settings = JoinSettings(block_texts=8, block_shingles=1000)
    deduplicated_df = drop_near_duplicates(
        make_numbered_documents(spark, make_mixed_corpus()), settings
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force(make_mixed_corpus())}
    )


def test_matches_brute_force_with_custom_threshold_and_long_shared_prefix(spark):
    prefix = make_prose("long", 60_000)
    texts = [
        *make_mixed_corpus(),
        prefix,
        f"{prefix} {make_prose(1, 3000)}",
        f"{prefix} {make_prose(2, 70_000)}",
    ]
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, texts), JoinSettings(threshold=0.6)
    )
    assert collect_sorted_rows(clusters_df) == brute_force(texts, 0.6)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    sketcher = MinHashSketcher(0.8, 3e-6, 256)
    count = 1000
    texts = [
        " ".join(f"{n}.{w}" for w in range(size))
        for size in (104, 84, 49)
        for n in range(count)
    ]
    signatures = sketcher.signatures(*hash_shingles(pa.array(texts), 5))
    base_indices = np.arange(count)
    similarity = (signatures[base_indices] == signatures[base_indices + count]).mean(
        axis=1
    )
    assert (similarity.mean(), similarity.std()) == pytest.approx(
        (0.8, 0.025), abs=0.003
    )
    assert (
        len(sketcher.survivors(signatures, base_indices, base_indices + count)) == count
    )
    assert (
        len(sketcher.survivors(signatures, base_indices, base_indices + 2 * count)) == 0
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (5, make_prose(1)),
        (3, make_prose(1) + " more"),
        *[(7, make_prose(2))] * 3,
        (7, make_prose(3)),
    ]
    rows += [(8, None), (9, None), (None, make_prose(1)), (None, make_prose(4))]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "id", "content", "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for doc_id, _ in collect_sorted_rows(deduplicated_df, "doc_id", "id")
    ] == [None, None, 3, 7, 8, 9]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_numbered_documents(spark, [])).collect() == []


def test_large_cluster_deduplication_scales_linearly_and_follows_transitive_matches(
    spark, monkeypatch
):
    def mutate_words(words, *positions):
        return [f"{word}*" if i in positions else word for i, word in enumerate(words)]

    cluster = [[*make_words("family", 200), f"copy{n}"] for n in range(2000)]
    # Each text in the chain is similar only to its neighbours; the outlier has no matches.
    chain = [mutate_words(cluster[77], *range(5, 5 + 20 * n, 5)) for n in range(1, 5)]
    outlier = mutate_words(cluster[0], *range(100, 160, 10))
    docs_df = make_numbered_documents(
        spark, map(" ".join, [chain.pop(), *cluster, *chain, outlier])
    )

    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.selectExpr("sum(size(pairs)) / 2").first()[0] or 0)
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [
        (0,),
        (2004,),
    ]
    assert sum(pair_counts) < 100 * len(cluster)
