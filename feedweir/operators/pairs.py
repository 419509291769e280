"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Generating the pairs of a small basket has a bounded cost per item. For a very large basket, such as
a walk-in customer's, the cost would be quadratic. Those items are instead matched on combinations
of the large baskets that contain them, which pairs only items that share enough baskets. This
follows the size-aware overlap join of Deng, Tao and Li (SIGMOD 2018).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from feedweir.cluster import materialize, shuffle_partitions, write_aside
from feedweir.operators.joins import Lookup, join_lookups
from feedweir.operators.records import union_sources

_TILE_SIZE = 256


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = 48,
    max_list_length: int = 64,
) -> DataFrame:
    """Return item pairs ``a < b`` whose co-occurrence count ``both`` is at least ``min_baskets``.

    ``basket_items`` must be materialized, with one row per ``basket`` and ``item``. The result also
    includes each item's basket count, ``a_baskets`` and ``b_baskets``. ``size_threshold`` and
    ``max_list_length`` select between exact algorithms and never change the result.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = Lookup(item_counts.filter(col("baskets") >= min_baskets), "item")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = Lookup(basket_sizes.filter(col("size") > size_threshold), "basket")

    basket_items = frequent_items.join(basket_items, "left_semi", stored=True)
    if large_baskets.count:
        items_with_size = write_aside(large_baskets.join(basket_items, stored=True))
        pair_counts = _count_pairs_by_basket_size(
            items_with_size, min_baskets, max_list_length
        )
    else:
        pair_counts = (
            _generate_item_pairs(basket_items)
            .groupBy("a", "b")
            .agg(count("*").alias("both"))
        )

    lookups = [
        frequent_items.renamed(item=side, baskets=f"{side}_baskets")
        for side in ("a", "b")
    ]
    pair_counts = write_aside(pair_counts.filter(col("both") >= min_baskets))
    pairs = join_lookups(pair_counts, lookups, "inner", stored=True)
    return pairs.select("a", "b", "both", "a_baskets", "b_baskets")


def _generate_item_pairs(basket_items: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit each pair ``a < b`` once per shared basket, with both items' ``passthrough_cols``."""
    extra_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("a", "b")
        for name in passthrough_cols
    ]
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list(struct("item", *passthrough_cols))).alias("items"))
        .selectExpr("items", "posexplode(items) AS (position, a)")
        .selectExpr("a", "explode(slice(items, position + 2, size(items))) AS b")
        .selectExpr("a.item AS a", "b.item AS b", *extra_exprs)
    )


def _count_pairs_by_basket_size(
    df: DataFrame, min_baskets: int, max_list_length: int
) -> DataFrame:
    """Count all pairs that may reach ``min_baskets``. ``size`` is null for small baskets.

    An inverted index lists each item's large baskets, and items that share a basket combination
    become candidate pairs. If that costs more than pairing an item with everything in its baskets,
    or its list exceeds ``max_list_length``, the item is flagged ``common`` and paired directly.

    Most small-basket pairs are too infrequent to keep. Basket lists are joined to the items before
    pairing, so these pairs are shuffled once and never materialized.
    """
    small_df = df.filter("size IS NULL")
    large_df = df.filter("size IS NOT NULL")
    degree = count("*").cast("double")
    num_combinations = math.prod((degree - i) / (i + 1) for i in range(min_baskets))
    costs = large_df.groupBy("item").agg(
        ((degree <= max_list_length) & (num_combinations <= F.sum("size"))).alias(
            "listable"
        )
    )
    basket_lists = materialize(
        Lookup(costs.filter("listable"), "item")
        .join(large_df, "left_semi", stored=True)
        .groupBy("item")
        .agg(
            sort_array(collect_list("basket")).alias("list"),
            F.sum("size").alias("direct"),
        )
    )
    signatures = _shared_combinations(basket_lists, min_baskets)
    candidate_counts = signatures.groupBy("item").agg(F.sum("size").alias("meetings"))
    indexed_items = basket_lists.join(candidate_counts, "item", "left").filter(
        "coalesce(meetings, 0) <= direct"
    )
    inverted_index = Lookup(indexed_items.select("item", "list"), "item")

    members = inverted_index.join(large_df, stored=True)
    members = materialize(
        members.selectExpr("basket AS group", "size", "item", "list IS NULL AS common")
    )
    common_item_pairs = (
        _join_group_partners(members.filter("common"), members)
        .filter("NOT common OR partner < item")
        .selectExpr(
            "least(item, partner) AS a", "greatest(item, partner) AS b", "1L AS both"
        )
    )

    signatures = inverted_index.join(signatures, "left_semi", stored=True)
    candidates = (
        _join_group_partners(signatures, signatures)
        .filter("partner < item")
        .selectExpr("partner AS a", "item AS b")
    )
    lookups = [
        inverted_index.renamed(item=side, list=f"{side}_list") for side in ("a", "b")
    ]
    candidates = join_lookups(
        write_aside(candidates.distinct()), lookups, "inner", stored=True
    )
    small_basket_pairs = _generate_item_pairs(
        inverted_index.join(small_df, stored=True), "list"
    )

    overlap_sql = "array_size(array_intersect(a_list, b_list)) AS among_listed"
    partial_counts = [
        small_basket_pairs.selectExpr("a", "b", "1L AS both", overlap_sql),
        candidates.selectExpr("a", "b", "0L AS both", overlap_sql),
        common_item_pairs,
    ]
    total_count = expr("sum(both) + coalesce(max(among_listed), 0) AS both")
    return union_sources(partial_counts).groupBy("a", "b").agg(total_count)


def _shared_combinations(basket_lists: DataFrame, combination_size: int) -> DataFrame:
    """Return a row per item and basket combination shared with other items, hashed as ``group``."""
    signatures = basket_lists.selectExpr("item", "list AS rest", "0L AS group")
    signatures = signatures.repartition(
        shuffle_partitions(basket_lists.sparkSession), "item"
    )
    for _ in range(combination_size):
        signatures = signatures.selectExpr(
            "*", "posexplode(rest) AS (position, entry)"
        ).selectExpr(
            "item",
            "slice(rest, position + 2, size(rest)) AS rest",
            "xxhash64(group, entry) AS group",
        )
    signatures = signatures.drop("rest")
    sizes = signatures.groupBy("group").agg(count("*").alias("size"))
    return materialize(
        Lookup(sizes.filter("size > 1"), "group").join(
            signatures, "inner", probe=signatures
        )
    )


def _join_group_partners(partners: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each member with every ``partner`` in its group, tiling large groups across tasks."""
    num_tiles = f"ceil(size / {_TILE_SIZE})"
    tiled_df = members.withColumn("tile", expr(f"pmod(xxhash64(item), {num_tiles})"))
    replicated_df = partners.selectExpr(
        "group", "item AS partner", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    # Repartition explicitly: AQE sizes partitions by input, and the output is far larger.
    num_partitions = shuffle_partitions(members.sparkSession)
    return tiled_df.repartition(num_partitions, "group", "tile").join(
        replicated_df.hint("merge"), ["group", "tile"]
    )
