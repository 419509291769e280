"""Compare connected components, proximity links and frequent pairs with brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from feedweir.operators.components import connected_components
from feedweir.operators.pairs import frequent_pairs
from feedweir.operators.proximity import EARTH_RADIUS_KM, neighbour_links
from tests.support import collect_sorted_rows


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def get_connected_components(num_nodes, edges) -> list[tuple]:
    """Return each node with its component's minimum node ID and size."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        (node, min(members), len(members)) for node, members in enumerate(components)
    ]


def test_connected_components_of_chain_star_random_graph_and_isolated_nodes(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(3000)] + [(3500, n) for n in range(3100, 4000)]
    edges += [
        (rng.randrange(4000, 4500), rng.randrange(4000, 4500)) for _ in range(300)
    ]
    components_df = connected_components(
        spark.range(4600).toDF("node"), create_df(spark, edges, "a", "b")
    )
    assert collect_sorted_rows(
        components_df, "node", "smallest", "size"
    ) == get_connected_components(4600, edges)


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def test_neighbour_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(2)
    points = [
        (rng.uniform(-2, 2), (rng.uniform(178, 182) + 180) % 360 - 180)
        for _ in range(250)
    ]
    points += [(rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(100)]
    # Pairs of clusters spaced so that at most a few points are within range of the other cluster.
    for row in range(12):
        for lon in (0, 0.265 + row * 0.001):
            points += [
                (row + rng.uniform(0, 0.05), lon + rng.uniform(0, 0.05))
                for _ in range(25)
            ]
    points += [(45.0, 7.0)] * 100
    points_df = create_df(
        spark,
        [(node, *point) for node, point in enumerate(points)],
        "node",
        "lat",
        "lon",
    )
    edges = collect_sorted_rows(neighbour_links(points_df, km=25))
    nodes = range(len(points))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if haversine_km(points[a], points[b]) <= 25
    ]
    assert get_connected_components(len(points), edges) == get_connected_components(
        len(points), nearby_pairs
    )
    assert len(edges) < len(nearby_pairs) / 5


@pytest.mark.parametrize(
    "min_baskets, small_basket, max_listed",
    [(3, 1000, 64), (3, 5, 64), (3, 5, 4), (2, 0, 8)],
)
def test_frequent_pairs_match_brute_force_for_every_strategy(
    spark, min_baskets, small_basket, max_listed
):
    rng = random.Random(3)
    baskets = [{0, *rng.sample(range(40), rng.randint(1, 4))} for _ in range(150)]
    baskets += [
        set(rng.sample(range(700), size)) for size in (6, 9, 30, 90, 90, 150, 300, 300)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        create_df(spark, basket_items, "basket", "item"),
        min_baskets,
        small_basket,
        max_listed,
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_frequent_pairs_avoids_enumerating_pairs_of_huge_basket(spark):
    """Enumerating the five billion pairs in the basket containing every item would take hours."""
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, id - id % 2, id - id % 2 + 1)) AS basket", "id AS item"
    )
    assert (
        frequent_pairs(basket_items_df, min_baskets=3)
        .filter("b = a + 1 AND both = 3")
        .count()
        == 50_000
    )


def test_frequent_pairs_avoids_join_explosion_on_shared_large_baskets(spark):
    """Joining items once per basket combination would produce about 11 billion rows."""
    basket_items_df = spark.range(800).selectExpr(
        "explode(sequence(1, 60)) AS basket", "id AS item"
    )
    assert (
        frequent_pairs(basket_items_df, min_baskets=3).filter("both = 60").count()
        == 800 * 799 // 2
    )
