"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from feedweir.cluster import materialize_with_metrics, write_aside
from feedweir.operators.joins import Lookup, join_lookups


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's ``smallest`` node and ``size``.

    ``edges`` has endpoint columns ``a`` and ``b``. Each iteration merges every node into the
    neighbour with the lowest hash, shrinking the graph by a constant factor for any topology. A
    chain therefore takes a logarithmic number of iterations, and adjacency lists are never built.
    """
    contractions: list[Lookup] = []
    edges, edge_count = _distinct_links(edges)
    while edge_count:
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        endpoint_lookups = [
            leaders.renamed(node=endpoint, leader=f"{endpoint}_leader")
            for endpoint in ("a", "b")
        ]
        edges = join_lookups(edges, endpoint_lookups, "inner", stored=True)
        edges, edge_count = _distinct_links(
            edges.selectExpr("a_leader AS a", "b_leader AS b")
        )
    if not contractions:
        return nodes.withColumns(
            {"smallest": col("node"), "size": lit(1).cast("bigint")}
        )

    roots = contractions.pop()
    for leaders in reversed(contractions):
        merged = (
            roots.renamed(leader="root")
            .renamed(node="leader")
            .join(leaders.rows, stored=True)
        )
        roots = Lookup(
            merged.select("node", coalesce("root", "leader").alias("leader")), "node"
        )
    summary = roots.rows.groupBy("leader").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    members = Lookup(summary, "leader").join(roots.rows, stored=True).drop("leader")
    return nodes.join(members, "node", "left").withColumns(
        {"smallest": coalesce("smallest", "node"), "size": coalesce("size", lit(1))}
    )


def _distinct_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical.distinct(), write_aside, count=count("*")
    )
    return distinct_edges, metrics["count"]


def _choose_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    The first iteration orders by node id instead, which contracts a star centred on its smallest
    node in one step.
    """

    def sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(endpoint, lit(seed)) if seed else lit(0)
        return struct(node_hash.alias("draw"), col(endpoint).alias("node"))

    min_key = least(sort_key("a"), sort_key("b")).alias("ticket")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_key)
    return Lookup(
        candidates.groupBy("node").agg(F.min("ticket")["node"].alias("leader")), "node"
    )
