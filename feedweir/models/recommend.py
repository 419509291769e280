"""Recommend products using association rules mined from purchase histories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from feedweir import views
from feedweir.cluster import materialize, shuffle_partitions, write_aside
from feedweir.operators.joins import ParquetLookup, Lookup
from feedweir.operators.ordered import running_totals, top_n_per_group
from feedweir.operators.pairs import frequent_pairs
from feedweir.operators.records import union_sources

# A rule's minimum support, in customers, and minimum standard deviations above expected overlap.
_MIN_CUSTOMERS = 2
_MIN_DEVIATIONS = 2.0
# Bucket (lane) size: rows one task generates per profile, and a customer's purchases per salt value.
_ROWS_PER_LANE = 1024
# Distinct profiles (tastes) per batch (team). A batch shares one copy of its hubs' ranking.
_TASTES_PER_TEAM = 256
# Suggestions that one task aggregates in memory.
_SUGGESTIONS_PER_TASK = 1_000_000
# These two limits only affect performance, never the result.
_MAX_HUBS = 32
_MAX_COMPETITORS = 256

_PROFILE_COLUMNS = ("hubs", "hub_times", "all_times", "owned")
_HUB_GAIN_SQL = """IF(hub_gains IS NULL, 0D, aggregate(hub_gains, 0D, (total, rule) ->
    total + rule.gain * coalesce(get(hub_times, int(array_position(hubs, rule.hub)) - 1), 0)
    / all_times))"""
# Round scores so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 12


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01", count: int = 10
) -> DataFrame:
    """Recommend ``count`` new products per customer, based on sales before ``cutoff``."""
    sales = views.sales(spark, data_dir, "customer_id", "product_id")
    return recommend(sales.filter(col("sale_date") < lit(cutoff)), count)


def recommend(sales: DataFrame, count: int, hub_cost: float = 2.0) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, or all if there are fewer.

    A product's score is the fraction of customers who bought it, plus the probability gain from
    the association rules that match the customer's purchases.

    A hub is a best seller with both many buyers and many rules, so its rules are not applied per
    buyer. They are combined with popularity into a baseline score instead. A customer's top
    products are either suggested by non-hub rules or among the top N by baseline, where N is the
    number of products they have bought plus ``count``. Only these candidates are scored, but the
    ranking is exact. ``hub_cost`` is the number of rows per customer that a product's rules must
    generate for it to be a hub, and does not affect the result.
    """
    purchases = write_aside(
        sales.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
    )
    num_customers = purchases.select("customer_id").distinct().count()
    rules = write_aside(_mine_association_rules(purchases, num_customers))
    hubs = _select_hub_products(rules, hub_cost * num_customers)
    hub_rules = hubs.join(rules, "inner", stored=True)
    gains = sort_array(collect_list(struct("hub", "gain"))).alias("hub_gains")
    hub_gains = Lookup(hub_rules.groupBy("suggested").agg(gains), "suggested")
    customers = Lookup(
        _build_customer_profiles(hubs.join(purchases, stored=True)), "customer_id"
    )

    products = Lookup(_rank_by_popularity(purchases, num_customers), "place").renamed(
        product_id="suggested"
    )
    candidates = _baseline_candidates(customers, products, hub_rules, hub_gains, count)
    by_baseline = candidates.join(customers.rows, "inner", stored=True).selectExpr(
        "customer_id", "owned", "inline(favourites)"
    )
    non_hub_rules = hubs.join(
        rules.drop("popularity", "gain"), "left_anti", stored=True
    )
    non_hub_rules = ParquetLookup(
        hub_gains.join(non_hub_rules, probe=rules), "product_id", uses=F.sum("buyers")
    )
    histories = write_aside(customers.join(purchases, "inner", stored=True))
    by_rule = non_hub_rules.join(histories, "inner", stored=True).selectExpr(
        *("customer_id", "suggested", "owned", "times", "all_times", "buyers"),
        *(f"{_HUB_GAIN_SQL} AS hub_gain", "both", "its_buyers"),
    )
    owned = histories.selectExpr(
        "customer_id", "owned", "product_id AS suggested", "true is_owned"
    )
    suggestions = union_sources([by_rule, by_baseline, owned])
    estimated_rows = (
        (non_hub_rules.measured["uses"] or 0)
        + 2 * purchases.count()
        + count * num_customers
    )
    num_partitions = max(
        shuffle_partitions(sales.sparkSession), estimated_rows // _SUGGESTIONS_PER_TASK
    )
    return _rank_top_suggestions(suggestions, num_customers, count, num_partitions)


def _rank_top_suggestions(
    suggestions: DataFrame, customers: int, count: int, num_partitions: int
) -> DataFrame:
    """Aggregate suggestions into a score per customer and product, and rank the top ``count``.

    Suggestions far outnumber purchases, so they are shuffled only once, and as counts, which
    compress better than gains. Customers with long histories are salted across ``lane`` buckets,
    and the top rows of each bucket are merged in a second ranking.
    """
    salt = expr(f"pmod(xxhash64(suggested), ceil(owned / {_ROWS_PER_LANE}))")
    baseline = f"coalesce(baseline, its_buyers / {max(customers, 1)} + hub_gain)"
    excess = f"(both - 1 - {_expected_overlap_sql('buyers', 'its_buyers', customers)})"
    gain = f"coalesce(sum({excess} / buyers * times / all_times), 0)"
    scored = (
        suggestions.withColumn("lane", salt)
        .drop("owned")
        .repartition(num_partitions, "customer_id", "lane")
        .groupBy("customer_id", "lane", "suggested")
        .agg(
            expr(f"round(max({baseline}) + {gain}, {_ROUNDING_DIGITS}) AS score"),
            F.max("is_owned").alias("is_owned"),
        )
        .filter("is_owned IS NULL")
    )
    order = [desc("score"), "suggested"]
    top_per_bucket = top_n_per_group(scored, ["customer_id", "lane"], order, count)
    top_per_customer = top_n_per_group(top_per_bucket, ["customer_id"], order, count)
    return top_per_customer.selectExpr(
        "customer_id", "rank_no", "suggested AS product_id"
    )


def _expected_overlap_sql(buyers: str, other_buyers: str, customers: int) -> str:
    """Return SQL for the expected number of buyers shared by two independent products."""
    return f"(double({buyers}) * {other_buyers} / {max(customers, 1)})"


def _rank_by_popularity(purchases: DataFrame, customers: int) -> DataFrame:
    """Return the fraction of customers who bought each product and its 1-based rank, ``place``."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = running_totals(
        buyer_counts, [desc("count"), "product_id"], {"place": lit(1)}
    )
    return ranked.withColumn("popularity", col("count") / max(customers, 1)).drop(
        "count"
    )


def _mine_association_rules(purchases: DataFrame, customers: int) -> DataFrame:
    """Mine rules from ``product_id`` to ``suggested``, with the gain in purchase probability.

    Pairs are counted exactly over full histories. One shared buyer is subtracted, since a customer
    who buys everything would link any two products.
    """
    histories = purchases.selectExpr("customer_id AS basket", "product_id AS item")
    expected = _expected_overlap_sql("a_baskets", "b_baskets", customers)
    significant_pairs = frequent_pairs(histories, _MIN_CUSTOMERS).filter(
        f"both - 1 - {expected} >= {_MIN_DEVIATIONS} * sqrt({expected})"
    )
    directed = significant_pairs.selectExpr(
        "both",
        f"both - 1 - {expected} AS excess",
        "stack(2, a, a_baskets, b, b_baskets, b, b_baskets, a, a_baskets)"
        " AS (product_id, buyers, suggested, its_buyers)",
    )
    popularity = f"its_buyers / {max(customers, 1)} AS popularity"
    return directed.selectExpr("*", popularity, "excess / buyers AS gain").drop(
        "excess"
    )


def _select_hub_products(rules: DataFrame, cost_threshold: float) -> Lookup:
    """Select the products whose rules cost the most to apply per buyer, numbered in ``hub``."""
    order = [desc("cost"), "product_id"]
    costs = rules.groupBy("product_id").agg(F.sum("buyers").alias("cost"))
    hubs = costs.filter(col("cost") > cost_threshold).orderBy(*order).limit(_MAX_HUBS)
    hub_id = row_number().over(Window.orderBy(*order))
    return Lookup(hubs.select("product_id", hub_id.alias("hub")), "product_id")


def _build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Aggregate each customer's purchased ``hubs``, purchase count per hub, and history size."""
    hub_purchases = (
        "sort_array(collect_list(IF(hub IS NULL, NULL, struct(hub, times))))"
    )
    return purchases.groupBy("customer_id").agg(
        expr(f"{hub_purchases}.hub AS hubs"),
        expr(f"{hub_purchases}.times AS hub_times"),
        F.sum("times").alias("all_times"),
        F.count("*").alias("owned"),
    )


def _baseline_candidates(
    customers: Lookup,
    products: Lookup,
    hub_rules: DataFrame,
    hub_gains: Lookup,
    count: int,
) -> Lookup:
    """Collect each distinct profile's top products by ``baseline`` into ``favourites`` arrays.

    Enough candidates are kept to leave ``count`` after excluding purchased products.
    """
    profiles = customers.rows.select(*_PROFILE_COLUMNS).distinct()
    profiles = materialize(profiles.withColumn("taste", monotonically_increasing_id()))
    limit_sql = f"owned + {count}"
    # With a very long history, rounding can hide one extra shared buyer, so pruning is unsafe.
    can_prune = f"double(all_times) * {customers.count} < 1e{_ROUNDING_DIGITS - 1}"
    depth = f"IF({can_prune}, {limit_sql}, {products.count})"
    rank_bounds = _compute_rank_bounds(profiles.select("hubs").distinct(), hub_rules)
    hub_candidates = _join_candidate_products(profiles, depth, rank_bounds)
    popular = write_aside(
        products.join(_explode_ranks(profiles, limit_sql), "inner", stored=True)
    )

    def score_baseline(candidates: DataFrame, *extra_columns: str) -> DataFrame:
        baseline = f"popularity + {_HUB_GAIN_SQL} AS baseline"
        return candidates.selectExpr(
            *extra_columns, "taste", f"{limit_sql} AS wanted", "suggested", baseline
        )

    def keep_top_ranked(rows: DataFrame, *group_keys: str) -> DataFrame:
        order = [F.round("baseline", _ROUNDING_DIGITS).desc(), "suggested"]
        rank = dense_rank().over(Window.partitionBy(*group_keys).orderBy(*order))
        return rows.withColumn("place", rank).filter("place <= wanted")

    # Many products can share a rank bound, so prune each batch before the shuffle.
    hub_candidates = keep_top_ranked(
        score_baseline(hub_candidates, "team", "lane"), "team", "lane", "taste"
    )
    top_ranked = keep_top_ranked(
        union_sources(
            [hub_candidates, score_baseline(hub_gains.join(popular, stored=True))]
        ),
        "taste",
    )
    candidate_lists = top_ranked.groupBy(
        "taste", expr(f"place div {_ROWS_PER_LANE}").alias("lane")
    ).agg(sort_array(collect_set(struct("suggested", "baseline"))).alias("favourites"))
    return ParquetLookup(
        candidate_lists.join(profiles, "taste").drop("taste", "lane"), *_PROFILE_COLUMNS
    )


def _compute_rank_bounds(hub_sets: DataFrame, hub_rules: DataFrame) -> DataFrame:
    """Compute the best possible rank (``place``) of each suggested product per set of ``hubs``.

    Among products suggested by the same hubs, one dominates another if it shares more buyers with
    each of those hubs and is at least as popular. If all counts tie, the smaller id ranks first.
    """
    members = Lookup(hub_sets.selectExpr("hubs", "explode(hubs) AS hub"), "hub")
    rules_sql = "sort_array(collect_list(struct(hub, both, gain)))"
    candidates = materialize(
        members.join(hub_rules, "inner", stored=True)
        .groupBy("hubs", "suggested", "popularity")
        .agg(expr(f"{rules_sql} AS links"))
        .selectExpr(
            "*", "links.hub AS sources", "links.both AS shared", "links.gain AS gain"
        )
        .drop("links")
    )
    group_keys = ["hubs", "sources"]
    tie_keys = ["hubs", "sources", "shared", "popularity"]
    tie_groups = materialize(candidates.groupBy(*tie_keys).count())
    order = [array_min("shared").desc(), desc("popularity"), desc("shared")]
    competitors = top_n_per_group(
        tie_groups, group_keys, order, _MAX_COMPETITORS
    ).selectExpr(
        *group_keys,
        "shared AS its_shared",
        "popularity AS its_popularity",
        "count AS products",
    )
    has_more_overlap = "array_min(zip_with(its_shared, shared, (a, b) -> a > b))"
    dominates = f"its_popularity >= popularity AND {has_more_overlap}"
    dominance_counts = (
        Lookup(competitors, *group_keys)
        .join(tie_groups, "inner", stored=True)
        .groupBy(*tie_keys)
        .agg(expr(f"sum(IF({dominates}, products, 0)) AS ahead"))
    )
    rank_bound = col("ahead") + row_number().over(
        Window.partitionBy(*tie_keys).orderBy("suggested")
    )
    ranked = candidates.join(dominance_counts, tie_keys).withColumn("place", rank_bound)
    gains = (
        "zip_with(sources, gain, (h, g) -> struct(h AS hub, g AS gain)) AS hub_gains"
    )
    return ranked.selectExpr("hubs", "suggested", "popularity", gains, "place")


def _join_candidate_products(
    profiles: DataFrame, depth: str, rank_bounds: DataFrame
) -> DataFrame:
    """Join each profile to the products whose rank bound is within the SQL expression ``depth``.

    Profiles with the same hubs are batched by ``team``. One task joins a batch to one bucket
    (``lane``) of the ranking for those hubs.
    """
    window = Window.partitionBy("hubs", "lane").orderBy("depth", "taste")
    batches = materialize(
        profiles.withColumn("depth", expr(depth))
        .selectExpr(
            "*", f"explode(sequence(0L, (depth - 1) div {_ROWS_PER_LANE})) AS lane"
        )
        .withColumn("team", ceil(row_number().over(window) / _TASTES_PER_TEAM))
        .withColumn(
            "team", F.min("taste").over(Window.partitionBy("hubs", "lane", "team"))
        )
    )
    max_depths = batches.groupBy("hubs", "lane", "team").agg(
        F.max("depth").alias("reach")
    )
    replicated = (
        rank_bounds.withColumn("lane", expr(f"(place - 1) div {_ROWS_PER_LANE}"))
        .join(max_depths.hint("merge"), ["hubs", "lane"])
        .filter("place <= reach")
        .drop("hubs", "reach")
    )
    batches = batches.repartition(
        shuffle_partitions(profiles.sparkSession), "team", "lane"
    )
    return batches.join(replicated.hint("merge"), ["team", "lane"]).filter(
        "place <= depth"
    )


def _explode_ranks(profiles: DataFrame, depth: str) -> DataFrame:
    """Explode each profile into one row per rank, from 1 to the SQL expression ``depth``."""
    bucket_starts = f"sequence(1L, {depth}, {_ROWS_PER_LANE})"
    bucket_end = f"least(start + {_ROWS_PER_LANE - 1}, {depth})"
    return (
        profiles.selectExpr("*", f"explode({bucket_starts}) AS start")
        .repartition(shuffle_partitions(profiles.sparkSession), "taste", "start")
        .selectExpr(
            *profiles.columns, f"explode(sequence(start, {bucket_end})) AS place"
        )
    )
