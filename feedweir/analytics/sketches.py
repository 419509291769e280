"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from feedweir.operators.records import union_labelled
from feedweir.plans.feeds import (
    CUSTOMERS,
    POLLUTANTS,
    PRICED_SALES,
    PRODUCTS,
    SALES,
    WEATHER,
    Feed,
)
from feedweir.sources import landed

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Keeps the error in a frequent item's count below 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 6000
_MERGE_BUCKETS = 256


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first so that empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def _merge_bucket() -> Column:
    """Return a bucket id for a two-stage merge, so no single task has to merge every sketch."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sale messages and estimate distinct buyers per day and trailing 30 days."""
    is_current_day = col("age") == 0
    return (
        landed.messages(spark, data_dir, SALES.only("customer_id", "sale_date"))
        .dropna(subset=["customer_id", "sale_date"])
        .groupBy("sale_date")
        .agg(
            count("*").alias("messages"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
        .withColumn("age", expr("explode(sequence(0, 29))"))
        .groupBy(date_add("sale_date", "age").alias("sale_date"))
        .agg(
            F.max(when(is_current_day, col("messages"))).alias("messages"),
            F.max(when(is_current_day, hll_sketch_estimate("buyers"))).alias(
                "buyers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_30d"),
        )
        .filter("messages IS NOT NULL")
    )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's median, 95th and 99th percentiles per country."""
    quantiles = percentile_approx("level", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        landed.messages(spark, data_dir, WEATHER.only("country", *POLLUTANTS))
        .unpivot("country", list(POLLUTANTS), "pollutant", "level")
        .filter("country IS NOT NULL AND level >= 0")
        .groupBy("country", "pollutant")
        .agg(count("*").alias("readings"), quantiles.alias("q"))
        .selectExpr(
            "country",
            "pollutant",
            "readings",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: products in about 0.75% or more of sale messages.

    Given the sketch's error bound, all products at or above 1% are returned, and none below 0.5%.
    """
    return (
        landed.messages(spark, data_dir, SALES.only("product_id"))
        .filter("product_id IS NOT NULL")
        .select("product_id", _merge_bucket())
        .groupBy("lane")
        .agg(
            expr(
                f"approx_top_k_accumulate(product_id, {_MAX_ITEMS_TRACKED}) AS sketch"
            ),
            count("*").alias("messages"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
            F.sum("messages").alias("total_messages"),
        )
        .selectExpr(
            "inline(approx_top_k_estimate(sketch, 200)) AS (product_id, estimated_messages)",
            "total_messages",
        )
        .filter("estimated_messages >= 0.0075 * total_messages")
    )


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every retail column."""

    def profile_feed(feed: Feed) -> DataFrame:
        field_names = feed.field_names
        partial_aggs = (
            landed.messages(spark, data_dir, feed)
            .select(*field_names, _merge_bucket())
            .groupBy("lane")
            .agg(
                count("*").alias("rows"),
                *[count(name).alias(f"{name}_filled") for name in field_names],
                *[_distinct_sketch(name).alias(name) for name in field_names],
            )
        )
        structs_sql = ", ".join(
            f"struct('{name}' AS column_name, coalesce(sum(rows), 0) AS row_count,"
            f" coalesce(sum(rows - {name}_filled), 0) AS null_count,"
            f" hll_sketch_estimate(hll_union_agg({name})) AS distinct_values)"
            for name in field_names
        )
        return partial_aggs.selectExpr(f"inline(array({structs_sql}))")

    return union_labelled(
        "table_name",
        {f.name: profile_feed(f) for f in (CUSTOMERS, PRODUCTS, PRICED_SALES)},
    )
