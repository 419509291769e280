"""Revenue reports by time, category and product, built on :func:`feedweir.views.sales`.

Where possible, sales are pre-aggregated per product before joining the product dimension, so
best sellers do not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
)

from feedweir import views
from feedweir.cluster import materialize, materialize_with_metrics
from feedweir.functions.times import date_range
from feedweir.functions.values import sum_money, safe_divide
from feedweir.operators.ordered import as_of_join, top_n_per_group
from feedweir.operators.pairs import frequent_pairs
from feedweir.plans.feeds import MESSAGE_ORDER, PRODUCTS
from feedweir.sources import landed


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units, revenue and margin by month and category, by month, and overall.

    ``grain`` identifies the rollup level. Margin only includes products with a non-negative cost.
    """
    per_product = (
        views.sales(spark, data_dir, "product_id")
        .groupBy("product_id", trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    grain = lit(["category", "month", None, "total"])[grouping_id().cast("int")]
    return (
        views.products(spark, data_dir, "category", "cost")
        .join(per_product)
        .withColumn("margin", expr("IF(cost >= 0, revenue - units * cost, NULL)"))
        .rollup("sale_month", "category")
        .agg(
            grain.alias("grain"),
            F.sum("sales").alias("sale_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money("margin").alias("margin"),
        )
        .select(
            "grain",
            "sale_month",
            "category",
            "sale_count",
            "units",
            "revenue",
            "margin",
        )
    )


def year_over_year_revenue(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return units and revenue per product for ``year`` and the prior year, with revenue growth."""
    years = (year - 1, year)

    def amount_in_year(target_year: int, column: str) -> Column:
        return expr(f"IF(year(sale_date) = {target_year}, {column}, 0)")

    prior_revenue, current_revenue = (col(f"revenue_{y}") for y in years)
    return (
        views.sales(spark, data_dir, "product_id")
        .filter(isnotnull("product_id") & F.year("sale_date").isin(*years))
        .groupBy("product_id")
        .agg(
            *[F.sum(amount_in_year(y, "quantity")).alias(f"units_{y}") for y in years],
            *[
                sum_money(amount_in_year(y, "revenue")).alias(f"revenue_{y}")
                for y in years
            ],
        )
        .withColumn(
            "growth", safe_divide(current_revenue - prior_revenue, prior_revenue)
        )
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily revenue per category, with rolling 7-day and year-to-date sums."""
    products = views.products(spark, data_dir, "category")
    key_sample = views.sample_sales_keys(spark, data_dir, "product_id")
    sales = products.join(views.sales(spark, data_dir, "product_id"), probe=key_sample)
    daily_revenue, date_bounds = materialize_with_metrics(
        sales.groupBy("category", "sale_date").agg(F.sum("revenue").alias("revenue")),
        first=F.min("sale_date").cast("string"),
        last=F.max("sale_date").cast("string"),
    )
    start_date, end_date = (
        lit(date_bounds[bound]).cast("date") for bound in ("first", "last")
    )
    date_spine = explode(date_range(start_date, end_date))
    zero_rows = (
        daily_revenue.select("category")
        .distinct()
        .select("category", date_spine, lit(0))
    )
    date_window = Window.partitionBy("category").orderBy("sale_date")
    ytd_window = Window.partitionBy("category", F.year("sale_date")).orderBy(
        "sale_date"
    )
    return (
        daily_revenue.union(zero_rows)
        .groupBy("category", "sale_date")
        .agg(sum_money("revenue").alias("revenue"))
        .withColumn("revenue_7d", F.sum("revenue").over(date_window.rowsBetween(-6, 0)))
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue per year and category, with their revenue share."""
    group_keys = ["sale_year", "category"]
    per_product = (
        views.sales(spark, data_dir, "product_id")
        .groupBy("product_id", F.year("sale_date").alias("sale_year"))
        .agg(F.sum("quantity").alias("units"), sum_money("revenue").alias("revenue"))
    )
    products = views.products(spark, data_dir, "product_name", "category")
    product_sales = materialize(
        products.join(per_product, "inner").filter("category IS NOT NULL")
    )
    totals = product_sales.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    top_n = top_n_per_group(
        product_sales, group_keys, [desc("revenue"), "product_id"], count
    )
    return top_n.join(totals, group_keys).select(
        *group_keys,
        *("rank_no", "product_id", "product_name", "units", "revenue"),
        safe_divide("revenue", "total").alias("revenue_share"),
    )


def discount_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's discounts against the list price as of each sale date.

    The list price is the latest non-negative price published by the end of that day. Sales with
    no list price are counted as unpriced.
    """
    list_prices = (
        landed.messages(spark, data_dir, PRODUCTS.only("product_id", "price"))
        .filter("product_id IS NOT NULL AND price >= 0")
        .groupBy("product_id", expr("unix_date(date(msg_ts)) AS day"))
        .agg(max_by("price", struct(*MESSAGE_ORDER)).alias("list_price"))
    )
    sales = (
        views.sales(spark, data_dir, "product_id")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", unix_date("sale_date").alias("day"), "price")
        .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"))
    )
    return (
        as_of_join(sales, list_prices, ["product_id"], "day", width=32)
        .groupBy("product_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            expr("sum(IF(list_price IS NULL, sales, 0)) AS unpriced_sales"),
            expr("sum(IF(price < list_price, sales, 0)) AS discounted_sales"),
            sum_money(expr("coalesce(units * list_price, 0)")).alias("list_revenue"),
            sum_money(expr("coalesce(units * (list_price - price), 0)")).alias(
                "discount"
            ),
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is the set of products that one customer buys on one day.
    """
    basket_items = materialize(
        views.sales(spark, data_dir, "customer_id", "product_id")
        .dropna(subset=["customer_id", "product_id"])
        .selectExpr(
            "concat(unix_date(sale_date), ' ', customer_id) AS basket",
            "product_id AS item",
        )
        .distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    return frequent_pairs(basket_items, min_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "both AS baskets_both",
        "a_baskets AS baskets_a",
        "b_baskets AS baskets_b",
        f"double(both) * {basket_count} / (double(a_baskets) * b_baskets) AS lift",
    )
