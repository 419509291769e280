"""Customer value, segmentation and retention reports built on :func:`feedweir.views.sales`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    to_date,
    trunc,
    unix_date,
    when,
)

from feedweir import views
from feedweir.cluster import materialize, materialize_with_metrics
from feedweir.functions.values import band_of_ten, sum_money, safe_divide
from feedweir.operators.components import connected_components
from feedweir.operators.joins import Lookup
from feedweir.operators.ordered import running_totals
from feedweir.plans.feeds import CUSTOMERS, NUMBER, PLACE, WEATHER
from feedweir.sources import landed


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    """Return each buyer's first and last sale dates, number of shopping days and revenue.

    ``recency_days`` is measured from the buyer's last sale to the latest sale in the dataset.
    """
    per_customer, metrics = materialize_with_metrics(
        sales.groupBy("customer_id").agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            count_distinct("sale_date").alias("shopping_days"),
            sum_money("revenue").alias("revenue"),
        ),
        latest=F.max(unix_date("last_sale")),
    )
    recency = lit(metrics["latest"]) - unix_date("last_sale")
    return per_customer.filter("customer_id IS NOT NULL").withColumn(
        "recency_days", recency
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, spend and revenue rank for all customers, including non-buyers.

    Customers with equal revenue share a rank. ``cumulative_share`` is the fraction of total revenue
    from customers who spent at least as much.
    """
    purchases = customer_purchase_summary(views.sales(spark, data_dir, "customer_id"))
    customers = views.customers(spark, data_dir, "country").rows.join(
        purchases, "customer_id", "left"
    )
    customers, metrics = materialize_with_metrics(
        customers.withColumns(
            {c: coalesce(c, lit(0)) for c in ("shopping_days", "revenue")}
        ),
        revenue=F.sum("revenue").cast("double"),
    )
    revenue_ranks = running_totals(
        customers.groupBy("revenue").count(),
        order=[desc("revenue")],
        totals={"reached": col("count"), "spent": col("revenue") * col("count")},
    ).select(
        "revenue",
        (col("reached") - col("count") + 1).alias("revenue_rank"),
        safe_divide("spent", lit(metrics["revenue"])).alias("cumulative_share"),
    )
    return (
        Lookup(revenue_ranks, "revenue")
        .join(customers, stored=True)
        .select(
            *(
                "customer_id",
                "country",
                "first_sale",
                "last_sale",
                "recency_days",
                "shopping_days",
            ),
            *("revenue", "revenue_rank", "cumulative_share"),
        )
    )


def revenue_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, sales and revenue over a cube of country, gender and ten-year age band.

    ``summed_over`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for gender and 1 for
    age. Sales are pre-aggregated per customer, so counting buyers needs no distinct count.
    """
    per_customer = (
        views.sales(spark, data_dir, "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    )
    dimensions = ("country", "gender", "age_band")
    return (
        views.customers(spark, data_dir, "country", "gender", "age")
        .join(per_customer, "inner")
        .withColumn("age_band", when(col("age") >= 0, band_of_ten(col("age"))))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            count("*").alias("buyers"),
            F.sum("sales").alias("sale_count"),
            sum_money("revenue").alias("revenue"),
        )
        .select("summed_over", *dimensions, "buyers", "sale_count", "revenue")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        views.sales(spark, data_dir, "customer_id")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country and the day's rain and maximum temperature in the customer's city.

    Sales with no weather message for that city and day are excluded.
    """
    join_keys = ("city", "country", "sale_date")
    feed = WEATHER.only(*PLACE, "localtime", "temperature", "precip").reading(
        precip=NUMBER
    )
    daily_weather = (
        landed.messages(spark, data_dir, feed)
        .withColumns({"city": col("name"), "sale_date": to_date("localtime")})
        .dropna(subset=list(join_keys))
        .groupBy(*join_keys)
        .agg(
            expr("count_if(precip > 0) > 0 AS rainy"),
            band_of_ten(F.max("temperature")).alias("temperature_band"),
        )
    )
    weather = Lookup(daily_weather, *join_keys)
    # Filter sales to the weather data's date range before any joins.
    start_date, end_date = weather.rows.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    in_date_range = col("sale_date").between(start_date, end_date)
    sales = views.sales(spark, data_dir, "customer_id").filter(in_date_range)
    key_sample = views.sample_sales_keys(spark, data_dir, "customer_id")
    sales_with_city = views.customers(spark, data_dir, "city", "country").join(
        sales, "inner", probe=key_sample
    )
    return (
        weather.join(sales_with_city, "inner")
        .groupBy("country", "rainy", "temperature_band")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("customer_id").alias("buyers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked, directly or transitively, by a shared current or past email.

    Emails are trimmed and lowercased before matching. Each group is identified by its lowest id.
    Each id gets an edge to one representative of its email, which avoids all-pairs edges.
    """
    customer_emails = materialize(
        landed.messages(spark, data_dir, CUSTOMERS.only("customer_id", "email"))
        .filter("customer_id IS NOT NULL")
        .selectExpr("customer_id AS node", "lower(trim(email)) AS email")
        .distinct()
    )
    with_email = customer_emails.filter("email <> ''")
    per_email = with_email.groupBy("email").agg(
        F.min("node").alias("b"), count("*").alias("holders")
    )
    edges = Lookup(per_email.filter("holders > 1"), "email").join(
        with_email, "inner", stored=True
    )
    nodes = customer_emails.select("node").distinct()
    groups = connected_components(nodes, edges.selectExpr("node AS a", "b"))
    return groups.selectExpr(
        "node AS customer_id", "smallest AS group_id", "size AS group_size"
    )
