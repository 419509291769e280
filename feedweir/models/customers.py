"""Repeat-purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from feedweir import views
from feedweir.analytics.customers import customer_purchase_summary
from feedweir.cluster import materialize, run_concurrently
from feedweir.models.linear import fit_logistic, with_features


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-10-01",
    horizon_days: int = 92,
) -> DataFrame:
    """Predict each past buyer's probability of purchasing in the ``horizon_days`` from ``cutoff``.

    Trains a logistic regression on recency, frequency and tenure features as of one horizon
    earlier, so the training labels are already known at the cutoff. ``bought_again`` is the
    observed outcome.
    """
    sales = views.sales(spark, data_dir, "customer_id")
    visits = materialize(sales.select("customer_id", "sale_date").dropna().distinct())
    features = {
        "log_recency": log1p("recency_days"),
        "log_tenure": log1p("tenure_days"),
        "log_visits": log1p("shopping_days"),
        "log_recent_visits": log1p("recent_visits"),
        "log_overdue": expr("log1p(shopping_days * recency_days / tenure_days)"),
    }

    def build_snapshot(as_of_date: date) -> DataFrame:
        past_visit_age = expr("IF(age > 0, age, NULL)")
        return (
            visits.withColumn("age", datediff(lit(as_of_date), "sale_date"))
            .groupBy("customer_id")
            .agg(
                F.min(past_visit_age).alias("recency_days"),
                F.max(past_visit_age).alias("tenure_days"),
                count(past_visit_age).alias("shopping_days"),
                F.sum(exp(-past_visit_age / horizon_days)).alias("recent_visits"),
                bool_or(col("age").between(1 - horizon_days, 0)).alias("bought_again"),
            )
            .filter("shopping_days > 0")
            .withColumns(features)
        )

    cutoff_date = date.fromisoformat(cutoff)
    train_df = build_snapshot(cutoff_date - timedelta(days=horizon_days))
    probability = fit_logistic(train_df, list(features), col("bought_again"))
    output_cols = ("customer_id", "recency_days", "shopping_days", "bought_again")
    return build_snapshot(cutoff_date).select(
        *output_cols, probability.alias("probability")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment buyers with k-means on standardized log recency, frequency and spend (RFM)."""
    rfm_cols = ("recency_days", "shopping_days", "revenue")
    log_features = {f"log_{name}": log1p(col(name).cast("double")) for name in rfm_cols}
    buyers = customer_purchase_summary(
        views.sales(spark, data_dir, "customer_id")
    ).withColumns(log_features)
    stat_exprs = [
        struct(avg(name), stddev_pop(name)).alias(name) for name in log_features
    ]
    stats = buyers.agg(*stat_exprs).first()
    scaled = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    }
    if not scaled:
        return buyers.select("customer_id", *rfm_cols, lit(0).alias("segment"))
    features_df = with_features(buyers.withColumns(scaled), list(scaled))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)

    # A single run can converge to a poor local optimum, such as an outlier in its own cluster.
    best_model = min(
        run_concurrently(spark, fit, range(3)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).selectExpr(
        "customer_id", *rfm_cols, "prediction AS segment"
    )
