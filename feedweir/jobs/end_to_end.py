"""End-to-end weather and retail pipelines: source to topic to tables to dashboard summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, trunc

from feedweir.cluster import run_concurrently
from feedweir.jobs.publish import publish_responses, publish_rows
from feedweir.operators.joins import Lookup, join_lookups, build_key_lookup
from feedweir.operators.normalize import denormalize
from feedweir.plans import feeds
from feedweir.plans.feeds import PLACE, RETAIL_FEEDS, RETAIL_FILES, Feed, FileFeed
from feedweir.plans.tables import ASTRO, DATAS, REQUEST, SALES, Table
from feedweir.sources import landed
from feedweir.sources.topics import Topic
from feedweir.streaming.ingest import run_feeds
from feedweir.streaming.runner import StreamSettings
from feedweir.workspace import Workspace


def weather_responses_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weather API responses, stream them into the six tables and aggregate by location."""
    workspace = Workspace(spark, output_dir)
    publish_responses(
        landed.read_responses(spark, data_dir), workspace.topic(feeds.WEATHER)
    )
    settings = StreamSettings(workspace.checkpoints)
    run_feeds([feeds.WEATHER], workspace.topic, workspace.store, settings)
    return (
        denormalize(workspace.store.read, DATAS, without=[REQUEST, ASTRO])
        .groupBy(*PLACE)
        .agg(
            count("*").alias("observations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.max("pm2_5").alias("max_pm2_5"),
            F.max("localtime").alias("latest_localtime"),
        )
    )


def retail_files_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish retail files after the landed messages, ingest both and aggregate sales by month.

    All stored rows are included. ``with_product`` and ``with_customer`` count the rows that have a
    match in the corresponding parent table.
    """
    workspace = Workspace(spark, output_dir)
    store = workspace.store

    def get_topic(feed: Feed) -> Topic:
        return workspace.topic(feed, history=landed.topic(data_dir, feed))

    def publish_files(file_feed: FileFeed) -> None:
        publish_rows(
            landed.read_file_rows(spark, data_dir, file_feed),
            file_feed,
            get_topic(file_feed.feed),
        )

    def build_parent_lookup(parent: Table) -> Lookup:
        return build_key_lookup(
            store.read(parent.name), parent.key, flag=f"in_{parent.name}"
        )

    run_concurrently(spark, publish_files, RETAIL_FILES)
    settings = StreamSettings(workspace.checkpoints)
    run_feeds(RETAIL_FEEDS, get_topic, store, settings)
    parent_lookups = run_concurrently(spark, build_parent_lookup, SALES.parents)
    sales_df = join_lookups(store.read(SALES.name), parent_lookups, stored=True)
    return sales_df.groupBy(trunc("sale_date", "month").alias("sale_month")).agg(
        count("*").alias("sale_rows"),
        coalesce(F.sum("quantity"), lit(0)).alias("units"),
        count("in_products").alias("with_product"),
        count("in_customers").alias("with_customer"),
    )
