"""Dashboard tables derived from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from feedweir import views
from feedweir.cluster import run_concurrently
from feedweir.operators.joins import join_lookups
from feedweir.operators.ordered import collapse_runs
from feedweir.operators.records import union_labelled
from feedweir.plans import feeds
from feedweir.plans.feeds import MESSAGE_ID, MESSAGE_ORDER, NUMERIC_TEXT, PLACE
from feedweir.sources import landed
from feedweir.workspace import Workspace


def prepare_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the deduplicated views and return their row counts.

    The views keep the first message per sale, product, customer and observation. With
    ``spark.feedweir.preparedViews`` set to ``<output_dir>/tables``, reports and models scan the
    columns they need from these snapshots instead of parsing the topics.
    """
    workspace = Workspace(spark, output_dir)

    def materialize_view(view: views.DeduplicatedView) -> tuple[str, DataFrame]:
        view_df = workspace.save(
            view.name, view.of(landed.read_records(spark, data_dir, view.feed))
        )
        return view.name, view_df.agg(count("*").alias("stored_rows"))

    return union_labelled(
        "table_name", dict(run_concurrently(spark, materialize_view, views.ALL_VIEWS))
    )


def denormalize_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``wide_sales``: every sale message enriched with product and customer attributes.

    Lookups use the first message per ID, and unmatched keys yield nulls. No sale is dropped or
    duplicated.
    """
    customer_cols = ("customer_name", "age", "gender", "city", "country")
    product_lookup = views.products(
        spark, data_dir, "product_name", "category", "price", "cost"
    )
    customer_lookup = views.customers(spark, data_dir, *customer_cols)
    sale_cols = (*MESSAGE_ID, *feeds.SALES.field_names)
    sales_df = landed.messages(spark, data_dir, feeds.PRICED_SALES).select(*sale_cols)
    wide_df = join_lookups(sales_df, [product_lookup, customer_lookup]).select(
        *sale_cols, "product_name", "category", "list_price", "cost", *customer_cols
    )
    return Workspace(spark, output_dir).save("wide_sales", wide_df)


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``price_history``: an SCD Type 2 table of product price and cost changes.

    Each numbered version is valid from its first message until the next version's first message.
    The current version has a null ``valid_to``.
    """
    messages_df = landed.messages(
        spark, data_dir, feeds.PRODUCTS.only("product_id", "price", "cost")
    )
    versions_df = collapse_runs(
        messages_df.filter("product_id IS NOT NULL"),
        key="product_id",
        order=MESSAGE_ORDER,
        state=["price", "cost"],
        counts={"messages": lit(True)},
    )
    history_df = versions_df.selectExpr(
        "product_id",
        "int(run_no) AS version_no",
        "price",
        "cost",
        "first.msg_ts AS valid_from",
        "next.msg_ts AS valid_to",
        "messages",
    )
    return Workspace(spark, output_dir).save("price_history", history_df)


def location_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``places``: one row per name and country, with each attribute's latest valid value."""
    validity_rules = {
        "region": "region <> ''",
        "timezone_id": "timezone_id <> ''",
        "lat": "abs(lat) <= 90",
        "lon": "abs(lon) <= 180",
    }
    feed = feeds.WEATHER.only(*PLACE, *validity_rules, "localtime")
    latest_value_aggs = [
        max_by(name, when(expr(condition), struct(*MESSAGE_ORDER))).alias(name)
        for name, condition in validity_rules.items()
    ]
    places_df = (
        landed.messages(
            spark, data_dir, feed.reading(lat=NUMERIC_TEXT, lon=NUMERIC_TEXT)
        )
        .dropna(subset=list(PLACE))
        .groupBy(*PLACE)
        .agg(
            *latest_value_aggs,
            count("*").alias("messages"),
            F.min("localtime").alias("first_localtime"),
            F.max("localtime").alias("last_localtime"),
        )
        .withColumns({name: col(name).cast("decimal(10,6)") for name in ("lat", "lon")})
    )
    return Workspace(spark, output_dir).save("places", places_df)
