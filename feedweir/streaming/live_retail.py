"""Streaming retail tables, updated incrementally from messages that may be late or out of order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, max_by, struct

from feedweir import views
from feedweir.functions.values import TOTAL_TYPE, sum_money
from feedweir.operators.joins import Lookup, filter_by_keys
from feedweir.operators.ordered import first_per_key
from feedweir.operators.records import flatten_struct, typed_rows
from feedweir.plans.feeds import (
    CUSTOMERS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    PRICED_SALES,
    PRODUCTS,
)
from feedweir.sinks.parquet import KeyedTable, ParquetStore
from feedweir.sinks.store import append_table, empty_dataframe
from feedweir.sources import landed
from feedweir.sources.topics import Topic
from feedweir.streaming.runner import (
    LiveTable,
    StreamSettings,
    start_upsert_stream,
    replay,
    run_stream,
)
from feedweir.workspace import Workspace

_DAILY_REVENUE = "daily_revenue"
_FIRST_SALES = "first_sales"
_SALE_FACTS = (*MESSAGE_ORDER, "sale_date", "quantity", "price")


def start_customer_upsert(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Upsert each customer's latest message into ``current_customers``, including null fields.

    The latest message is chosen by message order rather than arrival order, so an older message
    never overwrites a newer one.
    """
    attribute_columns = [
        name for name in CUSTOMERS.field_names if name != "customer_id"
    ]
    latest_customers = (
        typed_rows(topic.stream(store.spark), CUSTOMERS)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            max_by(
                struct(*attribute_columns, *MESSAGE_ID), struct(*MESSAGE_ORDER)
            ).alias("last"),
            count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
        .select("customer_id", "last.*", "messages", "first_seen", "last_seen")
    )
    return start_upsert_stream(
        latest_customers,
        KeyedTable(store, "current_customers", ["customer_id"]),
        settings,
    )


def _with_batch_time(sales: DataFrame) -> DataFrame:
    """Drop sales with a null ``sale_id`` and add the micro-batch timestamp as ``batch_time``.

    Spark checkpoints this timestamp with the batch's offsets, so it identifies the batch across
    retries. Timestamps are only compared for equality, so a clock moving backwards is harmless.
    """
    return sales.filter("sale_id IS NOT NULL").withColumn(
        "batch_time", current_timestamp()
    )


def _seen_in_earlier_batch() -> Column:
    return F.min("batch_time") != F.max("batch_time")


def start_distinct_sales(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Deduplicate the stream on all sale fields and append new rows to ``distinct_sales``.

    ``dropDuplicates`` would shuffle every duplicate of a sale to one task, whereas partial
    aggregation merges them before the shuffle. A sale is new if all its occurrences so far
    arrived in the same batch.
    """
    table_name = "distinct_sales"
    fields = PRICED_SALES.field_names
    deduplicated_sales = (
        _with_batch_time(typed_rows(topic.stream(store.spark), PRICED_SALES))
        .groupBy(*fields)
        .agg(_seen_in_earlier_batch().alias("known"))
    )
    new_sales = deduplicated_sales.filter("NOT known").select(*fields)
    store.declare(table_name, new_sales.schema)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_table(batch_df, table_name, store, batch_id)

    return LiveTable(
        run_stream(new_sales, write_batch, table_name, settings, "update"),
        partial(store.read, table_name),
    )


def start_daily_revenue(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Incrementally update ``daily_revenue``, counting only the earliest message per ``sale_id``.

    Streaming state tracks the earliest message seen for each ID, and each batch adds new sales to
    the daily totals. If a late message precedes one already counted, the superseded message is
    looked up in ``first_sales`` and retracted. All other batches read only the daily table.
    """
    feed = PRICED_SALES.only("sale_id", "sale_date", "quantity", "price")
    earliest_sales = (
        _with_batch_time(typed_rows(topic.stream(store.spark), feed))
        .groupBy("sale_id")
        .agg(
            F.min(struct(*_SALE_FACTS, "batch_time")).alias("first"),
            _seen_in_earlier_batch().alias("displaces"),
        )
    )
    changes = (
        flatten_struct(earliest_sales, "first")
        .filter(col("batch_time") == current_timestamp())
        .select("sale_id", *_SALE_FACTS, "displaces")
    )
    store.declare(_FIRST_SALES, changes.drop("displaces").schema)
    store.declare(
        _DAILY_REVENUE,
        _aggregate_daily_totals(_daily_deltas(store.read(_FIRST_SALES), 1)).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        deltas = _daily_deltas(batch_df, 1)
        if not (
            superseded_ids := batch_df.filter("displaces").select("sale_id")
        ).isEmpty():
            stored_sales = filter_by_keys(
                store.read(_FIRST_SALES), superseded_ids, "sale_id"
            )
            superseded_sales = first_per_key(stored_sales, ["sale_id"], _SALE_FACTS)
            deltas = deltas.unionByName(_daily_deltas(superseded_sales, -1))
        daily_totals = _aggregate_daily_totals(
            deltas.unionByName(store.read(_DAILY_REVENUE))
        ).filter("sale_count > 0")
        # Write totals first, so a retry sees either its committed totals or an unchanged first_sales.
        store.replace(_DAILY_REVENUE, daily_totals, batch_id)
        append_table(batch_df.drop("displaces"), _FIRST_SALES, store, batch_id)

    query = run_stream(changes, write_batch, _DAILY_REVENUE, settings, "update")
    return LiveTable(query, partial(store.read, _DAILY_REVENUE))


def _daily_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.filter(views.VALID_SALE_CONDITION).selectExpr(
        "sale_date",
        f"{sign}L AS sale_count",
        f"{sign}L * quantity AS units",
        f"{sign} * quantity * price AS revenue",
        f"IF(date(msg_ts) > sale_date, {sign}L, 0L) AS late_sales",
    )


def _aggregate_daily_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("sale_date").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.sum("late_sales").alias("late_sales"),
    )


def start_below_cost_alerts(
    topic: Topic, store: ParquetStore, settings: StreamSettings, product_topic: Topic
) -> LiveTable:
    """Append each sale message priced below its product's cost to ``below_cost_alerts``.

    Product costs come from a snapshot of ``product_topic`` taken when the stream starts.
    """
    product_costs = views.PRODUCTS.of(
        product_topic.read(store.spark), ["category", "cost"]
    )
    product_lookup = Lookup(product_costs, "product_id")
    table_name = "below_cost_alerts"
    fields = ("sale_id", "product_id", "quantity", "price")
    valid_sales = (
        typed_rows(topic.stream(store.spark), PRICED_SALES.only(*fields))
        .filter("quantity > 0 AND price >= 0")
        .select(*MESSAGE_ID, *fields)
    )

    def build_alerts(sales: DataFrame) -> DataFrame:
        loss = expr("quantity * (cost - price)").cast(TOTAL_TYPE).alias("loss")
        output_columns = (
            "sale_id",
            "product_id",
            "category",
            "quantity",
            "price",
            "cost",
        )
        sales_with_cost = product_lookup.needed_by(sales).join(
            sales, "inner", stored=True
        )
        return sales_with_cost.filter("price < cost").select(
            *MESSAGE_ID, *output_columns, loss
        )

    def write_batch(sales: DataFrame, batch_id: str) -> None:
        append_table(build_alerts(sales), table_name, store, batch_id)

    store.declare(
        table_name,
        build_alerts(empty_dataframe(store.spark, valid_sales.schema)).schema,
    )
    return LiveTable(
        run_stream(valid_sales, write_batch, table_name, settings),
        partial(store.read, table_name),
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest streamed row per customer, with message count and first/last seen times."""
    return replay(
        start_customer_upsert, CUSTOMERS, Workspace(spark, output_dir), data_dir
    )


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the sales stream so that a republished sale is stored only once."""
    return replay(
        start_distinct_sales, PRICED_SALES, Workspace(spark, output_dir), data_dir
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by sale date, counting each sale once regardless of how late it arrives."""
    return replay(
        start_daily_revenue, PRICED_SALES, Workspace(spark, output_dir), data_dir
    )


def stream_below_cost_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert with the loss amount for each streamed sale priced below product cost."""
    start_stream = partial(
        start_below_cost_alerts, product_topic=landed.topic(data_dir, PRODUCTS)
    )
    return replay(start_stream, PRICED_SALES, Workspace(spark, output_dir), data_dir)
