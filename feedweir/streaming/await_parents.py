"""Buffer sales until their product and customer arrive, to avoid foreign key violations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from feedweir.cluster import materialize, run_concurrently
from feedweir.operators.joins import Lookup, filter_by_keys, join_lookups
from feedweir.operators.records import typed_rows, union_sources
from feedweir.plans.feeds import MESSAGE_ID, MESSAGE_ORDER, RETAIL_FEEDS, Feed
from feedweir.plans.tables import RETAIL_TABLES, SALES, Table
from feedweir.sinks.parquet import ParquetStore
from feedweir.sinks.store import append_table
from feedweir.sources.topics import Topic
from feedweir.streaming.runner import LiveTable, StreamSettings, run_stream
from feedweir.workspace import Workspace

ARRIVALS_TABLE = "parent_arrivals"
PENDING_TABLE = "pending_sales"

_SALE_COLUMNS = (*MESSAGE_ORDER, *SALES.column_names)


def start_sales_awaiting_parents(
    source: Callable[[Feed], Topic], store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Stream the three retail topics, appending a sale to ``sales`` once both parents exist.

    Until then the sale is buffered in ``pending_sales``, with no timeout. The topics are unioned
    into one stream, so each batch sees parents and sales from the same point in time. A
    stream-stream join would keep every sale in state forever, with each product's in one task.
    """

    def read_table_stream(table: Table) -> DataFrame:
        feed = table.feed if table == SALES else table.feed.only(table.key)
        required_keys = [parent.key for parent in table.parents] or [table.key]
        df = typed_rows(source(table.feed).stream(store.spark), feed).dropna(
            subset=required_keys
        )
        return df.select(
            lit(table.name).alias("source"), *MESSAGE_ORDER, *feed.field_names
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_table(
            _first_parent_arrivals(batch_df), ARRIVALS_TABLE, store, batch_name
        )
        new_df = batch_df.filter(col("source") == SALES.name).select(
            *_SALE_COLUMNS, lit(False).alias("waited")
        )
        # A pending sale can only be released if one of its parents arrived in this batch.
        retry_df = union_sources(
            filter_by_keys(
                store.read(PENDING_TABLE),
                batch_df.filter(col("source") == parent.name),
                parent.key,
            )
            for parent in SALES.parents
        )
        candidates_df = new_df.unionByName(
            retry_df.distinct().withColumn("waited", lit(True))
        )
        sales = materialize(_with_parent_arrivals(candidates_df, store))
        append_table(
            sales.filter("complete").select(*_SALE_COLUMNS),
            SALES.name,
            store,
            batch_name,
        )
        # Update the pending table last, so a retried batch still finds the sales it released.
        released_df = sales.filter("complete AND waited").select(*MESSAGE_ID)
        store.revise(
            PENDING_TABLE,
            released_df,
            sales.filter("NOT (complete OR waited)").select(*_SALE_COLUMNS),
            batch_name,
        )

    messages = union_sources(map(read_table_stream, RETAIL_TABLES))
    store.declare(ARRIVALS_TABLE, _first_parent_arrivals(messages).schema)
    for table_name in (SALES.name, PENDING_TABLE):
        store.declare(table_name, messages.select(*_SALE_COLUMNS).schema)
    query = run_stream(messages, write_batch, "sales_awaiting_parents", settings)
    return LiveTable(query, partial(release_report, store))


def _first_parent_arrivals(messages: DataFrame) -> DataFrame:
    key = coalesce(*[parent.key for parent in SALES.parents]).alias("key")
    parents_df = messages.filter(col("source") != SALES.name).select(
        "source", key, "msg_ts"
    )
    return parents_df.groupBy("source", "key").agg(F.min("msg_ts").alias("msg_ts"))


def _with_parent_arrivals(sales: DataFrame, store: ParquetStore) -> DataFrame:
    """Add ``complete`` (all parents have arrived) and ``released_at`` (null until they have)."""

    def build_arrival_lookup(parent: Table) -> Lookup:
        arrivals_df = store.read_for(
            ARRIVALS_TABLE, sales.withColumnRenamed(parent.key, "key"), "key"
        )
        parent_df = arrivals_df.filter(col("source") == parent.name).withColumnRenamed(
            "key", parent.key
        )
        return Lookup(
            parent_df.groupBy(parent.key).agg(F.min("msg_ts").alias(parent.name)),
            parent.key,
        )

    sales = join_lookups(
        sales,
        run_concurrently(store.spark, build_arrival_lookup, SALES.parents),
        stored=True,
    )
    arrival_columns = [parent.name for parent in SALES.parents]
    has_all_parents = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in arrival_columns)
    )
    released_at = when(has_all_parents, greatest("msg_ts", *arrival_columns))
    return sales.withColumns(
        {"complete": has_all_parents, "released_at": released_at}
    ).drop(*arrival_columns)


def release_report(store: ParquetStore) -> DataFrame:
    """Return every stored or buffered sale with its status: immediate, waited or pending.

    Uses message timestamps rather than processing time, so batching does not affect the report.
    """
    sales = store.read(SALES.name).unionByName(store.read(PENDING_TABLE))
    status = (
        when(~col("complete"), "pending")
        .when(col("released_at") == col("msg_ts"), "immediate")
        .otherwise("waited")
    )
    return _with_parent_arrivals(sales, store).select(
        *MESSAGE_ID,
        "sale_id",
        "product_id",
        "customer_id",
        status.alias("status"),
        "released_at",
    )


def stream_sales_await_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether and when each sale was released, based on product and customer arrivals."""
    workspace = Workspace(spark, output_dir)
    source = workspace.replays(data_dir, RETAIL_FEEDS)
    settings = StreamSettings(workspace.checkpoints)
    return start_sales_awaiting_parents(source, workspace.store, settings).result()
