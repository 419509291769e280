"""The five ingestion jobs: every message of a topic becomes one row in each of its feed's tables.

Nothing is deduplicated or filtered. Duplicate, late and invalid messages are kept, unparseable
fields are null, and each row retains the partition and offset of its message.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, posexplode, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from feedweir.cluster import materialize
from feedweir.operators.normalize import denormalize, build_wide_rows, split_tables
from feedweir.operators.records import union_sources
from feedweir.plans import feeds, tables
from feedweir.plans.feeds import ALL_FEEDS, MESSAGE_ID, Feed
from feedweir.plans.tables import ALL_TABLES, Table, tables_for_feed
from feedweir.sinks.jdbc import JdbcStore
from feedweir.sinks.store import Store, write_tables
from feedweir.sources import landed
from feedweir.sources.topics import KafkaTopic, Topic
from feedweir.streaming.runner import StreamSettings, await_all, run_stream
from feedweir.workspace import Workspace

_WEATHER_IDS = (
    "data_id",
    "request_id",
    "location_id",
    "current_id",
    "astro_id",
    "quality_id",
)


def start_ingest(
    feed: Feed, topic: Topic, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Stream a topic into its feed's tables, parsing each payload only once."""
    target_tables = tables_for_feed(feed)
    wide_df = build_wide_rows(topic.stream(store.spark), target_tables)
    for table, table_df in split_tables(wide_df, target_tables).items():
        store.declare(table.name, table_df.schema)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        write_tables(split_tables(batch_df, target_tables), store, batch_name)

    return run_stream(wide_df, write_batch, feed.name, settings)


def run_feeds(
    chosen: Iterable[Feed],
    source: Callable[[Feed], Topic],
    store: Store,
    settings: StreamSettings,
) -> None:
    """Ingest several feeds concurrently, each with its own checkpoint."""
    await_all(start_ingest(feed, source(feed), store, settings) for feed in chosen)


def ingest_landed(workspace: Workspace, data_dir: str, *chosen: Feed) -> Store:
    """Incrementally ingest the given feeds' landed messages into the workspace's tables."""
    source = partial(landed.topic, data_dir)
    run_feeds(chosen, source, workspace.store, StreamSettings(workspace.checkpoints))
    return workspace.store


def denormalize_weather(store: Store, count_rows: bool = False) -> DataFrame:
    """Join the six weather tables on their surrogate keys, with the fields in payload order.

    ``count_rows`` adds ``stored_rows``, the number of rows a message has across the joined
    tables. The count reuses the join's sort order, so it needs no extra scan or shuffle.
    """
    count_columns = {
        table.name: f"_rows_in_{table.name}" for table in tables.WEATHER_TABLES
    }

    def read_with_row_count(name: str) -> DataFrame:
        rows_per_message = count("*").over(Window.partitionBy(*MESSAGE_ID))
        return store.read(name).withColumn(count_columns[name], rows_per_message)

    wide_df = denormalize(
        read_with_row_count if count_rows else store.read, tables.DATAS
    )
    fields = [name for name in feeds.WEATHER.field_names if name in wide_df.columns]
    if count_rows:
        wide_df = wide_df.withColumn(
            "stored_rows", sum(map(zeroifnull, count_columns.values()))
        )
        fields.append("stored_rows")
    return wide_df.select(*MESSAGE_ID, *_WEATHER_IDS, *fields)


def table_row_counts(
    store: Store, target_tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count each table's rows, distinct source messages, and rows with an all-null payload."""

    def flag_blank_rows(table_index: int, table: Table) -> DataFrame:
        blank_condition = (
            " AND ".join(f"`{name}` IS NULL" for name in table.payload_columns)
            or "false"
        )
        return store.read(table.name).selectExpr(
            f"{table_index} AS no", *MESSAGE_ID, f"{blank_condition} AS blank"
        )

    counts_df = (
        union_sources(
            flag_blank_rows(table_index, table)
            for table_index, table in enumerate(target_tables)
        )
        .groupBy("no", *MESSAGE_ID)
        .agg(count("*").alias("copies"), count_if("blank").alias("blank"))
        .groupBy("no")
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("messages"),
            F.sum("blank").alias("blank_rows"),
        )
    )
    table_names = posexplode(lit([table.name for table in target_tables])).alias(
        "no", "table_name"
    )
    return (
        store.spark.range(1)
        .select(table_names)
        .join(counts_df, "no", "left")
        .drop("no")
        .fillna(0)
    )


def ingest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream nested weather messages into six normalized tables and return them joined."""
    return denormalize_weather(
        ingest_landed(Workspace(spark, output_dir), data_dir, feeds.WEATHER)
    )


def ingest_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sale messages into a typed table, assigning each row a surrogate key."""
    store = ingest_landed(Workspace(spark, output_dir), data_dir, feeds.SALES)
    return store.read(tables.SALES.name).select(
        *MESSAGE_ID, "id", *feeds.SALES.field_names
    )


def ingest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream customer messages into a typed table."""
    store = ingest_landed(Workspace(spark, output_dir), data_dir, feeds.CUSTOMERS)
    return store.read(tables.CUSTOMERS.name)


def ingest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream product messages into a typed table, with prices and costs exact to the cent."""
    store = ingest_landed(Workspace(spark, output_dir), data_dir, feeds.PRODUCTS)
    return store.read(tables.PRODUCTS.name)


def ingest_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw messages, using the message key as the id or generating one if it is missing."""
    store = ingest_landed(Workspace(spark, output_dir), data_dir, feeds.ARCHIVE)
    return store.read(tables.ARCHIVE.name).select(*MESSAGE_ID, "msg_key", "id", "value")


def run_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all five feeds concurrently and return row counts for the ten tables.

    The feeds run a second time to pick up messages that landed during the long initial run.
    The second run adds no rows if there is no new data.
    """
    workspace = Workspace(spark, output_dir)
    ingest_landed(workspace, data_dir, *ALL_FEEDS)
    return table_row_counts(ingest_landed(workspace, data_dir, *ALL_FEEDS))


def ingest_from_broker(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    chosen: Sequence[Feed] = ALL_FEEDS,
) -> DataFrame:
    """Append feeds from the configured Kafka broker to the configured database until stopped.

    The broker is set by ``spark.feedweir.kafka.bootstrap.servers`` and the database by
    ``spark.feedweir.jdbc.url``; checkpoints are stored in ``output_dir``. If no broker is
    configured, the landed topics are read to the end instead.

    Returns the final row counts from :func:`table_row_counts`.
    """
    use_kafka = KafkaTopic.is_configured(spark)
    if use_kafka and not output_dir:
        raise ValueError(
            "Give an output_dir for the checkpoints, or every start reads the topics anew"
        )

    def get_topic(feed: Feed) -> Topic:
        return (
            KafkaTopic.from_session(spark, feed.topic)
            if use_kafka
            else landed.topic(data_dir, feed)
        )

    store = JdbcStore.from_session(spark)
    run_feeds(
        chosen,
        get_topic,
        store,
        StreamSettings(Workspace(spark, output_dir).checkpoints, use_kafka),
    )
    return materialize(
        table_row_counts(
            store, [table for feed in chosen for table in tables_for_feed(feed)]
        )
    )
