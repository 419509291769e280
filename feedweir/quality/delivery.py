"""Completeness checks that verify all expected messages were published and landed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    size,
    struct,
    to_date,
    when,
)

from feedweir import views
from feedweir.cluster import materialize
from feedweir.functions.times import date_range
from feedweir.operators.ordered import collapse_runs, first_per_key
from feedweir.operators.records import split_valid_responses, union_labelled
from feedweir.plans.feeds import (
    ALL_FEEDS,
    MESSAGE_ID,
    PRICED_SALES,
    SALES_FILES,
    FileFeed,
)
from feedweir.plans.tables import RETAIL_TABLES, Table
from feedweir.sources import landed

_OFFSETS_PER_BLOCK = 1 << 14


def _read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records_by_feed = {
        feed.name: landed.topic(data_dir, feed).scan(spark) for feed in ALL_FEEDS
    }
    return union_labelled("feed", records_by_feed)


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message metrics for each feed, from its first day to its last.

    Days with no messages are flagged as ``skipped``.
    """
    metrics = {
        "messages": count("*"),
        "null_keys": count_if(isnull("msg_key")),
        "null_payloads": count_if(isnull("msg_value")),
        "payload_bytes": coalesce(F.sum(octet_length("msg_value")), lit(0)),
    }
    next_day = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    return (
        _read_all_records(spark, data_dir)
        .groupBy("feed", to_date("msg_ts").alias("day"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn("until", coalesce(date_sub(next_day, 1), "day"))
        .withColumn("batch_day", explode(date_range("day", "until")))
        .selectExpr(
            "feed",
            "batch_day",
            *[f"IF(batch_day = day, {name}, 0) AS {name}" for name in metrics],
            "batch_day <> day AS skipped",
        )
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, payload bytes and skew for each topic partition.

    ``load`` is the message count divided by the topic's mean. A value far above 1 indicates a hot
    key: producers send most messages with one key, so one consumer does most of the work.
    """
    avg_messages = avg("messages").over(Window.partitionBy("feed"))
    return (
        _read_all_records(spark, data_dir)
        .groupBy("feed", "msg_partition")
        .agg(
            count("*").alias("messages"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("payload_bytes"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_ts").alias("last_sent"),
        )
        .withColumn("load", col("messages") / avg_messages)
    )


def check_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retail messages whose key is null, empty or different from the payload ID.

    The key determines the partition, so these messages can arrive out of order relative to others
    with the same ID, and log compaction would retain or drop them for the wrong entity.
    """

    def read_message_keys(table: Table) -> DataFrame:
        messages_df = landed.messages(spark, data_dir, table.feed.only(table.key))
        return messages_df.selectExpr(
            *MESSAGE_ID, "msg_key", f"{table.key} AS payload_id"
        )

    key = col("msg_key")
    problem = (
        when(key.isNull(), "null_key")
        .when(key == "", "empty_key")
        .otherwise("wrong_key")
    )
    return (
        union_labelled(
            "feed", {table.name: read_message_keys(table) for table in RETAIL_TABLES}
        )
        .filter("payload_id IS NOT NULL AND msg_key IS DISTINCT FROM payload_id")
        .withColumn("problem", problem)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offset ranges between the landed messages of each topic partition."""
    return find_offset_gaps(_read_all_records(spark, data_dir))


def find_offset_gaps(
    records_df: DataFrame, block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find gaps between consecutive offsets per ``feed`` and partition.

    A skewed partition may hold most of a topic, so it is never sorted in full. Gaps are found
    within offset blocks, then between the last message of each block and the first of the next.
    """
    partition_keys = ("feed", "msg_partition")
    offset = col("msg_offset")
    block_window = Window.partitionBy(*partition_keys, "block").orderBy("msg_offset")
    message = struct("msg_offset", "msg_ts")
    boundaries_df = materialize(
        records_df.select(
            *partition_keys,
            "msg_offset",
            "msg_ts",
            expr(f"msg_offset div {block_size} AS block"),
        )
        .withColumns(
            {
                "after": lag(message).over(block_window),
                "ends": lead(offset).over(block_window).isNull(),
            }
        )
        .filter("ends OR after IS NULL OR msg_offset - after.msg_offset > 1")
        .select(*partition_keys, "block", "after", message.alias("before"))
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy("block")
    cross_block_df = boundaries_df.groupBy(*partition_keys, "block").agg(
        lag(F.max("before")).over(partition_window).alias("after"),
        F.min("before").alias("before"),
    )
    return (
        boundaries_df.unionByName(cross_block_df)
        .selectExpr(
            *partition_keys,
            "after.msg_offset AS after_offset",
            "before.msg_offset AS before_offset",
            "before.msg_offset - after.msg_offset - 1 AS missing_messages",
            "after.msg_ts AS after_ts",
            "before.msg_ts AS before_ts",
        )
        .filter("missing_messages > 0")
    )


def reconcile_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale ID's first row in the sales files with its first message on the topic.

    The status is only_file, only_topic, same or different. ``differing`` lists mismatched fields.
    """
    value_columns = [name for name in PRICED_SALES.field_names if name != "sale_id"]
    file_rows_df = landed.read_file_rows(
        spark, data_dir, FileFeed(SALES_FILES.name, PRICED_SALES)
    )
    file_sales_df = first_per_key(
        file_rows_df, ["sale_id"], value_columns, order=["file_name", "line_no"]
    )
    topic_sales_df = first_per_key(
        landed.messages(spark, data_dir, PRICED_SALES), ["sale_id"], value_columns
    )
    mismatch_sql = ", ".join(
        f"IF(file.{name} <=> topic.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        file_sales_df.select("sale_id", struct(*value_columns).alias("file"))
        .join(
            topic_sales_df.select("sale_id", struct(*value_columns).alias("topic")),
            "sale_id",
            "full",
        )
        .withColumn("unequal", expr(f"array_compact(array({mismatch_sql}))"))
        .withColumn(
            "status",
            when(isnull("topic"), "only_file")
            .when(isnull("file"), "only_topic")
            .when(size("unequal") == 0, "same")
            .otherwise("different"),
        )
        .selectExpr(
            "sale_id",
            "status",
            "IF(status = 'different', unequal, array()) AS differing",
        )
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather API calls that cannot be published: bad_status, unparsable or missing_key."""
    _, rejected_df = split_valid_responses(landed.read_responses(spark, data_dir))
    return rejected_df.drop("body").distinct()


def polling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive failed weather API calls per location, with recovery times."""
    runs_df = collapse_runs(
        views.calls(spark, data_dir).withColumn("failed", isnotnull("reason")),
        key="place",
        order=["fetched_at", "call_id"],
        state=["failed"],
        counts={
            "failed_calls": col("failed"),
            "bad_status_calls": col("reason") == "bad_status",
        },
    )
    return runs_df.filter("failed").selectExpr(
        "first.call_id AS first_call_id",
        "place",
        "first.fetched_at AS started_at",
        "last.fetched_at AS last_failed_at",
        "next.fetched_at AS recovered_at",
        "failed_calls",
        "bad_status_calls",
    )
