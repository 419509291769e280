"""Landing zone readers. Each input is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.operators.records import typed_rows
from feedweir.plans.feeds import Feed, FileFeed
from feedweir.sources.csv_files import read_csv_lines
from feedweir.sources.scans import repartition_if_needed
from feedweir.sources.topics import FolderTopic

_SCHEMAS = {
    "api_responses": (
        "call_id bigint, place string, fetched_at timestamp_ntz, status_code int, body string"
    ),
    "csv_lines": "feed string, file_name string, line_no bigint, line_text string",
    "delete_requests": (
        "ticket_id bigint, target_table string, target_key string, requested_at timestamp_ntz"
    ),
}


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread_by: str
) -> DataFrame:
    path = _path(data_dir, name)
    return repartition_if_needed(
        spark.read.schema(_SCHEMAS[name]).parquet(path), path, spread_by
    )


def topic(data_dir: str, feed: Feed) -> FolderTopic:
    """Return a topic backed by the feed's landed messages."""
    return FolderTopic(feed.topic, _path(data_dir, feed.landed_as))


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all of a feed's landed messages as raw records."""
    return topic(data_dir, feed).read(spark)


def messages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all of a feed's landed messages, parsed into one typed column per field."""
    return typed_rows(read_records(spark, data_dir, feed), feed)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather API responses. The same call may appear more than once."""
    return _read_dataset(spark, data_dir, "api_responses", spread_by="call_id")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publishers' source files, one row per line."""
    return _read_dataset(spark, data_dir, "csv_lines", spread_by="line_no")


def read_file_rows(
    spark: SparkSession, data_dir: str, file_feed: FileFeed
) -> DataFrame:
    """Read the data lines of a feed's landed files, parsed into one typed column per field."""
    return read_csv_lines(
        csv_lines(spark, data_dir).filter(col("feed") == file_feed.name), file_feed.feed
    )


def delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to delete keys from the stored tables."""
    return _read_dataset(spark, data_dir, "delete_requests", spread_by="ticket_id")
