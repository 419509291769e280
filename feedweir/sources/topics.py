"""Topics of key/value records, backed by Kafka or a directory of Parquet files.

Both return records with :data:`RECORD_SCHEMA`, so jobs are independent of the backend.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnull,
    lit,
    timestamp_add,
    unix_micros,
    when,
)

from feedweir.cluster import get_settings_with_prefix
from feedweir.files import FileSystem
from feedweir.operators.records import union_sources
from feedweir.plans.feeds import MESSAGE_ID, MESSAGE_ORDER
from feedweir.sources.scans import estimate_parse_tasks, repartition_if_needed

RECORD_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp_ntz,"
    " msg_key binary, msg_value binary, msg_origin string"
)

KAFKA_SETTINGS = "spark.feedweir.kafka."


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset."""

    def publish(self, df: DataFrame, by_key: bool = True) -> None:
        """Publish records with ``msg_key``, ``msg_value``, ``msg_origin`` and ``sequence``.

        Sequence numbers must be unique and non-negative. Per-key ordering is preserved by default.
        Set ``by_key`` to false when keys do not identify entities, so ordering can be traded for
        throughput.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. security settings or ``minPartitions``.
    """

    name: str
    brokers: str
    records_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def is_configured(spark: SparkSession) -> bool:
        return "bootstrap.servers" in get_settings_with_prefix(spark, KAFKA_SETTINGS)

    @classmethod
    def from_session(cls, spark: SparkSession, name: str) -> KafkaTopic:
        """Build an instance from the Kafka client properties under ``spark.feedweir.kafka.``."""
        client_config = get_settings_with_prefix(spark, KAFKA_SETTINGS)
        brokers = client_config.pop("bootstrap.servers")
        return cls(
            name,
            brokers,
            options={f"kafka.{key}": value for key, value in client_config.items()},
        )

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # A constant key skews a whole feed into one partition, so split the read across tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.read_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            **self.read_options(),
        }
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, df: DataFrame, by_key: bool = True) -> None:
        """Publish records. Kafka preserves order per task, so ``by_key`` uses one task per key."""
        if by_key:
            null_key_salt = when(isnull("msg_key"), col("sequence"))
            df = df.repartition("msg_key", null_key_salt).sortWithinPartitions(
                "sequence"
            )
        to_kafka(df).write.save(format="kafka", mode="append", **self.write_options())


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to :data:`RECORD_SCHEMA`."""
    return df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        _to_utc_ntz(col("timestamp")).alias("msg_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        expr(
            "string(get(filter(headers, h -> h.key = 'origin'), 0).value) AS msg_origin"
        ),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Map records to the columns expected by the Kafka connector."""
    return df.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "array(struct('origin' AS key, binary(msg_origin) AS value)) AS headers",
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet at ``path``. Supports one publisher at a time.

    ``history`` is a read-only source of earlier messages from the same topic.
    """

    name: str
    path: str
    files_per_batch: int = 4096
    history: FolderTopic | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        df = repartition_if_needed(self.scan(spark), self.path, *MESSAGE_ID)
        return union_sources([self.history.read(spark), df]) if self.history else df

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read ``path`` without repartitioning, for callers that do not parse payloads."""
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        source_path = self.path
        if FileSystem(spark, source_path).is_file(source_path):
            # The file stream source accepts a directory or a glob, but not a plain file path.
            parent_dir, separator, file_name = source_path.rpartition("/")
            source_path = f"{parent_dir}{separator}{{{file_name}}}"
        reader = spark.readStream.schema(RECORD_SCHEMA)
        df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            source_path
        )
        df = repartition_if_needed(
            df, self.path, *MESSAGE_ID, files_at_once=self.files_per_batch
        )
        return union_sources([self.history.stream(spark), df]) if self.history else df

    def publish(self, df: DataFrame, by_key: bool = True) -> None:
        """Append records after the highest offset, in sequence order regardless of writer task.

        The topic has a single partition, since read parallelism comes from its files.
        """
        metadata_columns = {
            "topic": lit(self.name),
            "msg_partition": lit(0),
            "msg_offset": col("sequence") + self._next_offset(df.sparkSession),
            "msg_ts": _to_utc_ntz(current_timestamp()),
        }
        self.land(df.withColumns(metadata_columns).drop("sequence"))

    def land(self, df: DataFrame) -> None:
        """Append records that already have a partition, offset and timestamp."""
        df.write.mode("append").parquet(self.path)

    def tasks_needed(self, spark: SparkSession) -> int:
        """Estimate the number of tasks needed to parse the messages at ``path``."""
        _, size_bytes = FileSystem(spark, self.path).extent(self.path)
        return estimate_parse_tasks(spark, size_bytes)

    def replayed(
        self, spark: SparkSession, replay_dir: str, batch_count: int
    ) -> FolderTopic:
        """Return a topic that replays ``path`` in about ``batch_count`` micro-batches.

        If there are enough files, they are read in place. Otherwise they are first repartitioned
        into ``replay_dir``, since a file stream never splits a file across batches. This changes
        only batch boundaries, which do not affect any job's result. A restart reuses the existing
        replay files and adds new ones for messages that have landed since.
        """
        file_count, size_bytes = FileSystem(spark, self.path).extent(self.path)
        fs = FileSystem(spark, replay_dir)
        is_restart = fs.exists(replay_dir)
        if file_count > batch_count and not is_restart:
            return replace(
                self,
                files_per_batch=min(file_count // batch_count, self.files_per_batch),
            )
        replay_topic = FolderTopic(
            self.name,
            replay_dir,
            estimate_parse_tasks(spark, size_bytes // batch_count),
        )
        new_df = self.scan(spark)
        if is_restart:
            new_df = new_df.join(
                replay_topic.scan(spark), list(MESSAGE_ID), "left_anti"
            )
            if new_df.isEmpty():
                return replay_topic
        staging_dir = f"{replay_dir.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
        new_df.repartitionByRange(
            replay_topic.files_per_batch * batch_count, *MESSAGE_ORDER
        ).write.parquet(staging_dir)
        part_files = [
            name for name in fs.names(staging_dir) if name.startswith("part-")
        ]
        for mtime_ms, name in enumerate(part_files, start=int(time.time() * 1000)):
            fs.set_modified(f"{staging_dir}/{name}", mtime_ms)
            fs.rename(f"{staging_dir}/{name}", f"{replay_dir}/{name}")
        return replay_topic

    def _next_offset(self, spark: SparkSession) -> int:
        base_offset = self.history._next_offset(spark) if self.history else 0
        if not FileSystem(spark, self.path).exists(self.path):
            return base_offset
        max_offset = self.scan(spark).agg(F.max("msg_offset")).first()[0]
        return base_offset if max_offset is None else max(base_offset, max_offset + 1)
