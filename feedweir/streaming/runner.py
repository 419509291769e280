"""Start ``foreachBatch`` streaming queries and await their termination."""

import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedweir.cluster import (
    cached,
    configured,
    is_local,
    passing_intermediates,
    shuffle_partitions,
)
from feedweir.plans.feeds import Feed
from feedweir.sinks.parquet import KeyedTable, ParquetStore
from feedweir.sources.topics import Topic
from feedweir.workspace import Workspace

log = logging.getLogger(__name__)

# A small batch would otherwise write a tiny file per topic or state partition to every table.
_MIN_ROWS_PER_FILE = 8192
_STREAM_DEFAULTS = {
    # Unbounded state, such as a row per sale id, would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # HotSpot does not JIT-compile larger methods, which codegen would produce for a wide feed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Compressing a cache that lives for one batch costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# On a local file system, the default manager spawns several processes per file rename.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings. Each stream checkpoints to its own named subdirectory.

    With ``follow``, a stream runs indefinitely and triggers at most once per ``interval``.
    Otherwise it stops after processing the data available at startup. ``partitions`` overrides the
    session's shuffle partition count, which is fixed after a stateful stream's first run.
    """

    checkpoints: str
    follow: bool = False
    interval: str = "0 seconds"
    partitions: int | None = None


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    name: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it after the last committed batch in its checkpoint.

    Each batch is cached and counted. Non-empty batches are passed to ``write_batch`` with a batch
    name that is stable across retries. That name includes the checkpoint's query id, so batches
    from a new checkpoint are never mistaken for ones already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df), passing_intermediates(batch_df.sparkSession):
            row_count = batch_df.count()
            if row_count:
                num_partitions = max(2, row_count // _MIN_ROWS_PER_FILE)
                write_batch(
                    batch_df.coalesce(num_partitions), f"{query_id}.{batch_id:08d}"
                )
        log.info(
            "%s batch %d: %d rows %s",
            name,
            batch_id,
            row_count,
            "written" if row_count else "skipped",
        )

    trigger = (
        {"processingTime": settings.interval}
        if settings.follow
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _stream_start_conf(stream_df.sparkSession, settings):
        return writer.start(checkpointLocation=f"{settings.checkpoints}/{name}")


@contextmanager
def _stream_start_conf(spark: SparkSession, settings: StreamSettings) -> Iterator[None]:
    """Temporarily apply the streaming config while a starting query clones the session."""
    defaults = _STREAM_DEFAULTS | (_LOCAL_DEFAULTS if is_local(spark) else {})
    with _START_LOCK:
        overrides = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        if settings.partitions:
            overrides["spark.sql.shuffle.partitions"] = str(settings.partitions)
        with configured(spark, overrides):
            yield


def start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, settings: StreamSettings
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into a table after every batch.

    There is no watermark, so a message updates its row no matter how late it arrives.
    """
    table.declare(aggregated_df.schema)
    return LiveTable(
        run_stream(aggregated_df, table.merge, table.name, settings, "update"),
        table.read,
    )


def replay(
    start_stream: Callable[[Topic, ParquetStore, StreamSettings], LiveTable],
    feed: Feed,
    workspace: Workspace,
    data_dir: str,
) -> DataFrame:
    """Replay landed messages into a live table in several batches and return the final table."""
    spark = workspace.spark
    topic = workspace.replay(data_dir, feed)
    # Cap the partitions, or a small replay would spend its time opening nearly empty state stores.
    num_partitions = min(shuffle_partitions(spark), topic.tasks_needed(spark))
    settings = StreamSettings(workspace.checkpoints, partitions=num_partitions)
    return start_stream(topic, workspace.store, settings).result()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
