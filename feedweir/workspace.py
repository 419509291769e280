"""The directory where a job stores its tables, topics and checkpoints."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedweir.cluster import new_shared_path, run_concurrently
from feedweir.plans.feeds import Feed
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed
from feedweir.sources.topics import FolderTopic

REPLAY_BATCHES_SETTING = "spark.feedweir.replayBatches"


class Workspace:
    """A job's output locations, rooted at ``output_dir`` or at a new path in shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "job")
        )
        self.store = ParquetStore(spark, f"{self.root}/tables")
        self.checkpoints = f"{self.root}/checkpoints"

    def topic(self, feed: Feed, history: FolderTopic | None = None) -> FolderTopic:
        """Return a feed's output topic. These topics form a data directory other jobs can read."""
        return replace(landed.topic(f"{self.root}/topics", feed), history=history)

    def replay(self, data_dir: str, feed: Feed) -> FolderTopic:
        """Return a topic that replays a feed's landed messages in multiple batches."""
        num_batches = int(self.spark.conf.get(REPLAY_BATCHES_SETTING, "3"))
        return landed.topic(data_dir, feed).replayed(
            self.spark, self.topic(feed).path, num_batches
        )

    def replays(
        self, data_dir: str, feeds: Sequence[Feed]
    ) -> Callable[[Feed], FolderTopic]:
        """Replay the feeds concurrently and return a lookup function from feed to topic."""
        topics = run_concurrently(self.spark, partial(self.replay, data_dir), feeds)
        return dict(zip(feeds, topics)).__getitem__

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        self.store.replace(table, rows)
        return self.store.read(table)
