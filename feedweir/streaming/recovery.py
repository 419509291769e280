"""Recovery scenarios: stop an ingestion job, inject a failure, restart it and return its output.

They verify that restarts neither lose nor duplicate rows on a given cluster and file system.
"""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.operators.constraints import find_orphan_keys
from feedweir.plans import feeds, tables
from feedweir.plans.feeds import MESSAGE_ID, Feed
from feedweir.plans.tables import WEATHER_TABLES, Table
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed
from feedweir.streaming.ingest import start_ingest, denormalize_weather
from feedweir.streaming.runner import StreamSettings
from feedweir.workspace import Workspace


class _CrashingStore(ParquetStore):
    """A store that fails right after writing a given table, before the batch is committed."""

    def __init__(self, store: ParquetStore, after: Table):
        super().__init__(store.spark, store.root)
        self.after = after
        self.crashed = False

    def append(self, table: str, rows: DataFrame, batch: str) -> None:
        super().append(table, rows, batch)
        if table == self.after.name:
            self.crashed = True
            raise RuntimeError("Planned crash of a recovery drill")


@dataclass
class _RecoveryScenario:
    """Runs a feed's job on a single checkpoint, with its input split at the ``pause`` timestamp."""

    workspace: Workspace
    data_dir: str
    feed: Feed
    pause: str

    def run_until_pause(self) -> None:
        self._deliver(early=True)
        self._run(self.workspace.store)

    def crash_and_recover(self, after: Table) -> None:
        self._deliver(early=False)
        crashing_store = _CrashingStore(self.workspace.store, after)
        try:
            self._run(crashing_store)
        except StreamingQueryException:
            if not crashing_store.crashed:
                raise
        self._run(self.workspace.store)

    def _deliver(self, early: bool) -> None:
        is_before_pause = col("msg_ts") < lit(self.pause).cast("timestamp_ntz")
        records = landed.read_records(self.workspace.spark, self.data_dir, self.feed)
        self.workspace.topic(self.feed).land(
            records.filter(is_before_pause if early else ~is_before_pause)
        )

    def _run(self, store: ParquetStore) -> None:
        settings = StreamSettings(self.workspace.checkpoints)
        start_ingest(
            self.feed, self.workspace.topic(self.feed), store, settings
        ).awaitTermination()


def resume_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause: str = "2023-01-01",
) -> DataFrame:
    """Stop the sales job at ``pause``, crash it between a write and its commit, then resume it.

    Returns the stored table. ``from_first_run`` flags rows that existed with the same id at the stop.
    """
    workspace = Workspace(spark, output_dir)
    scenario = _RecoveryScenario(workspace, data_dir, feeds.SALES, pause)
    scenario.run_until_pause()
    # A DataFrame's file listing is fixed at creation, so this remains a snapshot of the first run.
    first_run_df = workspace.store.read(tables.SALES.name).select(
        "id", lit(True).alias("from_first_run")
    )
    scenario.crash_and_recover(after=tables.SALES)
    return (
        workspace.store.read(tables.SALES.name)
        .join(first_run_df, "id", "left")
        .fillna({"from_first_run": False})
        .select(*MESSAGE_ID, "id", *feeds.SALES.field_names, "from_first_run")
    )


def resume_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause: str = "2023-03-19",
) -> DataFrame:
    """Stop the weather job at ``pause``, crash it between two table writes, then resume it.

    Raises if any foreign key is orphaned. Otherwise returns each message with its stored row
    count, which must be six, and one value from each referenced table.
    """
    workspace = Workspace(spark, output_dir)
    scenario = _RecoveryScenario(workspace, data_dir, feeds.WEATHER, pause)
    store = workspace.store
    scenario.run_until_pause()
    scenario.crash_and_recover(after=tables.ASTRO)
    if orphan_count := find_orphan_keys(store.read, WEATHER_TABLES).count():
        raise RuntimeError(
            f"{orphan_count} stored links lead to no row after the recovery"
        )
    output_columns = (
        "data_id",
        "stored_rows",
        "unit",
        "name",
        "temperature",
        "moon_phase",
        "pm2_5",
    )
    wide_df = denormalize_weather(store, count_rows=True)
    return wide_df.dropna(subset=list(MESSAGE_ID)).select(*MESSAGE_ID, *output_columns)
