"""Tables as plain Parquet directories: ``<root>/<table>/batch=<name>/``."""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, substring_index
from pyspark.sql.types import LongType, StructField, StructType

from feedweir.files import FileSystem
from feedweir.operators.joins import KeyFilter, broadcast_limit, filter_by_keys
from feedweir.plans.feeds import MESSAGE_ID
from feedweir.plans.tables import Table
from feedweir.sinks.store import tombstone_table_name, empty_dataframe

_BATCH_PREFIX = "batch="
_DEFAULT_BATCH_NAME = "rewrite"
_REWRITE_BYTES_PER_MERGE = 1024 * 1024 * 1024


@dataclass(frozen=True)
class RowMutation:
    """An update or delete of stored rows, identified by their ``key`` columns.

    Given any subset of the table, ``find`` returns the affected rows and ``apply`` returns the
    whole subset after the mutation.
    """

    key: Sequence[str]
    find: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame], DataFrame]


def _build_delete_mutation(delete_keys_df: DataFrame) -> RowMutation | None:
    keys = KeyFilter(delete_keys_df)
    if not keys.count:
        return None
    return RowMutation(keys.key, keys.found_in, lambda df: keys.join(df, "left_anti"))


class ParquetStore:
    """Parquet tables under ``root``. Requires a file system with atomic directory renames.

    A table directory contains only the table's data, so any Parquet reader can open it. Each batch
    is staged and then renamed into place; already committed batches are skipped. A batch that
    replaces files includes a manifest of them, so the next run can complete an interrupted swap.

    Replaced files written by this instance are deleted. Files from earlier runs are archived under
    ``_superseded`` for their owner to review. Each table supports a single writer, and a query
    that reads a table during a rewrite may need to be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._schemas: dict[str, StructType] = {}
        self._written: set[tuple[str, str]] = set()
        self._settled: set[str] = set()
        self._settling = threading.Lock()

    def declare(self, table: str, schema: StructType) -> None:
        self._schemas[table] = schema

    def declare_checked(self, table: Table, schema: StructType) -> None:
        self.declare(table.name, schema)

    def append(self, table: str, df: DataFrame, batch: str) -> None:
        if not self.has_batch(table, batch):
            self._commit(table, df, batch, replaced=[])

    def fill(self, table: str, df: DataFrame) -> None:
        if self.exists(tombstone_table := tombstone_table_name(table)):
            df = df.join(self.read(tombstone_table), list(MESSAGE_ID), "left_anti")
        self.replace(table, df)

    def replace(self, table: str, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if batch is None or not self.has_batch(table, batch):
            self._commit(table, df, batch, self._files.names(self.location(table)))
        self.declare(table, df.schema)

    def revise(
        self,
        table: str,
        change: DataFrame | RowMutation | None,
        inserts_df: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Delete rows matching ``change`` on its columns and append ``inserts_df`` in one commit.

        Only files containing a matching row are rewritten. Pass a :class:`RowMutation` as
        ``change`` to also update rows in the same pass, avoiding a second read to reinsert them.
        """
        if batch is not None and self.has_batch(table, batch):
            return
        mutation = change if self.exists(table) else None
        if isinstance(mutation, DataFrame):
            mutation = _build_delete_mutation(mutation)
        if not (mutation and (affected_files := self._files_holding(table, mutation))):
            if inserts_df is not None:
                self._commit(table, inserts_df, batch, replaced=[])
            return
        table_dir = self.location(table)
        reader = self.spark.read.schema(self.read(table).schema)
        existing_df = reader.parquet(
            *[f"{table_dir}/{path}" for path in affected_files]
        )
        retained_df = mutation.apply(existing_df).select(*existing_df.columns)
        output_df = (
            retained_df if inserts_df is None else retained_df.unionByName(inserts_df)
        )
        self._commit(
            table, output_df, batch, self._with_whole_batches(table, affected_files)
        )

    def delete(self, table: str, deletes_df: DataFrame) -> None:
        tombstone_table = tombstone_table_name(table)
        self.declare(tombstone_table, deletes_df.schema)
        self._commit(
            tombstone_table,
            deletes_df.join(self.read(tombstone_table), list(MESSAGE_ID), "left_anti"),
            None,
            [],
        )
        self.revise(table, deletes_df.select(*MESSAGE_ID))

    def compact(self, table: str, *sort_columns: str) -> None:
        """Compact small batches into a few large files, range-partitioned by ``sort_columns``."""
        if len(self.batches(table)) > 1:
            partitioned_df = self.read(table).repartitionByRange(*sort_columns)
            self.replace(table, partitioned_df.sortWithinPartitions(*sort_columns))

    def read(self, table: str) -> DataFrame:
        schema = self._schemas.get(table)
        if schema is not None and not self.exists(table):
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        reader = (
            reader.option("mergeSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        return reader.parquet(self.location(table))

    def read_for(self, table: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Read a table, filtered to the keys in ``keys_df`` if it is too large to broadcast."""
        is_large = self.size(table) > broadcast_limit(self.spark)
        return (
            filter_by_keys(self.read(table), keys_df, key)
            if is_large
            else self.read(table)
        )

    def exists(self, table: str) -> bool:
        return self._files.exists(self.location(table))

    def location(self, table: str) -> str:
        """Return the table directory, after completing any pending swap."""
        with self._settling:
            if table not in self._settled:
                self._finish_swap(table)
                self._settled.add(table)
        return f"{self.root}/{table}"

    def size(self, table: str) -> int:
        """Return the total size of the table's files in bytes."""
        return self._files.extent(self.location(table))[1] if self.exists(table) else 0

    def batches(self, table: str) -> list[str]:
        """List the batches currently in the table."""
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self._files.names(self.location(table))
        ]

    def has_batch(self, table: str, batch: str) -> bool:
        """Return whether the batch was ever committed, even if it has since been rewritten."""
        stream, batch_id = _parse_batch_name(batch)
        batch_exists = self._files.exists(
            f"{self.location(table)}/{_BATCH_PREFIX}{batch}"
        )
        return batch_exists or self._mark(table, stream) >= batch_id

    def generation(self, table: str) -> int:
        """Return a version number that increases with every rewrite."""
        return self._mark(table, _DEFAULT_BATCH_NAME) + 1

    def superseded(self, table: str) -> list[str]:
        """List the archive directories containing replaced files from earlier runs."""
        archive_dir = f"{self.root}/_superseded/{table}"
        return [f"{archive_dir}/{name}" for name in self._files.names(archive_dir)]

    def _files_holding(self, table: str, mutation: RowMutation) -> list[str]:
        relative_path = substring_index("_metadata.file_path", "/", -2).alias("_path")
        matched_df = mutation.find(
            self.read(table).select(*mutation.key, relative_path)
        )
        return [row[0] for row in matched_df.select("_path").distinct().collect()]

    def _with_whole_batches(self, table: str, paths: Sequence[str]) -> list[str]:
        """Collapse paths to their batch directory when they cover all of its Parquet files."""
        paths_by_batch, replaced = defaultdict(list), []
        for path in paths:
            paths_by_batch[path.partition("/")[0]].append(path)
        for batch_dir, batch_paths in paths_by_batch.items():
            names = self._files.names(f"{self.location(table)}/{batch_dir}")
            replaced += (
                batch_paths
                if len(batch_paths) < sum(n.endswith(".parquet") for n in names)
                else [batch_dir]
            )
        return replaced

    def _commit(
        self, table: str, df: DataFrame, batch: str | None, replaced: list[str]
    ) -> None:
        commit_id = uuid.uuid4().hex
        staging_dir = f"{self.root}/_staging/{table}-{commit_id}"
        batch_dir = _BATCH_PREFIX + (batch or f"{_DEFAULT_BATCH_NAME}-{commit_id}")
        df.write.parquet(staging_dir)
        if replaced:
            self._files.write_text(f"{staging_dir}/_replaces", "\n".join(replaced))
            self._files.rename(staging_dir, f"{self.root}/_swaps/{table}/{batch_dir}")
            self._settled.discard(table)
            self.location(table)
        else:
            self._files.rename(staging_dir, f"{self.location(table)}/{batch_dir}")
        self._written.add((table, batch_dir))

    def _finish_swap(self, table: str) -> None:
        swap_dir = f"{self.root}/_swaps/{table}"
        table_dir = f"{self.root}/{table}"
        for new_batch in self._files.names(swap_dir):
            self._raise_mark(table, _DEFAULT_BATCH_NAME, self.generation(table))
            for path in self._files.read_text(
                f"{swap_dir}/{new_batch}/_replaces"
            ).splitlines():
                old_batch = path.partition("/")[0]
                if not old_batch.startswith(_BATCH_PREFIX + _DEFAULT_BATCH_NAME):
                    self._raise_mark(
                        table, *_parse_batch_name(old_batch.removeprefix(_BATCH_PREFIX))
                    )
                if (table, old_batch) in self._written:
                    self._files.remove_own(f"{table_dir}/{path}")
                elif self._files.exists(f"{table_dir}/{path}"):
                    archive_path = f"{self.root}/_superseded/{table}/{new_batch.removeprefix(_BATCH_PREFIX)}/{path}"
                    self._files.rename(f"{table_dir}/{path}", archive_path)
            self._files.rename(f"{swap_dir}/{new_batch}", f"{table_dir}/{new_batch}")

    def _mark(self, table: str, stream: str) -> int:
        """Return the stream's highest rewritten batch ID (stored as a directory name), or -1."""
        return max(
            map(int, self._files.names(f"{self.root}/_marks/{table}/{stream}")),
            default=-1,
        )

    def _raise_mark(self, table: str, stream: str, batch_id: int) -> None:
        marker_dir = f"{self.root}/_marks/{table}/{stream}"
        previous_id = self._mark(table, stream)
        if previous_id < 0:
            self._files.make_folder(f"{marker_dir}/{batch_id}")
        elif previous_id < batch_id:
            self._files.rename(
                f"{marker_dir}/{previous_id}", f"{marker_dir}/{batch_id}"
            )


def _parse_batch_name(batch: str) -> tuple[str, int]:
    """Split a ``<stream>.<batch_id>`` name into its parts. Other names return ``(batch, 0)``."""
    stream, _, batch_id = batch.rpartition(".")
    return (stream, int(batch_id)) if stream and batch_id.isdecimal() else (batch, 0)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A merge writes only the changed rows, so its cost scales with the batch rather than the table.
    Reads return the latest revision of each key. After ``revisions_kept`` merges, compaction
    drops the older revisions. Large tables are compacted less often, which bounds the amortized
    rewrite cost per batch.
    """

    def __init__(
        self,
        store: ParquetStore,
        name: str,
        key: Sequence[str],
        revisions_kept: int = 16,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.revisions_kept = revisions_kept

    def declare(self, schema: StructType) -> None:
        revision_field = StructField("revision", LongType())
        self.store.declare(self.name, StructType([*schema.fields, revision_field]))

    def merge(self, updates_df: DataFrame, batch: str) -> None:
        """Upsert ``updates_df`` by key. Merging the same batch again is a no-op."""
        merge_count = len(self.store.batches(self.name))
        revision = (self.store.generation(self.name) << 32) + merge_count
        updates_df = updates_df.withColumn("revision", lit(revision).cast("bigint"))
        if not self._is_due(merge_count):
            self.store.append(self.name, updates_df, batch)
        else:
            merged_df = self._newest(self.store.read(self.name).unionByName(updates_df))
            self.store.replace(self.name, merged_df, batch)

    def read(self) -> DataFrame:
        return self._newest(self.store.read(self.name)).drop("revision")

    def _is_due(self, merge_count: int) -> bool:
        budget_bytes = merge_count * _REWRITE_BYTES_PER_MERGE
        return (
            merge_count >= self.revisions_kept
            and self.store.size(self.name) <= budget_bytes
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        revision_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("revision"))
        )
        return df.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")
