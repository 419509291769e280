"""The store interface and helpers for writing a batch to related tables."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from feedweir.cluster import run_concurrently
from feedweir.plans.tables import Table, group_by_dependency_level

log = logging.getLogger(__name__)


class Store(Protocol):
    spark: SparkSession

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table's schema so it can be read before it has any rows."""

    def declare_checked(self, table: Table, schema: StructType) -> None:
        """Like :meth:`declare`, but also enforce the table's constraints where supported."""

    def append(self, table: str, df: DataFrame, batch: str) -> None:
        """Append a batch. Appending the same batch again is a no-op."""

    def fill(self, table: str, df: DataFrame) -> None:
        """Bulk load a whole topic. Reruns neither duplicate rows nor restore deleted ones."""

    def delete(self, table: str, deletes_df: DataFrame) -> None:
        """Record tombstones (see :func:`tombstone_table_name`), then delete the messages' rows."""

    def exists(self, table: str) -> bool:
        """Return whether the table has been created."""

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""


class TableWriteError(RuntimeError):
    """A batch could not be written to a table."""

    def __init__(self, table: str, batch: str):
        super().__init__(f"Could not write batch {batch} to table {table}")
        self.table = table
        self.batch = batch


def tombstone_table_name(table: str) -> str:
    """Return the name of the table that records the messages deleted from ``table``."""
    return f"{table}_deleted"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def collect_offset_ranges(df: DataFrame) -> list[Row]:
    """Collect the ID, min offset, max offset and message count of each topic partition."""
    aggregates = (F.min("msg_offset"), F.max("msg_offset"), count("*"))
    return df.groupBy("msg_partition").agg(*aggregates).collect()


def append_table(df: DataFrame, table: str, store: Store, batch: str) -> None:
    """Append a batch to one table.

    A failure is logged and raised with the table name. Swallowing it would let the stream
    commit the batch and lose its rows.
    """
    with _wrap_write_errors(table, batch):
        store.append(table, df, batch)


def bulk_load_table(df: DataFrame, table: str, store: Store) -> None:
    """Load a whole topic into one table, reporting failures like :func:`append_table`."""
    with _wrap_write_errors(table, "whole"):
        store.fill(table, df)


@contextmanager
def _wrap_write_errors(table: str, batch: str) -> Iterator[None]:
    try:
        yield
    except Exception as cause:
        error = TableWriteError(table, batch)
        log.error("%s: %s", error, cause)
        raise error from cause


def write_tables(
    table_dfs: Mapping[Table, DataFrame], store: Store, batch: str
) -> None:
    """Append a batch to related tables in dependency order, parents first.

    Independent tables are written concurrently. There is no cross-table transaction, but the
    write order preserves referential integrity at all times.
    """
    for level in group_by_dependency_level(table_dfs):
        run_concurrently(
            store.spark,
            lambda t: append_table(table_dfs[t], t.name, store, batch),
            level,
        )
