"""JDBC sink for storing tables in a relational database."""

from __future__ import annotations

import logging
import math
import threading
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, lit, replace, to_json, transform
from pyspark.sql.types import ArrayType, StructType

from feedweir.cluster import (
    is_local,
    materialize,
    new_shared_path,
    get_settings_with_prefix,
)
from feedweir.files import FileSystem
from feedweir.operators.records import union_sources
from feedweir.plans.feeds import MESSAGE_ID
from feedweir.plans.tables import Table
from feedweir.sinks.store import (
    tombstone_table_name,
    empty_dataframe,
    collect_offset_ranges,
)
from feedweir.sinks.table_sql import COUNT_CODE_POINTS, TableSql, quoted

log = logging.getLogger(__name__)

JDBC_SETTINGS = "spark.feedweir.jdbc."

_ROWS_PER_READ = 250_000


class JdbcStore:
    """A store for message tables in the database at ``url``.

    Rows are identified by message partition and offset. Appends skip messages that are already
    stored or tombstoned, scanning only the batch's offset ranges. A unique index on the two
    columns supports those scans, and makes a task that is retried after committing fail rather
    than insert duplicates. The append then retries with the rows that are still missing.

    Tables created by ``declare_checked`` enforce their declared types, lengths, CHECK constraints
    and keys. Tasks write to an unconstrained staging table, and a single statement copies the rows
    to the target, so each batch is inserted atomically.

    ``options`` are Spark JDBC data source options, such as ``user``, ``password`` and ``batchsize``.
    The ``numPartitions`` option limits the number of concurrent write connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_attempts: int = 3,
    ):
        self.spark = spark
        self.url = url
        self.attempts = max_attempts
        self.options = {"batchsize": "10000", "numPartitions": "16", **(options or {})}
        self._is_postgres = url.startswith("jdbc:postgresql:")
        self._schemas: dict[str, StructType] = {}
        self._checked: dict[str, TableSql] = {}
        # Serialize DDL statements, since concurrent catalog changes can deadlock.
        self._defining = threading.Lock()

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcStore:
        """Create a store for ``spark.feedweir.jdbc.url``, using the other JDBC settings as options.

        If the URL is unset, a local session falls back to a new embedded Derby database that is
        visible only to its own process. The URL is required on a cluster.
        """
        options = get_settings_with_prefix(spark, JDBC_SETTINGS)
        return cls(
            spark, options.pop("url", None) or _embedded_database_url(spark), options
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Create the table and its index if they do not exist."""
        with self._defining:
            self._insert(table, empty_dataframe(self.spark, schema))
            self._ensure_index(table)
        self._schemas[table] = schema

    def declare_checked(self, table: Table, schema: StructType) -> None:
        """Create the table with its constraints if it is missing. Parent tables must exist."""
        table_sql = TableSql(table, for_derby=self.url.startswith("jdbc:derby:"))
        with self._defining:
            if table_sql.for_derby and not self._has("Functions", "code_points"):
                self.execute(COUNT_CODE_POINTS)
            if not self.exists(table.name):
                self.execute(*table_sql.create())
            self._ensure_index(table.name)
        self._checked[table.name], self._schemas[table.name] = table_sql, schema

    def append(self, table: str, df: DataFrame, batch_id: str) -> None:
        if table not in self._schemas:
            self.declare(table, df.schema)
        offset_ranges = collect_offset_ranges(df)
        dedup_tables = [table, *filter(self.exists, [tombstone_table_name(table)])]
        insert = self._insert_checked if table in self._checked else self._insert
        for attempt in range(1, self.attempts + 1):
            try:
                # Materialize the existing IDs first, so a retried task cannot read its own writes.
                existing_ids_df = union_sources(
                    self._scan(name, offset_ranges).select(*MESSAGE_ID)
                    for name in dedup_tables
                )
                insert(
                    table,
                    df.join(
                        materialize(existing_ids_df), list(MESSAGE_ID), "left_anti"
                    ),
                )
                return
            except Exception as error:
                if attempt == self.attempts:
                    raise
                log.warning(
                    "Attempt %d at batch %s of %s failed: %s",
                    attempt,
                    batch_id,
                    table,
                    error,
                )

    def fill(self, table: str, df: DataFrame) -> None:
        self.append(table, df, "whole")

    def delete(self, table: str, deletes_df: DataFrame) -> None:
        self.append(tombstone_table_name(table), deletes_df, "deletion")
        join_condition = " AND ".join(
            f'd."{name}" = {quoted(table)}."{name}"' for name in MESSAGE_ID
        )
        tombstone_query = f"SELECT 1 FROM {quoted(tombstone_table_name(table))} d WHERE {join_condition}"
        self.execute(f"DELETE FROM {quoted(table)} WHERE EXISTS ({tombstone_query})")

    def exists(self, table: str) -> bool:
        return self._has("Tables", table, None)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str) -> DataFrame:
        offset_ranges_query = (
            '(SELECT "msg_partition", MIN("msg_offset") AS "low", MAX("msg_offset") AS "high",'
            f' COUNT(*) AS "messages" FROM {quoted(table)} GROUP BY "msg_partition") spans'
        )
        offset_ranges = self.spark.read.jdbc(
            self.url, offset_ranges_query, properties=self.options
        ).collect()
        df = self._scan(table, offset_ranges)
        schema = self._schemas.get(table, StructType())
        json_columns = [] if self._is_postgres else _array_columns(schema)
        return df.withColumns(
            {name: from_json(name, schema[name].dataType) for name in json_columns}
        )

    def storable(self, df: DataFrame) -> DataFrame:
        """Convert values to a form the target database can store.

        PostgreSQL rejects U+0000, so a single message containing it would block its stream
        indefinitely; it is replaced with U+FFFD. For other databases, arrays are serialized as JSON.
        """

        def replace_nul_chars(column: Column) -> Column:
            return replace(column, lit("\0"), lit("\ufffd"))

        string_columns = [
            name for name, column_type in df.dtypes if column_type == "string"
        ]
        array_columns = _array_columns(df.schema)
        if not self._is_postgres:
            return df.withColumns({name: to_json(name) for name in array_columns})
        return df.withColumns(
            {name: replace_nul_chars(col(name)) for name in string_columns}
            | {name: transform(name, replace_nul_chars) for name in array_columns}
        )

    def _insert(self, table: str, df: DataFrame) -> None:
        self.storable(df).write.jdbc(self.url, quoted(table), "append", self.options)

    def _insert_checked(self, table: str, df: DataFrame) -> None:
        staging_table = f"{table}_{uuid.uuid4().hex}"
        with self._defining:
            self._insert(staging_table, empty_dataframe(self.spark, df.schema))
        try:
            self._insert(staging_table, df)
            self.execute(self._checked[table].insert_from(staging_table))
        finally:
            with self._defining:
                self.execute(f"DROP TABLE {quoted(staging_table)}")

    def _scan(self, table: str, offset_ranges: Iterable[Row]) -> DataFrame:
        predicates = [
            predicate
            for row in offset_ranges
            for predicate in _partition_predicates(*row)
        ]
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        source = (
            self._checked[table].readable() if table in self._checked else quoted(table)
        )
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates or ["1 = 0"], properties=options
        )

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _has(self, object_type: str, name: str, *extra_args: None) -> bool:
        """Return whether ``name`` exists in the catalog's ``Tables`` or ``Functions``."""
        with self._connection() as connection:
            get_objects = getattr(connection.getMetaData(), f"get{object_type}")
            with closing(
                get_objects(None, connection.getSchema(), name, *extra_args)
            ) as result_set:
                return result_set.next()

    def _ensure_index(self, table: str) -> None:
        index_name = f"{table}_message"
        with self._connection() as connection:
            indexes = connection.getMetaData().getIndexInfo(
                None, connection.getSchema(), table, True, True
            )
            with closing(indexes):
                while indexes.next():
                    if indexes.getString("INDEX_NAME") == index_name:
                        return
            columns = ", ".join(map(quoted, MESSAGE_ID))
            connection.createStatement().execute(
                f"CREATE UNIQUE INDEX {quoted(index_name)} ON {quoted(table)} ({columns})"
            )


def _array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def _partition_predicates(
    partition: int, min_offset: int, max_offset: int, row_count: int
) -> list[str]:
    stride = (max_offset - min_offset) // math.ceil(row_count / _ROWS_PER_READ) + 1
    return [
        f'"msg_partition" = {partition}'
        f' AND "msg_offset" BETWEEN {start} AND {min(start + stride - 1, max_offset)}'
        for start in range(min_offset, max_offset + 1, stride)
    ]


def _embedded_database_url(spark: SparkSession) -> str:
    database_dir = new_shared_path(spark, "database")
    if not is_local(spark) or urlparse(database_dir).scheme not in ("", "file"):
        raise ValueError(
            f"Set {JDBC_SETTINGS}url to a database that all executors can reach"
        )
    FileSystem(spark, database_dir).make_folder(database_dir)
    path = urlparse(database_dir).path
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{path}/derby.log")
    return f"jdbc:derby:{path}/tables;create=true"
