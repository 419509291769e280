"""Streaming ingestion with schema evolution for fields that producers add or change the type of.

Declared columns never change type, so existing files and queries stay valid. Any value that does
not fit them is stored in the ``other_fields`` map as JSON text, keyed by its exact field name. If
the name is a simple identifier, the value is also promoted to a column named after its field and
type: an undeclared ``note`` becomes ``note__string``, a fractional ``precip`` ``precip__double``.
Promotion depends only on the name, so the schema is independent of message order and batching.

Rows written before a column was added are null in that column. The streaming plan carries only the
map and never changes, so a running job stays compatible with its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    is_variant_null,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedweir.functions.json_text import json_kind
from feedweir.functions.values import let
from feedweir.operators.normalize import add_surrogate_keys
from feedweir.operators.records import typed_rows, union_sources
from feedweir.plans.feeds import TYPED_FEEDS, Feed
from feedweir.plans.tables import Table, tables_for_feed
from feedweir.sinks.parquet import ParquetStore
from feedweir.sinks.store import write_tables
from feedweir.sources.topics import Topic
from feedweir.streaming.runner import StreamSettings, await_all, run_stream
from feedweir.workspace import Workspace

OTHER_FIELDS = "other_fields"
# Safe in any SQL dialect. Four consecutive digits suggest an id or a date rather than a field.
COLUMN_NAME_PATTERN = r"\A(?!.*\d{4})[a-z][a-z0-9_]{0,49}\z"

# Fail the job before a producer that uses data values as field names can bloat the schema.
_MAX_ADDED_COLUMNS = 2000
# Almost no value has this type, so reading an object with it costs little more than its keys.
_KEYS_ONLY_TYPE = "array<array<binary>>"


def start_evolving_ingest(
    feed: Feed,
    topic: Topic,
    store: ParquetStore,
    settings: StreamSettings,
    promoted: str = COLUMN_NAME_PATTERN,
) -> StreamingQuery:
    """Stream a topic into its tables, adding columns for values that do not fit the schema.

    Only fields whose names match the ``promoted`` pattern become columns.
    """
    tables = tables_for_feed(feed)
    rows = _rows_with_extra_fields(topic.stream(store.spark), feed, tables)
    added_columns = {table: _added_columns(store, table) for table in tables}

    def evolve_schemas(source_df: DataFrame) -> dict[Table, DataFrame]:
        table_dfs = {
            table: _promote_extra_fields(source_df, table, added_columns[table])
            for table in tables
        }
        for table, df in table_dfs.items():
            store.declare(table.name, df.schema)
        return table_dfs

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        for table_index, column in _find_new_columns(batch, added_columns, promoted):
            added_columns[tables[table_index]].append(column)
        write_tables(evolve_schemas(batch), store, batch_name)

    evolve_schemas(rows)
    return run_stream(rows, write_batch, feed.name, settings)


def _added_columns(store: ParquetStore, table: Table) -> list[str]:
    """Return the columns in the stored files that are not in the declared schema."""
    if not store.exists(table.name):
        return []
    stored_df = ParquetStore(store.spark, store.root).read(table.name)
    return stored_df.drop(OTHER_FIELDS, *table.ingested_columns).columns


def _extra_fields_column(table: Table) -> str:
    return f"_{table.name}_surplus"


def _rows_with_extra_fields(
    records: DataFrame, feed: Feed, tables: Sequence[Table]
) -> DataFrame:
    # Every JSON member has a colon, so skip reparsing payloads with one colon per parsed value.
    colon_count = expr(
        "octet_length(msg_value) - octet_length(replace(msg_value, ':'))"
    )
    parsed_count = expr(
        " + ".join(f"int(`{name}` IS NOT NULL)" for name in feed.field_names)
    )
    document = when(colon_count > parsed_count, try_parse_json("msg_value"))
    declared_columns = dict.fromkeys(
        name for table in tables for name in table.ingested_columns
    )
    extra_field_maps = [
        _surplus(table).alias(_extra_fields_column(table)) for table in tables
    ]
    rows = typed_rows(records, feed).withColumn("_document", document)
    return add_surrogate_keys(rows, tables).select(*declared_columns, *extra_field_maps)


def _surplus(table: Table) -> Column:
    """Map field names to JSON for values in a table's payload group that do not fit its schema."""
    declared_fields = [
        path[-1] for path in table.feed.paths if path[:-1] == table.group
    ]
    null_checks = {
        name: isnull(name) for name in declared_fields if name in table.feed.field_names
    }
    null_checks |= {
        name: isnull(_group_fields_as_map((*table.group, name), _KEYS_ONLY_TYPE))
        for name in declared_fields
        if name not in table.feed.field_names
    }
    unparsed_fields = array(
        *[when(is_null, name) for name, is_null in null_checks.items()]
    )

    def to_json_text(value: Column) -> Column:
        def restore_decimal_point(json_text: Column) -> Column:
            # A variant serializes a value such as 1.0 without its decimal point.
            is_integral = json_text.rlike(r"\A-?\d{1,18}\z") & (
                json_kind(value) == "fraction"
            )
            return when(is_integral, concat(json_text, lit(".0"))).otherwise(json_text)

        return let(to_json(value), restore_decimal_point)

    def extract_extra_fields(values: Column) -> Column:
        def has_value(name: Column) -> Column:
            return values[name].isNotNull() & ~is_variant_null(values[name])

        undeclared_fields = F.filter(
            map_keys(values), lambda name: ~name.isin(declared_fields)
        )
        names = F.filter(
            concat(undeclared_fields, array_compact(unparsed_fields)), has_value
        )
        return map_from_entries(
            transform(names, lambda n: struct(n, to_json_text(values[n])))
        )

    # Check the counts first: they use codegen, whereas expressions inside a lambda are interpreted.
    parsed_count = sum((~is_null).cast("int") for is_null in null_checks.values())
    has_extra_fields = (
        size(_group_fields_as_map(table.group, _KEYS_ONLY_TYPE)) > parsed_count
    )
    return when(
        has_extra_fields,
        let(_group_fields_as_map(table.group, "variant"), extract_extra_fields),
    )


def _group_fields_as_map(group: Sequence[str], value_type: str) -> Column:
    path = "$" + "".join(f".{name}" for name in group)
    return try_variant_get("_document", path, f"map<string, {value_type}>")


def _infer_column_type(json_text: Column) -> Column:
    types = expr("map('integer', 'bigint', 'fraction', 'double', 'boolean', 'boolean')")
    return coalesce(types[json_kind(try_parse_json(json_text))], lit("string"))


def _find_new_columns(
    batch: DataFrame, added_columns: dict[Table, list[str]], promoted: str
) -> list[Row]:
    """Return the table index and column name of each new column that a batch requires."""

    def select_new_columns(table_index: int, table: Table) -> DataFrame:
        fields_df = batch.select(explode(_extra_fields_column(table))).filter(
            col("key").rlike(promoted)
        )
        column = concat_ws("__", "key", _infer_column_type(col("value"))).alias(
            "column"
        )
        return fields_df.select(lit(table_index).alias("no"), column).filter(
            ~col("column").isin(added_columns[table])
        )

    candidates_df = union_sources(
        select_new_columns(table_index, table)
        for table_index, table in enumerate(added_columns)
    )
    new_columns = candidates_df.distinct().limit(_MAX_ADDED_COLUMNS + 1).collect()
    if len(new_columns) + sum(map(len, added_columns.values())) > _MAX_ADDED_COLUMNS:
        raise ValueError(
            f"Over {_MAX_ADDED_COLUMNS} columns would be added; narrow the promoted names"
        )
    return new_columns


def _promote_extra_fields(
    rows: DataFrame, table: Table, added_columns: Sequence[str]
) -> DataFrame:
    extra_fields = col(_extra_fields_column(table))

    def promote(column: str) -> Column:
        name, _, column_type = column.rpartition("__")
        value = try_parse_json(extra_fields[name]).try_cast(column_type)
        type_matches = extra_fields[name].isNotNull() & (
            _infer_column_type(extra_fields[name]) == column_type
        )
        return when(type_matches, value).alias(column)

    return rows.select(
        *table.ingested_columns,
        extra_fields.alias(OTHER_FIELDS),
        *map(promote, sorted(added_columns)),
    )


def _column_report(store: ParquetStore, table: Table) -> DataFrame:
    stored_df = store.read(table.name).drop(OTHER_FIELDS)
    stats_exprs = [
        f"struct('{name}' AS column_name, '{column_type}' AS column_type,"
        f" {name not in table.ingested_columns} AS added, count(`{name}`) AS filled_rows)"
        for name, column_type in stored_df.dtypes
    ]
    stats_df = stored_df.selectExpr(
        f"array({', '.join(stats_exprs)}) AS columns", "count(*) AS stored_rows"
    )
    return stats_df.selectExpr(
        f"'{table.name}' AS table_name", "inline(columns)", "stored_rows"
    )


def evolve_table_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the four typed feeds with schema evolution and report the resulting columns.

    Each column is listed with its type, whether it was ``added``, and its non-null count.
    """
    workspace = Workspace(spark, output_dir)
    store = workspace.store
    settings = StreamSettings(workspace.checkpoints)
    source = workspace.replays(data_dir, TYPED_FEEDS)
    await_all(
        start_evolving_ingest(feed, source(feed), store, settings)
        for feed in TYPED_FEEDS
    )
    return union_sources(
        _column_report(store, t) for feed in TYPED_FEEDS for t in tables_for_feed(feed)
    )
