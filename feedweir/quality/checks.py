"""Reports of messages that violate table constraints, one per constraint type.

Each message is treated as a table row, so duplicate messages are reported separately.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedweir.cluster import run_concurrently
from feedweir.operators import constraints
from feedweir.operators.joins import Lookup
from feedweir.operators.records import union_labelled
from feedweir.plans.feeds import MESSAGE_ID, TYPED_FEEDS, FileFeed
from feedweir.plans.tables import (
    RETAIL_TABLES,
    SALES,
    ColumnSpec,
    Table,
    tables_for_feed,
)
from feedweir.sources import landed


def _read_typed_rows(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    records_df = landed.read_records(spark, data_dir, tables[0].feed)
    return constraints.cast_to_declared_types(
        constraints.parse_table_rows(records_df, *tables), *tables
    )


def _prune_columns(table: Table, predicate: Callable[[ColumnSpec], object]) -> Table:
    """Return the table with only the columns matching ``predicate``, to avoid parsing the rest."""
    return replace(table, columns=tuple(filter(predicate, table.columns)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the key and required columns of the retail tables."""
    tables = [
        _prune_columns(table, lambda column: column.required) for table in RETAIL_TABLES
    ]
    violations = {
        t.name: constraints.check_not_null(_read_typed_rows(spark, data_dir, t), t)
        for t in tables
    }
    return union_labelled("table_name", violations)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report range and allowed-value violations in the retail tables, after rounding."""
    tables = [
        _prune_columns(table, lambda column: column.rule) for table in RETAIL_TABLES
    ]
    violations = {
        t.name: constraints.check_rules(_read_typed_rows(spark, data_dir, t), t)
        for t in tables
    }
    return union_labelled("table_name", violations)


def check_column_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report string length violations and numeric overflows in the four typed feeds."""

    def has_size_limit(column: ColumnSpec) -> bool:
        return column.max_length is not None or column.type.startswith("decimal")

    violations = {
        feed.name: constraints.check_column_types(
            _read_typed_rows(
                spark,
                data_dir,
                *[
                    _prune_columns(table, has_size_limit)
                    for table in tables_for_feed(feed)
                ]
            )
        )
        for feed in TYPED_FEEDS
    }
    return (
        union_labelled("feed", violations)
        .filter("problem <> 'not_a_number'")
        .select("feed", "column_name", *MESSAGE_ID, "problem", "text_length")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and emails.

    A single variant indicates exact duplicates; multiple variants indicate conflicting rows.
    """
    violations = {
        t.name: constraints.check_unique(_read_typed_rows(spark, data_dir, t), t)
        for t in RETAIL_TABLES
    }
    return union_labelled("table_name", violations).withColumnRenamed(
        "value", "repeated_value"
    )


def check_unique_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys and emails in incoming files that already exist in the topics."""

    def find_conflicts(table: Table) -> tuple[str, DataFrame]:
        feed = table.feed.only(*table.unique_columns)
        incoming_df = landed.read_file_rows(spark, data_dir, FileFeed(table.name, feed))
        stored_df = landed.messages(spark, data_dir, feed)
        return table.name, constraints.check_unique_against(
            incoming_df, stored_df, table
        )

    violations = dict(run_concurrently(spark, find_conflicts, RETAIL_TABLES))
    return union_labelled("table_name", violations).withColumnRenamed(
        "value", "clashing_value"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned sales whose product or customer ID is missing from the parent's topic."""

    def load_parent_keys(parent: Table) -> Lookup:
        parent_df = landed.messages(spark, data_dir, parent.feed.only(parent.key))
        return constraints.parent_keys(parent_df, parent)

    parent_lookups = dict(
        zip(SALES.parents, run_concurrently(spark, load_parent_keys, SALES.parents))
    )
    id_columns = ("sale_id", "product_id", "customer_id")
    sales_df = landed.messages(spark, data_dir, SALES.feed.only(*id_columns)).select(
        *MESSAGE_ID, *id_columns
    )
    orphans_df = constraints.check_foreign_keys(sales_df, parent_lookups)
    return orphans_df.select(*MESSAGE_ID, "column_name", "sale_id", "missing_id")
