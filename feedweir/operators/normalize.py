"""Normalize messages into related tables, and denormalize those tables back into wide rows."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedweir.functions.ids import surrogate_id
from feedweir.operators.records import decode_records, with_record_id, typed_rows
from feedweir.plans.feeds import MESSAGE_ID
from feedweir.plans.tables import ARCHIVE, Table


def add_surrogate_keys(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add each message's surrogate keys for ``tables`` and their parent tables.

    Keys are assigned before the message is split, so populating foreign keys needs no join.
    """
    table_by_id_col = {
        t.generated_id: t.name for table in tables for t in (table, *table.parents)
    }
    return df.withColumns(
        {
            column: surrogate_id(name)
            for column, name in table_by_id_col.items()
            if column
        }
    )


def build_wide_rows(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Build one row per message with the columns of all ``tables``, which must share a feed.

    Each table is then a projection of these rows. Fields that no table uses are not parsed.
    """
    if list(tables) == [ARCHIVE]:
        df = with_record_id(decode_records(records)).withColumnRenamed(
            "msg_value", "value"
        )
    else:
        feed = tables[0].feed.only(
            *(name for table in tables for name in table.payload_columns)
        )
        df = add_surrogate_keys(typed_rows(records, feed), tables)
    return df.select(
        *dict.fromkeys(name for table in tables for name in table.ingested_columns)
    )


def split_tables(wide_df: DataFrame, tables: Sequence[Table]) -> dict[Table, DataFrame]:
    """Split the output of :func:`build_wide_rows` into one DataFrame per table."""
    return {table: wide_df.select(*table.ingested_columns) for table in tables}


def denormalize(
    read_table: Callable[[str], DataFrame], root: Table, without: Collection[Table] = ()
) -> DataFrame:
    """Join ``root`` to the tables it references, directly or transitively.

    ``read_table`` loads a table by name. Use this for tables split from the same messages;
    parents shared by many rows are joined through :class:`feedweir.operators.joins.Lookup`.

    Related rows have the same partition and offset. Those are the only join keys, so each table
    is shuffled and sorted once; joining on IDs would reshuffle the widening rows for every foreign
    key. IDs must still match, through a predicate that Spark does not treat as an equi-join key.
    """
    wide_df = read_table(root.name)
    aliases = {name: f"_parent_{name}" for name in MESSAGE_ID}
    same_message = [col(name) == col(alias) for name, alias in aliases.items()]
    for parent in (table for table in root.parents if table not in without):
        parent_df = denormalize(read_table, parent, without).withColumnsRenamed(
            aliases | {parent.key: "_id"}
        )
        ids_match = col(parent.key).between(col("_id"), col("_id"))
        wide_df = wide_df.join(parent_df, [*same_message, ids_match], "left").drop(
            "_id", *aliases.values()
        )
    return wide_df
