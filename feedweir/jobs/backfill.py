"""Backfill tables by replaying messages, some of which may already be stored."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, trunc, when

from feedweir.cluster import cached
from feedweir.operators.normalize import build_wide_rows, split_tables
from feedweir.operators.records import union_labelled, union_sources
from feedweir.plans.feeds import MESSAGE_ID, Feed
from feedweir.plans.tables import tables_for_feed
from feedweir.sinks.store import (
    Store,
    tombstone_table_name,
    collect_offset_ranges,
    write_tables,
)


def backfill(records_df: DataFrame, feed: Feed, store: Store) -> None:
    """Insert missing messages into each of a feed's tables without modifying existing rows.

    Messages are identified by partition and offset, so identical payloads stay distinct and the
    backfill is idempotent. Rows get the same IDs that streaming ingestion would assign. Purged
    rows are not restored.
    """
    tables = tables_for_feed(feed)
    with cached(build_wide_rows(records_df, tables)) as wide_df:
        replayed_by_table = split_tables(wide_df, tables)
        for table, df in replayed_by_table.items():
            store.declare(table.name, df.schema)
        offset_ranges = collect_offset_ranges(wide_df)
        if not offset_ranges:
            return
        # Push down one offset range per topic partition to skip data outside the replay.
        offset_filter = " OR ".join(
            f"(msg_partition = {partition} AND msg_offset BETWEEN {min_offset} AND {max_offset})"
            for partition, min_offset, max_offset, _ in offset_ranges
        )

        def read_processed_ids(table_name: str) -> DataFrame:
            source_tables = [
                table_name,
                *filter(store.exists, [tombstone_table_name(table_name)]),
            ]
            return union_sources(
                store.read(name).filter(offset_filter).select(*MESSAGE_ID)
                for name in source_tables
            )

        missing_by_table = {
            table: df.join(
                read_processed_ids(table.name), list(MESSAGE_ID), "left_anti"
            )
            for table, df in replayed_by_table.items()
        }
        write_tables(missing_by_table, store, f"backfill-{uuid.uuid4().hex}")


def monthly_repair_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report monthly sales row counts before and after a backfill, and the resulting unit totals."""
    is_after = col("state") == "after"
    return (
        union_labelled("state", {"before": before_df, "after": after_df})
        .groupBy(trunc("sale_date", "month").alias("sale_month"))
        .agg(
            count_if(~is_after).alias("rows_before"),
            (count_if(is_after) - count_if(~is_after)).alias("rows_added"),
            count_if(is_after).alias("rows_after"),
            coalesce(F.sum(when(is_after, col("quantity"))), lit(0)).alias("units"),
        )
    )
