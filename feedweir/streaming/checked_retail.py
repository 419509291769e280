"""Stream the retail topics into tables, enforcing all constraints regardless of delivery order.

After every batch, the tables and their rejects match a validated load of all messages so far.
A message's verdict can therefore change when an earlier message with the same key arrives, or when
its parent is added or removed. Accepted rows keep their payload so they can be retracted.

A batch revalidates only messages whose parent it adds or removes, plus those that conflict with
them or with its new messages. It scans the stored keys to find them, but shuffles and rewrites only
affected data. Validation uses only keys, and verdicts are applied without shuffling payloads.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from feedweir.cluster import materialize, materialize_with_metrics, run_concurrently
from feedweir.jobs.checked_loads import rehearing, rejects_of, stored_verdicts
from feedweir.operators.constraints import (
    ACCEPTED,
    cast_to_declared_types,
    validate_key_constraints,
    key_constraint_columns,
    orphan_verdicts,
    parent_keys,
    duplicate_verdicts,
    validate_rows,
    parse_table_rows,
    verdict_labels,
)
from feedweir.operators.joins import Lookup, KeyFilter, filter_by_keys, join_lookups
from feedweir.operators.records import union_labelled, union_sources
from feedweir.plans.feeds import MESSAGE_ID, RETAIL_FEEDS, Feed
from feedweir.plans.tables import CUSTOMERS, SALES, Table, group_by_dependency_level
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources.topics import Topic
from feedweir.streaming.runner import LiveTable, StreamSettings, replay, run_stream
from feedweir.workspace import Workspace


def parse_and_validate(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse a table's messages and add row-level verdicts for :func:`merge_validated_batch`."""
    return validate_rows(
        cast_to_declared_types(parse_table_rows(records_df, table), table), table
    )


def merge_validated_batch(
    table_dfs: Mapping[Table, DataFrame], store: ParquetStore, batch: str
) -> None:
    """Merge a batch of new messages into the tables and their rejects, parents first.

    Verdict changes are persisted before they are applied, so a retried batch resumes from the same
    change log. New messages that keep their row-level verdict need no log entry.

    Each table is updated before its rejects, so a newly accepted message stays in the rejects until
    it is committed to the table. Only retracted messages need their payload in the change log.
    """
    updates_by_table: dict[Table, DataFrame] = {}

    def merge_table(table: Table) -> None:
        new_df = table_dfs[table]
        changes_table = _changes_table_name(table)
        _declare_tables(store, table, new_df)
        if store.has_batch(changes_table, batch):
            aggregates = [
                metric.alias(name) for name, metric in _change_metrics().items()
            ]
            metrics = store.read(changes_table).agg(*aggregates).first().asDict()
        else:
            changes_df, metrics = _changed_verdicts(
                new_df, table, store, updates_by_table
            )
            store.replace(changes_table, changes_df, batch)
        change_log_df = store.read(changes_table)
        verdicts = verdict_labels(change_log_df, table)
        is_accepted = col("verdict") == ACCEPTED
        validated_df = verdicts.applied_to(new_df)
        updates_by_table[table] = union_sources(
            [change_log_df.filter("before IS NOT NULL"), validated_df]
        )

        accepted_df = validated_df.filter(is_accepted)
        rejected_df = validated_df.filter(~is_accepted)
        retracted_ids_df = rejects_mutation = None
        if metrics["ousted"]:
            retracted_df = change_log_df.filter(col("before") == ACCEPTED).drop(
                "before"
            )
            retracted_ids_df = retracted_df.select(*MESSAGE_ID)
            rejected_df = rejected_df.unionByName(retracted_df)
        if metrics["first"] is not None:
            rejects_mutation = rehearing(verdicts, metrics["first"], metrics["last"])
            revalidated_df = rejects_mutation.find(store.read(rejects_of(table)))
            accepted_df = accepted_df.unionByName(revalidated_df.filter(is_accepted))
        store.revise(table.name, retracted_ids_df, accepted_df, batch)
        store.revise(rejects_of(table), rejects_mutation, rejected_df, batch)

    for level in group_by_dependency_level(table_dfs):
        run_concurrently(store.spark, merge_table, level)


def start_checked_table(
    table: Table,
    source: Callable[[Feed], Topic],
    store: ParquetStore,
    settings: StreamSettings,
) -> LiveTable:
    """Start one stream that loads a retail table and its parents, enforcing all constraints."""
    tables = (*table.parents, table)
    streams = {
        t.name: parse_and_validate(source(t.feed).stream(store.spark), t)
        for t in tables
    }

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table_dfs = {t: batch_df.filter(col("source") == t.name) for t in tables}
        merge_validated_batch(
            {t: table_dfs[t].select(*streams[t.name].columns) for t in tables},
            store,
            batch_name,
        )

    for target_table in tables:
        _declare_tables(store, target_table, streams[target_table.name])
    query = run_stream(
        union_labelled("source", streams),
        write_batch,
        f"checked_{table.name}",
        settings,
    )
    return LiveTable(query, partial(stored_verdicts, store, table))


def start_checked_parent(
    table: Table, topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Run :func:`start_checked_table` for customers or products, which need only one topic."""
    return start_checked_table(table, {table.feed: topic}.__getitem__, store, settings)


def _changes_table_name(table: Table) -> str:
    return f"{table.name}_last_changes"


def _declare_tables(store: ParquetStore, table: Table, rows: DataFrame) -> None:
    store.declare(table.name, rows.schema)
    store.declare(rejects_of(table), rows.schema)
    store.declare(
        _changes_table_name(table), rows.withColumn("before", col("verdict")).schema
    )


def _change_metrics() -> dict[str, Column]:
    """Return aggregates for the retraction count and the offset range of changed rejects."""
    was_accepted = col("before") == ACCEPTED
    reject_offset = when(~was_accepted, col("msg_offset"))
    return {
        "ousted": count_if(was_accepted),
        "first": F.min(reject_offset),
        "last": F.max(reject_offset),
    }


def _changed_verdicts(
    new_df: DataFrame,
    table: Table,
    store: ParquetStore,
    updates_by_table: Mapping[Table, DataFrame],
) -> tuple[DataFrame, dict[str, Any]]:
    """Find new messages that violate key constraints and stored messages whose verdict changed.

    ``updates_by_table`` holds this batch's verdicts for each parent table. Returns the changes,
    with the prior verdict in ``before``, and their :func:`_change_metrics`. Non-key fields and the
    payload are populated only for previously accepted messages.
    """
    new_df = new_df.withColumn("before", lit(None).cast("string"))
    new_keys_df = new_df.filter(col("verdict") == ACCEPTED).select(
        *key_constraint_columns(table), "before"
    )
    affected_df = candidates_df = new_keys_df
    if store.exists(table.name) or store.exists(rejects_of(table)):
        affected_df, candidates_df = _find_keys_to_revalidate(
            new_keys_df, table, store, updates_by_table
        )

    def build_parent_lookup(parent: Table) -> Lookup:
        return parent_keys(store.read_for(parent.name, affected_df, parent.key), parent)

    parent_lookups = dict(
        zip(
            table.parents,
            run_concurrently(store.spark, build_parent_lookup, table.parents),
        )
    )
    validated_df = validate_key_constraints(
        candidates_df.withColumn("_own", col(table.key)),
        table,
        parent_lookups,
        "before",
        "_own",
    )
    validated_df = validated_df.withColumnRenamed("_own", table.key)
    changed_df = validated_df.filter(f"verdict <> coalesce(before, '{ACCEPTED}')")
    if candidates_df is not affected_df:
        changed_df = changed_df.join(affected_df, list(MESSAGE_ID), "left_semi")
    was_accepted = col("before").eqNullSafe(ACCEPTED)
    changed_df, metrics = materialize_with_metrics(changed_df, **_change_metrics())
    change_dfs = [new_df.limit(0), changed_df.filter(~was_accepted)]
    if metrics["ousted"]:
        retracted_df = changed_df.filter(was_accepted).select(
            *MESSAGE_ID, "before", "verdict"
        )
        payloads_df = KeyFilter(retracted_df.select(*MESSAGE_ID)).found_in(
            store.read(table.name)
        )
        change_dfs.append(
            payloads_df.drop("verdict").join(retracted_df, list(MESSAGE_ID))
        )
    return union_sources(change_dfs), metrics


def _find_keys_to_revalidate(
    new_keys_df: DataFrame,
    table: Table,
    store: ParquetStore,
    updates_by_table: Mapping[Table, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of messages whose verdict may change, and the superset needed to validate."""

    def read_stored_keys(table_name: str, verdicts: list[str]) -> DataFrame:
        df = store.read(table_name).filter(col("verdict").isin(verdicts))
        return df.withColumnRenamed("verdict", "before").select(*new_keys_df.columns)

    existing_df = read_stored_keys(table.name, [ACCEPTED])
    rejected_df = read_stored_keys(
        rejects_of(table), [*orphan_verdicts(table), *duplicate_verdicts(table)]
    )
    is_orphan = col("before").isin(orphan_verdicts(table))
    alternate_keys = table.unique_columns[1:]
    parent_deltas = [
        _parent_key_deltas(parent, updates_by_table[parent]) for parent in table.parents
    ]
    has_removed_parents = any(keys.measured["went"] for keys in parent_deltas)

    lookup_keys_df = incoming_df = new_keys_df
    if any(keys.count for keys in parent_deltas):
        children_df = (
            existing_df.unionByName(rejected_df)
            if has_removed_parents
            else rejected_df.filter(is_orphan)
        )
        affected_children_df = materialize(
            _affected_by_parent_changes(children_df, table, parent_deltas)
        )
        lookup_keys_df = new_keys_df.unionByName(affected_children_df)
        incoming_df = new_keys_df.unionByName(affected_children_df.filter(is_orphan))
    # A primary key duplicate can only be accepted once the row holding that key loses a parent.
    # A row rejected for a duplicate email still reserves its primary key.
    if has_removed_parents or alternate_keys:
        existing_df = existing_df.unionByName(rejected_df.filter(~is_orphan))

    matched_df = materialize(filter_by_keys(existing_df, lookup_keys_df, table.key))
    candidates_df = affected_df = matched_df.unionByName(incoming_df)
    if alternate_keys:
        # Email uniqueness applies after primary key deduplication, so a row that shares an email
        # must be validated along with the rows that share its primary key.
        conflict_dfs = [
            filter_by_keys(existing_df, affected_df, column)
            for column in alternate_keys
        ]
        matched_df = materialize(
            union_sources([matched_df, *conflict_dfs]).dropDuplicates(list(MESSAGE_ID))
        )
        affected_df = matched_df.unionByName(incoming_df)
        candidates_df = materialize(
            filter_by_keys(existing_df, matched_df, table.key)
        ).unionByName(incoming_df)
    return affected_df, candidates_df


def _delta_column_name(parent: Table) -> str:
    return f"_gain_{parent.name}"


def _parent_key_deltas(parent: Table, updates_df: DataFrame) -> KeyFilter:
    """Return the parent keys that this batch added (delta 1) or removed (delta -1)."""
    delta_column = _delta_column_name(parent)
    delta = count_if(col("verdict") == ACCEPTED) - count_if(col("before") == ACCEPTED)
    deltas_df = (
        updates_df.groupBy(parent.key)
        .agg(delta.alias(delta_column))
        .filter(f"{delta_column} <> 0")
    )
    return KeyFilter(deltas_df, delta_column, went=count_if(col(delta_column) < 0))


def _affected_by_parent_changes(
    stored: DataFrame, table: Table, parent_deltas: list[KeyFilter]
) -> DataFrame:
    """Find stored messages that lost a parent or whose missing parent arrived, in one scan."""
    predicates = [
        f"{delta_column} < 0 OR ({delta_column} > 0 AND before = '{orphan_verdict}')"
        for delta_column, orphan_verdict in zip(
            map(_delta_column_name, table.parents), orphan_verdicts(table)
        )
    ]
    in_range_df = stored.filter(reduce(or_, [keys.in_range for keys in parent_deltas]))
    return (
        join_lookups(in_range_df, parent_deltas, stored=True)
        .filter(" OR ".join(predicates))
        .select(*stored.columns)
    )


def stream_customers_checked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream customers into a table, enforcing unique keys and emails across batches.

    Returns each message's verdict, which matches the batch load regardless of delivery order.
    """
    start_stream = partial(start_checked_parent, CUSTOMERS)
    return replay(start_stream, CUSTOMERS.feed, Workspace(spark, output_dir), data_dir)


def stream_sales_checked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the three retail topics with all constraints enforced and return each sale's verdict.

    An orphaned sale stays in the rejects table until its missing parent is accepted.
    """
    workspace = Workspace(spark, output_dir)
    source = workspace.replays(data_dir, RETAIL_FEEDS)
    settings = StreamSettings(workspace.checkpoints)
    return start_checked_table(SALES, source, workspace.store, settings).result()
