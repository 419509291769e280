"""Reprocess messages rejected for a missing parent once that parent has been loaded."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedweir.cluster import materialize, materialize_with_metrics, write_aside
from feedweir.jobs.checked_loads import (
    rehearing,
    rejects_of,
    stored_parents,
    stored_verdicts,
)
from feedweir.operators.constraints import (
    ACCEPTED,
    validate_key_constraints,
    key_constraint_columns,
    orphan_verdicts,
    foreign_key_verdict,
    verdict_labels,
)
from feedweir.operators.joins import Lookup, MessageLabels, filter_by_keys, join_lookups
from feedweir.operators.records import union_sources
from feedweir.plans.feeds import MESSAGE_ID
from feedweir.plans.tables import Table
from feedweir.sinks.parquet import ParquetStore
from feedweir.sinks.store import append_table


def redrive(store: ParquetStore, table: Table) -> int:
    """Revalidate rejected orphan rows and return the number of changed verdicts.

    Existing rows are never modified and win key conflicts even against earlier messages. Newly
    accepted rows are appended; the rest stay in the rejects table with their current verdict.
    An interrupted or repeated redrive creates no duplicates. Validation uses only key columns,
    and changed verdicts are applied to the full rows without moving their fields and payloads.

    Foreign keys are checked first, so messages still missing the same parent are excluded from
    the uniqueness check. If that applies to all of them, the target table is not read.
    """
    id_cols = list(MESSAGE_ID)
    key_cols = key_constraint_columns(table)
    is_accepted = col("verdict") == ACCEPTED
    parent_lookups = stored_parents(store, table)

    def validate_foreign_keys(df: DataFrame) -> DataFrame:
        joined_df = join_lookups(df, parent_lookups.values(), stored=True)
        return joined_df.select(
            *df.columns, foreign_key_verdict(table, parent_lookups).alias("verdict")
        )

    orphans_df = store.read(rejects_of(table)).filter(
        col("verdict").isin(orphan_verdicts(table))
    )
    orphan_keys_df = orphans_df.select(*key_cols, col("verdict").alias("first_verdict"))
    changed_df, metrics = materialize_with_metrics(
        validate_foreign_keys(orphan_keys_df).filter("verdict <> first_verdict"),
        write_aside,
        count=count("*"),
        first=F.min("msg_offset"),
        last=F.max("msg_offset"),
    )
    if not metrics["count"]:
        return 0

    resolved_df, existing_df = changed_df.filter(is_accepted), store.read(table.name)
    # Existing rows have no timestamp, so they sort before every incoming message.
    existing_df = existing_df.select(
        *[name for name in key_cols if name in existing_df.columns]
    )
    existing_lookup = Lookup(
        filter_by_keys(existing_df, resolved_df, table.key), *id_cols
    )
    valid_existing_df = materialize(
        validate_foreign_keys(existing_lookup.rows).filter(is_accepted)
    )
    # After an interrupted redrive, a message can be in both the target and rejects tables.
    candidates_df = union_sources(
        [valid_existing_df, existing_lookup.join(resolved_df, "left_anti")]
    )
    rejected_lookup = Lookup(
        validate_key_constraints(candidates_df, table, {}).filter(~is_accepted),
        *id_cols,
    )
    verdicts_df = union_sources(
        [rejected_lookup.rows, rejected_lookup.join(changed_df, "left_anti")]
    )
    revision = rehearing(
        verdict_labels(verdicts_df, table), metrics["first"], metrics["last"]
    )

    batch_id = f"redrive-{uuid.uuid4().hex}"
    first_verdicts_df = changed_df.select(*id_cols, "first_verdict")
    store.declare(_redrive_log_name(table), first_verdicts_df.schema)
    unlogged_df = first_verdicts_df.join(
        store.read(_redrive_log_name(table)), id_cols, "left_anti"
    )
    append_table(unlogged_df, _redrive_log_name(table), store, batch_id)
    accepted_df = (
        revision.find(orphans_df)
        .filter(is_accepted)
        .select(*id_cols, *table.column_names)
    )
    append_table(
        existing_lookup.join(accepted_df, "left_anti"), table.name, store, batch_id
    )
    store.revise(rejects_of(table), revision)
    return metrics["count"]


def redrive_report(store: ParquetStore, table: Table) -> DataFrame:
    """Return every loaded message with its fields, current ``verdict`` and ``first_verdict``."""
    report_df = stored_verdicts(store, table).withColumn(
        "first_verdict", col("verdict")
    )
    if store.exists(_redrive_log_name(table)):
        logged_verdicts = MessageLabels(
            store.read(_redrive_log_name(table)),
            "first_verdict",
            orphan_verdicts(table),
        )
        report_df = logged_verdicts.applied_to(report_df)
    return report_df.select(
        *MESSAGE_ID, "first_verdict", "verdict", *table.column_names
    )


def _redrive_log_name(table: Table) -> str:
    return f"{table.name}_redriven"
