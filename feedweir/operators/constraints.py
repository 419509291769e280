"""Check and enforce relational constraints in Spark, based on the table declarations.

The operators expect the output of :func:`parse_table_rows`: typed rows whose numeric columns have
not been narrowed yet, so that an overflow can be distinguished from a missing value.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from feedweir.cluster import write_aside
from feedweir.functions.times import time_of_day
from feedweir.functions.values import cast_measure
from feedweir.operators.joins import (
    Lookup,
    MessageLabels,
    join_lookups,
    build_key_lookup,
)
from feedweir.operators.ordered import flag_duplicates, split_duplicate_candidates
from feedweir.operators.records import UNREADABLE, typed_rows, union_sources
from feedweir.plans.feeds import (
    AMOUNT,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MONEY,
)
from feedweir.plans.tables import TIME_OF_DAY, ColumnSpec, Table

ACCEPTED = "accepted"
TYPE_VIOLATIONS = ("too_long", "not_a_number", "overflow")


def payload_column_specs(*tables: Table) -> list[ColumnSpec]:
    """Return the declared columns that come from the payload, excluding generated ids."""
    return [
        c for table in tables for c in table.columns if c.name in table.feed.field_names
    ]


def parse_table_rows(records: DataFrame, *tables: Table) -> DataFrame:
    """Parse each message into the declared columns of ``tables``, which must share a feed."""
    feed = tables[0].feed.only(
        *(column.name for column in payload_column_specs(*tables))
    )
    amounts = {field.name: AMOUNT for field in feed.fields if field.kind == MONEY}
    return typed_rows(records, feed.reading(**amounts))


def cast_to_declared_types(rows: DataFrame, *tables: Table) -> DataFrame:
    """Cast columns to their declared types and record type violations in ``misfits``.

    Decimals are rounded half away from zero and times of day become ``HH:mm:ss`` strings. Each
    violation has a ``column_name``, a ``problem`` from :data:`TYPE_VIOLATIONS`, and a
    ``text_length`` if a string is too long. Strings are not truncated; invalid or overflowing
    numbers become null.
    """
    types = dict(rows.dtypes)
    parsed_numbers, casts, checks = {}, {}, []
    for column in payload_column_specs(*tables):
        name, value = column.name, f"`{column.name}`"
        if column.max_length is not None:
            length = f"length({value})"
            checks.append((name, "too_long", f"{length} > {column.max_length}", length))
        elif column.type == TIME_OF_DAY:
            casts[name] = time_of_day(col(name))
        elif column.type.startswith("decimal"):
            number = value
            if types[name] == "string":
                number = f"_{name}_number"
                parsed_numbers[number] = cast_measure(col(name))
                checks.append(
                    (name, "not_a_number", _became_null(value, number), "NULL")
                )
            decimal = f"try_cast({number} AS {column.type})"
            casts[name] = expr(decimal)
            checks.append((name, "overflow", _became_null(number, decimal), "NULL"))
    violations = _violations_array(
        (
            condition,
            f"'{name}' AS column_name, '{problem}' AS problem, int({length}) AS text_length",
        )
        for name, problem, condition, length in checks
    )
    return (
        rows.withColumns(parsed_numbers)
        .withColumns({"misfits": violations, **casts})
        .drop(*parsed_numbers)
    )


def _became_null(before: str, after: str) -> str:
    return f"{before} IS NOT NULL AND {after} IS NULL"


def _violations_array(checks: Iterable[tuple[str, str]]) -> Column:
    """Build an array with a struct of the given SQL fields for each SQL condition that is true."""
    entries = ", ".join(
        f"IF({condition}, struct({fields}), NULL)" for condition, fields in checks
    )
    return expr(f"array_compact(array({entries}))")


def check_column_types(typed_df: DataFrame) -> DataFrame:
    """Return one row per message and type violation found by :func:`cast_to_declared_types`."""
    return typed_df.select(*MESSAGE_ID, inline("misfits"))


def check_not_null(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per message and required column that is null."""
    violations = _violations_array(
        (f"`{c.name}` IS NULL", f"'{c.name}' AS column_name")
        for c in table.columns
        if c.required
    )
    return typed_df.select(inline(violations), *MESSAGE_ID)


def check_rules(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per message and CHECK violation, with the ``bad_value``. Nulls pass."""
    violations = _violations_array(
        (
            f"NOT ({c.rule})",
            f"'{c.name}' AS column_name, string(`{c.name}`) AS bad_value",
        )
        for c in table.columns
        if c.rule
    )
    exploded = typed_df.select(*MESSAGE_ID, inline(violations))
    return exploded.select("column_name", *MESSAGE_ID, "bad_value")


def _unpivot_unique_columns(
    rows: DataFrame, table: Table, *id_columns: str
) -> DataFrame:
    values = rows.unpivot(
        list(id_columns), table.unique_columns, "column_name", "value"
    )
    return values.filter("value IS NOT NULL")


def check_unique(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate ``value`` in a unique column.

    ``copies`` counts the rows with that value, and ``variants`` counts the distinct rows.
    """
    return (
        _unpivot_unique_columns(
            typed_df.withColumn("row", struct(*table.column_names)), table, "row"
        )
        .groupBy("column_name", "value", "row")
        .count()
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter("copies > 1")
    )


def check_unique_against(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return each ``value`` of a unique column found in both inputs, with its row count in each."""

    def unpivot_and_tag(rows: DataFrame, is_incoming: bool) -> DataFrame:
        return _unpivot_unique_columns(rows, table).withColumn(
            "incoming", lit(is_incoming)
        )

    return (
        unpivot_and_tag(incoming, True)
        .unionByName(unpivot_and_tag(stored, False))
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(incoming) AS incoming_rows"),
            expr("count_if(NOT incoming) AS stored_rows"),
        )
        .filter("incoming_rows > 0 AND stored_rows > 0")
    )


def parent_keys(rows: DataFrame, parent: Table) -> Lookup:
    """Build a parent key lookup for :func:`check_foreign_keys` and :func:`validate_key_constraints`."""
    return build_key_lookup(rows, parent.key, flag=f"_in_{parent.name}")


def _is_orphan(parent: Table) -> str:
    return _became_null(parent.key, f"_in_{parent.name}")


def check_foreign_keys(rows: DataFrame, parents: Mapping[Table, Lookup]) -> DataFrame:
    """Return each row once per foreign key violation, with ``column_name`` and ``missing_id``.

    Null foreign keys pass.
    """
    violations = _violations_array(
        (_is_orphan(p), f"'{p.key}' AS column_name, {p.key} AS missing_id")
        for p in parents
    )
    return join_lookups(rows, parents.values()).select(
        *rows.columns, inline(violations)
    )


def find_orphan_keys(
    read_table: Callable[[str], DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Return each ``missing_id`` that the stored ``tables`` reference but its ``parent`` lacks.

    Each table is read once for both its primary key and all of its foreign keys.
    """
    children = [table for table in tables if table.parents]
    parents = [parent for table in children for parent in table.parents]

    def read_keys(source: Table) -> DataFrame:
        key_tables = (*source.parents, source) if source in parents else source.parents
        ids = ", ".join(
            f"struct('{p.name}' AS parent, {p.key} AS missing_id, {p == source} AS found)"
            for p in key_tables
        )
        return read_table(source.name).selectExpr(f"inline(array({ids}))")

    return (
        union_sources(map(read_keys, dict.fromkeys([*children, *parents])))
        .filter("missing_id IS NOT NULL")
        .groupBy("parent", "missing_id")
        .agg(bool_or("found").alias("found"), count("*").alias("links"))
        .filter("NOT found")
        .drop("found")
    )


def _first_matching_verdict(checks: Iterable[tuple[str, Sequence[str]]]) -> Column:
    """Return the first verdict with a true SQL condition, or accepted if there is none."""
    verdicts = [
        when(reduce(or_, map(expr, conditions)), verdict)
        for verdict, conditions in checks
        if conditions
    ]
    return coalesce(*verdicts, lit(ACCEPTED))


def _settled(validated: DataFrame) -> DataFrame:
    """Null out the payload of accepted messages, since only rejected ones need it downstream."""
    return validated.withColumn(
        "msg_value", expr(f"IF(verdict = '{ACCEPTED}', NULL, msg_value)")
    )


def validate_types(typed_df: DataFrame) -> DataFrame:
    """Add a row-level ``verdict``: unreadable, the most severe type violation, or accepted."""
    type_checks = [
        (kind, [f"array_contains(misfits.problem, '{kind}')"])
        for kind in TYPE_VIOLATIONS
    ]
    verdict = _first_matching_verdict([("unreadable", [UNREADABLE]), *type_checks])
    return _settled(typed_df.withColumn("verdict", verdict).drop("misfits", "fault"))


def validate_rows(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return each message with its table columns and a ``verdict`` from the row-level checks.

    The verdict is the first match among unreadable, not_null, misfit and check, or else accepted.
    """
    verdict = _first_matching_verdict(
        [
            ("unreadable", [UNREADABLE]),
            ("not_null", [f"`{c.name}` IS NULL" for c in table.columns if c.required]),
            ("misfit", ["size(misfits) > 0"]),
            ("check", [f"NOT ({c.rule})" for c in table.columns if c.rule]),
        ]
    )
    return typed_df.select(
        *MESSAGE_COLUMNS, *table.column_names, verdict.alias("verdict")
    )


def orphan_verdicts(table: Table) -> list[str]:
    """Return the verdict name for each missing parent, such as no_product."""
    return [f"no_{parent.key.removesuffix('_id')}" for parent in table.parents]


def foreign_key_verdict(table: Table, joined_parents: Collection[Table]) -> Column:
    """Return the verdict for the first missing parent whose :func:`parent_keys` are joined."""
    verdict_pairs = zip(orphan_verdicts(table), table.parents)
    return _first_matching_verdict(
        (verdict, [_is_orphan(p)])
        for verdict, p in verdict_pairs
        if p in joined_parents
    )


def duplicate_verdicts(table: Table) -> list[str]:
    """Return the verdict name for a duplicate in each unique column, such as duplicate_email."""
    return [
        f"duplicate_{'key' if name == table.key else name}"
        for name in table.unique_columns
    ]


def key_constraint_columns(table: Table) -> list[str]:
    """Return the columns required by :func:`validate_key_constraints`."""
    return [
        *MESSAGE_ORDER,
        *table.unique_columns,
        *(parent.key for parent in table.parents),
    ]


def validate_key_constraints(
    candidates: DataFrame,
    table: Table,
    parents: Mapping[Table, Lookup],
    *extra_columns: str,
) -> DataFrame:
    """Return the id and final ``verdict`` of stored messages that passed :func:`validate_rows`.

    Foreign keys are checked first, then each unique column in turn, keeping the earliest message.
    Rejected messages are excluded from subsequent uniqueness checks, so a later valid message can
    still use the same value. Only keys, ordering columns and the pass-through ``extra_columns``
    are shuffled, and only potential duplicates are sorted. A parent can be omitted from
    ``parents`` if every candidate is known to satisfy its foreign key.
    """
    keys = candidates.select(*key_constraint_columns(table), *extra_columns)
    verdict = foreign_key_verdict(table, parents)
    possible_duplicates, unique_rows = (
        join_lookups(part, parents.values(), probe=keys).withColumn("verdict", verdict)
        for part in split_duplicate_candidates(keys, table.unique_columns)
    )
    for name, duplicate_verdict in zip(table.unique_columns, duplicate_verdicts(table)):
        possible_duplicates = flag_duplicates(
            possible_duplicates,
            expr(f"IF(verdict = '{ACCEPTED}', `{name}`, NULL)"),
            "_repeat",
        )
        possible_duplicates = possible_duplicates.withColumn(
            "verdict", expr(f"IF(_repeat, '{duplicate_verdict}', verdict)")
        )
    return union_sources(
        part.select(*MESSAGE_ID, *extra_columns, "verdict")
        for part in (possible_duplicates, unique_rows)
    )


def verdict_labels(validated: DataFrame, table: Table) -> MessageLabels:
    """Wrap the verdicts from :func:`validate_key_constraints` as labels for the full messages."""
    verdicts = [*orphan_verdicts(table), *duplicate_verdicts(table), ACCEPTED]
    return MessageLabels(validated, "verdict", verdicts)


def enforce_constraints(
    typed_df: DataFrame, table: Table, parents: Mapping[Table, Lookup]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that satisfy all constraints, and the rejected rows with payload and verdict.

    Messages are parsed once and stored in columnar format. Parents are joined in that pass, up to
    the first that is too large to broadcast, so their orphans skip :func:`validate_key_constraints`.
    Rejections from that step are then applied as labels to the stored messages.
    """
    broadcast_parents = list(
        takewhile(lambda parent: parents[parent].is_small, table.parents)
    )
    remaining_parents = {
        parent: keys
        for parent, keys in parents.items()
        if parent not in broadcast_parents
    }
    prechecked = validate_rows(typed_df, table)
    is_accepted = col("verdict") == ACCEPTED
    verdict = when(
        is_accepted, foreign_key_verdict(table, broadcast_parents)
    ).otherwise(col("verdict"))
    joined = join_lookups(prechecked, [parents[parent] for parent in broadcast_parents])
    prechecked = write_aside(
        joined.withColumn("verdict", verdict).select(*prechecked.columns)
    )
    key_violations = validate_key_constraints(
        prechecked.filter(is_accepted), table, remaining_parents
    ).filter(~is_accepted)
    validated = verdict_labels(key_violations, table).applied_to(prechecked)
    return validated.filter(is_accepted).select(
        *MESSAGE_ID, *table.column_names
    ), validated.filter(~is_accepted)


def quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows, and the raw rejected messages with their verdict."""
    is_accepted = col("verdict") == ACCEPTED
    return validated.filter(is_accepted), validated.filter(~is_accepted).select(
        *MESSAGE_COLUMNS, "verdict"
    )
