"""Convert between key/value records and typed rows. All streaming-safe and shuffle-free."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from feedweir.functions.ids import surrogate_id
from feedweir.functions.json_text import (
    is_json_object,
    parse_json_variant,
    parse_with_corrupt_record,
)
from feedweir.functions.spelling import merge_reparsed_fields, reparse_raw_fields
from feedweir.plans.feeds import Feed

REJECTION_REASONS = ("bad_status", "unparsable", "missing_key")
UNREADABLE = "fault IN ('null_payload', 'malformed')"


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter pushed down through it, which
    would parse a payload once per predicate. A generator blocks that pushdown.
    """
    return df.select("*", explode(array(value)).alias(name))


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``column`` that holds each source's label."""
    return union_sources(
        df.select(lit(label).alias(column), "*") for label, df in dfs.items()
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select("*", f"{column}.*").drop(column)


def project_fields(
    df: DataFrame, column: str, paths: Iterable[Sequence[str]]
) -> DataFrame:
    """Replace a struct column with the nested fields at ``paths``, quoting each field name."""
    field_exprs = [".".join(f"`{name}`" for name in (column, *path)) for path in paths]
    return df.selectExpr("*", *field_exprs).drop(column)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the key and payload as UTF-8. Nulls are preserved and invalid bytes become U+FFFD."""
    decoded = {
        name: expr(f"make_valid_utf8(string({name}))")
        for name in ("msg_key", "msg_value")
    }
    return records.withColumns(decoded)


def with_record_id(records: DataFrame) -> DataFrame:
    """Add ``id``: the decoded record key, even if empty, or a UUID if the key is null."""
    return records.withColumn("id", coalesce("msg_key", surrogate_id("archive")))


def parse_json(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the decoded ``msg_value`` with ``schema``, adding ``payload`` and ``fault`` columns.

    ``fault`` is ``null_payload``, ``malformed`` (not a JSON object), ``wrong_type`` or null. A
    type mismatch nulls only the affected field; the other faults null all fields.
    A number in a string field keeps its original text. No records are dropped, and only those
    that are ambiguous after the first pass are reparsed.
    """
    raw_json = col("msg_value")
    fault = (
        when(raw_json.isNull(), "null_payload")
        .when(expr("payload IS NOT NULL AND payload._corrupt IS NULL"), None)
        .when(is_json_object(raw_json), "wrong_type")
        .otherwise("malformed")
    )
    parsed_df = with_column_once(
        records, "payload", parse_with_corrupt_record(raw_json, schema)
    )
    checks = struct(fault.alias("fault"), reparse_raw_fields(schema).alias("_spelled"))
    return (
        parsed_df.select("*", inline(array(checks)))
        # Spark returns partial results when a syntax error occurs inside a nested object.
        .withColumn("payload", expr("IF(fault = 'malformed', NULL, payload)"))
        .withColumn("payload", merge_reparsed_fields(schema, "_spelled"))
        .drop("_spelled")
    )


def typed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Decode and parse records, adding ``fault`` and one typed column per feed field."""
    parsed_df = parse_json(decode_records(records), feed.schema)
    projected_df = project_fields(
        parsed_df, "payload", [field.path for field in feed.fields]
    )
    return projected_df.withColumns(
        {f.name: f.kind.read(col(f.name)) for f in feed.fields if f.kind.read}
    )


def encode_records(
    df: DataFrame, fields: Sequence[str], key: Column, origin: Column
) -> DataFrame:
    """Serialize each row's ``fields``, including nulls, as a JSON record keyed by ``key``."""
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return as_records(df, key, payload, origin)


def as_records(
    df: DataFrame, key: Column, payload: Column, origin: Column
) -> DataFrame:
    """Build binary records to publish to a topic. ``origin`` identifies the source line or call.

    The ``sequence`` column, which defines the publish order, is passed through if present.
    """
    return df.select(
        key.cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        origin.cast("string").alias("msg_origin"),
        *{"sequence"}.intersection(df.columns),
    )


def validate_responses(
    responses: DataFrame, required_key: str = "current"
) -> DataFrame:
    """Add a rejection ``reason`` to each service response, or null if it can be published.

    A valid response has status 200 and a JSON object ``body`` that contains ``required_key`` at
    the top level, even if its value is null.
    """
    document = col("_document")
    reason = (
        when(expr("status_code IS DISTINCT FROM 200"), "bad_status")
        .when(document.isNull(), "unparsable")
        .when(
            try_variant_get(document, f"$['{required_key}']", "variant").isNull(),
            "missing_key",
        )
    )
    parsed_df = with_column_once(
        responses, "_document", parse_json_variant(col("body"))
    )
    return parsed_df.withColumn("reason", reason).drop("_document")


def split_valid_responses(
    responses: DataFrame, required_key: str = "current"
) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid rows and rejected rows with their ``reason``."""
    checked_df = validate_responses(responses, required_key)
    return checked_df.filter("reason IS NULL").drop("reason"), checked_df.filter(
        "reason IS NOT NULL"
    )
