"""Profile the fields present in feed payloads to detect schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    try_parse_json,
)

from feedweir.cluster import materialize_with_metrics
from feedweir.functions.json_text import json_kind, json_schema_signature, json_skeleton
from feedweir.operators.records import union_sources, with_column_once

_OCCURRENCE_COLUMNS = ("messages", "first_seen", "last_seen")


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the message count and time range per ``feed``, ``field_path`` and ``json_kind``.

    Nested objects are traversed to any depth; arrays are not. Messages are first grouped by schema
    signature, so only one sample per signature is flattened, one nesting level at a time.
    """
    with_signature = with_column_once(
        records, "shape", json_schema_signature(col("msg_value"))
    )
    samples = (
        with_signature.filter("shape IS NOT NULL")
        .groupBy("feed", md5("shape").alias("shape"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
            try_parse_json(json_skeleton(any_value("msg_value"))).alias("value"),
        )
    )
    objects = samples.withColumn("field_path", lit(None))
    levels = []
    has_nested = True
    while has_nested:
        fields, metrics = materialize_with_metrics(
            _explode_object_fields(objects),
            objects=expr("count_if(json_kind = 'object')"),
        )
        levels.append(fields.drop("key", "value"))
        objects = fields.filter("json_kind = 'object'")
        has_nested = metrics["objects"]

    # A dotted field name can have the same path as a nested field; count its message only once.
    return (
        union_sources(levels)
        .distinct()
        .groupBy("feed", "field_path", "json_kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    entries = "explode(CAST(value AS map<string, variant>))"
    return (
        objects.selectExpr("feed", "shape", *_OCCURRENCE_COLUMNS, "field_path", entries)
        .withColumn("field_path", concat_ws(".", "field_path", "key"))
        .withColumn("json_kind", json_kind(col("value")))
    )
