"""Profile raw payloads and report data that permissive parsing would silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, from_json, rint, when

from feedweir.functions.times import cast_date, cast_slashed_date
from feedweir.functions.values import cast_measure
from feedweir.operators.drift import profile_payload_fields
from feedweir.operators.records import decode_records, union_labelled, with_column_once
from feedweir.plans.feeds import MESSAGE_COLUMNS, MESSAGE_ID, SALES, TEXT, TYPED_FEEDS
from feedweir.sources import landed
from feedweir.sources.csv_files import infer_column_types
from feedweir.workspace import Workspace


def quarantine_corrupt_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages with a missing or malformed payload or a type mismatch to ``dead_letters``.

    The table also stores the topic, timestamp and key, so repaired messages can be republished.
    """
    messages_by_feed = {
        feed.name: landed.messages(spark, data_dir, feed).selectExpr(
            *MESSAGE_COLUMNS, "fault AS reason"
        )
        for feed in TYPED_FEEDS
    }
    corrupt_df = union_labelled("feed", messages_by_feed).filter("reason IS NOT NULL")
    dead_letters_df = Workspace(spark, output_dir).save("dead_letters", corrupt_df)
    return dead_letters_df.selectExpr(
        "feed", *MESSAGE_ID, "reason", "msg_value AS payload"
    )


def recover_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with values that failed strict parsing but were recovered by type coercion.

    Recovers integer quantities sent as ``3.0`` or ``"3"``, quoted prices and month/day/year dates.
    Values that already parsed successfully are never changed.
    """
    messages_df = landed.messages(spark, data_dir, SALES.reading(sale_date=TEXT))
    candidates_df = messages_df.filter(
        "fault = 'wrong_type' OR contains(sale_date, '/')"
    )
    candidates_df = with_column_once(
        candidates_df, "sent", from_json("msg_value", "quantity string, price string")
    )
    quantity = cast_measure(col("sent.quantity"))
    raw_date = col("sale_date")
    parse_exprs = {
        "quantity": (
            col("quantity"),
            when(quantity == rint(quantity), quantity.try_cast("int")),
        ),
        "price": (col("price"), cast_measure(col("sent.price"))),
        "sale_date": (cast_date(raw_date), cast_slashed_date(raw_date)),
    }
    return candidates_df.select(
        *MESSAGE_ID,
        "sale_id",
        *[
            coalesce(strict, fallback).alias(name)
            for name, (strict, fallback) in parse_exprs.items()
        ],
        *[
            (strict.isNull() & fallback.isNotNull()).alias(f"{name}_recovered")
            for name, (strict, fallback) in parse_exprs.items()
        ],
    ).filter(" OR ".join(f"{name}_recovered" for name in parse_exprs))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's observed field paths and JSON types, and whether each path is declared."""
    records_by_feed = {
        feed.name: landed.read_records(spark, data_dir, feed) for feed in TYPED_FEEDS
    }
    declared_paths = [
        ".".join((feed.name, *path)) for feed in TYPED_FEEDS for path in feed.paths
    ]
    profile_df = profile_payload_fields(
        decode_records(union_labelled("feed", records_by_feed))
    )
    return profile_df.withColumn(
        "declared", concat_ws(".", "feed", "field_path").isin(declared_paths)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file from all its values and report missing values."""
    return infer_column_types(landed.csv_lines(spark, data_dir))
