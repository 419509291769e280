"""Bound the size of the weather tables by rolling up old messages into a daily history table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from feedweir.cluster import run_concurrently
from feedweir.plans.feeds import MESSAGE_ID, PLACE
from feedweir.plans.tables import (
    CURRENT,
    LOCATION,
    WEATHER_TABLES,
    group_by_dependency_level,
)
from feedweir.sinks.parquet import ParquetStore
from feedweir.sinks.store import empty_dataframe

HISTORY_TABLE = "weather_history"

_STAGING_TABLE = "weather_retiring"
_DAILY_KEY = (*PLACE, "local_day")


def retire_weather(store: ParquetStore, cutoff: str) -> None:
    """Roll up messages with a local time before ``cutoff`` and delete them from all six tables.

    The history stores sums, so late-arriving messages are weighted equally within their day.
    Messages with a null local time are retained. Expired messages are staged first, so the next
    run can resume an interrupted one without double counting.
    """
    is_expired = col("localtime") < lit(cutoff).cast("timestamp_ntz")
    if store.exists(_STAGING_TABLE):
        _finish_retirement(store)
    store.replace(
        _STAGING_TABLE,
        _read_messages(store)
        .filter(is_expired)
        .withColumn("run", lit(uuid.uuid4().hex)),
    )
    _finish_retirement(store)


def weather_by_day(store: ParquetStore) -> DataFrame:
    """Return live and historical message counts and temperatures per location and local day."""
    daily_df = _merge_daily_aggregates(
        _to_partial_aggregates(_read_messages(store))
    ).withColumn("retired", lit(False))
    if store.exists(HISTORY_TABLE):
        daily_df = daily_df.unionByName(
            store.read(HISTORY_TABLE).withColumn("retired", lit(True))
        )
    mean = try_divide("temperature_sum", "temperatures").alias("mean_temperature")
    return daily_df.select(
        *_DAILY_KEY, "retired", "messages", "min_temperature", "max_temperature", mean
    )


def _finish_retirement(store: ParquetStore) -> None:
    staged_df = store.read(_STAGING_TABLE)
    if not (first_row := staged_df.select("run").first()):
        return
    partials_df = _to_partial_aggregates(staged_df)
    store.declare(HISTORY_TABLE, partials_df.schema)
    store.replace(
        HISTORY_TABLE,
        _merge_daily_aggregates(partials_df.unionByName(store.read(HISTORY_TABLE))),
        first_row.run,
    )
    for level in reversed(group_by_dependency_level(WEATHER_TABLES)):
        run_concurrently(
            store.spark,
            lambda t: store.revise(t.name, staged_df.select(*MESSAGE_ID)),
            level,
        )
    store.replace(_STAGING_TABLE, empty_dataframe(store.spark, staged_df.schema))


def _read_messages(store: ParquetStore) -> DataFrame:
    location_df = store.read(LOCATION.name).select(*MESSAGE_ID, *PLACE, "localtime")
    temperature_df = store.read(CURRENT.name).select(*MESSAGE_ID, "temperature")
    return location_df.join(temperature_df, list(MESSAGE_ID), "left")


def _to_partial_aggregates(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        *PLACE,
        "date(`localtime`) AS local_day",
        "1L AS messages",
        "temperature AS min_temperature",
        "temperature AS max_temperature",
        "bigint(temperature) AS temperature_sum",
        "bigint(temperature IS NOT NULL) AS temperatures",
    )


def _merge_daily_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*_DAILY_KEY).agg(
        F.sum("messages").alias("messages"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("temperature_sum").alias("temperature_sum"),
        F.sum("temperatures").alias("temperatures"),
    )
