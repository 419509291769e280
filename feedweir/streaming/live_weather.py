"""Incrementally updated weather tables that handle late and out-of-order messages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    second,
    struct,
)

from feedweir.functions.times import truncate_to_hour, to_wall_clock_minutes
from feedweir.operators.joins import Lookup
from feedweir.operators.records import flatten_struct, typed_rows
from feedweir.plans.feeds import MESSAGE_ID, MESSAGE_ORDER, NUMERIC_TEXT, PLACE, WEATHER
from feedweir.sinks.parquet import KeyedTable, ParquetStore
from feedweir.sources.topics import Topic
from feedweir.streaming.runner import (
    LiveTable,
    StreamSettings,
    start_upsert_stream,
    replay,
    run_stream,
)
from feedweir.workspace import Workspace

HIGH_PM2_5 = 35
EPISODE_GAP_MINUTES = 6 * 60
LATE_AFTER_SECONDS = 3600


def start_hourly_weather(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Maintain ``hourly_weather``: temperature and peak PM2.5 per country and local hour."""
    feed = WEATHER.only("country", "localtime", "temperature", "pm2_5")
    hourly_df = (
        typed_rows(topic.stream(store.spark), feed)
        .dropna(subset=["country", "localtime"])
        .groupBy("country", truncate_to_hour("localtime").alias("local_hour"))
        .agg(
            count("*").alias("messages"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.max(expr("IF(pm2_5 >= 0, pm2_5, NULL)")).alias("max_pm2_5"),
        )
    )
    table = KeyedTable(store, "hourly_weather", ["country", "local_hour"])
    return start_upsert_stream(hourly_df, table, settings)


def start_latest_conditions(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Maintain ``latest_conditions``: each location's last message for its latest local time."""
    output_columns = ("localtime", "temperature", "humidity", "wind_speed", "wind_dir")
    output_columns += ("weather_descriptions", "pm2_5")
    latest_record = max_by(
        struct(*MESSAGE_ID, *output_columns), struct("localtime", *MESSAGE_ORDER)
    )
    latest_df = (
        typed_rows(topic.stream(store.spark), WEATHER.only(*PLACE, *output_columns))
        .dropna(subset=[*PLACE, "localtime"])
        .groupBy(*PLACE)
        .agg(latest_record.alias("newest"))
    )
    table = KeyedTable(store, "latest_conditions", PLACE)
    return start_upsert_stream(flatten_struct(latest_df, "newest"), table, settings)


def start_weather_lateness(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Maintain ``weather_lateness``: counts of late and untimed messages per arrival hour.

    Delay is arrival time minus event time, where event time is local time minus the UTC offset.
    A message without a local time or a plausible offset is counted as ``untimed``.
    """
    feed = WEATHER.only("localtime", "utc_offset").reading(utc_offset=NUMERIC_TEXT)
    offset_hours = expr("IF(abs(utc_offset) <= 14, utc_offset, NULL)").cast(
        "decimal(20,18)"
    )
    offset_minutes = F.round(offset_hours * 60).cast("bigint")
    event_minutes = to_wall_clock_minutes("localtime") - offset_minutes
    lateness_df = (
        typed_rows(topic.stream(store.spark), feed)
        .withColumn(
            "delay",
            (to_wall_clock_minutes("msg_ts") - event_minutes) * 60 + second("msg_ts"),
        )
        .groupBy(truncate_to_hour("msg_ts").alias("arrival_hour"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("delay")).alias("untimed"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return start_upsert_stream(
        lateness_df, KeyedTable(store, "weather_lateness", ["arrival_hour"]), settings
    )


def start_pollution_episodes(
    topic: Topic, store: ParquetStore, settings: StreamSettings
) -> LiveTable:
    """Maintain ``pollution_episodes``: sessions of high PM2.5 readings at most six hours apart.

    Readings in the same six-hour bucket always share an episode, so each batch is pre-aggregated
    by location and bucket. The buckets are then merged with stored episodes within the session
    gap, which lets a late reading bridge two episodes. Other episodes are not shuffled, and no
    streaming state accumulates.
    """
    table_name = "pollution_episodes"
    readings_df = (
        typed_rows(
            topic.stream(store.spark), WEATHER.only(*PLACE, "localtime", "pm2_5")
        )
        .dropna(subset=[*PLACE, "localtime"])
        .filter(col("pm2_5") > HIGH_PM2_5)
        .selectExpr(
            *PLACE,
            "`localtime` AS started_at",
            "`localtime` AS ended_at",
            "1L AS high_readings",
            "pm2_5 AS peak_pm2_5",
        )
    )
    store.declare(table_name, readings_df.schema)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        gap = make_dt_interval(mins=lit(EPISODE_GAP_MINUTES))
        time_bounds_df = batch_df.groupBy(*PLACE).agg(
            (F.min("started_at") - gap).alias("since"),
            (F.max("ended_at") + gap).alias("until"),
        )
        affected_df = Lookup(time_bounds_df, *PLACE).join(
            store.read(table_name), "inner", stored=True
        )
        affected_df = affected_df.filter(
            "ended_at >= since AND started_at <= until"
        ).select(*batch_df.columns)
        buckets_df = _merge_periods_by_group(
            batch_df, floor(to_wall_clock_minutes("started_at") / EPISODE_GAP_MINUTES)
        )
        episodes_df = _sessionize_periods(buckets_df.unionByName(affected_df))
        store.revise(
            table_name,
            affected_df.select(*PLACE, "started_at"),
            episodes_df,
            batch_name,
        )

    return LiveTable(
        run_stream(readings_df, write_batch, table_name, settings),
        partial(store.read, table_name),
    )


def _sessionize_periods(periods_df: DataFrame) -> DataFrame:
    """Merge each location's periods that overlap or are at most the session gap apart."""
    window = Window.partitionBy(*PLACE).orderBy("started_at")
    previous_max_end = F.max(to_wall_clock_minutes("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = periods_df.withColumn(
        "apart",
        to_wall_clock_minutes("started_at") - previous_max_end > EPISODE_GAP_MINUTES,
    )
    return _merge_periods_by_group(flagged_df, count_if("apart").over(window))


def _merge_periods_by_group(periods_df: DataFrame, group: Column) -> DataFrame:
    return (
        periods_df.withColumn("group", group)
        .groupBy(*PLACE, "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("high_readings").alias("high_readings"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
        )
        .drop("group")
    )


def stream_hourly_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly weather metrics per country, updating them as late messages arrive."""
    return replay(start_hourly_weather, WEATHER, Workspace(spark, output_dir), data_dir)


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest conditions per location. Late messages never overwrite newer data."""
    return replay(
        start_latest_conditions, WEATHER, Workspace(spark, output_dir), data_dir
    )


def stream_weather_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of weather messages over an hour late or without a valid event time."""
    return replay(
        start_weather_lateness, WEATHER, Workspace(spark, output_dir), data_dir
    )


def stream_pollution_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each location's episodes of PM2.5 above 35, including ongoing ones."""
    return replay(
        start_pollution_episodes, WEATHER, Workspace(spark, output_dir), data_dir
    )
