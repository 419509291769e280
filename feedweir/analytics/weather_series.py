"""Time series analysis of weather observations per place.

Window partitions cover one place and at most a few days, which is a few thousand observations.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    percentile,
    pmod,
    struct,
    when,
)

from feedweir import views
from feedweir.cluster import materialize
from feedweir.functions.times import (
    MINUTES_PER_DAY,
    from_wall_clock_minutes,
    to_wall_clock_minutes,
)
from feedweir.operators.joins import Lookup
from feedweir.operators.ordered import assign_overlapping_blocks
from feedweir.plans.feeds import PLACE

BLOCK_MINUTES = 4 * MINUTES_PER_DAY


def _assign_time_blocks(observations: DataFrame, width: int, reach: int) -> DataFrame:
    with_minute = observations.withColumn("minute", to_wall_clock_minutes("localtime"))
    return assign_overlapping_blocks(with_minute, "minute", width, reach)


def with_rolling_24h_stats(observations: DataFrame, column: str) -> DataFrame:
    """Add ``minute`` and the rolling count, sum, min and max (``*_24h``) of a non-null column.

    The window covers the place's observations less than 24 hours before each row: the current day
    up to the row's time of day, plus the previous day after that time. Both parts are running
    aggregates, so the cost per row is independent of the polling rate. With a sliding frame, Spark
    would recompute the aggregate for every row.
    """
    day_window = Window.partitionBy(*PLACE, "block")
    time_of_day = pmod("minute", MINUTES_PER_DAY)
    asc_window = day_window.orderBy(time_of_day).rangeBetween(
        Window.unboundedPreceding, 0
    )
    desc_window = day_window.orderBy(time_of_day.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_previous_day = col("borrowed")

    def aggregate_24h(agg_fn: Callable, combine_fn: Callable) -> Column:
        current_day = agg_fn(when(~is_previous_day, col(column))).over(asc_window)
        previous_day = agg_fn(when(is_previous_day, col(column))).over(desc_window)
        return coalesce(combine_fn(current_day, previous_day), current_day)

    rolling_stats = {
        "count_24h": aggregate_24h(count, add),
        "sum_24h": aggregate_24h(F.sum, add),
        "min_24h": aggregate_24h(F.min, least),
        "max_24h": aggregate_24h(F.max, greatest),
    }
    day_blocks = _assign_time_blocks(
        observations, width=MINUTES_PER_DAY, reach=MINUTES_PER_DAY
    )
    return (
        day_blocks.withColumns(rolling_stats)
        .filter(~is_previous_day)
        .drop("block", "borrowed")
    )


def air_quality_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PM2.5 reading with the trailing 24-hour count, mean and max for its place."""
    readings = views.observations(spark, data_dir, "pm2_5").filter("pm2_5 >= 0")
    return with_rolling_24h_stats(readings, "pm2_5").selectExpr(
        *readings.columns,
        "count_24h AS readings_24h",
        "sum_24h / count_24h AS mean_24h",
        "max_24h",
    )


def hourly_temperature_grid(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each place's temperature to an hourly grid using linear interpolation.

    Gaps longer than ``max_gap_hours`` are not filled.
    """
    max_gap = max_gap_hours * 60
    time_window = Window.partitionBy(*PLACE, "block").orderBy("minute")
    readings = views.observations(spark, data_dir, "temperature").filter(
        "temperature IS NOT NULL"
    )
    # After a gap longer than max_gap, an observation covers only its own minute.
    interval_start = expr(
        f"IF(minute - previous.minute <= {max_gap}, previous.minute, minute - 1)"
    )
    weighted_sum = expr("earlier * (minute - hour) + temperature * (hour - since)")
    interpolated_temp = weighted_sum.cast("decimal(18,0)") / expr("int(minute - since)")
    return (
        _assign_time_blocks(readings, width=BLOCK_MINUTES, reach=max_gap)
        .withColumn("previous", lag(struct("minute", "temperature")).over(time_window))
        .filter("NOT borrowed")
        .withColumns(
            {
                "since": interval_start,
                "earlier": coalesce("previous.temperature", "temperature"),
            }
        )
        .withColumn(
            "hour", expr("explode(sequence(floor(since / 60) * 60, minute, 60))")
        )
        .filter("hour > since")
        .select(
            *PLACE,
            from_wall_clock_minutes(col("hour")).alias("local_hour"),
            interpolated_temp.cast("decimal(12,2)").alias("temperature"),
            expr("hour <> minute AS interpolated"),
        )
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Return readings more than ``threshold`` MADs away from their place's median temperature.

    The median absolute deviation (MAD) is floored at one degree for scoring. Both medians are
    exact and are computed from counts per whole degree rather than from individual readings.
    """
    readings = materialize(views.observations(spark, data_dir, "temperature").dropna())

    def weighted_median(column: str) -> Column:
        return percentile(column, 0.5, col("count")).over(Window.partitionBy(*PLACE))

    outliers = (
        readings.groupBy(*PLACE, "temperature")
        .count()
        .withColumn("median_temperature", weighted_median("temperature"))
        .withColumn("distance", expr("abs(temperature - median_temperature)"))
        .withColumn("median_deviation", weighted_median("distance"))
        .withColumn("score", expr("distance / greatest(median_deviation, 1)"))
        .filter(col("score") > threshold)
    )
    return (
        Lookup(outliers, *PLACE, "temperature")
        .join(readings, "inner", stored=True)
        .select(*readings.columns, "median_temperature", "median_deviation", "score")
    )
