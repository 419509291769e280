"""Temperature forecasting and imputation of missing PM2.5 readings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    expm1,
    expr,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    sin,
    when,
)

from feedweir import views
from feedweir.analytics.weather_series import BLOCK_MINUTES, with_rolling_24h_stats
from feedweir.cluster import materialize, materialize_with_metrics
from feedweir.functions.times import MINUTES_PER_DAY
from feedweir.functions.values import clamp
from feedweir.models.linear import fit_linear
from feedweir.operators.ordered import as_of_join
from feedweir.plans.feeds import PLACE, POLLUTANTS

# A reading further than this from the 24-hour mean is treated as a sensor fault.
_SPIKE_DEGREES = 15.0
_PLAUSIBLE_DEGREES = (-90, 60)
_HIGHEST_LEVEL = 100_000.0


def _is_before(cutoff: str) -> Column:
    return col("localtime") < lit(cutoff).cast("timestamp_ntz")


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-03-23", hours_ahead: int = 6
) -> DataFrame:
    """Forecast temperatures from ``cutoff`` onward using data available ``hours_ahead`` earlier.

    ``baseline`` is the latest temperature at forecast time. The model is trained on data before
    the cutoff. It starts from the 24-hour trimmed mean (excluding the minimum and maximum) at that
    reading, then adds daily seasonality and a fraction of the baseline's deviation from that mean.
    """
    readings = views.observations(spark, data_dir, "temperature").dropna()
    clamped = readings.withColumn(
        "plausible", clamp(col("temperature"), *_PLAUSIBLE_DEGREES)
    )
    trimmed_mean = "(sum_24h - min_24h - max_24h) / (count_24h - 2)"
    level = f"IF(count_24h > 2, {trimmed_mean}, sum_24h / count_24h) AS level"
    readings = materialize(
        with_rolling_24h_stats(clamped, "plausible").selectExpr(
            *readings.columns, "minute", level
        )
    )
    targets = readings.drop("level").withColumn(
        "known_at", col("minute") - hours_ahead * 60
    )
    history = readings.selectExpr(
        *PLACE,
        "minute AS known_at",
        "minute AS last_minute",
        "temperature AS baseline",
        "level",
    )
    samples = as_of_join(targets, history, PLACE, "known_at", BLOCK_MINUTES).dropna()

    deviation = col("baseline") - col("level")
    features = {
        "lead": when(F.abs(deviation) <= _SPIKE_DEGREES, deviation).otherwise(0.0)
    }
    for time in ("minute", "last_minute"):
        for harmonic in (1, 2):
            angle = col(time) * (2 * math.pi * harmonic / MINUTES_PER_DAY)
            features |= {
                f"{time}_sin{harmonic}": sin(angle),
                f"{time}_cos{harmonic}": cos(angle),
            }
    samples = materialize(samples).withColumns(features)

    residual = col("temperature") - col("level")
    training = samples.filter(_is_before(cutoff) & (F.abs(residual) <= _SPIKE_DEGREES))
    predicted = col("level") + fit_linear(training, list(features), residual)
    return samples.filter(~_is_before(cutoff)).select(
        *views.OBSERVATION_KEY, "temperature", "baseline", predicted.alias("predicted")
    )


def impute_pm25(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-03-23"
) -> DataFrame:
    """Estimate PM2.5 from PM10, gas concentrations and weather readings.

    Returns observations with PM10 whose PM2.5 is ``missing``, plus a ``holdout`` set of those from
    ``cutoff`` onward that have both. The linear model uses log-transformed pollutant values to
    reduce the influence of outliers. Missing features are imputed with their training median.
    """
    weather_bounds = {
        "temperature": _PLAUSIBLE_DEGREES,
        "humidity": (0, 100),
        "wind_speed": (0, 150),
    }
    observations = (
        views.observations(spark, data_dir, *POLLUTANTS, *weather_bounds)
        .withColumns(
            {name: expr(f"IF({name} >= 0, {name}, NULL)") for name in POLLUTANTS}
        )
        .filter("pm10 IS NOT NULL")
    )

    def log_transform(name: str) -> Column:
        return log1p(clamp(col(name), 0.0, _HIGHEST_LEVEL))

    # Express gases relative to PM10, so that the median is a good substitute for a missing value.
    features = {
        "log_pm10": log_transform("pm10"),
        **{
            f"log_{name}": when(
                col(name) < _HIGHEST_LEVEL, log_transform(name) - log_transform("pm10")
            )
            for name in POLLUTANTS
            if not name.startswith("pm")
        },
        **{
            f"plausible_{name}": clamp(col(name), *bounds)
            for name, bounds in weather_bounds.items()
        },
    }
    is_training = _is_before(cutoff) & isnotnull("pm2_5")
    samples, medians = materialize_with_metrics(
        observations.withColumns(features),
        **{
            name: percentile_approx(when(is_training, col(name)), 0.5)
            for name in features
        },
    )
    samples = samples.fillna({name: median or 0 for name, median in medians.items()})
    log_ratio = log_transform("pm2_5") - col("log_pm10")
    log_estimate = col("log_pm10") + fit_linear(
        samples.filter(is_training), list(features), log_ratio
    )
    return samples.filter(~is_training).select(
        *views.OBSERVATION_KEY,
        expr("IF(pm2_5 IS NULL, 'missing', 'holdout') AS row_use"),
        "pm2_5",
        clamp(expm1(log_estimate), 0.0, _HIGHEST_LEVEL).alias("predicted"),
    )
