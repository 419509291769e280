"""Weather summaries by place and country, built on :func:`feedweir.views.observations`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    mode,
    month,
    pmod,
    sha2,
    struct,
    to_date,
    trunc,
    unhex,
    unix_date,
)

from feedweir import views
from feedweir.cluster import materialize
from feedweir.functions.times import MINUTES_PER_DAY, time_of_day, to_wall_clock_minutes
from feedweir.functions.values import MONEY_TYPE, safe_corr, safe_divide
from feedweir.operators.components import connected_components
from feedweir.operators.joins import Lookup
from feedweir.operators.proximity import neighbour_links
from feedweir.operators.records import flatten_struct
from feedweir.plans.feeds import (
    ARCHIVE,
    MESSAGE_ORDER,
    MONEY,
    NUMERIC_TEXT,
    PLACE,
    POLLUTANTS,
    WEATHER,
)
from feedweir.sources import landed


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, humidity, wind, precipitation and weather code by place and day.

    Precipitation keeps its fractional part here. ``usual_code`` is the most frequent weather code,
    with ties broken by the lowest code.
    """
    fields = ("temperature", "humidity", "wind_speed", "precip", "weather_code")
    return (
        views.observations(spark, data_dir, *fields)
        .groupBy(*PLACE, to_date("localtime").alias("local_day"))
        .agg(
            count("*").alias("observations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("temperature").alias("mean_temperature"),
            avg("humidity").alias("mean_humidity"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.max("precip").alias("max_precip"),
            mode("weather_code", deterministic=True).alias("usual_code"),
        )
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per place across 16 compass sectors; sector 0 is north."""
    place_total = F.sum("observations").over(Window.partitionBy(*PLACE))
    return (
        views.observations(spark, data_dir, "wind_speed", "wind_degree")
        .filter("wind_speed > 0 AND wind_degree BETWEEN 0 AND 360")
        .groupBy(*PLACE, expr("int(wind_degree / 22.5D + 0.5D) % 16 AS sector"))
        .agg(
            count("*").alias("observations"),
            avg("wind_speed").alias("mean_speed"),
            F.max("wind_speed").alias("max_speed"),
        )
        .withColumn("place_share", safe_divide("observations", place_total))
        .select(
            *PLACE, "sector", "observations", "place_share", "mean_speed", "max_speed"
        )
    )


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and distinct places by country and weather description.

    Descriptions are trimmed and lowercased. Every observation is also counted under an empty
    description, which yields the country total in the same pass.
    """
    cleaned_sql = (
        "coalesce(transform(weather_descriptions, d -> lower(trim(d))), array())"
    )
    counts = materialize(
        views.observations(spark, data_dir, "weather_descriptions")
        .selectExpr(
            *PLACE, f"explode(array_union({cleaned_sql}, array(''))) AS description"
        )
        .groupBy("country", "description")
        .agg(count("*").alias("observations"), count_distinct("name").alias("places"))
    )
    totals = counts.filter("description = ''").selectExpr(
        "country", "observations AS total"
    )
    joined = Lookup(totals, "country").join(
        counts.filter("description <> ''"), stored=True
    )
    return joined.withColumn(
        "country_share", safe_divide("observations", "total")
    ).drop("total")


def daylight_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daylight duration, its day-over-day change and moon data per place and day.

    Each day uses the latest observation that has both a valid sunrise and a valid sunset.
    """
    astro_fields = ("sunrise", "sunset", "moon_phase", "moon_illumination")
    latest_per_day = (
        views.observations(spark, data_dir, *astro_fields)
        .dropna(subset=["sunrise", "sunset"])
        .groupBy(*PLACE, to_date("localtime").alias("local_day"))
        .agg(max_by(struct(*astro_fields), "localtime").alias("latest"))
    )
    day_length = pmod(
        to_wall_clock_minutes("sunset") - to_wall_clock_minutes("sunrise"),
        lit(MINUTES_PER_DAY),
    )
    prev_day_window = (
        Window.partitionBy(*PLACE).orderBy(unix_date("local_day")).rangeBetween(-1, -1)
    )
    change = col("daylight_minutes") - F.max("daylight_minutes").over(prev_day_window)
    return (
        flatten_struct(latest_per_day, "latest")
        .withColumn("daylight_minutes", day_length.cast("int"))
        .select(
            *PLACE,
            "local_day",
            *[time_of_day(col(name)).alias(name) for name in ("sunrise", "sunset")],
            "daylight_minutes",
            change.alias("change_minutes"),
            "moon_phase",
            "moon_illumination",
        )
    )


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's Pearson correlation with temperature, wind, humidity and pressure.

    Correlations are per country and use observations with both values present. The result is null
    for fewer than three observations or if either variable is constant. Negative pollutant levels
    are treated as missing.
    """
    measures = ["temperature", "wind_speed", "humidity", "pressure"]
    return (
        views.observations(spark, data_dir, *POLLUTANTS, *measures)
        .unpivot(["country", *measures], list(POLLUTANTS), "pollutant", "level")
        .unpivot(["country", "pollutant", "level"], measures, "measure", "value")
        .filter("level >= 0 AND value IS NOT NULL")
        .groupBy("country", "pollutant", "measure")
        .agg(
            count("*").alias("observations"),
            safe_corr("level", "value").alias("correlation"),
        )
    )


def archive_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly temperatures per station from the raw archive, deduplicated by payload.

    ``normal_temp`` is the station's mean for that calendar month across all years.
    """
    feed = ARCHIVE.only("station", "recorded_at", "temp_c").reading(temp_c=MONEY)
    month_window = Window.partitionBy("station", month("reading_month"))
    normal_temp = F.sum("total").over(month_window) / F.sum("readings").over(
        month_window
    )
    return (
        landed.messages(spark, data_dir, feed)
        .dropna(subset=feed.field_names)
        .select(*feed.field_names, unhex(sha2("msg_value", 256)))
        .distinct()
        .groupBy(
            "station", trunc(to_date("recorded_at"), "month").alias("reading_month")
        )
        .agg(
            count("*").alias("readings"),
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
            F.sum("temp_c").alias("total"),
        )
        .withColumn("mean_temp", expr("total / readings").cast(MONEY_TYPE))
        .withColumn("normal_temp", normal_temp.cast(MONEY_TYPE))
        .drop("total")
    )


def place_areas(spark: SparkSession, data_dir: str, km: float = 25.0) -> DataFrame:
    """Cluster places into areas by transitively linking those at most ``km`` apart.

    Each place uses its latest valid coordinates, so alternate spellings of a place also fall in
    the same area. An area is named after the place in it that sorts first.
    """
    feed = WEATHER.only(*PLACE, "lat", "lon").reading(
        lat=NUMERIC_TEXT, lon=NUMERIC_TEXT
    )
    places = materialize(
        landed.messages(spark, data_dir, feed)
        .dropna(subset=list(PLACE))
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
        .groupBy(*PLACE)
        .agg(max_by(struct("lat", "lon"), struct(*MESSAGE_ORDER)).alias("position"))
        .select(struct(*PLACE).alias("node"), "position.*")
    )
    return connected_components(places, neighbour_links(places, km)).selectExpr(
        "node.*",
        "lat",
        "lon",
        "smallest.name AS area_name",
        "smallest.country AS area_country",
        "size AS area_size",
    )
