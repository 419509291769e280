"""Batch jobs for each of the six weather tables, with the same surrogate keys as the stream.

Each table has one row per message. A job parses only the payload fields it needs and derives its
foreign keys without a join.
"""

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators.normalize import add_surrogate_keys
from feedweir.plans import tables
from feedweir.plans.feeds import MESSAGE_ID, WEATHER
from feedweir.plans.tables import Table
from feedweir.sources import landed


def _build_table_rows(
    spark: SparkSession, data_dir: str, table: Table, *shown: str
) -> DataFrame:
    fields = [
        name for name in WEATHER.field_names if name in (*table.payload_columns, *shown)
    ]
    keyed_df = add_surrogate_keys(
        landed.messages(spark, data_dir, WEATHER.only(*fields)), [table]
    )
    return keyed_df.select(
        *MESSAGE_ID, table.key, *[parent.key for parent in table.parents], *fields
    )


def weather_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request type, language and unit of each observation."""
    return _build_table_rows(spark, data_dir, tables.REQUEST)


def weather_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and local time of each observation, without time zone conversion."""
    return _build_table_rows(spark, data_dir, tables.LOCATION)


def weather_astro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sun and moon data of each observation, with times anchored to 1970-01-01."""
    return _build_table_rows(spark, data_dir, tables.ASTRO)


def weather_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six pollutant readings of each observation, cast from strings to numbers."""
    return _build_table_rows(spark, data_dir, tables.AIR_QUALITY)


def weather_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements of each observation, with foreign keys to astro and air quality."""
    return _build_table_rows(spark, data_dir, tables.CURRENT)


def weather_datas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table linking request, location and current, with one column from each."""
    return _build_table_rows(
        spark, data_dir, tables.DATAS, "type", "name", "temperature"
    )
