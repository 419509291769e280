"""Deduplicated views of sales, products, customers, observations and API calls.

Topics contain duplicates, so reports and models read these views instead of the raw messages. The
first message is always determined by ordering on timestamp, partition and offset.

Parsing and deduplication account for most of a report's cost. When many reports run on the same
data, :func:`feedweir.jobs.derived_tables.prepare_views` can materialize the views once. Set
``spark.feedweir.preparedViews`` to the directory of those tables to read from them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedweir.operators.joins import Lookup, sample_messages
from feedweir.operators.ordered import first_per_key
from feedweir.operators.records import validate_responses, typed_rows
from feedweir.plans import feeds
from feedweir.plans.feeds import NUMBER, NUMERIC_TEXT, PLACE, Feed
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed

PREPARED_SETTING = "spark.feedweir.preparedViews"

VALID_SALE_CONDITION = "sale_date IS NOT NULL AND quantity > 0 AND price >= 0"
OBSERVATION_KEY = (*PLACE, "localtime")


@dataclass(frozen=True)
class DeduplicatedView:
    """A view of a feed that keeps the first message for each key."""

    name: str
    feed: Feed
    key: tuple[str, ...]

    def of(self, records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
        """Parse and deduplicate records, returning the key and ``fields`` (all by default)."""
        fields = fields or [
            name for name in self.feed.field_names if name not in self.key
        ]
        parsed_df = typed_rows(records, self.feed.only(*self.key, *fields))
        return first_per_key(parsed_df, self.key, fields)

    def read(
        self, spark: SparkSession, data_dir: str, fields: Sequence[str]
    ) -> DataFrame:
        if prepared_dir := spark.conf.get(PREPARED_SETTING, None):
            return (
                ParquetStore(spark, prepared_dir)
                .read(self.name)
                .select(*self.key, *fields)
            )
        return self.of(landed.read_records(spark, data_dir, self.feed), fields)


SALES = DeduplicatedView("first_sale_messages", feeds.PRICED_SALES, ("sale_id",))
PRODUCTS = DeduplicatedView("first_product_messages", feeds.PRODUCTS, ("product_id",))
CUSTOMERS = DeduplicatedView(
    "first_customer_messages", feeds.CUSTOMERS, ("customer_id",)
)
OBSERVATIONS = DeduplicatedView(
    "first_weather_messages",
    feeds.WEATHER.reading(precip=NUMBER, lat=NUMERIC_TEXT, lon=NUMERIC_TEXT),
    OBSERVATION_KEY,
)
ALL_VIEWS = (SALES, PRODUCTS, CUSTOMERS, OBSERVATIONS)


def sales(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return each sale id's first message if it has a date, quantity > 0 and price >= 0.

    The columns are ``fields``, ``sale_date``, ``quantity``, ``price`` and the derived ``revenue``.
    """
    columns = (*fields, "sale_date", "quantity", "price")
    valid_sales_df = SALES.read(spark, data_dir, columns).filter(VALID_SALE_CONDITION)
    return valid_sales_df.select(*columns, expr("quantity * price AS revenue"))


def sample_sales_keys(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Sample sale messages to cheaply detect skewed product or customer join keys."""
    return sample_messages(landed.messages(spark, data_dir, feeds.SALES.only(key)))


def products(spark: SparkSession, data_dir: str, *fields: str) -> Lookup:
    """Return ``fields`` from each product's first message, renaming ``price`` to ``list_price``."""
    products_df = PRODUCTS.read(spark, data_dir, fields)
    return Lookup(products_df.withColumnRenamed("price", "list_price"), *PRODUCTS.key)


def customers(spark: SparkSession, data_dir: str, *fields: str) -> Lookup:
    """Return ``fields`` from each customer's first message."""
    return Lookup(CUSTOMERS.read(spark, data_dir, fields), *CUSTOMERS.key)


def observations(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return ``fields`` from the first weather message per location and local time.

    Precipitation and coordinates are parsed as numbers. Local times have minute precision, so a
    location has at most 1,440 observations a day regardless of its message volume. The weather
    reports rely on this to bound their windows.
    """
    return OBSERVATIONS.read(spark, data_dir, fields)


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct weather API calls, with a ``reason`` for those that failed."""
    return (
        validate_responses(landed.read_responses(spark, data_dir))
        .drop("body")
        .distinct()
    )
