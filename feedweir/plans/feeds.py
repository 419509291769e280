"""Definitions of the five feeds: topics, payload fields and field parsing rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedweir.functions.spelling import ANY_FORMAT_METADATA, CENTS_METADATA
from feedweir.functions.times import (
    cast_date,
    clock_to_24h,
    clock_to_timestamp,
    parse_local_time,
)
from feedweir.functions.values import cast_measure, cast_money

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_ts", *MESSAGE_ID)
MESSAGE_COLUMNS = ("topic", *MESSAGE_ORDER, "msg_key", "msg_value")


@dataclass(frozen=True)
class FieldType:
    """A field's source JSON type and an optional expression that converts it.

    ``in_cents`` marks numbers that are rounded to cents from their decimal digits rather than
    from the nearest double.
    """

    sent_as: DataType
    read: Callable[[Column], Column] | None = None
    in_cents: bool = False

    def declared(self, name: str) -> StructField:
        metadata = (
            CENTS_METADATA
            if self.in_cents
            else ANY_FORMAT_METADATA if self.read else None
        )
        return StructField(name, self.sent_as, metadata=metadata)


TEXT = FieldType(StringType())
TEXT_LIST = FieldType(ArrayType(StringType()))
INT = FieldType(IntegerType())
BIGINT = FieldType(LongType())
NUMBER = FieldType(DoubleType())
AMOUNT = FieldType(DoubleType(), in_cents=True)
MONEY = replace(AMOUNT, read=cast_money)
NUMERIC_TEXT = FieldType(StringType(), cast_measure)
DATE = FieldType(StringType(), cast_date)
LOCAL_TIME = FieldType(StringType(), parse_local_time)
CLOCK = FieldType(StringType(), clock_to_timestamp)
CLOCK_AS_TEXT = FieldType(StringType(), clock_to_24h)


@dataclass(frozen=True)
class Field:
    """A payload field. ``group`` is the path of the nested object that contains it."""

    name: str
    kind: FieldType
    group: tuple[str, ...] = ()

    @property
    def path(self) -> tuple[str, ...]:
        return (*self.group, self.name)


@dataclass(frozen=True)
class Feed:
    """A topic of JSON messages. Field names are unique across all nested objects in a payload."""

    name: str
    topic: str
    landed_as: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def paths(self) -> list[tuple[str, ...]]:
        """The paths of all declared fields and their enclosing objects."""
        return sorted(
            {f.path[: depth + 1] for f in self.fields for depth in range(len(f.path))}
        )

    @property
    def schema(self) -> StructType:
        """The nested schema used to parse payloads."""
        return _nested_schema(self.fields, depth=0)

    def only(self, *names: str) -> Feed:
        """Return a copy pruned to the given fields, so that parsing skips the others."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(
            self, fields=tuple(fields_by_name[name] for name in dict.fromkeys(names))
        )

    def reading(self, **overrides: FieldType) -> Feed:
        """Return a copy with field types overridden. Unknown names become top-level fields."""
        updated = [
            replace(field, kind=overrides.pop(field.name, field.kind))
            for field in self.fields
        ]
        return replace(self, fields=(*updated, *fields(**overrides)))


@dataclass(frozen=True)
class FileFeed:
    """CSV files whose rows are published to a feed, keyed by a column or by a constant."""

    name: str
    feed: Feed
    key_column: str | None = None
    constant_key: str | None = None


def fields(*group: str, **field_types: FieldType) -> tuple[Field, ...]:
    """Declare fields nested under the ``group`` path, or at the top level if it is empty."""
    return tuple(
        Field(name, field_type, group) for name, field_type in field_types.items()
    )


def _nested_schema(payload_fields: Sequence[Field], depth: int) -> StructType:
    schema = StructType()
    for name in dict.fromkeys(field.path[depth] for field in payload_fields):
        matching_fields = [
            field for field in payload_fields if field.path[depth] == name
        ]
        if len(matching_fields[0].group) > depth:
            schema.add(name, _nested_schema(matching_fields, depth + 1))
        else:
            schema.add(matching_fields[0].kind.declared(name))
    return schema


POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")
PLACE = ("name", "country")

CUSTOMERS = Feed(
    "customers",
    topic="customer-topic",
    landed_as="customer_records",
    fields=fields(
        customer_id=TEXT,
        customer_name=TEXT,
        age=INT,
        gender=TEXT,
        email=TEXT,
        city=TEXT,
        country=TEXT,
    ),
)

PRODUCTS = Feed(
    "products",
    topic="product-topic",
    landed_as="product_records",
    fields=fields(
        product_id=TEXT, product_name=TEXT, category=TEXT, price=MONEY, cost=MONEY
    ),
)

SALES = Feed(
    "sales",
    topic="sales-topic",
    landed_as="sale_records",
    fields=fields(
        sale_id=TEXT,
        product_id=TEXT,
        customer_id=TEXT,
        quantity=INT,
        sale_date=DATE,
        price=NUMBER,
    ),
)

# Field names, types and order match the weather API response.
WEATHER = Feed(
    "weather",
    topic="weather-topic",
    landed_as="weather_records",
    fields=(
        *fields("request", type=TEXT, query=TEXT, language=TEXT, unit=TEXT),
        *fields(
            "location",
            name=TEXT,
            country=TEXT,
            region=TEXT,
            lat=TEXT,
            lon=TEXT,
            timezone_id=TEXT,
            localtime=LOCAL_TIME,
            localtime_epoch=BIGINT,
            utc_offset=TEXT,
        ),
        *fields(
            "current",
            observation_time=CLOCK_AS_TEXT,
            temperature=INT,
            weather_code=INT,
            weather_icons=TEXT_LIST,
            weather_descriptions=TEXT_LIST,
            wind_speed=INT,
            wind_degree=INT,
            wind_dir=TEXT,
            pressure=INT,
            precip=INT,
            humidity=INT,
            cloudcover=INT,
            feelslike=INT,
            uv_index=INT,
            visibility=INT,
        ),
        *fields(
            "current",
            "astro",
            sunrise=CLOCK,
            sunset=CLOCK,
            moonrise=CLOCK,
            moonset=CLOCK,
            moon_phase=TEXT,
            moon_illumination=INT,
        ),
        *fields(
            "current",
            "air_quality",
            **dict.fromkeys(POLLUTANTS, NUMERIC_TEXT),
            **dict.fromkeys(("us-epa-index", "gb-defra-index"), TEXT),
        ),
    ),
)

ARCHIVE = Feed(
    "archive",
    topic="my-topic",
    landed_as="archive_records",
    fields=fields(
        station=TEXT,
        recorded_at=LOCAL_TIME,
        sky=TEXT,
        temp_c=NUMBER,
        humidity=INT,
        wind_kmh=NUMBER,
        remark=TEXT,
    ),
)

PRICED_SALES = SALES.reading(price=MONEY)

# Ordered largest first, so that feeds started in sequence finish at about the same time.
RETAIL_FEEDS = (SALES, CUSTOMERS, PRODUCTS)
TYPED_FEEDS = (WEATHER, *RETAIL_FEEDS)
ALL_FEEDS = (*TYPED_FEEDS, ARCHIVE)

# Producers do not validate dates or round monetary amounts; downstream consumers do.
CUSTOMER_FILES = FileFeed("customers", CUSTOMERS, key_column="customer_id")
PRODUCT_FILES = FileFeed(
    "products", PRODUCTS.reading(price=NUMBER, cost=NUMBER), key_column="product_id"
)
SALES_FILES = FileFeed(
    "sales", SALES.reading(sale_date=TEXT, channel=TEXT), key_column="sale_id"
)
HISTORY_FILES = FileFeed(
    "history", ARCHIVE.reading(recorded_at=TEXT), constant_key="weather"
)

RETAIL_FILES = (CUSTOMER_FILES, PRODUCT_FILES, SALES_FILES)
ALL_FILES = (*RETAIL_FILES, HISTORY_FILES)
