"""Definitions of the ten relational tables: columns, keys and constraints."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from feedweir.plans import feeds
from feedweir.plans.feeds import MESSAGE_ID, POLLUTANTS, Feed

TIME_OF_DAY = "time"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``rule`` is a SQL CHECK condition that non-null values must satisfy."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    rule: str | None = None


@dataclass(frozen=True)
class Table:
    """A table with one row per message of its feed.

    The first column is the primary key. Each table in ``parents`` is referenced by a foreign key
    named after its primary key, and deletes cascade from the parent. ``extras`` are columns kept
    by plain ingestion but omitted from validated loads. ``generated_id`` names the generated ID
    column, and ``group`` is the path of the payload object that populates the table.
    """

    name: str
    feed: Feed
    columns: tuple[ColumnSpec, ...]
    parents: tuple[Table, ...] = ()
    extras: tuple[str, ...] = ()
    generated_id: str | None = None
    group: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def unique_columns(self) -> list[str]:
        return [column.name for column in self.columns if column.unique]

    @property
    def ingested_columns(self) -> list[str]:
        """All columns stored by plain ingestion, starting with the partition and offset."""
        return [*MESSAGE_ID, *self.column_names, *self.extras]

    @property
    def payload_columns(self) -> list[str]:
        """The ingested columns that are read from the payload."""
        payload_fields = {"value", *self.feed.field_names}
        return [name for name in self.ingested_columns if name in payload_fields]

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((parent.depth + 1 for parent in self.parents), default=0)


def primary_key(name: str, max_length: int = 50) -> ColumnSpec:
    return ColumnSpec(name, max_length=max_length, required=True, unique=True)


def _amount_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, "decimal(10,2)", rule=f"{name} >= 0")


def _columns_of_type(column_type: str, *names: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(name, column_type) for name in names)


# Column names, sizes and constraints match the relational schema that dashboards depend on.
CUSTOMERS = Table(
    "customers",
    feeds.CUSTOMERS,
    (
        primary_key("customer_id", max_length=255),
        ColumnSpec("customer_name", max_length=255, required=True),
        ColumnSpec("age", "int", rule="age >= 0"),
        ColumnSpec(
            "gender", max_length=10, rule="gender IN ('Male', 'Female', 'Other')"
        ),
        ColumnSpec("email", max_length=255, unique=True),
        ColumnSpec("city", max_length=255),
        ColumnSpec("country", max_length=255),
    ),
)

PRODUCTS = Table(
    "products",
    feeds.PRODUCTS,
    (
        primary_key("product_id"),
        ColumnSpec("product_name", max_length=255, required=True),
        ColumnSpec("category", max_length=100),
        _amount_column("price"),
        _amount_column("cost"),
    ),
)

SALES = Table(
    "sales",
    feeds.SALES,
    (
        primary_key("sale_id"),
        ColumnSpec("product_id", max_length=50, required=True),
        ColumnSpec("customer_id", max_length=255, required=True),
        ColumnSpec("quantity", "int", rule="quantity > 0"),
        ColumnSpec("sale_date", "date", required=True),
        _amount_column("price"),
    ),
    parents=(PRODUCTS, CUSTOMERS),
    extras=("id",),
    generated_id="id",
)

REQUEST = Table(
    "request",
    feeds.WEATHER,
    (
        primary_key("request_id"),
        ColumnSpec("type", max_length=50),
        ColumnSpec("language", max_length=10),
        ColumnSpec("unit", max_length=10),
    ),
    generated_id="request_id",
    group=("request",),
)

LOCATION = Table(
    "location",
    feeds.WEATHER,
    (
        primary_key("location_id"),
        ColumnSpec("name", max_length=255),
        ColumnSpec("country", max_length=255),
        *_columns_of_type("decimal(10,6)", "lat", "lon"),
        ColumnSpec("localtime", "timestamp_ntz"),
    ),
    extras=("region", "timezone_id", "localtime_epoch", "utc_offset"),
    generated_id="location_id",
    group=("location",),
)

ASTRO = Table(
    "current_astro",
    feeds.WEATHER,
    (
        primary_key("astro_id"),
        *_columns_of_type(TIME_OF_DAY, "sunrise", "sunset", "moonrise", "moonset"),
        ColumnSpec("moon_phase", max_length=50),
        ColumnSpec("moon_illumination", "decimal(5,2)"),
    ),
    generated_id="astro_id",
    group=("current", "astro"),
)

AIR_QUALITY = Table(
    "current_air_quality",
    feeds.WEATHER,
    (primary_key("quality_id"), *_columns_of_type("decimal(10,2)", *POLLUTANTS)),
    generated_id="quality_id",
    group=("current", "air_quality"),
)

CURRENT = Table(
    "current",
    feeds.WEATHER,
    (
        primary_key("current_id"),
        ColumnSpec("observation_time", TIME_OF_DAY),
        *_columns_of_type("int", "temperature", "wind_speed", "wind_degree"),
        ColumnSpec("wind_dir", max_length=10),
        *_columns_of_type("int", "pressure", "precip", "humidity", "cloudcover"),
        *_columns_of_type("int", "feelslike", "uv_index", "visibility"),
        *_columns_of_type("string", "astro_id", "quality_id"),
    ),
    parents=(ASTRO, AIR_QUALITY),
    extras=("weather_code", "weather_icons", "weather_descriptions"),
    generated_id="current_id",
    group=("current",),
)

DATAS = Table(
    "datas",
    feeds.WEATHER,
    (
        primary_key("data_id"),
        *_columns_of_type("string", "request_id", "location_id", "current_id"),
    ),
    parents=(REQUEST, LOCATION, CURRENT),
    generated_id="data_id",
)

ARCHIVE = Table(
    "archive",
    feeds.ARCHIVE,
    _columns_of_type("string", "id", "value"),
    extras=("msg_key",),
)

RETAIL_TABLES = (CUSTOMERS, PRODUCTS, SALES)
WEATHER_TABLES = (REQUEST, LOCATION, ASTRO, AIR_QUALITY, CURRENT, DATAS)
ALL_TABLES = (ARCHIVE, *RETAIL_TABLES, *WEATHER_TABLES)


def tables_for_feed(feed: Feed) -> tuple[Table, ...]:
    """Return the tables populated by a feed."""
    return tuple(table for table in ALL_TABLES if table.feed.name == feed.name)


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables by foreign key depth, so that each level references only earlier levels."""
    levels: dict[int, list[Table]] = {}
    for table in tables:
        levels.setdefault(table.depth, []).append(table)
    return [levels[depth] for depth in sorted(levels)]
