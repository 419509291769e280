"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
import os
import random
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from feedweir.operators.joins import BROADCAST_SETTING
from feedweir.plans.feeds import ALL_FEEDS
from feedweir.sinks.parquet import ParquetStore

START_TIME = datetime(2023, 3, 11)

# Disable broadcasts and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# This threshold fits a few thousand messages as bitmaps, but not as rows.
LOW_BROADCAST_THRESHOLD_CONF = LARGE_DATA_CONF | {BROADCAST_SETTING: "10000"}

_TIMESTAMP_TYPE = pa.timestamp("us")
_RECORD_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "topic": pa.string(),
        "msg_ts": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)
SCHEMAS = {
    **{feed.landed_as: _RECORD_SCHEMA for feed in ALL_FEEDS},
    "api_responses": pa.schema(
        {
            "call_id": pa.int64(),
            "place": pa.string(),
            "fetched_at": _TIMESTAMP_TYPE,
            "status_code": pa.int32(),
            "body": pa.string(),
        }
    ),
    "csv_lines": pa.schema(
        {
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "feed": pa.string(),
            "line_text": pa.string(),
        }
    ),
    "delete_requests": pa.schema(
        {
            "ticket_id": pa.int64(),
            "target_table": pa.string(),
            "target_key": pa.string(),
            "requested_at": _TIMESTAMP_TYPE,
        }
    ),
}


class CrashingStore(ParquetStore):
    """A store that simulates a crash immediately after writing to the table named ``after``."""

    def __init__(self, store, after):
        super().__init__(store.spark, store.root)
        self.after = after

    def append(self, table, df, batch):
        super().append(table, df, batch)
        assert table != self.after, "crash"

    def replace(self, table, df, batch=None):
        super().replace(table, df, batch)
        assert table != self.after, "crash"

    def revise(self, table, deletes, inserts=None, batch=None):
        super().revise(table, deletes, inserts, batch)
        assert table != self.after, "crash"


def get_sample_dirs(default: str) -> list[str]:
    """Return the ``TEST_DATA_DIR`` subdirectories to test on.

    Set ``TEST_SAMPLES`` to a comma-separated list to override the default.
    """
    return os.environ.get("TEST_SAMPLES", default).split(",")


def make_message(offset, payload, *, partition=0, at=None, key=None) -> dict:
    """Build a message record. Dict payloads become JSON; text, bytes and None are sent as is."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test-topic",
        "msg_ts": at or START_TIME + timedelta(seconds=offset),
        "msg_key": None if key is None else key.encode(),
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def messages(payloads, first_offset=0) -> list[dict]:
    return [
        make_message(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_sale(sale_id, **overrides) -> dict:
    defaults = {
        "product_id": 1,
        "customer_id": "c",
        "quantity": 1,
        "sale_date": "2023-03-11",
    }
    return {"sale_id": sale_id, **defaults, "price": 10, **overrides}


def make_large_sales(count: int) -> list[dict]:
    """Build sales for products 0 and 1, each padded with 1 KB of hard-to-compress random text."""
    rng = random.Random(0)
    return [
        make_sale(f"s{n}", product_id=n % 2, note=rng.randbytes(500).hex())
        for n in range(count)
    ]


def write_sales_files(output_dir, sale_records, spark) -> str:
    """Write sales to one file per core so they can be read without a shuffle."""
    num_files = spark.sparkContext.defaultParallelism
    for file_index in range(num_files):
        data_dir = land(output_dir, sale_records=sale_records[file_index::num_files])
    return data_dir


def make_customer(customer_id, email=None, **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "n",
        "email": email,
        **overrides,
    }


def make_product(product_id, **overrides) -> dict:
    return {"product_id": product_id, "product_name": "n", **overrides}


def reading(name, localtime, *, lat="0", lon="0", pm2_5=None, **current) -> dict:
    location = {
        "name": name,
        "country": "X",
        "localtime": localtime,
        "lat": lat,
        "lon": lon,
    }
    return {
        "location": location,
        "current": {"air_quality": {"pm2_5": pm2_5}, **current},
    }


def create_records_df(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records, _RECORD_SCHEMA))


def land(data_dir, **tables) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), table_dir / "_landing"
        )
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_df_equal(df, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and tiny floating-point errors."""
    actual = df.toArrow()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert actual.num_rows == expected.num_rows
    sorted_tables = [
        _sort_rows(tuple(row.values()) for row in t.to_pylist())
        for t in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            repr(value) if isinstance(value, (list, dict)) else value,
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_write(spark):
    """Measure the shuffle ``rows`` and ``bytes`` written in a ``with`` block, available on exit."""
    return _measure_stage_metrics(
        spark, rows="shuffleWriteRecords", bytes="shuffleWriteBytes"
    )


def measure_input_read(spark):
    """Measure the input ``rows`` read from tables in a ``with`` block, available on exit."""
    return _measure_stage_metrics(spark, rows="inputRecords")


@contextmanager
def _measure_stage_metrics(spark, **metrics: str) -> Iterator[Counter]:
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()

    def iter_stages() -> Iterator:
        """Yield Spark stages, most recent first."""
        jvm_context.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, quantiles, None)
            .iterator()
        )
        while iterator.hasNext():
            yield iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield totals
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        totals.update(
            {name: getattr(stage, metric)() for name, metric in metrics.items()}
        )
