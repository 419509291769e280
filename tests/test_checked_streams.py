"""Test that streaming validation converges to the batch result regardless of arrival order."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedweir.cluster import configured
from feedweir.plans.tables import SALES
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed
from feedweir.streaming.checked_retail import start_checked_table
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    CrashingStore,
    make_large_sales,
    make_customer,
    measure_input_read,
    land,
    write_sales_files,
    messages,
    make_product,
    make_sale,
    measure_shuffle_write,
    collect_sorted_rows,
)


def test_sales_are_accepted_superseded_and_retracted_despite_crashes(
    spark, tmp_path, store, settings
):
    def ingest(crash_after_tables, **records):
        source = partial(landed.topic, land(tmp_path / "data", **records))
        for table in crash_after_tables:
            with pytest.raises(StreamingQueryException, match="crash"):
                start_checked_table(
                    SALES, source, CrashingStore(store, table), settings
                ).result()
        live_table = start_checked_table(
            SALES, source, ParquetStore(spark, store.root), settings
        )
        return [
            verdict
            for _, verdict in collect_sorted_rows(
                live_table.result(), "msg_offset", "verdict"
            )
        ]

    sales = [
        make_sale("x", product_id=2),
        make_sale("x"),
        make_sale("y", customer_id="ousted"),
        make_sale("y"),
        make_sale(None),
    ]
    assert ingest(
        [],
        sale_records=messages(sales),
        product_records=messages([make_product(1)]),
        customer_records=messages(
            [make_customer("c"), make_customer("ousted", "shared")], 10
        ),
    ) == ["no_product", "accepted", "accepted", "duplicate_key", "not_null"]
    assert ingest(
        ["customers", "sales"],
        product_records=messages([make_product(2)], 1),
        customer_records=messages([make_customer("earlier", "shared")]),
    ) == ["accepted", "duplicate_key", "no_customer", "accepted", "not_null"]
    rejects = pq.read_table(f"{store.root}/sales_rejects")
    assert (rejects.num_rows, rejects["msg_value"].null_count) == (3, 0)


def test_pending_sales_are_accepted_without_shuffling_payloads(
    spark, tmp_path, store, settings
):
    data_dir = write_sales_files(
        tmp_path / "data", messages(make_large_sales(4000)), spark
    )
    land(data_dir, customer_records=messages([make_customer("c")]), product_records=[])
    source = partial(landed.topic, data_dir)
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), measure_shuffle_write(
        spark
    ) as shuffle_metrics:
        start_checked_table(SALES, source, store, settings).result()
        land(data_dir, product_records=messages([make_product(0)]))
        verdicts_df = start_checked_table(SALES, source, store, settings).result()
    assert collect_sorted_rows(verdicts_df.groupBy("verdict").count()) == [
        ("accepted", 2000),
        ("no_product", 2000),
    ]
    assert store.read("sales").filter("msg_value IS NULL").isEmpty()
    assert shuffle_metrics["bytes"] < 2_000_000


def test_late_arriving_parent_scans_sales_once_and_rejects_four_times(
    spark, tmp_path, store, settings
):
    sales = [
        make_sale(f"s{n}", product_id=n % 2 if n % 500 else 2) for n in range(4000)
    ]
    data_dir = land(
        tmp_path / "data",
        sale_records=messages(sales),
        customer_records=messages([make_customer("c")]),
        product_records=messages([make_product(0)]),
    )
    source = partial(landed.topic, data_dir)
    start_checked_table(SALES, source, store, settings).result()
    land(data_dir, product_records=messages([make_product(-1), make_product(2)], 1))
    with measure_input_read(spark) as input_metrics:
        verdicts_df = start_checked_table(SALES, source, store, settings).result()
    assert collect_sorted_rows(verdicts_df.groupBy("verdict").count()) == [
        ("accepted", 2000),
        ("no_product", 2000),
    ]
    assert input_metrics["rows"] < 5.5 * 2000
