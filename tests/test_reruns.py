"""Test that jobs replaying landed messages can be rerun against the same directory."""

from concurrent.futures import ThreadPoolExecutor

from feedweir.catalog import JOBS
from feedweir.cluster import configured
from feedweir.workspace import REPLAY_BATCHES_SETTING
from tests.support import (
    make_customer,
    land,
    messages,
    make_product,
    reading,
    make_sale,
    collect_sorted_rows,
)

RERUN_JOBS = [
    *(name for name in JOBS if name.startswith("stream_")),
    *("upsert_customers", "evolve_table_schemas", "compact_sales_table"),
]


def test_reruns_are_idempotent(spark, tmp_path):
    data_dir = land(
        tmp_path / "data",
        sale_records=messages(
            [make_sale("a"), make_sale("a"), make_sale("b", customer_id="unknown")]
        ),
        customer_records=messages([make_customer("c")]),
        product_records=messages([make_product(1, cost=99)]),
        weather_records=messages(
            [reading("A", "2023-03-12 00:00", pm2_5="40", precip=0.5)]
        ),
    )

    def run_twice(name):
        return [
            collect_sorted_rows(JOBS[name](spark, data_dir, str(tmp_path / name)))
            for _ in range(2)
        ]

    settings = {REPLAY_BATCHES_SETTING: "1", "spark.sql.shuffle.partitions": "1"}
    with configured(spark, settings), ThreadPoolExecutor(4) as pool:
        for name, (first_run, second_run) in zip(
            RERUN_JOBS, pool.map(run_twice, RERUN_JOBS)
        ):
            assert first_run and first_run == second_run, name


def test_rerun_reads_new_files_and_deduplicates_against_earlier_sales(spark, tmp_path):
    def land_and_run(*batches):
        for records in batches:
            data_dir = land(tmp_path / "data", sale_records=records)
        return collect_sorted_rows(
            JOBS["stream_dedup_sales"](spark, data_dir, str(tmp_path / "job")),
            "sale_id",
        )

    assert land_and_run(messages([make_sale("a")])) == [("a",)]
    assert land_and_run(
        *[
            messages([make_sale(sale_id)], offset)
            for offset, sale_id in enumerate("abab", 1)
        ]
    ) == [("a",), ("b",)]
