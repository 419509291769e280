"""Test that redrives, retention and backfills never double-count, even when interrupted."""

from datetime import date

import pytest

from feedweir.cluster import materialize
from feedweir.jobs.backfill import backfill, monthly_repair_report
from feedweir.jobs.retention import HISTORY_TABLE, retire_weather, weather_by_day
from feedweir.plans import feeds
from feedweir.plans.tables import PRODUCTS, SALES, WEATHER_TABLES
from tests.support import (
    CrashingStore,
    land,
    messages,
    reading,
    create_records_df,
    make_sale,
    collect_sorted_rows,
)


def test_late_message_is_merged_into_daily_history_exactly_once(spark, store):
    def ingest_readings(first_offset, *readings):
        payloads = [
            reading("A", time, temperature=degrees) for time, degrees in readings
        ]
        backfill(
            create_records_df(spark, messages(payloads, first_offset)),
            feeds.WEATHER,
            store,
        )

    before_cutoff = "2023-03-18 23:59"
    at_cutoff = "2023-03-19 00:00"
    ingest_readings(
        0,
        (before_cutoff, 1),
        (before_cutoff, 2),
        (before_cutoff, None),
        (at_cutoff, 5),
        (None, 7),
    )
    retire_weather(store, "2023-03-19")
    ingest_readings(5, (before_cutoff, 9))
    for table in (HISTORY_TABLE, "current"):
        with pytest.raises(AssertionError, match="crash"):
            retire_weather(CrashingStore(store, table), "2023-03-19")
    retire_weather(store, "2023-03-19")

    assert collect_sorted_rows(weather_by_day(store).drop("name", "country")) == [
        (None, False, 1, 7, 7, 7.0),
        (date(2023, 3, 18), True, 4, 1, 9, 4.0),
        (date(2023, 3, 19), False, 1, 5, 5, 5.0),
    ]
    assert all(
        collect_sorted_rows(store.read(table.name), "msg_offset") == [(3,), (4,)]
        for table in WEATHER_TABLES
    )


def test_backfill_inserts_only_missing_sales_in_range(spark, store):
    days = ["2023-02-01", "2023-03-01", "2023-03-01", "2023-05-01"]
    records_df = create_records_df(
        spark, messages(make_sale("same", sale_date=day) for day in days)
    )
    backfill(records_df.filter("msg_offset = 0"), feeds.SALES, store)
    before_df = materialize(store.read("sales"))
    for _ in range(2):
        backfill(records_df.filter("msg_offset < 3"), feeds.SALES, store)
    report_df = monthly_repair_report(before_df, store.read("sales"))
    assert collect_sorted_rows(report_df) == [
        (date(2023, 2, 1), 1, 0, 1, 1),
        (date(2023, 3, 1), 0, 2, 2, 2),
    ]
