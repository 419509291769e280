"""Test that weather recovery checks scan each table once per query and report every stored row."""

from datetime import datetime

from pyspark.sql.functions import col, expr

from feedweir.operators.constraints import find_orphan_keys
from feedweir.plans.tables import WEATHER_TABLES
from feedweir.streaming.recovery import resume_weather
from tests.support import (
    land,
    make_message,
    messages,
    get_physical_plan,
    reading,
    collect_sorted_rows,
)


def test_stored_rows_are_counted_without_extra_scans_or_shuffles(
    spark, tmp_path, as_if_large
):
    # The malformed payloads are synthetic.
    records = messages(
        [reading("A", None), reading("A", None), None, "", '{"location": ']
    )
    duplicate_msg = make_message(5, reading("B", None), at=datetime(2023, 3, 20))
    null_partition_msg = make_message(6, reading("C", None), partition=None)
    data_dir = land(
        tmp_path,
        weather_records=[*records, duplicate_msg, duplicate_msg, null_partition_msg],
    )
    report_df = resume_weather(spark, data_dir)
    plan = get_physical_plan(report_df)
    assert collect_sorted_rows(report_df, "msg_offset", "name", "stored_rows") == [
        (0, "A", 6),
        (1, "A", 6),
        (2, None, 6),
        (3, None, 6),
        (4, None, 6),
        *[(5, "B", 12)] * 2**6,
    ]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (6, 6)


def test_resume_weather_handles_empty_input(spark, empty_dir):
    assert resume_weather(spark, empty_dir).isEmpty()


def test_foreign_keys_are_checked_in_one_scan_per_table(spark):
    key_col = col("id").cast("string")
    table_dfs = {
        table.name: spark.range(4).withColumns(
            {t.key: key_col for t in (table, *table.parents)}
        )
        for table in WEATHER_TABLES
    }
    orphan_key_col = expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'lost' END")
    table_dfs["datas"] = table_dfs["datas"].withColumn("location_id", orphan_key_col)
    table_dfs["current"] = table_dfs["current"].filter("id > 0")
    table_dfs["current_astro"] = table_dfs["current_astro"].filter("id > 1")
    orphans_df = find_orphan_keys(table_dfs.get, WEATHER_TABLES)
    plan = get_physical_plan(orphans_df)
    assert collect_sorted_rows(orphans_df, "parent", "missing_id", "links") == [
        ("current", "0", 1),
        ("current_astro", "1", 1),
        ("location", "", 1),
        ("location", "lost", 2),
    ]
    assert plan.count("Range") == 6
