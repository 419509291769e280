from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from feedweir.cluster import configured
from feedweir.files import FileSystem
from feedweir.jobs.backfill import backfill
from feedweir.jobs.upkeep import compact_sales_table
from feedweir.operators.constraints import find_orphan_keys
from feedweir.operators.normalize import denormalize, build_wide_rows, split_tables
from feedweir.plans import feeds, tables
from feedweir.plans.tables import WEATHER_TABLES
from feedweir.sinks.jdbc import JDBC_SETTINGS, JdbcStore
from feedweir.sinks.parquet import KeyedTable, ParquetStore
from feedweir.sinks.store import TableWriteError, append_table, write_tables
from tests.support import messages, reading, create_records_df, collect_sorted_rows


def create_offsets_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "int(id % 3) AS msg_partition", "id AS msg_offset"
    )


def weather_records(spark, count):
    payloads = [
        reading(f"P{n}", "2023-03-12 02:30", weather_icons=["a", None])
        for n in range(count)
    ]
    return create_records_df(spark, messages(payloads))


def test_batch_append_is_idempotent_after_table_rewrite(spark, store):
    store.append("t", spark.range(3), "first")
    store.append("t", spark.range(3), "first")
    store.append("t", spark.range(3, 5), "second")
    store.replace("t", store.read("t").filter("id > 0"))
    reopened_store = ParquetStore(spark, store.root)
    reopened_store.append("t", spark.range(3), "first")
    assert collect_sorted_rows(reopened_store.read("t")) == [(1,), (2,), (3,), (4,)]


def test_store_deletes_only_its_own_files(spark, store):
    store.append("t", spark.range(3), "earlier")
    restarted_store = ParquetStore(spark, store.root)
    restarted_store.append("t", spark.range(3, 5), "own")
    restarted_store.replace("t", spark.range(9, 10))
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/t"), "id") == [(9,)]
    assert collect_sorted_rows(spark.read.parquet(*store.superseded("t")), "id") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("renames", range(1, 4))
def test_interrupted_swap_is_completed_on_restart(spark, store, monkeypatch, renames):
    for i in range(2):
        store.append(
            "t", create_offsets_df(spark, 3 * i, 3 * i + 3).coalesce(1), f"s.{i}"
        )
    allowed_renames = iter(range(renames))
    original_rename = FileSystem.rename
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            FileSystem,
            "rename",
            lambda *args: (next(allowed_renames), original_rename(*args)),
        )
        ParquetStore(spark, store.root).revise(
            "t", create_offsets_df(spark, 2, 4), batch="s.2"
        )
    restarted_store = ParquetStore(spark, store.root)
    assert collect_sorted_rows(restarted_store.read("t"), "msg_offset") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]
    assert [restarted_store.has_batch("t", f"s.{n}") for n in range(4)] == [
        True,
        True,
        True,
        False,
    ]


def test_failed_write_reports_table_and_leaves_no_partial_data(spark, store):
    store.declare("t", spark.range(0).schema)
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        "assert_true(id < 7) IS NULL"
    )
    with pytest.raises(TableWriteError, match="batch b to table t"):
        append_table(failing_df, "t", store, "b")
    assert store.read("t").count() == 0
    append_table(spark.range(8), "t", store, "b")
    assert store.read("t").count() == 8


def test_parent_tables_are_written_first(spark):
    write_order = []
    mock_store = SimpleNamespace(
        spark=spark, append=lambda table, *_: write_order.append(table)
    )
    write_tables(dict.fromkeys(reversed(WEATHER_TABLES)), mock_store, "b")
    assert all(
        write_order.index(p.name) < write_order.index(t.name)
        for t in WEATHER_TABLES
        for p in t.parents
    )


def test_keyed_table_keeps_latest_rows_across_rewrites_and_replays(spark, store):
    table = KeyedTable(store, "t", ["id"], revisions_kept=2)
    expected = {}
    for batch in range(5):
        for _ in range(2):
            table.merge(
                spark.range(batch, batch + 3).withColumn("value", lit(batch)),
                f"b{batch}",
            )
        expected |= dict.fromkeys(range(batch, batch + 3), batch)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(store.batches("t")) <= 2


def test_large_keyed_table_is_rewritten_less_often(spark, store, monkeypatch):
    monkeypatch.setattr("feedweir.sinks.parquet._REWRITE_BYTES_PER_MERGE", 1)
    table = KeyedTable(store, "t", ["id"], revisions_kept=1)
    for batch in range(3):
        table.merge(spark.range(2).withColumn("value", lit(batch)), f"b{batch}")
    assert len(store.batches("t")) == 3
    store.compact("t", "id")
    table.merge(spark.range(1).withColumn("value", lit(3)), "b3")
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 2)]


def test_compaction_reduces_file_count_and_preserves_rows(spark, awkward_dir):
    after, before = collect_sorted_rows(compact_sales_table(spark, awkward_dir))
    assert after[1] < before[1]
    assert after[2:] == before[2:] and after[2] == 1500


def test_backfill_adds_missing_rows_and_is_idempotent(spark, store):
    records_df = weather_records(spark, 10)
    expected_dfs = split_tables(
        build_wide_rows(records_df, WEATHER_TABLES), WEATHER_TABLES
    )
    write_tables(
        {
            t: df.filter(f"msg_offset >= {3 * t.depth}")
            for t, df in expected_dfs.items()
        },
        store,
        "b",
    )
    for _ in range(2):
        backfill(records_df, feeds.WEATHER, store)
    assert all(
        collect_sorted_rows(store.read(table.name)) == collect_sorted_rows(df)
        for table, df in expected_dfs.items()
    )


def test_denormalize_does_not_join_mismatched_foreign_key(spark, store):
    backfill(weather_records(spark, 2), feeds.WEATHER, store)
    corrupted_key = expr("IF(msg_offset = 0, 'other', location_id)")
    store.replace("datas", store.read("datas").withColumn("location_id", corrupted_key))
    assert collect_sorted_rows(denormalize(store.read, tables.DATAS), "name") == [
        (None,),
        ("P1",),
    ]


def test_finds_orphan_foreign_keys(spark, store):
    backfill(weather_records(spark, 4), feeds.WEATHER, store)
    store.replace("current_astro", store.read("current_astro").filter("msg_offset > 0"))
    orphans_df = find_orphan_keys(store.read, WEATHER_TABLES)
    assert collect_sorted_rows(orphans_df, "parent", "links") == [("current_astro", 1)]


def test_jdbc_store_deduplicates_overlapping_batches(spark, monkeypatch):
    monkeypatch.setattr("feedweir.sinks.jdbc._ROWS_PER_READ", 7)
    jdbc_store = JdbcStore.from_session(spark)
    jdbc_store.append("t", create_offsets_df(spark, 0, 40), "first")
    with configured(
        spark, {f"{JDBC_SETTINGS}url": jdbc_store.url, f"{JDBC_SETTINGS}batchsize": "5"}
    ):
        reopened_store = JdbcStore.from_session(spark)
    reopened_store.append("t", create_offsets_df(spark, 20, 60), "second")
    assert reopened_store.options["batchsize"] == "5"
    assert collect_sorted_rows(jdbc_store.read("t")) == collect_sorted_rows(
        create_offsets_df(spark, 0, 60)
    )


def test_jdbc_task_retry_after_commit_does_not_duplicate_rows(spark, monkeypatch):
    jdbc_store = JdbcStore.from_session(spark)
    jdbc_store.declare("t", create_offsets_df(spark, 0, 0).schema)
    original_insert = jdbc_store._insert

    def insert_with_simulated_retry(table, rows):
        monkeypatch.undo()
        original_insert(table, rows.filter("msg_offset < 5"))
        original_insert(table, rows.coalesce(1))

    monkeypatch.setattr(jdbc_store, "_insert", insert_with_simulated_retry)
    jdbc_store.append("t", create_offsets_df(spark, 0, 20), "b")
    assert collect_sorted_rows(jdbc_store.read("t")) == collect_sorted_rows(
        create_offsets_df(spark, 0, 20)
    )


def test_jdbc_round_trip_preserves_arrays_and_local_timestamps(spark):
    jdbc_store = JdbcStore.from_session(spark)
    backfill(weather_records(spark, 1), feeds.WEATHER, jdbc_store)
    assert collect_sorted_rows(jdbc_store.read("current"), "weather_icons") == [
        (["a", None],)
    ]
    assert collect_sorted_rows(jdbc_store.read("location"), "localtime") == [
        (datetime(2023, 3, 12, 2, 30),)
    ]


def test_nul_characters_are_replaced_for_postgres(spark):
    df = spark.range(1).select(
        lit("a\0").alias("text"), lit(["\0", None]).alias("list")
    )
    sanitized_df = JdbcStore(
        spark, "jdbc:postgresql://database.example/feeds"
    ).storable(df)
    assert collect_sorted_rows(sanitized_df) == [("a\ufffd", ["\ufffd", None])]


def test_unreachable_database_raises_table_write_error(spark, tmp_path):
    jdbc_store = JdbcStore(spark, f"jdbc:derby:{tmp_path}/missing")
    with pytest.raises(TableWriteError, match="table t"):
        append_table(create_offsets_df(spark, 0, 1), "t", jdbc_store, "b")
