"""Tests for streaming restarts, crash recovery and out-of-order delivery."""

import time
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from feedweir.cluster import configured, shared_folder
from feedweir.files import FileSystem
from feedweir.plans import feeds
from feedweir.sinks.jdbc import JDBC_SETTINGS, JdbcStore
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed
from feedweir.sources.topics import KAFKA_SETTINGS
from feedweir.streaming import live_retail, live_weather
from feedweir.streaming.await_parents import PENDING_TABLE, start_sales_awaiting_parents
from feedweir.streaming.ingest import ingest_from_broker, start_ingest
from feedweir.streaming.runner import StreamSettings, await_all
from tests.support import (
    CrashingStore,
    land,
    make_message,
    messages,
    reading,
    make_sale,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(tmp_path, store, settings):
    """Return a helper that lands messages and restarts a stream, optionally after a simulated crash."""

    def run(start_stream, feed, records, crash_after=None):
        topic = landed.topic(land(tmp_path / "data", **{feed.landed_as: records}), feed)
        if crash_after:
            with pytest.raises(StreamingQueryException, match="crash"):
                start_stream(
                    topic, CrashingStore(store, crash_after), settings
                ).result()
        return start_stream(
            topic, ParquetStore(store.spark, store.root), settings
        ).result()

    return run


def test_empty_batch_writes_nothing(tmp_path, store, settings):
    topic = landed.topic(land(tmp_path / "data", sale_records=[]), feeds.SALES)
    start_ingest(feeds.SALES, topic, store, settings).awaitTermination()
    assert not (tmp_path / "tables").exists()


def test_follow_mode_ingests_new_messages(spark, tmp_path, store):
    data_dir = land(tmp_path / "data", sale_records=messages([make_sale("a")]))
    settings = StreamSettings(str(tmp_path / "checkpoints"), follow=True)
    original_conf = spark.conf.getAll
    query = start_ingest(
        feeds.SALES, landed.topic(data_dir, feeds.SALES), store, settings
    )
    try:
        query.processAllAvailable()
        land(data_dir, sale_records=messages([make_sale("b")], first_offset=1))
        deadline = time.monotonic() + 60
        while store.read("sales").count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(store.read("sales"), "sale_id") == [("a",), ("b",)]
    assert spark.conf.getAll == original_conf


def test_state_store_uses_rocksdb(tmp_path, store, settings):
    topic = landed.topic(
        land(tmp_path / "data", sale_records=messages([make_sale("a")])), feeds.SALES
    )
    live_table = live_retail.start_distinct_sales(
        topic, store, replace(settings, partitions=2)
    )
    live_table.result()
    [state_operator] = live_table.query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )


def test_feed_failure_stops_all_queries_and_reports_table_name(spark, tmp_path, store):
    data_dir = land(
        tmp_path / "data", sale_records=messages([{}]), weather_records=messages([{}])
    )
    settings = StreamSettings(str(tmp_path / "checkpoints"), follow=True)
    crashing_store = CrashingStore(store, after="current")
    with pytest.raises(StreamingQueryException, match="to table current"):
        await_all(
            start_ingest(feed, landed.topic(data_dir, feed), crashing_store, settings)
            for feed in (feeds.SALES, feeds.WEATHER)
        )
    assert not spark.streams.active
    assert not store.exists("datas")


def test_deduplication_state_survives_restart_and_crash(deliver):
    run = partial(deliver, live_retail.start_distinct_sales, feeds.SALES)
    run(
        messages(
            [make_sale("a"), make_sale("a", price=10.001, note=1), make_sale(None)]
        )
    )
    result = run(
        messages([make_sale("a"), make_sale("a", quantity=2), make_sale("b")], 3),
        crash_after="distinct_sales",
    )
    assert collect_sorted_rows(result, "sale_id", "quantity") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_older_customer_message_does_not_overwrite_newer(deliver):
    run = partial(deliver, live_retail.start_customer_upsert, feeds.CUSTOMERS)
    run([make_message(9, {"customer_id": "c", "city": "New"})])
    result = run(
        [make_message(1, {"customer_id": "c", "city": "Old", "age": 3})],
        crash_after="current_customers",
    )
    assert collect_sorted_rows(result, "city", "age", "msg_offset", "messages") == [
        ("New", None, 9, 2)
    ]


@pytest.mark.parametrize("crash_after", ["daily_revenue", "first_sales"])
def test_revenue_is_retracted_when_earlier_message_arrives_late(deliver, crash_after):
    run = partial(deliver, live_retail.start_daily_revenue, feeds.SALES)
    run(
        messages(
            [
                make_sale("moved"),
                make_sale("void"),
                make_sale("kept", sale_date="2023-03-01"),
            ],
            10,
        )
    )
    earlier_messages = messages(
        [
            make_sale("moved", sale_date="2023-03-01", quantity=5),
            make_sale("void", quantity=0),
        ]
    )
    result = run(
        [*earlier_messages, make_message(20, make_sale("kept", quantity=9))],
        crash_after,
    )
    assert collect_sorted_rows(result) == [(date(2023, 3, 1), 2, 6, 60, 2)]


def test_late_reading_merges_two_episodes(deliver):
    run = partial(deliver, live_weather.start_pollution_episodes, feeds.WEATHER)
    initial_readings = [
        reading("A", f"2023-03-12 {hour}:00", pm2_5="40") for hour in ("00", "12")
    ]
    assert run(messages(initial_readings)).count() == 2
    result = run(
        [make_message(2, reading("A", "2023-03-12 06:00", pm2_5="90"))],
        crash_after="pollution_episodes",
    )
    assert collect_sorted_rows(result) == [
        ("A", "X", datetime(2023, 3, 12), datetime(2023, 3, 12, 12), 3, 90.0)
    ]


@pytest.mark.parametrize("crash_after", ["sales", PENDING_TABLE])
def test_sale_stays_pending_until_customer_and_product_arrive(
    deliver, tmp_path, store, crash_after
):
    data_dir = land(
        tmp_path / "data",
        product_records=messages([{"product_id": 1}] * 2),
        customer_records=[],
    )

    def start_stream(_, target_store, settings):
        return start_sales_awaiting_parents(
            partial(landed.topic, data_dir), target_store, settings
        )

    deliver(
        start_stream,
        feeds.SALES,
        messages([make_sale("early"), make_sale("orphan", product_id=2)]),
    )
    assert store.read("sales").isEmpty()
    report = deliver(
        start_stream,
        feeds.CUSTOMERS,
        [make_message(50, {"customer_id": "c"})],
        crash_after,
    )
    assert collect_sorted_rows(report, "sale_id", "status") == [
        ("early", "waited"),
        ("orphan", "pending"),
    ]
    assert collect_sorted_rows(store.read("sales"), "sale_id") == [("early",)]
    assert collect_sorted_rows(store.read(PENDING_TABLE), "sale_id") == [("orphan",)]


def test_late_reading_within_episode_does_not_rewrite_other_episodes(deliver, store):
    run = partial(deliver, live_weather.start_pollution_episodes, feeds.WEATHER)
    run(messages([reading("A", "2023-03-01 00:00", pm2_5="40")]))
    original_files = set(store.read("pollution_episodes").inputFiles())
    run(
        messages(
            [
                reading("A", f"2023-03-12 {h:02}:00", pm2_5="40")
                for h in range(0, 24, 5)
            ],
            1,
        )
    )
    late_messages = messages(
        [reading("A", f"2023-03-12 {hour}:00", pm2_5="40") for hour in ("01", "19")], 9
    )
    assert collect_sorted_rows(run(late_messages), "high_readings") == [(1,), (7,)]
    assert original_files <= set(store.read("pollution_episodes").inputFiles())


def test_per_batch_io_and_intermediate_file_counts_stay_constant(
    spark, tmp_path, store, settings, monkeypatch
):
    for i in range(6):
        sales = [
            make_sale(f"s{i}", customer_id=f"c{i + 1}"),
            make_sale("never", product_id=2),
        ]
        data_dir = land(
            tmp_path / "data",
            sale_records=messages(sales, 2 * i),
            customer_records=[make_message(i, {"customer_id": f"c{i}"})],
            product_records=[make_message(i, {"product_id": 1})],
        )
    # Other sessions may write to the shared folder, so use this session's checkpoint dir for intermediates.
    shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    monkeypatch.setattr("feedweir.cluster.shared_folder", lambda _: checkpoint_dir)
    checkpoint_path = Path(urlparse(checkpoint_dir).path)
    fs_calls = []
    batch_metrics = []

    def track_calls(method):
        return lambda *args: (fs_calls.append(method), method(*args))[1]

    def revise_and_measure(table, removed, added, batch_id):
        ParquetStore.revise(store, table, removed, added, batch_id)
        rows_written = pq.read_table(f"{store.root}/{table}/batch={batch_id}").num_rows
        internal_path_count = len(list(Path(store.root).glob("_*/**/*")))
        batch_metrics.append(
            (
                len(fs_calls),
                rows_written,
                internal_path_count,
                len(list(checkpoint_path.iterdir())),
            )
        )
        fs_calls.clear()

    for name in ("exists", "names", "rename", "extent"):
        monkeypatch.setattr(FileSystem, name, track_calls(getattr(FileSystem, name)))
    monkeypatch.setattr(store, "revise", revise_and_measure)

    def make_topic(feed):
        return replace(landed.topic(data_dir, feed), files_per_batch=1)

    start_sales_awaiting_parents(make_topic, store, settings).query.awaitTermination()
    assert batch_metrics[3] == batch_metrics[4] == batch_metrics[5]
    assert (store.read("sales").count(), store.read(PENDING_TABLE).count()) == (5, 7)


def test_kafka_ingest_requires_checkpoint_and_resumes_from_it(
    spark, tmp_path, monkeypatch
):
    def publish_to_fake_broker(offset):
        spark.range(offset, offset + 1).selectExpr(
            "'sales-topic' AS topic",
            "0 AS partition",
            "id AS offset",
            "current_timestamp() AS timestamp",
            "binary('k') AS key",
            """binary(concat('{"sale_id": "', id, '"}')) AS value""",
            "array(struct('origin' AS key, binary('f') AS value)) AS headers",
        ).write.parquet(str(tmp_path / "broker"), mode="append")

    def fake_kafka_load(reader, format, subscribe, **_):
        assert (format, subscribe) == ("kafka", "sales-topic")
        broker_dir = str(tmp_path / "broker")
        return reader.schema(spark.read.parquet(broker_dir).schema).parquet(broker_dir)

    def drain_and_stop(queries):
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
            query.stop()
            rows_read.append(
                sum(progress.numInputRows for progress in query.recentProgress)
            )

    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    monkeypatch.setattr("feedweir.streaming.ingest.await_all", drain_and_stop)
    rows_read = []
    url = JdbcStore.from_session(spark).url
    ingest_conf = {
        f"{KAFKA_SETTINGS}bootstrap.servers": "broker.example:9092",
        f"{JDBC_SETTINGS}url": url,
    }
    with configured(spark, ingest_conf):
        with pytest.raises(ValueError, match="checkpoints"):
            ingest_from_broker(spark, None)
        for offset in range(2):
            publish_to_fake_broker(offset)
            row_counts = ingest_from_broker(
                spark, None, str(tmp_path / "job"), [feeds.SALES]
            )
    assert rows_read == [1, 1] and collect_sorted_rows(row_counts, "stored_rows") == [
        (2,)
    ]
