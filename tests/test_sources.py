from datetime import datetime
from urllib.parse import urlparse

import pytest

from feedweir import cluster
from feedweir.cluster import configured
from feedweir.plans.feeds import SALES
from feedweir.sinks.jdbc import JdbcStore
from feedweir.sources import landed
from feedweir.sources.topics import (
    KAFKA_SETTINGS,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
)
from tests.support import START_TIME, land, make_message, collect_sorted_rows


def create_source_records_df(spark, count):
    return spark.range(0, count, numPartitions=3).selectExpr(
        "binary('k') AS msg_key",
        "binary('v') AS msg_value",
        "'file.csv' AS msg_origin",
        "id AS sequence",
    )


def test_kafka_topic_uses_earliest_offsets_and_session_config(spark):
    client_config = {
        "bootstrap.servers": "broker.example:9092",
        "security.protocol": "SSL",
    }
    assert not KafkaTopic.is_configured(spark)
    with configured(
        spark, {KAFKA_SETTINGS + name: value for name, value in client_config.items()}
    ):
        topic = KafkaTopic.from_session(spark, "sales-topic")
    common_options = {f"kafka.{name}": value for name, value in client_config.items()}
    expected_read_options = common_options | {
        "subscribe": "sales-topic",
        "startingOffsets": "earliest",
    }
    assert topic.read_options().items() >= expected_read_options.items()
    assert topic.write_options() == common_options | {"topic": "sales-topic"}


def test_records_round_trip_through_kafka_schema(spark):
    kafka_df = to_kafka(create_source_records_df(spark, 1)).selectExpr(
        "*",
        "'t' AS topic",
        "2 AS partition",
        "5L AS offset",
        "TIMESTAMP '2023-03-12 02:30:00Z' AS timestamp",
    )
    sent_at = datetime(2023, 3, 12, 2, 30)
    assert collect_sorted_rows(from_kafka(kafka_df)) == [
        ("t", 2, 5, sent_at, b"k", b"v", "file.csv")
    ]


def test_publish_assigns_unique_offsets_above_existing_ones(spark, tmp_path):
    data_dir = land(
        tmp_path / "landed",
        sale_records=[make_message(5_000_000_000, "old", at=START_TIME)],
    )
    topic = FolderTopic(
        "t", str(tmp_path / "new"), history=landed.topic(data_dir, SALES)
    )
    topic.publish(create_source_records_df(spark, 10))
    topic.publish(create_source_records_df(spark, 10))
    positions = collect_sorted_rows(topic.read(spark), "msg_offset", "msg_partition")
    assert len(positions) == len(set(positions)) == 21
    assert positions[1][0] > positions[0][0] == 5_000_000_000
    assert landed.read_records(spark, data_dir, SALES).count() == 1


@pytest.fixture
def yearly_files(tmp_path):
    (tmp_path / "2022.csv").write_text(
        'sale_id,quantity,sale_date\n"a,""1""",2,2022-1-5\n\nb\\,,x,more\n'
    )
    (tmp_path / "2023.csv").write_text(
        "channel,quantity,sale_id\nweb,3, c \nweb,3, c \nshop\n"
    )
    return [str(tmp_path / name) for name in ("2022.csv", "2023.csv")]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = urlparse(cluster.shared_folder(spark)).path
    written_files = cluster.write_aside(spark.range(1)).inputFiles()
    assert written_files and all(
        urlparse(path).path.startswith(shared_dir) for path in written_files
    )


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://master.example:7077")
    with pytest.raises(ValueError, match="all executors"):
        JdbcStore.from_session(spark)
