"""Test that publishers preserve all columns and source file order regardless of partitioning."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from feedweir.sources.topics import KafkaTopic
from tests.support import land, messages


def test_each_key_is_published_in_order_from_one_partition(
    spark, monkeypatch, as_if_large
):
    published = []

    def fake_save(writer, format, topic, **_):
        assert (format, topic) == ("kafka", "t")
        published.extend(
            writer._df.select("key", "value", spark_partition_id()).collect()
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    records_df = spark.range(300, 0, -1, 4).selectExpr(
        "binary(string(id % 5)) AS msg_key",
        "binary(string(id)) AS msg_value",
        "'' AS msg_origin",
        "id AS sequence",
    )
    KafkaTopic("t", "broker.example:9092").publish(records_df)
    assert len({(key, partition_id) for key, _, partition_id in published}) == 5
    assert [int(value) for key, value, _ in published if key == b"1"] == list(
        range(1, 301, 5)
    )
