"""Test the operators that let checked loads validate by key without shuffling payloads."""

import random

import pytest
from pyspark.sql.functions import lit

from feedweir.cluster import cached, configured
from feedweir.operators.joins import MessageLabels
from feedweir.operators.ordered import split_duplicate_candidates
from tests.support import (
    LARGE_DATA_CONF,
    land,
    messages,
    measure_shuffle_write,
    collect_sorted_rows,
)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_applies_correct_label_to_each_message(spark, settings):
    rng = random.Random(2)
    labels = ["a", "b", "c", "d"]
    offsets = [*range(-70, 4200), 2**40, 2**63 - 1]
    rows = [
        (partition, offset, rng.choice([*labels, "none"]))
        for partition in (0, 1)
        for offset in offsets
    ]
    labelled_df = spark.createDataFrame(
        rows, "msg_partition int, msg_offset bigint, label string"
    )
    with configured(spark, settings):
        label_lookup = MessageLabels(
            labelled_df.filter("label <> 'none'"), "label", labels
        )
        result_df = label_lookup.applied_to(
            labelled_df.withColumn("label", lit("none"))
        )
        assert sorted(collect_sorted_rows(result_df)) == rows


@pytest.mark.parametrize("words", [4, 2**20])
def test_duplicate_filter_has_no_false_negatives_regardless_of_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr("feedweir.operators.ordered._FILTER_WORDS", words)
    df = spark.range(1000).selectExpr(
        "id", "id % 900 AS a", "IF(id % 250 = 7, 'x', NULL) AS b"
    )
    candidate_ids, unique_ids = (
        {n for n, in collect_sorted_rows(split_df, "id")}
        for split_df in split_duplicate_candidates(df, ["a", "b"])
    )
    assert candidate_ids >= {*range(100), *range(900, 1000), 257, 507, 757}
    assert unique_ids and sorted([*candidate_ids, *unique_ids]) == list(range(1000))


def test_duplicate_counts_are_computed_once_for_cached_input(spark):
    df = spark.range(1000).selectExpr("id % 999 AS a", "id AS b")
    with cached(df), measure_shuffle_write(spark) as shuffle_metrics:
        candidates_df, unique_df = split_duplicate_candidates(df, ["a", "b"])
        assert len(candidates_df.unionByName(unique_df).collect()) == 1000
    assert shuffle_metrics["rows"] < 2100
