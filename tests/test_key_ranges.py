"""Test that looking up a batch's keys scans only the matching key range of a stored table."""

import pytest

from feedweir.cluster import configured
from feedweir.operators.joins import filter_by_keys
from tests.support import LARGE_DATA_CONF, collect_sorted_rows


def create_sale_ids_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "format_string('S%06d', id) AS id"
    )


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_rows_scanned_per_batch_do_not_grow_with_table_size(spark, store):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for batch_id in range(4):
            start = 1000 * batch_id
            store.append(
                "sales",
                create_sale_ids_df(spark, start, start + 1000),
                f"stream.{batch_id}",
            )
            matched_df = filter_by_keys(
                store.read("sales"), create_sale_ids_df(spark, start + 990, 9000), "id"
            )
            assert (count_scanned_rows(matched_df), matched_df.count()) == (1000, 10)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_filter_by_keys_includes_range_boundaries(spark, store, settings):
    def create_keys_df(rows):
        return spark.createDataFrame(rows, "name string, number bigint").coalesce(1)

    stored_keys = [("", -(2**63)), ("a", 0), ("\uffff", 1), ("🙂", 2**63 - 1)]
    store.append(
        "table", create_keys_df([*stored_keys, (None, None), ("b", 0)]), "only"
    )
    with configured(spark, settings):
        for lookup_keys, expected in [
            ([*stored_keys, (None, 0)], stored_keys),
            ([(None, None)], []),
        ]:
            matched_df = filter_by_keys(
                store.read("table"), create_keys_df(lookup_keys), "name", "number"
            )
            assert set(collect_sorted_rows(matched_df)) == set(expected)
