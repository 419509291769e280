"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from feedweir.analytics import sketches
from feedweir.plain_sql import load_statements
from tests.support import land, messages, run_sql, get_sample_dirs, collect_sorted_rows


@pytest.fixture(params=[*get_sample_dirs("sf0.01"), "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def get_exact_results(query_name, data_dir, *key_columns):
    rows = run_sql(load_statements()[query_name], data_dir).to_pylist()
    return {tuple(row[column] for column in key_columns): row for row in rows}


def is_within_tolerance(estimate, exact_count, rel_tol) -> bool:
    return abs(estimate - exact_count) <= max(2, rel_tol * exact_count)


def test_active_customers(spark, data_dir):
    exact_results = get_exact_results("exact_active_customers", data_dir, "sale_date")
    for row in sketches.approx_active_customers(spark, data_dir).collect():
        expected = exact_results.pop((row.sale_date,))
        assert row.messages == expected["messages"]
        assert all(
            is_within_tolerance(row[name], expected[name], 0.05)
            for name in ("buyers_1d", "buyers_30d")
        )
    assert not exact_results


def test_pollutant_quantiles(spark, data_dir):
    exact_results = get_exact_results(
        "pollutant_readings", data_dir, "country", "pollutant"
    )
    for row in sketches.approx_pollutant_quantiles(spark, data_dir).collect():
        levels = exact_results.pop((row.country, row.pollutant))["levels"]
        assert row.readings == len(levels)
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert estimate in levels
            assert bisect_left(levels, estimate) <= (quantile + 0.005) * len(levels) + 1
            assert (
                bisect_right(levels, estimate) >= (quantile - 0.005) * len(levels) - 1
            )
    assert not exact_results


def test_heavy_hitter_products(spark, data_dir):
    products = get_exact_results(
        "exact_product_messages", data_dir, "product_id"
    ).values()
    total = sum(product["messages"] for product in products)
    heavy_hitters = {
        row.product_id: row
        for row in sketches.approx_heavy_products(spark, data_dir).collect()
    }
    for product in products:
        if row := heavy_hitters.get(product["product_id"]):
            assert product["messages"] >= 0.005 * total and row.total_messages == total
            assert abs(row.estimated_messages - product["messages"]) <= 0.0025 * total
        else:
            assert product["messages"] < 0.01 * total


def test_heavy_hitter_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    ids = [
        "heavy" if n % 100 == 0 else "light" if n % 205 == 1 else n
        for n in range(100_000)
    ]
    data_dir = land(
        tmp_path, sale_records=messages([{"product_id": value} for value in ids])
    )
    [(product, estimate, total)] = collect_sorted_rows(
        sketches.approx_heavy_products(spark, data_dir)
    )
    assert (product, total) == ("heavy", 100_000) and abs(estimate - 1000) <= 250


def test_field_profile(spark, data_dir):
    exact_results = get_exact_results(
        "exact_field_profile", data_dir, "table_name", "column_name"
    )
    for row in sketches.approx_field_profile(spark, data_dir).collect():
        expected = exact_results.pop((row.table_name, row.column_name))
        assert (row.row_count, row.null_count) == (
            expected["row_count"],
            expected["null_count"],
        )
        assert is_within_tolerance(
            row.distinct_values, expected["distinct_values"], 0.05
        )
    assert not exact_results


def test_empty_inputs(spark, empty_dir):
    assert sketches.approx_active_customers(spark, empty_dir).isEmpty()
    assert sketches.approx_pollutant_quantiles(spark, empty_dir).isEmpty()
    assert sketches.approx_heavy_products(spark, empty_dir).isEmpty()
    profile_df = sketches.approx_field_profile(spark, empty_dir)
    assert (
        collect_sorted_rows(profile_df, "row_count", "null_count", "distinct_values")
        == [(0, 0, 0)] * 18
    )
