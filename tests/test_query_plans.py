"""Test the physical plan properties that job performance depends on at scale."""

import re

import pytest

from feedweir.catalog import JOBS
from feedweir.cluster import write_aside
from feedweir.operators.constraints import validate_key_constraints, parent_keys
from feedweir.operators.joins import sample_messages
from feedweir.operators.normalize import build_wide_rows, split_tables
from feedweir.plans.feeds import WEATHER
from feedweir.plans.tables import SALES, WEATHER_TABLES
from feedweir.sources import landed
from feedweir.streaming.checked_retail import parse_and_validate
from tests.support import get_physical_plan


def test_weather_normalization_does_not_shuffle(spark, awkward_dir):
    wide_df = build_wide_rows(
        landed.read_records(spark, awkward_dir, WEATHER), WEATHER_TABLES
    )
    for table_df in split_tables(wide_df, WEATHER_TABLES).values():
        assert not re.search("Exchange|Join|Python", get_physical_plan(table_df))


def test_joining_weather_tables_shuffles_each_once(spark, awkward_dir, as_if_large):
    assert (
        get_physical_plan(JOBS["ingest_weather"](spark, awkward_dir)).count("Exchange")
        == 6
    )


@pytest.mark.parametrize(
    "name",
    ["daily_weather", "wind_rose", "cohort_retention", "approx_active_customers"],
)
def test_filters_do_not_reparse_payloads(spark, awkward_dir, name):
    plan_nodes = get_physical_plan(JOBS[name](spark, awkward_dir)).splitlines()
    parse_nodes = [node for node in plan_nodes if "from_json" in node]
    assert len(parse_nodes) == 2 and all("Generate" in node for node in parse_nodes)


def test_report_parses_only_required_fields(spark, awkward_dir):
    plan = get_physical_plan(JOBS["wind_rose"](spark, awkward_dir))
    assert "wind_degree" in plan and "temperature" not in plan and "msg_key" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward_dir):
    assert "partial_min_by" in get_physical_plan(
        JOBS["year_over_year_revenue"](spark, awkward_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(JOBS["top_products_per_category"](spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_orphan_and_duplicate_checks_read_only_key_columns(
    spark, awkward_dir, as_if_large
):
    sales_df = write_aside(
        parse_and_validate(landed.read_records(spark, awkward_dir, SALES.feed), SALES)
    )
    keys_by_parent = {parent: parent_keys(sales_df, parent) for parent in SALES.parents}
    plan = get_physical_plan(validate_key_constraints(sales_df, SALES, keys_by_parent))
    assert "Exchange" in plan and not re.search("msg_value|price|sale_date", plan)


def test_hot_key_sampling_runs_before_parsing(spark, awkward_dir):
    plan = get_physical_plan(
        sample_messages(landed.messages(spark, awkward_dir, SALES.feed))
    )
    assert plan.index("Filter") > plan.rindex("Generate")
