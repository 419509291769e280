"""Test that reports return the same rows from prepared views without parsing any payloads."""

import pytest

from feedweir.catalog import JOBS
from feedweir.cluster import configured
from feedweir.jobs.derived_tables import prepare_views
from feedweir.plain_sql import load_statements
from feedweir.views import PREPARED_SETTING
from tests.support import assert_df_equal, run_sql


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    prepare_views(spark, awkward_dir, str(output_dir))
    return {PREPARED_SETTING: f"{output_dir}/tables"}


@pytest.mark.parametrize(
    "name", ["category_revenue_rollup", "customer_value", "daily_weather"]
)
def test_report_runs_without_raw_messages(
    spark, awkward_dir, empty_dir, prepared, name
):
    with configured(spark, prepared):
        assert_df_equal(
            JOBS[name](spark, empty_dir), run_sql(load_statements()[name], awkward_dir)
        )
