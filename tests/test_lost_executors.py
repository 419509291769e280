"""Test that jobs return the same rows when all executor state is lost between steps."""

import pytest

from feedweir.catalog import JOBS
from feedweir.plain_sql import load_statements
from tests.support import assert_df_equal, run_sql


@pytest.mark.parametrize(
    "name", ["ingest_weather", "stream_daily_revenue", "customer_value"]
)
def test_job_recomputes_lost_partitions(
    spark, awkward_dir, as_if_large, losing_work, name
):
    assert_df_equal(
        JOBS[name](spark, awkward_dir), run_sql(load_statements()[name], awkward_dir)
    )
