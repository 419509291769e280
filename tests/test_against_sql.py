"""Check that every deterministic job returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedweir.catalog import JOBS
from feedweir.cluster import configured
from feedweir.plain_sql import load_statements
from tests.support import LARGE_DATA_CONF, assert_df_equal, run_sql, get_sample_dirs

SQL_STATEMENTS = {
    name: sql
    for name, sql in load_statements().items()
    if name in JOBS or name.startswith("published_")
}


def compare(spark, name, data_dir):
    if name.startswith("published_"):
        result_df = JOBS[name.replace("published_", "publish_")](spark, data_dir).drop(
            "msg_value"
        )
    else:
        result_df = JOBS[name](spark, data_dir)
    assert_df_equal(result_df, run_sql(SQL_STATEMENTS[name], data_dir))


@pytest.fixture(
    scope="module", params=[*get_sample_dirs("sf0.001"), "awkward_dir", "empty_dir"]
)
def comparisons(request, spark, data_root):
    """Run the selected comparisons on one dataset concurrently to keep the cores busy.

    The edge-case dataset runs with ``LARGE_DATA_CONF`` to exercise the large-data code paths.
    """
    dataset = request.param
    data_dir = (
        request.getfixturevalue(dataset)
        if dataset.endswith("_dir")
        else str(data_root / dataset)
    )
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    names = [case["name"] for case in cases if case["comparisons"] == dataset]
    settings = LARGE_DATA_CONF if dataset == "awkward_dir" else {}
    with configured(spark, settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
