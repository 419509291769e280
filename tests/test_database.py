"""Test data preservation and constraint enforcement in database tables."""

import pytest
from feedweir.operators.normalize import build_wide_rows
from feedweir.plans import feeds, tables
from feedweir.sinks.jdbc import JdbcStore
from feedweir.sinks.store import append_table
from tests.support import (
    land,
    messages,
    make_product,
    reading,
    create_records_df,
    collect_sorted_rows,
)


def test_unconstrained_table_stores_duplicate_keys_and_invalid_rows_once_per_message(
    spark,
):
    database = JdbcStore.from_session(spark)
    records_df = create_records_df(
        spark, messages([*[make_product("x" * 99, price=-1)] * 2, "unreadable"])
    )
    for batch_name, batch_df in {
        "part": records_df.filter("msg_offset = 0"),
        "all": records_df,
    }.items():
        append_table(
            build_wide_rows(batch_df, [tables.PRODUCTS]),
            "products",
            database,
            batch_name,
        )
    assert collect_sorted_rows(database.read("products"), "msg_offset", "price") == [
        (0, -1),
        (1, -1),
        (2, None),
    ]
