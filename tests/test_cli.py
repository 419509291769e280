import pytest

from feedweir.catalog import JOBS
from feedweir.cli import main
from feedweir.cluster import configured
from feedweir.sinks.jdbc import JDBC_SETTINGS, JdbcStore
from feedweir.sinks.parquet import ParquetStore
from tests.support import (
    make_customer,
    land,
    messages,
    make_product,
    reading,
    make_sale,
    collect_sorted_rows,
)


def run(command: str) -> None:
    main(command.split())


def test_csv_to_parquet_jdbc_and_report_end_to_end(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "sale_id,product_id,quantity,sale_date,price,gift\na,1,2,2023-01-05,1.5,7\n"
    )
    data_dir_arg = f"--data-dir {tmp_path}/data"
    for _ in range(2):
        run(f"publish sales {tmp_path}/sales.csv {data_dir_arg}")
        run(
            f"ingest --feeds sales {data_dir_arg} --tables {tmp_path}/t --checkpoints {tmp_path}/c --once"
        )
    run(
        f"live daily_revenue {data_dir_arg} --tables {tmp_path}/t --checkpoints {tmp_path}/c --once"
    )
    run(f"run year_over_year_revenue {data_dir_arg} --result {tmp_path}/report")
    run(
        f"ingest --evolve --feeds sales {data_dir_arg} --tables {tmp_path}/e"
        f" --checkpoints {tmp_path}/f --once"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/e/sales"), "gift__bigint")
        == [(7,)] * 2
    )
    database = JdbcStore.from_session(spark)
    with configured(spark, {f"{JDBC_SETTINGS}url": database.url}):
        run(f"ingest --feeds sales {data_dir_arg} --checkpoints {tmp_path}/d --once")

    store = ParquetStore(spark, f"{tmp_path}/t")
    assert (
        collect_sorted_rows(store.read("sales"), "sale_id", "price") == [("a", 1.5)] * 2
    )
    assert collect_sorted_rows(database.read("sales")) == collect_sorted_rows(
        store.read("sales")
    )
    assert collect_sorted_rows(store.read("daily_revenue"), "revenue") == [(3,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "revenue_2023"
    ) == [(3,)]


def test_missing_source_or_sink_reports_required_setting(spark, tmp_path):
    with pytest.raises(SystemExit, match="bootstrap.servers"):
        run(f"ingest --tables {tmp_path} --checkpoints {tmp_path}")
    with pytest.raises(SystemExit, match="jdbc.url"):
        run(f"ingest --data-dir {tmp_path} --checkpoints {tmp_path}")


def test_lists_all_jobs(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_live_tables_run_concurrently(spark, awkward_dir, tmp_path, store):
    names = "checked_weather checked_products below_cost_alerts sales_awaiting_parents"
    path_args = (
        f"--data-dir {awkward_dir} --tables {store.root} --checkpoints {tmp_path}/c"
    )
    run(f"live {names} {path_args} --once")
    for table in (
        "datas",
        "weather_rejects",
        "products",
        "below_cost_alerts",
        "pending_sales",
    ):
        assert not store.read(table).isEmpty()


def test_backfill_compact_and_purge(spark, tmp_path, store, capsys):
    requests = [{"target_table": "location", "target_key": "B"}]
    readings = messages([reading(name, None) for name in "ABC"])
    data_dir = land(
        tmp_path / "data", weather_records=readings, delete_requests=requests
    )
    for end_time in ("2023-03-11T00:00:01", "2023-03-11T00:00:02"):
        run(
            f"backfill weather 2023-03-11 {end_time} --data-dir {data_dir} --tables {store.root}"
        )
    run(f"compact request --tables {store.root}")
    assert capsys.readouterr().out.split() == store.superseded("request") != []
    run(f"purge weather {data_dir}/delete_requests.parquet --tables {store.root}")
    assert collect_sorted_rows(store.read("location"), "name") == [("A",)]
    assert [store.read(table).count() for table in ("request", "datas")] == [2, 1]
    superseded_paths = [
        store.superseded(table)[0] for table in ("request", "location", "datas")
    ]
    assert capsys.readouterr().out.split() == superseded_paths


def test_load_and_redrive(spark, tmp_path, store, capsys):
    topics = {
        "sale_records": messages([make_sale("a")]),
        "product_records": messages([make_product(1)]),
    }
    data_dir = land(tmp_path / "data", customer_records=[], **topics)
    run(f"load --data-dir {data_dir} --tables {store.root}")
    land(data_dir, customer_records=messages([make_customer("c")]))
    run(f"redrive --data-dir {data_dir} --tables {store.root}")
    assert capsys.readouterr().out == "1 verdicts changed\n"
    assert collect_sorted_rows(store.read("sales"), "sale_id") == [("a",)]
