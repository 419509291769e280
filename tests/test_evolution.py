import json
from dataclasses import replace

import pytest

from feedweir.cluster import configured
from feedweir.plans import feeds
from feedweir.sinks.parquet import ParquetStore
from feedweir.sources import landed
from feedweir.streaming.evolution import evolve_table_schemas, start_evolving_ingest
from feedweir.streaming.runner import StreamSettings
from tests.support import (
    land,
    messages,
    reading,
    run_sql,
    make_sale,
    collect_sorted_rows,
)


@pytest.fixture
def restart_with(spark, tmp_path, settings):
    """Return a helper that appends messages and restarts the job from its checkpoint and files."""

    def run(feed, records, **options):
        topic = landed.topic(land(tmp_path / "data", **{feed.landed_as: records}), feed)
        store = ParquetStore(spark, str(tmp_path / "tables"))
        start_evolving_ingest(
            feed, topic, store, settings, **options
        ).awaitTermination()
        return store

    return run


def test_existing_rows_stay_readable_after_new_fields_and_type_changes(restart_with):
    restart_with(feeds.SALES, messages([make_sale("a")]))
    restart_with(feeds.SALES, messages([make_sale("b", quantity=1.5, gift=True)], 1))
    store = restart_with(
        feeds.SALES, messages([make_sale("c", quantity=4_000_000_000, tags=[1])], 2)
    )
    added_columns = (
        "quantity__double",
        "quantity__bigint",
        "gift__boolean",
        "tags__string",
    )
    assert collect_sorted_rows(
        store.read("sales"), "sale_id", "quantity", *added_columns
    ) == [
        ("a", 1, None, None, None, None),
        ("b", None, 1.5, None, True, None),
        ("c", None, None, 4_000_000_000, None, "[1]"),
    ]


def test_new_field_is_routed_to_table_of_its_parent_object(restart_with):
    payload = reading("A", None, precip=0.3, is_day="yes", astro="none") | {
        "notice": "n"
    }
    store = restart_with(feeds.WEATHER, messages([payload]))
    current_rows = collect_sorted_rows(
        store.read("current"), "precip__double", "is_day__string", "astro__string"
    )
    assert current_rows == [(0.3, "yes", "none")]
    assert collect_sorted_rows(store.read("datas"), "notice__string") == [("n",)]


def test_unsupported_field_names_are_preserved_in_other_fields(restart_with):
    unsupported_fields = {
        "Quantity": 2,
        "QUANTITY": 3.0,
        "a.b`'\"": "4",
        "": [5],
        "n" * 80: True,
        "id_20230311": {},
    }
    sales_df = restart_with(
        feeds.SALES, messages([make_sale("a", **unsupported_fields)])
    ).read("sales")
    assert sales_df.columns[-1] == "other_fields"
    assert collect_sorted_rows(sales_df, "other_fields") == [
        ({name: json.dumps(v) for name, v in unsupported_fields.items()},)
    ]


def test_preserves_date_time_and_air_quality_values_after_type_changes(restart_with):
    sales_store = restart_with(
        feeds.SALES, messages([make_sale("a", sale_date=1678500000, quantity=3.0)])
    )
    assert collect_sorted_rows(
        sales_store.read("sales"), "sale_date__bigint", "quantity__double"
    ) == [(1678500000, 3.0)]
    payload = reading(
        "A", 1678500000, pm2_5={"value": 12.5}, astro={"sunrise": "06:12"}
    )
    weather_store = restart_with(feeds.WEATHER, messages([payload]))
    assert collect_sorted_rows(weather_store.read("location"), "localtime__bigint") == [
        (1678500000,)
    ]
    assert collect_sorted_rows(
        weather_store.read("current_astro"), "sunrise__string"
    ) == [("06:12",)]
    assert collect_sorted_rows(
        weather_store.read("current_air_quality"), "pm2_5__string"
    ) == [('{"value":12.5}',)]


def test_many_new_fields_produce_same_schema_regardless_of_batching(spark, tmp_path):
    records = messages([make_sale(n, **{f"field{n}": n}) for n in range(100)])

    def ingest_batches(name, *batches):
        for rows in batches:
            topic = landed.topic(land(tmp_path / name, sale_records=rows), feeds.SALES)
        store = ParquetStore(spark, f"{tmp_path}/t{name}")
        settings = StreamSettings(f"{tmp_path}/c{name}")
        topic = replace(topic, files_per_batch=1)
        start_evolving_ingest(feeds.SALES, topic, store, settings).awaitTermination()
        return store.read("sales")

    single_batch_df = ingest_batches("whole", records)
    multi_batch_df = ingest_batches("parted", records[70:], records[:70])
    assert single_batch_df.schema == multi_batch_df.schema and collect_sorted_rows(
        single_batch_df
    ) == collect_sorted_rows(multi_batch_df)
    assert collect_sorted_rows(
        single_batch_df.selectExpr(*[f"max(field{n}__bigint)" for n in range(100)])
    ) == [tuple(range(100))]


def test_wide_payloads_are_parsed_once_with_codegen(spark, tmp_path, store, settings):
    records = messages([reading("A", None, precip=0.3)])
    topic = landed.topic(
        land(tmp_path / "data", weather_records=records), feeds.WEATHER
    )
    query = start_evolving_ingest(feeds.WEATHER, topic, store, settings)
    query.awaitTermination()
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = query._jsq.explainInternal(False)
    generate_nodes = [line for line in plan.splitlines() if "Generate " in line]
    assert generate_nodes and not [
        line for line in generate_nodes if "parseJson" in line
    ]
    assert plan.count("parseJson(msg_value") == 1
    assert collect_sorted_rows(store.read("current"), "precip__double") == [(0.3,)]


def test_preserves_all_fractional_precipitation_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    count_sql = """
        SELECT count_if(IF(json_valid(text), json_type(text, '$.current.precip'), '') = 'DOUBLE'),
               count(*)
        FROM (SELECT decode(msg_value) AS text FROM weather_records)"""
    expected = tuple(run_sql(count_sql, data_dir).to_pylist()[0].values())
    report_df = evolve_table_schemas(spark, data_dir).filter(
        "column_name = 'precip__double' AND added"
    )
    assert collect_sorted_rows(report_df, "filled_rows", "stored_rows") == [expected]
