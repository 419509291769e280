"""Test record parsing and encoding. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit

from feedweir.catalog import JOBS
from feedweir.operators.records import (
    decode_records,
    with_record_id,
    encode_records,
    typed_rows,
)
from feedweir.plans.feeds import PRICED_SALES, SALES, WEATHER
from feedweir.quality.payloads import payload_schema_drift
from tests.support import (
    land,
    make_message,
    messages,
    reading,
    create_records_df,
    make_sale,
    collect_sorted_rows,
)

# Results for these payloads are unspecified, but they must not fail a job.
JSON_EDGE_CASES = [
    b'{"sale_id": "\xff\xfe", "quantity": 1}',
    b"\xc3\x28",
    "{'sale_id': 'a'}",
    '{"sale_id": "a", "sale_id": "b", "x": 1, "x": 2}',
    '{"sale_id": "a"} trailing',
    '{"sale_id": "n", "price": NaN, "quantity": Infinity}',
    '{"sale_id": "i", "price": 1e999, "quantity": 1e999, "sale_date": "123456-01-01"}',
    '{"_corrupt": "a", "sale_id": "c"}',
]


def parse_payloads(spark, feed, payloads, *columns):
    parsed_df = typed_rows(create_records_df(spark, messages(payloads)), feed)
    return [row[1:] for row in collect_sorted_rows(parsed_df, "msg_offset", *columns)]


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        make_sale("a", quantity=value)
        for value in (5.0, 0.3, "5", 4_000_000_000, [5], {"a": 5})
    ]
    assert set(
        parse_payloads(spark, SALES, payloads, "quantity", "price", "fault")
    ) == {(None, 10.0, "wrong_type")}


def test_missing_undeclared_and_differently_cased_fields_are_not_errors(spark):
    payloads = [{}, {"Sale_ID": "a", "note": 1}, {"sale_id": None}]
    assert (
        parse_payloads(spark, SALES, payloads, "sale_id", "fault") == [(None, None)] * 3
    )


def test_string_fields_accept_any_value(spark):
    payloads = [{"sale_id": value} for value in (100, 100.0, True, " a ", "")]
    assert parse_payloads(spark, SALES, payloads, "sale_id") == [
        ("100",),
        ("100.0",),
        ("true",),
        (" a ",),
        ("",),
    ]


def test_unparseable_payload_yields_null_fields(spark):
    payloads = [None, "", '{"sale_id": "a", "quan', '[{"sale_id": "a"}]', "ping"]
    faults = ["null_payload", *["malformed"] * 4]
    assert parse_payloads(spark, SALES, payloads, "sale_id", "fault") == [
        (None, fault) for fault in faults
    ]


def test_nested_syntax_error_discards_partial_results(spark):
    payload = (
        '{"location": {"name": "A"}, "current": {"wind_dir": "a\\x"}, "request": {}}'
    )
    assert parse_payloads(spark, WEATHER, [payload], "name", "fault") == [
        (None, "malformed")
    ]


def test_record_id_is_generated_only_for_null_keys(spark):
    records_df = create_records_df(
        spark, [make_message(n, "v", key=key) for n, key in enumerate(["k", "", None])]
    )
    ids = [
        row[1]
        for row in collect_sorted_rows(
            with_record_id(decode_records(records_df)), "msg_offset", "id"
        )
    ]
    assert ids[:2] == ["k", ""] and len(ids[2]) == 36


def test_encoding_preserves_nulls_and_integers(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (7, 41, 'é\"'), (NULL, NULL, NULL) AS t(id, age, name)"
    )
    records_df = encode_records(df, ["age", "name"], key=col("id"), origin=lit("file"))
    (null_key, null_fields_json), (key, value) = collect_sorted_rows(
        decode_records(records_df), "msg_key", "msg_value"
    )
    assert (null_key, json.loads(null_fields_json)) == (
        None,
        {"age": None, "name": None},
    )
    assert (key, value) == ("7", '{"age":41,"name":"é\\""}')


def test_schema_drift_traverses_nested_objects_and_counts_each_message_once_per_path(
    spark, tmp_path
):
    nested_payload = {"a": {"b": 1, "c": {"d": {"e": {"f": 10**25}}}}, "a.b": 2}
    float_payload = json.dumps(nested_payload).replace("0}", "0.0}")
    empty_topics = dict.fromkeys(
        ["customer_records", "product_records", "weather_records"], []
    )
    data_dir = land(
        tmp_path,
        sale_records=messages([nested_payload, nested_payload, float_payload]),
        **empty_topics,
    )
    leaf_fields_df = payload_schema_drift(spark, data_dir).filter(
        "json_kind <> 'object'"
    )
    assert collect_sorted_rows(
        leaf_fields_df, "field_path", "json_kind", "messages"
    ) == [
        ("a.b", "integer", 3),
        ("a.c.d.e.f", "fraction", 1),
        ("a.c.d.e.f", "integer", 2),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "run_all_feeds",
        "evolve_table_schemas",
        "quarantine_corrupt_messages",
        "recover_sales_values",
        "payload_schema_drift",
        "weather_pollution_correlation",
        "stream_weather_lateness",
        "impute_pm25",
        "detect_faulty_stations",
    ],
)
def test_jobs_handle_json_edge_cases(spark, tmp_path, name):
    overflow_fields = {"air_quality": dict.fromkeys(["pm2_5", "pm10", "co"], "1e999")}
    extreme_readings = [
        reading(
            "A",
            time,
            lat="1e999",
            temperature=degrees,
            humidity=degrees,
            pressure=1,
            **overflow_fields,
        )
        for time, degrees in [
            ("0001-01-01 00:00", -(2**31)),
            ("2023-03-01 00:00", 0),
            ("9999-12-31 23:59", 2**31 - 1),
        ]
    ]
    topics = [
        "sale_records",
        "customer_records",
        "product_records",
        "weather_records",
        "archive_records",
    ]
    data_dir = land(
        tmp_path,
        **dict.fromkeys(topics, messages([*JSON_EDGE_CASES, *extreme_readings])),
    )
    JOBS[name](spark, data_dir).toArrow().validate(full=True)


@pytest.mark.parametrize("gap", ["", " "])
def test_string_fields_preserve_numeric_literals(spark, gap):
    literals = [
        "1.50",
        "0.0005",
        "1e3",
        "12345678.0",
        "-0",
        "1E+999",
        "100",
        '[1.10,{"a":2e0}]',
    ]
    payloads = [
        f'{{"customer_id":{gap}"1.5", "note": "\\" 2.50", "sale_id":{gap}{literal}, "quantity": 2}}'
        for literal in literals
    ]
    parsed = parse_payloads(
        spark, SALES, payloads, "sale_id", "customer_id", "quantity", "fault"
    )
    assert parsed == [(literal, "1.5", 2, None) for literal in literals]


def test_numeric_literals_in_structs_and_arrays_are_preserved_despite_type_mismatch(
    spark,
):
    payload = """{"request": 5, "location": {"lat": 0.0005, "name": "a \\"1.0"},
        "current": {"precip": 0.5, "humidity": 7, "weather_icons": [1.50, "x", null]}}"""
    parsed = parse_payloads(
        spark, WEATHER, [payload], "lat", "name", "precip", "humidity", "weather_icons"
    )
    assert parsed == [("0.0005", 'a "1.0', None, 7, ["1.50", "x", None])]


def test_price_parsing_uses_decimal_rounding(spark):
    prices = {
        "2.675": "2.68",
        "2.67499999999999999999": "2.67",
        "-2.67499999999999999999": "-2.67",
        "267.5e-2": "2.68",
        "99999999.99499999999999": "99999999.99",
        "99999999.995": "None",
        '"2.675"': "None",
    }
    parsed = parse_payloads(
        spark, PRICED_SALES, [f'{{"price": {price}}}' for price in prices], "price"
    )
    assert [str(price) for (price,) in parsed] == list(prices.values())
