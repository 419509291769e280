import json
import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import array, col, explode, lit

from feedweir.functions import json_text, times, values
from feedweir.functions.ids import surrogate_id
from tests.support import messages, create_records_df


def assert_function_results(spark, function, cases: dict, input_type="string"):
    input_df = spark.range(1).select(
        explode(array(*[lit(value).cast(input_type) for value in cases])).alias("value")
    )
    results = [row[0] for row in input_df.select(function(col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_cast_measure_accepts_only_decimal_numbers(spark):
    valid = {"12.950": 12.95, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0}
    invalid = ["n/a", "", ".", "1d", "1f", "0x1p3", "NaN", "Infinity", "1 2", "١", None]
    assert_function_results(spark, values.cast_measure, valid | dict.fromkeys(invalid))


def test_cast_whole_accepts_only_integer_strings(spark):
    invalid = ["3.0", " 3", "3\n", "2147483648", ""]
    assert_function_results(
        spark, values.cast_whole, {"+3": 3, "-007": -7} | dict.fromkeys(invalid)
    )


def test_cast_money_uses_decimal_rounding(spark):
    cases = {
        2.675: "2.68",
        -2.675: "-2.68",
        1234567.89: "1234567.89",
        99999999.994: "99999999.99",
    }
    too_large = dict.fromkeys([99999999.995, float("inf")])
    assert_function_results(
        spark,
        values.cast_money,
        {k: Decimal(v) for k, v in cases.items()} | too_large,
        "double",
    )


def test_band_of_ten_rounds_down(spark):
    assert_function_results(
        spark, values.band_of_ten, {-3: -10, -10: -10, 0: 0, 19: 10, None: None}, "int"
    )


def test_cast_date(spark):
    valid = dict.fromkeys(
        ["2022-1-5", " 2022-01-05 ", "2022-01-05T23:59Z"], date(2022, 1, 5)
    )
    invalid = ["1/5/2022", "2022-02-30", "202201", "0000-01-01", "-2022-01-05", ""]
    assert_function_results(
        spark,
        times.cast_date,
        valid | {"2022": date(2022, 1, 1)} | dict.fromkeys(invalid),
    )


def test_cast_slashed_date(spark):
    invalid = ["13/1/2022", "2/29/2023", "1/5/22", " 1/5/2022", "2022-01-05"]
    assert_function_results(
        spark,
        times.cast_slashed_date,
        {"1/05/2022": date(2022, 1, 5)} | dict.fromkeys(invalid),
    )


def test_parse_local_time_preserves_time_in_dst_gap(spark):
    invalid = [
        "2023-03-18 9:05",
        "2023-02-30 10:00",
        "2023-03-18 24:00",
        "2023-03-18 09:05\n",
    ]
    dst_gap = {"2023-03-12 02:30": datetime(2023, 3, 12, 2, 30)}
    assert_function_results(
        spark, times.parse_local_time, dst_gap | dict.fromkeys(invalid)
    )


def test_truncate_to_hour_ignores_time_zone_and_works_before_epoch(spark):
    cases = {
        "2023-03-12 02:59:59.9": datetime(2023, 3, 12, 2),
        "1969-12-31 23:30:00": datetime(1969, 12, 31, 23),
    }
    assert_function_results(
        spark, lambda _: times.truncate_to_hour("value"), cases, "timestamp_ntz"
    )


def test_converts_12_hour_times(spark):
    valid = {"12:05 AM": "00:05:00", "12:05 pm": "12:05:00", "11:59 pM": "23:59:00"}
    invalid = ["6:12 AM", "00:30 AM", "13:00 PM", "06:12AM", "No moonrise", None]
    assert_function_results(spark, times.clock_to_24h, valid | dict.fromkeys(invalid))
    assert_function_results(
        spark, times.clock_to_timestamp, {"06:12 AM": datetime(1970, 1, 1, 6, 12)}
    )


def test_is_json_object(spark):
    invalid = [
        "[{}]",
        "null",
        "",
        " ",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": "\t"}',
        None,
    ]
    cases = {"{}": True, ' {"a": [1]} ': True} | dict.fromkeys(invalid, False)
    assert_function_results(spark, json_text.is_json_object, cases)


def test_json_skeleton_keeps_only_field_names_and_types(spark):
    payload = json.dumps(
        {'a":1,': 'x": 5, \\', "pm10": -(10**30), "f": [-2.5, 1e-30], "n": None}
    )
    skeleton = '{"a\\":1,": "", "pm10": 0, "f": [0.0, 0e0], "n": null}'
    assert_function_results(spark, json_text.json_skeleton, {payload: skeleton})


def test_surrogate_ids_depend_on_message_and_table_but_not_on_partitioning(spark):
    records_df = create_records_df(spark, messages(["same"] * 50))

    def collect_ids(df):
        return {
            value
            for row in df.select(surrogate_id("a"), surrogate_id("b")).collect()
            for value in row
        }

    ids = collect_ids(records_df)
    assert len(ids) == 100
    assert ids == collect_ids(records_df.repartition(7))
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in ids
    )
