"""Generate a small dataset with frequent edge-case values, ties and hot keys.

All names, addresses and corrupted payloads here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from feedweir.plans.feeds import POLLUTANTS
from tests.support import land, make_message

# Includes New York's daylight saving gap, a year boundary and month boundaries.
TIMESTAMPS = [
    datetime(2022, 1, 5),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 2, 28, 12),
    datetime(2023, 3, 11, 23, 30, 0, 500000),
    datetime(2023, 3, 12, 2, 30, 59, 900000),
    datetime(2023, 3, 13, 8),
    datetime(2023, 3, 19),
    datetime(2023, 4, 1),
]
DATES = [
    "2022-01-05",
    "2022-12-31",
    "2023-01-01",
    "2023-03-12",
    "2023-03-13",
    "2023-08-01",
]
EDGE_CASE_DATES = [
    "2022-1-5",
    " 2023-03-12 ",
    "2023-03-12T10:00",
    "2023",
    "2022-07",
    "2024-02-29",
]
EDGE_CASE_DATES += ["1/5/2022", "12/31/2022", "2/30/2022", "2022-02-30", "soon", ""]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "x" * 11,
    "é" * 51,
    "🌧" * 10,
    "y" * 256,
    'a "b": 1, \\',
    100,
    100.0,
    True,
]
EDGE_CASE_INTS = [
    0,
    -3,
    3.0,
    0.3,
    "5",
    " 7 ",
    "",
    1000,
    2_000_000_000,
    4_000_000_000,
    [1],
    {"a": 1},
]
EDGE_CASE_NUMBERS = [
    0,
    -0.004,
    -0.005,
    2.675,
    1234567.89,
    99999999.994,
    99999999.995,
    1e15,
    "5.5",
    False,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "n/a",
    "",
    "-999",
    " 12.5 ",
    "1e2",
    "+.5",
    "7.",
    "9.99e9",
    "1d",
    "0x10",
    36.125,
]
EDGE_CASE_CLOCK_TIMES = [
    "12:05 AM",
    "12:05 pm",
    "6:12 AM",
    "00:30 AM",
    "13:00 PM",
    "No moonrise",
    "07:60 AM",
]
EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30",
    "2023-03-12 9:05",
    "2023-02-30 10:00",
    "2023-03-12 10:00:00",
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "{",
    "ping",
    "null",
    "7",
    '[{"a": 1}]',
    "{}",
    '{"sale_id": "S1", "age": 4',
]
INVALID_PAYLOADS += [
    '{"age": 1, "location": {"name": "A"}, "current": {"wind_dir": "\\x"}, "b": 2}'
]

# Two pairs of nearby places straddle the antimeridian and the pole, and three places form a chain.
PLACES = [
    ("Hub", "Aland", 10.0, 20.0),
    ("Hub", "Borland, Union of", -40.0, 179.95),
    ("hub ", "Aland", 10.0, 20.2),
    ("Émile", "Aland", 10.0, 20.4),
    ("Far", "Borland, Union of", -40.0, -179.95),
    ("North", "Cold", 89.95, 0.0),
    ("Beyond", "Cold", 89.95, 180.0),
    ("Alone", "Cold", 10.0, 20.7),
]


class _FuzzRandom(random.Random):
    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def hot(self, count: int) -> int:
        """Return a skewed random index below ``count``, forced to 0 a third of the time."""
        return 0 if self.random() < 1 / 3 else self.randrange(count)

    def frayed(self, fields: dict) -> dict:
        """Randomly drop fields, null values, uppercase names and add undeclared fields."""
        fuzzed_fields = {
            self.mostly(name, [name.upper()], 0.01): self.mostly(value, [None], 0.02)
            for name, value in fields.items()
            if self.random() > 0.01
        }
        extra_fields = [
            {"note": "a"},
            {"note": 1e30},
            {"x1": {"y": {"z": [{"w": 1}], "n": -(10**30)}}},
        ]
        return fuzzed_fields | self.mostly({}, extra_fields, 0.03)

    def group(self, fields: dict):
        return self.mostly(self.frayed(fields), ["none", [], 3], 0.02)

    def text(self, payload: dict):
        return self.mostly(
            json.dumps(payload, ensure_ascii=self.random() < 0.5),
            INVALID_PAYLOADS,
            0.05,
        )


def _make_sale(dice):
    return {
        "sale_id": dice.mostly(f"S{dice.hot(4000)}", EDGE_CASE_TEXTS, 0.03),
        "product_id": dice.mostly(100 + dice.hot(30), EDGE_CASE_TEXTS, 0.05),
        "customer_id": dice.mostly(f"C{dice.hot(60)}", EDGE_CASE_TEXTS, 0.05),
        "quantity": dice.mostly(dice.randint(1, 3), EDGE_CASE_INTS),
        "sale_date": dice.mostly(dice.choice(DATES), EDGE_CASE_DATES),
        "price": dice.mostly(dice.choice([5, 9.99, 20]), EDGE_CASE_NUMBERS),
    }


def _make_customer(dice):
    city, country, *_ = PLACES[dice.hot(len(PLACES))]
    email = f"é{dice.randrange(150)}@mail.example"
    return {
        "customer_id": dice.mostly(f"C{dice.hot(80)}", EDGE_CASE_TEXTS),
        "customer_name": dice.mostly("Zoë", EDGE_CASE_TEXTS),
        "age": dice.mostly(dice.randint(0, 45), EDGE_CASE_INTS),
        "gender": dice.mostly(
            dice.choice(["Male", "Female", "Other"]), ["male", *EDGE_CASE_TEXTS]
        ),
        "email": dice.mostly(email, [email.upper(), f" {email} ", "", "  "], 0.3),
        "city": dice.mostly(city, EDGE_CASE_TEXTS),
        "country": country,
    }


def _make_product(dice):
    return {
        "product_id": dice.mostly(100 + dice.hot(28), EDGE_CASE_TEXTS),
        "product_name": dice.mostly('Box, 12" wide ', EDGE_CASE_TEXTS),
        "category": dice.mostly("Home", ["home", "Toys", "z" * 101], 0.3),
        "price": dice.mostly(dice.choice([9.99, 12]), EDGE_CASE_NUMBERS, 0.2),
        "cost": dice.mostly(8, EDGE_CASE_NUMBERS, 0.2),
    }


def _make_weather(dice):
    name, country, lat, lon = PLACES[dice.hot(len(PLACES))]
    local_time = datetime(2023, 3, 10) + timedelta(minutes=20 * dice.randrange(500))

    def fuzz_time():
        return dice.mostly(
            f"{dice.randint(1, 12):02}:15 {dice.choice('AP')}M",
            EDGE_CASE_CLOCK_TIMES,
            0.2,
        )

    def fuzz_int(low, high):
        return dice.mostly(dice.randint(low, high), EDGE_CASE_INTS, 0.04)

    def fuzz_text(default):
        return dice.mostly(default, EDGE_CASE_TEXTS, 0.03)

    location = {
        "name": fuzz_text(name),
        "country": country,
        "region": dice.choice(["", "East", "West"]),
        "lat": dice.mostly(str(lat), ["north", "12345.678", "91"], 0.05),
        "lon": dice.mostly(lon, ["", "-9999.9999995", "180.5"], 0.05),
        "timezone_id": fuzz_text("Zone/A"),
        "localtime": dice.mostly(
            f"{local_time:%Y-%m-%d %H:%M}", EDGE_CASE_TIMESTAMPS, 0.05
        ),
        "localtime_epoch": dice.mostly(1678500000, [*EDGE_CASE_INTS, 10**19], 0.04),
        "utc_offset": dice.mostly(
            "5.75", ["-0.025", "14", "14.5", *EDGE_CASE_NUMERIC_STRINGS], 0.3
        ),
    }
    astro = {name: fuzz_time() for name in ("sunrise", "sunset", "moonrise", "moonset")}
    pollutant_levels = {
        p: dice.mostly(str(dice.randint(25, 45)), EDGE_CASE_NUMERIC_STRINGS, 0.05)
        for p in POLLUTANTS
    }
    edge_case_descriptions = [
        [],
        ["SUNNY", " sunny ", None, ""],
        ["Évent", "Rain", 5],
        "Sunny",
    ]
    current = {
        "observation_time": fuzz_time(),
        "temperature": fuzz_int(-12, 12),
        "weather_code": fuzz_int(1, 3),
        "weather_icons": ["a.png", "a.png"],
        "weather_descriptions": dice.mostly(["Sunny"], edge_case_descriptions, 0.3),
        "astro": dice.group(
            astro
            | {"moon_phase": fuzz_text("New"), "moon_illumination": fuzz_int(0, 99)}
        ),
        "air_quality": dice.group(
            pollutant_levels | {"us-epa-index": "1", "gb-defra-index": 2}
        ),
        "wind_speed": fuzz_int(0, 5),
        "wind_degree": dice.choice([-1, 0, 11, 12, 180, 348, 349, 360, 361]),
        "wind_dir": fuzz_text("NNW"),
        "pressure": 1000,
        "precip": dice.mostly(0, [0.3, 2, "1"], 0.05),
        **{
            field: fuzz_int(0, 9)
            for field in (
                "humidity",
                "cloudcover",
                "feelslike",
                "uv_index",
                "visibility",
            )
        },
    }
    request = {
        "type": fuzz_text("City"),
        "query": name,
        "language": fuzz_text("en"),
        "unit": fuzz_text("m"),
    }
    groups = {"request": request, "location": location, "current": current}
    return {name: dice.group(fields) for name, fields in groups.items()}


def _make_archive_payload(dice):
    return {
        "station": dice.choice(["A", "a", "B"]),
        "recorded_at": dice.mostly(
            f"{dice.randint(2019, 2021)}-0{dice.randint(1, 3)}-08 02:30",
            EDGE_CASE_TIMESTAMPS,
        ),
        "sky": "Hazy",
        "temp_c": dice.mostly(dice.choice([-0.01, 0, 0.01, 3.5]), EDGE_CASE_NUMBERS),
        "humidity": dice.mostly(50, EDGE_CASE_INTS),
        "wind_kmh": dice.mostly(3.5, EDGE_CASE_NUMBERS),
        "remark": dice.mostly(None, EDGE_CASE_TEXTS),
    }


def _generate_records(dice, make_payload, count):
    offsets = [0, 7, 5_000_000_000]
    for _ in range(count):
        partition = dice.hot(len(offsets))
        offsets[partition] += dice.mostly(1, [2, 40, 1 << 20, 3 << 20], 0.03)
        yield make_message(
            offsets[partition],
            dice.text(dice.frayed(make_payload(dice))),
            partition=partition,
            at=dice.choice(TIMESTAMPS),
            key=dice.choice([None, "", "weather", "clé", "S0", "C0", "100"]),
        )


def _generate_responses(dice):
    edge_case_bodies = [
        '{"current": null}',
        '{"a": {"current": 1}}',
        '{"Current": {}}',
        '"current"',
    ]
    edge_case_bodies += ["404 Not Found", "<html></html>"]
    for call_id in range(250):
        response = {
            "call_id": call_id,
            "place": PLACES[dice.hot(len(PLACES))][0],
            "fetched_at": dice.choice(TIMESTAMPS),
            "status_code": dice.mostly(200, [None, 203, 500], 0.2),
            "body": dice.mostly(dice.text(_make_weather(dice)), edge_case_bodies, 0.2),
        }
        yield from [response] * dice.mostly(1, [2])


def _format_csv_cell(dice, value) -> str:
    text = "" if value is None else str(value)
    is_quoted = "," in text or '"' in text or dice.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if is_quoted else text


def _generate_csv_lines(dice):
    factories = {
        "sales": _make_sale,
        "customers": _make_customer,
        "products": _make_product,
        "history": _make_archive_payload,
    }
    for feed, make_payload in factories.items():
        for file_index, num_rows in enumerate([60, 40, 3, 0]):
            columns = [*make_payload(dice), *["channel"] * (file_index % 2)]
            dice.shuffle(columns)
            lines = [",".join(_format_csv_cell(dice, name) for name in columns)]
            for _ in range(num_rows):
                row = make_payload(dice) | {"channel": "web"}
                cells = [
                    _format_csv_cell(dice, dice.mostly(row[name], [None], 0.05))
                    for name in columns
                ]
                lines.append(
                    ",".join(
                        dice.mostly(cells, [[], [" "], cells[:2], [*cells, "more"]])
                    )
                )
            for line_index, line in enumerate(lines):
                file_name = f"{feed}_{file_index}.csv"
                yield {
                    "feed": feed,
                    "file_name": file_name,
                    "line_no": 5 + 2 * line_index,
                    "line_text": line,
                }


def _generate_delete_requests():
    targets = [
        ("customers", "C1"),
        ("customers", "C1"),
        ("customers", "c2"),
        ("customers", None),
    ]
    targets += [
        ("products", "100"),
        ("products", "129"),
        ("products", "C3"),
        (None, "C4"),
    ]
    targets += [("location", "Hub"), ("location", "far"), ("location", None)]
    for ticket_id, (table, key) in enumerate(targets):
        yield {
            "ticket_id": ticket_id,
            "target_table": table,
            "target_key": key,
            "requested_at": TIMESTAMPS[0],
        }


def write_edge_case_data(data_dir, seed: int = 1) -> str:
    """Write the dataset with four unsorted files per topic, so streams see out-of-order events."""
    dice = _FuzzRandom(seed)
    topics = {
        "sale_records": list(_generate_records(dice, _make_sale, 1500)),
        "customer_records": list(_generate_records(dice, _make_customer, 200)),
        "product_records": list(_generate_records(dice, _make_product, 200)),
        "weather_records": list(_generate_records(dice, _make_weather, 700)),
        "archive_records": list(_generate_records(dice, _make_archive_payload, 300)),
    }
    for file_index in range(4):
        land(
            data_dir,
            **{name: records[file_index::4] for name, records in topics.items()},
        )
    return land(
        data_dir,
        api_responses=list(_generate_responses(dice)),
        csv_lines=list(_generate_csv_lines(dice)),
        delete_requests=list(_generate_delete_requests()),
    )
