"""Test that models score the right rows, beat baselines on held-out data and avoid data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from feedweir.models.customers import customer_segments, predict_repeat_purchase
from feedweir.models.demand import forecast_category_demand
from feedweir.models.recommend import recommend, recommend_products
from feedweir.models.stations import detect_faulty_stations
from feedweir.models.weather import forecast_temperature, impute_pm25
from feedweir.plain_sql import load_statements
from tests.support import (
    START_TIME,
    assert_df_equal,
    land,
    messages,
    reading,
    run_sql,
    make_sale,
    measure_shuffle_write,
    collect_sorted_rows,
)

MODELS = [
    forecast_temperature,
    impute_pm25,
    detect_faulty_stations,
    forecast_category_demand,
    predict_repeat_purchase,
    customer_segments,
    recommend_products,
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def run_reference_sql(name, data_dir):
    return run_sql(load_statements()[name], data_dir)


def error(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def test_temperature_forecast(spark, data_dir):
    forecast_df = forecast_temperature(spark, data_dir)
    assert_df_equal(
        forecast_df.drop("predicted"),
        run_reference_sql("temperature_forecast_cases", data_dir),
    )
    pdf = forecast_df.toArrow().to_pandas()
    assert np.isfinite(pdf.predicted).all()
    assert error(pdf.predicted, pdf.temperature) <= 0.7 * error(
        pdf.baseline, pdf.temperature
    )


def test_pm25_imputation(spark, data_dir):
    imputed_df = impute_pm25(spark, data_dir)
    cases = run_reference_sql("fine_dust_cases", data_dir)
    is_training = pc.field("row_use") == "training"
    assert_df_equal(imputed_df.drop("predicted"), cases.filter(~is_training))
    pdf = imputed_df.toArrow().to_pandas()
    training_mean = pc.mean(cases.filter(is_training)["pm2_5"]).as_py()
    assert (pdf.predicted >= 0).all()
    assert error(pdf.predicted, pdf.pm2_5) <= 0.5 * error(training_mean, pdf.pm2_5)


def test_demand_forecast(spark, data_dir):
    forecast_df = forecast_category_demand(spark, data_dir)
    assert_df_equal(
        forecast_df.drop("predicted"),
        run_reference_sql("demand_forecast_cases", data_dir),
    )
    pdf = forecast_df.toArrow().to_pandas()
    assert (pdf.predicted >= 0).all()
    assert error(pdf.predicted, pdf.units) < error(pdf.baseline, pdf.units)


def test_repeat_purchase(spark, data_dir):
    scored_df = predict_repeat_purchase(spark, data_dir)
    assert_df_equal(
        scored_df.drop("probability"),
        run_reference_sql("repeat_purchase_cases", data_dir),
    )
    pdf = scored_df.toArrow().to_pandas()
    num_positives = pdf.bought_again.sum()
    mean_rank = pdf.probability.rank()[pdf.bought_again].mean()
    assert pdf.probability.between(0, 1).all()
    assert (mean_rank - (num_positives + 1) / 2) / (len(pdf) - num_positives) >= 0.75


def test_customer_segments(spark, data_dir):
    segments_df = customer_segments(spark, data_dir)
    assert_df_equal(
        segments_df.drop("segment"), run_reference_sql("buyer_traits", data_dir)
    )
    pdf = segments_df.toArrow().to_pandas()
    features = np.log1p(
        pdf[["recency_days", "shopping_days", "revenue"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[pdf.index, pdf.segment].sum() <= 0.35 * (features**2).sum()
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def validate_recommendations(spark, data_dir):
    """Validate and return recommendations, a popularity baseline and held-out purchases by customer."""
    purchases = run_reference_sql("purchases_by_period", data_dir).to_pandas()
    train = purchases[~purchases.is_later]
    holdout = purchases[purchases.is_later]
    buyer_counts = train.product_id.value_counts()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    by_customer = (
        recommend_products(spark, data_dir).toArrow().to_pandas().groupby("customer_id")
    )
    recommended = by_customer.product_id.agg(set)
    ranks = by_customer.rank_no.agg(sorted)
    baseline = {}
    for customer, purchased in train.groupby("customer_id").product_id.agg(set).items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        baseline[customer] = set(candidates[:10])
        assert recommended.get(customer, set()) <= set(candidates)
        assert len(recommended.get(customer, ())) == len(baseline[customer])
        assert ranks.get(customer, []) == list(range(1, len(baseline[customer]) + 1))
    return recommended, baseline, holdout.groupby("customer_id").product_id.agg(set)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recommended, baseline, holdout = validate_recommendations(spark, data_dir)

    def count_hits(recommendations):
        return sum(
            len(products & holdout.get(customer, set()))
            for customer, products in recommendations.items()
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_recommends_all_candidates_when_fewer_than_top_k(
    spark, awkward_dir, as_if_large
):
    _, baseline, _ = validate_recommendations(spark, awkward_dir)
    assert min(map(len, baseline.values())) < 10


def make_hourly_readings(name, days, measurements_fn):
    timestamps = (START_TIME + timedelta(hours=hour) for hour in range(24 * days))
    return [
        reading(name, f"{time:%Y-%m-%d %H:%M}", **measurements_fn(hour))
        for hour, time in enumerate(timestamps)
    ]


@pytest.mark.parametrize(
    "model, target", [(forecast_temperature, "temperature"), (impute_pm25, "pm2_5")]
)
def test_weather_models_have_no_target_leakage(spark, tmp_path, model, target):
    def get_predictions(target_shift):
        def make_measurements(hour):
            values = {
                "temperature": hour % 11,
                "pm10": 20 + hour % 7,
                "pm2_5": 10 + hour % 5,
            }
            values[target] += target_shift if hour >= 24 * 13 - 6 else 0
            return {"temperature": values.pop("temperature"), "air_quality": values}

        data_dir = land(
            tmp_path / str(target_shift),
            weather_records=messages(make_hourly_readings("A", 13, make_measurements)),
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                model(spark, data_dir), "localtime", "predicted"
            )
        ]

    assert get_predictions(0) == pytest.approx(get_predictions(9))


def test_retail_models_do_not_leak_future_sales(spark, tmp_path):
    rng = random.Random(1)
    days = [f"2023-{rng.randint(1, 6)}-{rng.randint(1, 28)}" for _ in range(200)]
    days += ["2023-8-1"] * 9
    past_sales = [
        make_sale(n, customer_id=n % 40, product_id=n % 23, sale_date=day)
        for n, day in enumerate(days)
    ]
    future_sales = [
        make_sale(-n, customer_id=n, product_id=3, sale_date="2023-12-04")
        for n in range(1, 30)
    ]
    products = messages([{"product_id": n, "category": "A"} for n in range(23)])

    def get_predictions(subdir, sales):
        data_dir = land(
            tmp_path / subdir, sale_records=messages(sales), product_records=products
        )
        repeat_df = predict_repeat_purchase(spark, data_dir).selectExpr(
            "customer_id", "round(probability, 6)"
        )
        demand_df = forecast_category_demand(
            spark, data_dir, cutoff="2023-08-02"
        ).select("predicted")
        return (
            collect_sorted_rows(repeat_df),
            collect_sorted_rows(demand_df),
            collect_sorted_rows(recommend_products(spark, data_dir)),
        )

    assert get_predictions("without", past_sales) == get_predictions(
        "with", past_sales + future_sales
    )


def test_injected_station_faults_are_flagged(spark, tmp_path):
    rng = random.Random(2)

    def simulate_station(fault_fn):
        def make_measurements(hour):
            signal = 5 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.7)
            humidity = round(60 - 2 * signal + rng.gauss(0, 2))
            pressure = rng.randint(1010, 1014)
            return {
                "temperature": round(fault_fn(signal, hour)),
                "humidity": humidity,
                "pressure": pressure,
            }

        return make_measurements

    faults = {
        **{f"sound {n}": lambda signal, hour: signal for n in range(6)},
        "erratic": lambda signal, hour: signal + 60 * (hour % 9 == 0),
        "frozen": lambda signal, hour: 3,
        "offset": lambda signal, hour: signal + 30,
        "out_of_step": lambda signal, hour: -signal,
    }
    payloads = [
        payload
        for name, fault_fn in faults.items()
        for payload in make_hourly_readings(name, 6, simulate_station(fault_fn))
    ]
    stations_df = detect_faulty_stations(
        spark, land(tmp_path, weather_records=messages(payloads))
    )
    assert dict(collect_sorted_rows(stations_df, "name", "reasons")) == {
        name: [] if name.startswith("sound") else [name] for name in faults
    }


def test_fault_detection_handles_missing_values_sparse_readings_and_grid_boundaries(
    spark, tmp_path
):
    def simulate_station(lat, lon, temp_offset=0, **overrides):
        def make_measurements(hour):
            values = {
                "temperature": temp_offset + hour % 9,
                "humidity": 60 - hour % 7,
                "pressure": 1000,
            }
            return {"lat": lat, "lon": lon, **values, **overrides}

        return make_measurements

    stations = {
        **{f"sound {n}": simulate_station("9.99", "179.99") for n in range(3)},
        "over the edge": simulate_station("10.01", "-179.99", temp_offset=40),
        "dead and warm": simulate_station(
            "9.99", "179.99", temp_offset=40, humidity=None
        ),
        "dead": simulate_station("9.99", "179.99", pressure=None),
    }
    payloads = [
        payload
        for name, measurements_fn in stations.items()
        for payload in make_hourly_readings(name, 3, measurements_fn)
    ]
    payloads.append(
        reading("new", "2023-03-11 00:00", **simulate_station("50", "50")(0))
    )
    stations_df = detect_faulty_stations(
        spark, land(tmp_path, weather_records=messages(payloads))
    )
    assert collect_sorted_rows(stations_df, "name", "reasons", "faulty") == [
        ("dead", ["missing_pressure"], True),
        ("dead and warm", ["offset", "missing_humidity"], True),
        ("new", ["too_few_readings"], None),
        ("over the edge", ["offset"], True),
        *[(f"sound {n}", [], False) for n in range(3)],
    ]


def test_recommends_products_far_apart_in_long_purchase_histories(spark):
    long_histories = [
        (f"c{n}", item)
        for n in range(4)
        for item in ("first", *(f"{n}.{k}" for k in range(1100)), "last")
    ]
    other_sales = [(f"other{n}", f"popular{n % 3}") for n in range(60)]
    sales_df = spark.createDataFrame(
        pa.table(
            list(zip(*long_histories, *other_sales, ("new", "first"))),
            ["customer_id", "product_id"],
        )
    )
    assert collect_sorted_rows(
        recommend(sales_df, 1).where("customer_id = 'new'"), "product_id"
    ) == [("last",)]


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_minimal_training_data(spark, tmp_path, model):
    measurements = {
        "temperature": 1,
        "humidity": 1,
        "pressure": 1,
        "air_quality": {"pm10": "9"},
    }
    sales = [
        make_sale("a", sale_date="2023-06-30"),
        make_sale("b", customer_id="d", product_id=2, price=3),
    ]
    data_dir = land(
        tmp_path,
        weather_records=messages(
            [reading("A", f"2023-03-24 {hour}:00", **measurements) for hour in (10, 20)]
        ),
        sale_records=messages(sales),
        product_records=messages([{"product_id": 1, "category": "A"}]),
    )
    predictions = [row[-1] for row in model(spark, data_dir).collect()]
    assert predictions and all(
        value is not None and value == value for value in predictions
    )


def make_best_seller_sales(
    num_customers: int, num_niches: int
) -> list[tuple[str, str]]:
    """Generate sales in which each best seller co-occurs with many of the other products."""
    rng, sales = random.Random(5), []
    for customer_idx in range(num_customers):
        niche = rng.randrange(num_niches)
        purchase_probs = [0.9 if niche % step == 0 else 0.03 for step in (4, 5, 6)]
        items = [
            f"top{n}" for n, prob in enumerate(purchase_probs) if rng.random() < prob
        ]
        items += [f"p{niche}"] if customer_idx % 9 else []
        items += [f"p{(niche + 1) % num_niches}"] if customer_idx % 7 == 0 else []
        sales += [
            (f"c{customer_idx}", item)
            for item in items
            for _ in range(rng.choice([1, 1, 2]))
        ]
    return sales


def create_sales_df(spark, sales):
    return spark.createDataFrame(
        pa.table(list(zip(*sales)), ["customer_id", "product_id"])
    )


def rank_by_brute_force(sales, top_k: int) -> list[tuple]:
    histories = defaultdict(Counter)
    for customer, item in sales:
        histories[customer][item] += 1
    buyer_counts = Counter(item for history in histories.values() for item in history)
    pair_counts = Counter(
        pair for history in histories.values() for pair in permutations(history, 2)
    )

    def compute_gain(purchased, candidate):
        expected_count = (
            buyer_counts[purchased] * buyer_counts[candidate] / len(histories)
        )
        excess = pair_counts[purchased, candidate] - 1 - expected_count
        return (
            excess / buyer_counts[purchased]
            if excess >= 2 * math.sqrt(expected_count)
            else 0
        )

    def get_top_products(history):
        def score(candidate):
            gains = (
                compute_gain(item, candidate) * count / history.total()
                for item, count in history.items()
            )
            return round(buyer_counts[candidate] / len(histories) + sum(gains), 12)

        return sorted(
            buyer_counts.keys() - history.keys(), key=lambda item: (-score(item), item)
        )[:top_k]

    return sorted(
        (customer, rank, item)
        for customer, history in histories.items()
        for rank, item in enumerate(get_top_products(history), 1)
    )


def test_ranking_with_best_sellers_matches_brute_force(spark):
    sales = make_best_seller_sales(3000, 150) + [
        ("walk-in", f"p{n}") for n in range(40)
    ]
    sales += [("walk-in", "top0"), ("walk-in", "top2")]
    assert collect_sorted_rows(
        recommend(create_sales_df(spark, sales), 3)
    ) == rank_by_brute_force(sales, 3)


def test_best_seller_rules_do_not_fan_out_to_every_buyer(spark):
    """Joining best sellers' association rules to every buyer would produce over 3 million rows."""
    sales_df = create_sales_df(spark, make_best_seller_sales(30_000, 1500))
    with measure_shuffle_write(spark) as shuffle_metrics:
        recommend(sales_df, 3).count()
    assert shuffle_metrics["rows"] < 1_000_000


def test_pairs_and_candidates_are_shuffled_only_once(spark):
    rng = random.Random(7)
    sales = [
        (f"c{n}", f"p{item}")
        for n in range(2000)
        for item in rng.sample(range(2500), 20)
    ]
    pair_counts = Counter(
        pair
        for start in range(0, len(sales), 20)
        for pair in permutations([item for _, item in sales[start : start + 20]], 2)
    )
    buyer_counts = Counter(item for _, item in sales)
    expected_counts = {
        (a, b): buyer_counts[a] * buyer_counts[b] / 2000 for a, b in pair_counts
    }
    rules = [
        pair
        for pair, expected in expected_counts.items()
        if pair_counts[pair] - 1 - expected >= 2 * expected**0.5
    ]
    single_shuffle_rows = pair_counts.total() // 2 + sum(
        buyer_counts[item] for item, _ in rules
    )
    with measure_shuffle_write(spark) as shuffle_metrics:
        assert (
            len(collect_sorted_rows(recommend(create_sales_df(spark, sales), 3)))
            == 6000
        )
    assert shuffle_metrics["rows"] < 1.5 * single_shuffle_rows


def test_sharded_history_scoring_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("feedweir.models.recommend._ROWS_PER_LANE", 4)
    monkeypatch.setattr("feedweir.models.recommend._TASTES_PER_TEAM", 3)
    sales = make_best_seller_sales(1000, 60) + [("walk-in", f"p{n}") for n in range(50)]
    sales += [("walk-in", "top0")]
    assert collect_sorted_rows(
        recommend(create_sales_df(spark, sales), 3)
    ) == rank_by_brute_force(sales, 3)
