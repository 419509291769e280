"""Compare joins and ordered operators with brute force when a hot key holds a third of the rows."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from feedweir.cluster import configured
from feedweir.operators.joins import BROADCAST_SETTING, Lookup, join_lookups
from feedweir.operators.ordered import (
    as_of_join,
    collapse_runs,
    flag_duplicates,
    running_totals,
)
from feedweir.quality.delivery import find_offset_gaps
from tests.support import (
    make_message,
    get_physical_plan,
    create_records_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def make_skewed_keys(rng, count, cardinality):
    return [
        0 if rng.random() < 1 / 3 else rng.randrange(cardinality) for _ in range(count)
    ]


def get_max_partition_fraction(df) -> float:
    partition_ids_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("hash")
    )
    counts = [
        row[1]
        for row in partition_ids_df.groupBy("task")
        .agg(F.count("*"), F.max("hash"))
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    keys = [*make_skewed_keys(random.Random(1), 600, 40), *[None] * 200]
    facts_df = create_df(spark, key=keys, fact=[n % 3 for n in range(len(keys))])
    lookup_df = create_df(
        spark, key=[0, 0, None, *range(1, 30)], parent=list(range(32))
    )
    assert collect_sorted_rows(
        Lookup(lookup_df, "key").join(facts_df, how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_join_lookups_handles_small_and_large_tables(spark):
    facts_df = spark.range(900).selectExpr(
        "id", "id % 3 AS few", "IF(id % 3 = 0, 0, id) AS many"
    )
    small_df = spark.range(2).selectExpr("id AS few", "-id AS a")
    large_df = spark.range(800).selectExpr("id AS many", "-id AS b")
    with configured(spark, {BROADCAST_SETTING: "1000"}):
        lookups = [Lookup(large_df, "many"), Lookup(small_df, "few")]
    assert [lookup.is_small for lookup in lookups] == [False, True]
    expected_df = facts_df.join(large_df, "many", "left").join(small_df, "few", "left")
    assert collect_sorted_rows(
        join_lookups(facts_df, lookups, stored=True)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, hot):
    facts_df = spark.range(60_000).selectExpr(
        f"IF(id % 3 = 0, {hot}, id) AS key", "0 AS msg_partition", "id AS msg_offset"
    )
    joined_df = Lookup(
        spark.range(60_000).selectExpr("id AS key", "id AS parent"), "key"
    ).join(facts_df)
    assert get_max_partition_fraction(joined_df) < 0.25
    assert "Range (0, 60000" in get_physical_plan(joined_df), "the facts were copied"


def test_lookup_broadcast_depends_on_measured_size(spark):
    def get_join_plan(width):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('a', {width}) AS text")
        return get_physical_plan(Lookup(lookup_df, "id").join(spark.range(5)))

    with configured(spark, {BROADCAST_SETTING: "10000"}):
        assert "SortMergeJoin" not in get_join_plan(width=10)
        assert "SortMergeJoin" in get_join_plan(width=5000)


def test_flag_duplicates_skips_first_occurrence_and_avoids_skew(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 6 END AS value"
    )
    flagged_df = flag_duplicates(df, col("value"), "repeat", order=["id"])
    expected = [(n,) for n in range(1, 30_000) if n % 3 == 0 or n % 6 == 4]
    assert collect_sorted_rows(flagged_df.filter("repeat"), "id") == expected
    assert get_max_partition_fraction(flagged_df) < 0.25


def test_running_totals_are_exact_across_partitions(spark):
    amounts = [Decimal(n**9) / 100 for n in range(500)]
    df = create_df(spark, n=range(500), amount=amounts)
    totals_df = running_totals(
        df, [desc("n")], {"total": col("amount"), "place": lit(1)}
    )
    assert collect_sorted_rows(totals_df, "place", "total") == list(
        enumerate(accumulate(reversed(amounts)), 1)
    )


@pytest.mark.parametrize("change", [0.0, 0.02, 0.6])
def test_collapse_runs_merges_runs_across_partitions(spark, change):
    rng = random.Random(2)
    keys = sorted(make_skewed_keys(rng, 900, 25))
    states = [None]
    for _ in keys[1:]:
        states.append(rng.choice([None, 1, 2]) if rng.random() < change else states[-1])
    expected = []
    for key, row_indices in groupby(range(900), keys.__getitem__):
        runs = [list(run) for _, run in groupby(row_indices, states.__getitem__)]
        for run_no, run in enumerate(runs, 1):
            next_run_start = run[-1] + 1 if run_no < len(runs) else None
            expected.append(
                (key, run_no, states[run[0]], run[0], run[-1], next_run_start, len(run))
            )
    df = create_df(spark, key=keys, n=range(900), state=pa.array(states, pa.int32()))
    runs = collapse_runs(df, "key", ["n"], ["state"], {"rows": lit(True)})
    assert (
        collect_sorted_rows(
            runs, "key", "run_no", "state", "first.n", "last.n", "next.n", "rows"
        )
        == expected
    )


def test_as_of_join_looks_back_across_empty_buckets(spark):
    rng = random.Random(3)
    history = {
        (key, rng.randint(-200, 200)): rng.choice([None, 1, 2])
        for key in make_skewed_keys(rng, 80, 8)
    }
    probes = [
        *history,
        *[(key, rng.randint(-250, 400)) for key in make_skewed_keys(rng, 400, 10)],
    ]
    history_df = create_df(
        spark,
        key=[k for k, _ in history],
        at=[ts for _, ts in history],
        value=list(history.values()),
    )
    probes_df = create_df(
        spark,
        key=[k for k, _ in probes],
        at=[ts for _, ts in probes],
        n=range(len(probes)),
    )

    def get_value_as_of(key, ts):
        return history.get(
            max(
                (entry for entry in history if entry[0] == key and entry[1] <= ts),
                default=None,
            )
        )

    joined_df = as_of_join(probes_df, history_df, ["key"], "at", width=10)
    assert collect_sorted_rows(joined_df, "n", "value") == [
        (n, get_value_as_of(*probe)) for n, probe in enumerate(probes)
    ]


def test_finds_offset_gaps_within_and_between_blocks(spark):
    offsets = sorted(random.Random(4).sample(range(300), 200)) + [1000]
    records_df = create_records_df(
        spark, [make_message(n, None) for n in offsets]
    ).withColumn("feed", lit("f"))
    expected = [(a, b) for a, b in zip(offsets, offsets[1:]) if b - a > 1]
    gaps_df = find_offset_gaps(records_df, block_size=7)
    assert collect_sorted_rows(gaps_df, "after_offset", "before_offset") == expected
