import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, inline

from feedweir.llm.corpus import read_table
from feedweir.llm.plain_sql import TEXT_STATISTICS_SQL
from feedweir.llm.quality import evaluate_quality, filter_by_quality, text_statistics
from feedweir.llm.queries import quality_verdicts
from feedweir.llm.robust import chi_square_quantile, mcd_estimates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_duckdb,
    make_df,
    make_numbered_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_df_equal, get_physical_plan, collect_sorted_rows


def test_text_statistics_match_reference_sql_for_edge_case_and_long_texts(spark):
    rng, fragments = random.Random(5), [
        "a",
        "a",
        "b",
        "a\x01",
        "1",
        "#|",
        "🙂",
        *"   \n\n\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    docs = make_numbered_documents(
        spark, [*EDGE_CASE_TEXTS, *texts, "x x x x", make_prose(1, 40_000) * 3]
    )
    stats_df = docs.select("doc_id", inline(array(text_statistics(col("text")))))
    expected = run_duckdb(TEXT_STATISTICS_SQL, documents=docs).drop_columns(
        "base_failed"
    )
    assert_df_equal(stats_df.select(expected.column_names), expected)
    assert "Python" not in get_physical_plan(stats_df)


def test_mcd_estimates_are_robust_to_one_third_outliers(spark, as_if_large):
    rng = np.random.default_rng(6)
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    inliers = rng.multivariate_normal([10, -20], covariance, 4000)
    contaminated = np.concatenate([inliers, rng.normal([-100, 150], 5, (2000, 2))])
    rows = [(1, x) for x in contaminated.tolist()] + [(2, [3.0, 4.0])] * 10
    points_df = make_df(
        spark, pa.schema({"scope": pa.int64(), "x": pa.list_(pa.float64())}), rows
    )
    contaminated_fit, constant_fit = collect_sorted_rows(
        mcd_estimates(points_df, dims=2).rows
    )
    assert contaminated_fit[2] == pytest.approx([10, -20], abs=1.5)
    assert np.linalg.inv(np.reshape(contaminated_fit[3], (2, 2))) == pytest.approx(
        covariance, rel=0.15
    )
    assert constant_fit[1:] == (10, [3, 4], [1, 0, 0, 1])


def test_chi_square_quantiles():
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-3)


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_tabular_text(seed):
        return make_prose(seed).replace(" ", " | ")

    good_rows = [(n, make_prose(n), "en", "news") for n in range(100)]
    good_rows += [(n, make_tabular_text(n), "en", "tables") for n in range(100, 160)]
    good_rows += [
        (200, make_prose(200, 30_000), "en", "news"),
        *[(201, make_prose(201), None, None)] * 2,
    ]
    good_rows += [(None, make_prose(202), "en", "news")]
    bad_rows = [
        (300, make_tabular_text(300), "en", "news"),
        (301, make_prose(301).upper(), "en", "news"),
    ]
    bad_rows += [
        (302, make_tabular_text(302), "xx", "tiny"),
        (None, make_tabular_text(303), "en", "news"),
    ]
    bad_rows += [(0, text, "en", "news") for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_documents(spark, good_rows + bad_rows),
        "id",
        "content",
        "x",
        "kept",
        "n_words",
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        make_documents(spark, good_rows), "doc_id", "text"
    )


def test_rejects_repeated_lines_unless_typical_for_the_source(spark):
    # Synthetic text: twelve lines of prose, padded with copies of a short line.
    def make_padded_text(seed, line, repeats):
        return make_prose(seed) + f"\n{line}" * repeats

    good_rows = [(n, make_prose(n), "en", "news") for n in range(100)]
    good_rows += [(100, make_padded_text(100, "kalomi", 4), "en", "news")]
    good_rows += [
        (n, make_padded_text(n, "kalomi", 12 + n % 9), "en", "songs")
        for n in range(200, 260)
    ]
    bad_rows = [(300, make_padded_text(300, "kalomi", 16), "en", "news")]
    bad_rows += [(301, make_padded_text(301, "kalomi nerusa", 32), "en", "news")]
    results = collect_sorted_rows(
        evaluate_quality(make_documents(spark, good_rows + bad_rows)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert results == [
        (row[0], False, row in good_rows) for row in good_rows + bad_rows
    ]


def test_handles_null_text_and_empty_input(spark):
    assert collect_sorted_rows(
        evaluate_quality(make_numbered_documents(spark, [None])), "kept", "distance"
    ) == [(False, None)]
    assert evaluate_quality(make_numbered_documents(spark, [])).collect() == []


def test_verdicts_match_quality_labels_and_base_rules_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir)
    expected = run_duckdb(
        TEXT_STATISTICS_SQL, documents=read_table(spark, data_dir, "documents")
    )
    assert_df_equal(verdicts_df.drop("kept", "distance"), expected)
    labelled_df = verdicts_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert labelled_df.filter("kept <> (quality = 1 AND NOT base_failed)").isEmpty()
