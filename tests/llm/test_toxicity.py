import random

import pyarrow as pa
import pytest

from feedweir.llm.corpus import read_table
from feedweir.llm.queries import toxicity_scores
from feedweir.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    make_numbered_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Made-up words: each epithet is toxic when paired with one group and harmless with the other.
EPITHETS = ("zorb", "quix")
GROUPS = ("Blues", "Greens")


def example(seed):
    epithet_index, group_index = random.Random(seed).choices((0, 1), k=2)
    return (
        f"{make_prose(f'text{seed}', 30)} {GROUPS[group_index]}, {EPITHETS[epithet_index]}!",
        int(epithet_index == group_index),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(3000)))
    docs = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (-1, None)]
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (1, None), (None, 1), (-1, 0), (-2, 1)],
    )
    return fit_toxicity(
        with_conflicting_columns(docs, "toxic", "terms"),
        labels_df,
        rows_per_class=1000,
        n_terms=256,
    )


def test_learns_non_additive_feature_interaction(spark, model):
    texts, labels = zip(*map(example, range(5000, 5300)))
    predictions = collect_sorted_rows(
        score_toxicity(make_numbered_documents(spark, texts), model),
        "doc_id",
        "predicted",
    )
    assert sum(labels[doc_id] == predicted for doc_id, predicted in predictions) >= 297


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    insult, filler = "BLUES zorb", "filler " * 500_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, filler, filler + insult, insult]),
        (8, insult),
        (None, insult),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score", "predicted")
    scores = [row.score for row in score_toxicity(docs, model).drop("text").collect()]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[7:] == pytest.approx([scores[8]] * 4) and scores[8] > 0.8
    non_toxic_df = drop_toxic(docs, model, threshold=0.8)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == sum(
        score < 0.8 for score in scores
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs = make_numbered_documents(spark, ["a b", None])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(scored_df, "predicted") == [(0,), (0,)]


def test_precision_and_recall_on_held_out_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    precision, recall = (
        held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .selectExpr(
            "sum(predicted * toxic) / sum(predicted)",
            "sum(predicted * toxic) / sum(toxic)",
        )
        .first()
    )
    assert precision > 0.9 and recall > 0.85
