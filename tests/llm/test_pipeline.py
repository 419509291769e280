import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    make_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
CLEAN_DOC_IDS = range(200)


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs = with_conflicting_columns(
        make_documents(spark, rows), "id", "score", "size", "key", "kept"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    original_write = corpus_pipeline.write_aside

    def write_and_record(df):
        results.append(original_write(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "write_aside", write_and_record)
    return results


def test_each_stage_removes_expected_documents_despite_executor_loss(
    spark, tmp_path, stage_results, losing_work
):
    clean_texts = {n: make_prose(n) for n in CLEAN_DOC_IDS}
    low_quality = {
        300: None,
        301: "too short",
        302: make_prose(302).replace(" ", "### "),
    }
    # The insult is made up for the test.
    toxic = {n: f"{make_prose(n)} You zorb!" for n in range(400, 440)}
    duplicates = {500: clean_texts[0], 501: clean_texts[1] + " and more"}
    all_texts = clean_texts | low_quality | toxic | duplicates
    rows = [(n, text, "en", ["a", "b", None][n % 3]) for n, text in all_texts.items()]
    labels = [(n, int(n in toxic)) for n in all_texts if n % 5]
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))

    high_quality_ids, non_toxic_ids, deduplicated_ids, mixed_ids, _ = (
        [n for (n,) in collect_sorted_rows(df, "doc_id")] for df in stage_results
    )
    assert (high_quality_ids, non_toxic_ids, deduplicated_ids) == (
        [*CLEAN_DOC_IDS, *toxic, *duplicates],
        [*CLEAN_DOC_IDS, *duplicates],
        [*CLEAN_DOC_IDS],
    )
    assert [
        sum(n % 3 == source for n in mixed_ids) for source in range(3)
    ] == pytest.approx([33, 67, 100], abs=2)
    assert len({tuple(df.columns) for df in stage_results[:-1]}) == 1
    digests = [
        (n, hashlib.sha256(clean_texts[n].encode()).hexdigest()) for n in mixed_ids
    ]
    assert collect_sorted_rows(tokens_df, "doc_id", "decoded_sha256") == digests


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
