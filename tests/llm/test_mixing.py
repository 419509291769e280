from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedweir.llm.mixing import (
    SourceMixer,
    cyclic_weights,
    document_sizes,
    mix_sources,
    named_weights,
)
from feedweir.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, as_if_large
):
    counts = {"B": 3000, "a": 1100, "b": 100, "é": 2800, None: 3000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes_df = document_sizes(
        make_documents(spark, [(n, "w", "en", s) for n, s in enumerate(sources)])
    )
    mixer = SourceMixer(sizes_df, cyclic_weights((1, 2, 3)), budget=1.2)
    # "b" exceeds its cap immediately; "a" only does so after receiving its share of that excess.
    targets = {"B": 2100, "a": 3300, "b": 300, "é": 2100, None: 4200}
    targets_df = mixer.with_targets(sizes_df).select("source", "target").distinct()
    assert dict(targets_df.collect()) == pytest.approx(targets)

    copy_counts = Counter(collect_sorted_rows(mixer.emit(sizes_df), "doc_id"))
    assert copy_counts == Counter(
        collect_sorted_rows(mixer.emit(sizes_df.repartition(5)), "doc_id")
    )
    for source, target in targets.items():
        source_copies = [
            copy_counts[n,]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert set(source_copies) <= {
            target // len(source_copies),
            -(-target // len(source_copies)),
        }
        assert sum(source_copies) == pytest.approx(target, rel=0.005)


def test_document_sizes_count_words_without_truncation(spark):
    sizes_df = document_sizes(
        make_numbered_documents(spark, [*EDGE_CASE_TEXTS, "w " * 500_000])
    )
    assert [size for _, size in collect_sorted_rows(sizes_df, "doc_id", "size")] == [
        0,
        0,
        0,
        1,
        4,
        80,
        500_000,
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, "a b", "en", "kept"),
        (1, "a b", "en", "kept"),
        (None, None, None, "kept"),
    ]
    rows += [(2, "", "en", "wordless"), (3, "c d e f", "en", "")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "key", "rate", "seed", "size"
    )
    mixed_df = mix_sources(docs, named_weights({"kept": 1, "wordless": 1}))
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "rate")
        == [(None, "extra")] * 2 + [(1, "extra")] * 4
    )
    assert mix_sources(docs.limit(0), cyclic_weights((1, 2))).collect() == []


def test_each_source_is_close_to_its_target_on_sample_data(spark, data_root):
    by_source = source_mix(spark, str(data_root / "sf0.01")).groupBy(
        "source", "source_size", "target"
    )
    sources = by_source.agg(
        F.sum("size"), F.sum("taken"), F.max(expr("taken - 3 * size"))
    ).collect()
    assert sum(s.target for s in sources) == pytest.approx(
        sum(s.source_size for s in sources)
    )
    for _, source_size, target, size, sampled_size, max_excess in sources:
        assert size == source_size and max_excess <= 0
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_report_counts_each_duplicate_and_null_id_row_once(spark, tmp_path):
    rows = [(1, "a b", "en", "x"), (1, "a b", "en", "x"), (None, "c d e", "en", "x")]
    rows += [(2, None, None, "x")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = source_mix(spark, str(tmp_path))
    expected = [(None, 3, 3, 7.0), (1, 4, 4, 7.0), (2, 0, 0, 7.0)]
    assert (
        collect_sorted_rows(report_df, "doc_id", "size", "taken", "target") == expected
    )
