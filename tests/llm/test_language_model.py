import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from feedweir.llm.corpus import read_table
from feedweir.llm.language_model import (
    TreeSettings,
    fit_language_model,
    score_documents,
)
from feedweir.llm.plain_sql import UNIGRAM_SCORES_SQL
from feedweir.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_duckdb,
    make_numbered_documents,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_df_equal, collect_sorted_rows

END = b" "


class ReferenceContextTree:
    """In-memory reference implementation of the model that stores counts for every context."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }
        frequent_contexts = [
            c for c, total in self.totals.items() if c and total >= settings.least_count
        ]
        selected_contexts = [
            c
            for c in frequent_contexts
            if self.divergence(c) >= settings.least_divergence
        ]
        self.states = {
            (),
            *(c[start:] for c in selected_contexts for start in range(len(c))),
        }

    def steps(self, text):
        tokens = (END, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(0, n - self.settings.depth) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, context, token, held_out_count=0):
        token_counts = self.after[context]
        total = self.totals[context]
        count = token_counts[token] - held_out_count
        if not context:
            return (count + 1) / (total + len(token_counts) + 1)
        discount = self.settings.discount
        strength = self.settings.strength
        backoff_mass = strength + discount * (
            len(token_counts) - held_out_count * (count == 0)
        )
        mass = max(count - discount, 0) + backoff_mass * self.chance(
            context[1:], token, held_out_count
        )
        return mass / (total - held_out_count + strength)

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def state(self, history):
        return history if history in self.states else self.state(history[1:])

    def score(self, text):
        return sum(
            math.log10(self.chance(self.state(h), token))
            for h, token in self.steps(text)
        )


def patterned(seed):
    """Mix random words with phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = ["Red of the sea", "blue of the sky", *make_words(seed, 3)]
    return " ".join(rng.choices(phrases, k=rng.randrange(40)))


@pytest.mark.parametrize(
    "hot_load, frequent_share", [(0.002, 2e-7), (0.025, 5e-3), (9, 5e-4)]
)
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, hot_load, frequent_share
):
    monkeypatch.setattr("feedweir.llm.language_model._HOT_LOAD", hot_load)
    monkeypatch.setattr("feedweir.llm.language_model._FREQUENT_SHARE", frequent_share)
    monkeypatch.setattr("feedweir.llm.language_model._COMMON_SHARE", 0.01)
    monkeypatch.setattr("feedweir.llm.language_model._CHUNK_BYTES", 8000)
    monkeypatch.setattr("feedweir.llm.parcels._RECORDS_AT_ONCE", 200)
    settings = replace(TreeSettings(), shard_tokens=4000)
    train_texts = [*map(patterned, range(400)), *EDGE_CASE_TEXTS]
    eval_texts = [
        *map(patterned, range(390, 420)),
        *EDGE_CASE_TEXTS,
        "red of the sky",
        "RED of the sea",
    ]
    reference = ReferenceContextTree(train_texts, settings)
    model = fit_language_model(make_numbered_documents(spark, train_texts), settings)

    scores = [
        s
        for _, s in collect_sorted_rows(
            score_documents(make_numbered_documents(spark, eval_texts), model),
            "doc_id",
            "score",
        )
    ]
    assert scores == pytest.approx(
        [reference.score(text) for text in eval_texts], abs=1e-6
    )
    frequent_context_counts = [
        total for total in reference.totals.values() if total >= settings.least_count
    ]
    assert model.count_states() == len(reference.states) < len(frequent_context_counts)
    assert scores[-1] > scores[-2] + 1
    for state in sorted(reference.states)[::7]:
        assert sum(
            reference.chance(state, t) for t in [*reference.after[()], b"?"]
        ) == pytest.approx(1)


def test_rare_context_is_not_pruned_in_large_corpus(spark):
    phrases = ["red of the sea", "blue of the sky"]
    train_texts = [*phrases * 8, *["of the " * 1000] * 300]
    reference = ReferenceContextTree(train_texts, TreeSettings())
    model = fit_language_model(make_numbered_documents(spark, train_texts))
    eval_texts = [*phrases, "red of the sky"]
    scores = collect_sorted_rows(
        score_documents(make_numbered_documents(spark, eval_texts), model),
        "doc_id",
        "score",
    )
    assert [s for _, s in scores] == pytest.approx(
        [*map(reference.score, eval_texts)], abs=1e-6
    )
    assert (b"red", b"of", b"the") in reference.states


def test_scores_edge_case_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, "hot pair " * 400_000)]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "id", "score")
    scores_df = score_documents(
        docs_df, fit_language_model(docs_df.filter("doc_id = 2"))
    )
    assert collect_sorted_rows(scores_df, *scores_df.columns[:4]) == [
        (None, 1, 1, 800_001),
        (1, 6, 2, 800_001),
        (2, 800_001, 800_001, 800_001),
    ]


def test_handles_empty_input(spark):
    model = fit_language_model(make_numbered_documents(spark, []))
    assert collect_sorted_rows(
        score_documents(make_numbered_documents(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(make_numbered_documents(spark, []), model).collect() == []


def test_sample_unigram_baseline_matches_sql_and_tree_outperforms_it_on_held_out_data(
    spark, corpus_dir
):
    scores_df = language_model_scores(spark, corpus_dir).cache()
    docs_df = read_table(spark, corpus_dir, "documents")
    expected = run_duckdb(
        UNIGRAM_SCORES_SQL,
        documents=docs_df,
        folds=scores_df.select("doc_id", "held_out"),
    )
    assert_df_equal(scores_df.drop("held_out", "score"), expected)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )
    scores_df.unpersist()
