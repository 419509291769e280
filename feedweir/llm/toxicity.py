"""Score texts for toxicity with a factorization machine over their hashed terms.

Pairwise interactions capture what additive weights cannot, such as a word that is harmless alone
but insulting alongside the name of a group. Terms are lowercased words with punctuation removed,
plus their prefixes, which act as stems so that the model generalizes to inflected forms.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    regexp_replace,
    xxhash64,
)

from feedweir.cluster import write_aside
from feedweir.llm.batches import (
    TokenizedTexts,
    as_bytes,
    hashes,
    map_slices,
    lookup_indices,
    run_starts,
)
from feedweir.llm.factorization import FactorizationMachine, fit_factorization_machine

THRESHOLD = 0.3

_STEM_LENGTHS = (4, 5, 6)
_TERM_BITS = 31
_TEXTS_PER_BATCH = 512
_PRIOR_EXAMPLES = 2
_MIN_EVIDENCE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 8_000,
    n_terms: int = 2048,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` from the full ``text``, joined on ``doc_id``.

    At most ``rows_per_class`` documents per class are sampled by hash, and the bias is corrected
    for the true class balance. Spark counts their terms and selects the ``n_terms`` most
    informative, plus the ``n_terms // 8`` most frequent, which may matter only in interactions.
    The factorization machine is then fitted on one bit per example and selected term.

    Null ids and labels are ignored, conflicting labels resolve to toxic, and duplicates count once.
    With fewer than two classes, the model predicts the smoothed toxic rate for every text.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = write_aside(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    examples = write_aside(_sample_examples(docs, doc_labels, rows_per_class))
    n_toxic, n_clean = _class_sizes(examples)
    if not (n_toxic and n_clean):
        prior = math.log((n_toxic + 0.1) / (n_clean + 0.9))
        return ToxicityModel(
            np.empty(0, int),
            FactorizationMachine(prior, np.empty(0), np.empty((0, rank))),
        )

    selected = _select_terms(examples, n_toxic, n_clean, n_terms)
    terms = selected["term"].to_numpy().astype(np.int64)

    def pack_features(term_lists: pa.Array) -> pa.Array:
        masks = (
            np.isin(terms, np.frombuffer(packed, "<i4"))
            for packed in as_bytes(term_lists)
        )
        return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())

    bits = map_slices(pack_features, col("terms"), "binary").alias("bits")
    table = (
        examples.select("toxic", bits)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("bits", "ascending")])
    )
    matrix = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    machine = fit_factorization_machine(
        matrix, table["toxic"].to_numpy(), selected["evidence"].to_numpy(), rank
    )

    toxic_downsampling, clean_downsampling = (
        max(size / rows_per_class, 1) for size in _class_sizes(doc_labels)
    )
    bias = machine.bias + math.log(toxic_downsampling / clean_downsampling)
    return ToxicityModel(terms, replace(machine, bias=bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` and a 0/1 ``predicted`` label computed over the full ``text``.

    The score depends only on the text; null or empty text is scored from the bias alone. All rows
    are preserved, including duplicates, and existing columns with these names are overwritten. No
    shuffle is needed.
    """
    scored = docs.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(_score_column(model) < threshold)


def _plain_text() -> Column:
    return regexp_replace("text", r"[^\p{L}\p{M}\p{N} ]+", " ")


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return the vocabulary's term hashes: one row for full words and one per stem length."""
    lowered = pc.utf8_lower(words.vocabulary)
    word_hashes = hashes(lowered)
    word_lengths = pc.utf8_length(lowered).to_numpy()
    rows = [word_hashes]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowered, 0, length).dictionary_encode()
        stem_hashes = ~hashes(stems.dictionary)[stems.indices.to_numpy()]
        rows.append(np.where(word_lengths > length, stem_hashes, word_hashes))
    return (np.stack(rows) >> np.uint64(64 - _TERM_BITS)).astype(np.int64)


def _pack_term_lists(texts: pa.Array) -> pa.Array:
    """Serialize each text's sorted, distinct term hashes as little-endian int32 bytes."""
    words = TokenizedTexts(texts)
    key_prefixes = np.arange(len(texts) + 1) << _TERM_BITS
    keys = np.sort(
        _hash_terms(words)[:, words.codes] | key_prefixes[:-1].repeat(words.counts),
        axis=None,
    )
    keys = keys[run_starts(keys)]
    term_lists = np.split(
        (keys % 2**_TERM_BITS).astype("<i4"), np.searchsorted(keys, key_prefixes[1:-1])
    )
    return pa.array([terms.tobytes() for terms in term_lists], pa.binary())


def _score_column(model: ToxicityModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        words, scores = TokenizedTexts(texts), []
        terms = _hash_terms(words)
        feature_idx = lookup_indices(model.terms, terms.ravel()).reshape(terms.shape)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            offsets = words.offsets[start : start + _TEXTS_PER_BATCH + 1]
            row_idx = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
            # Out-of-vocabulary terms map to index -1, an extra column dropped before scoring.
            features = np.zeros((len(offsets) - 1, len(model.terms) + 1), bool)
            features[row_idx, feature_idx[:, words.codes[offsets[0] : offsets[-1]]]] = (
                True
            )
            scores.append(model.machine.probabilities(features[:, :-1].astype(float)))
        return pa.array(np.concatenate(scores))

    return map_slices(score_texts, _plain_text(), "double")


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first())


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample documents per class and return distinct (label, terms) rows, at most one per id."""
    shuffled = [
        doc_labels.filter(col("toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (True, False)
    ]
    sampled_labels = (
        shuffled[0].limit(rows_per_class).union(shuffled[1].limit(rows_per_class))
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    doc_terms = texts.select(
        "doc_id",
        "toxic",
        map_slices(_pack_term_lists, _plain_text(), "binary").alias("terms"),
    )
    return (
        doc_terms.groupBy("doc_id", "toxic")
        .agg(F.min("terms").alias("terms"))
        .drop("doc_id")
        .distinct()
    )


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, n_terms: int
) -> pa.Table:
    """Select the most informative and most frequent terms, and compute their ``evidence``.

    Informativeness is the log-likelihood of the labels given only the term's presence or absence.
    ``evidence`` is the smoothed log odds ratio, floored at 0, plus ``_MIN_EVIDENCE``.
    """

    def unpack_terms(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(packed, "<i4") for packed in as_bytes(term_lists)],
            pa.list_(pa.int32()),
        )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        parts = [n * log(greatest(n, lit(1))) for n in (n_pos, n_neg, n_pos + n_neg)]
        return parts[0] + parts[1] - parts[2]

    term = explode(map_slices(unpack_terms, col("terms"), "array<int>")).alias("term")
    counts = examples.select("toxic", term).groupBy("term")
    counts = counts.agg(
        expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean")
    )
    counts = write_aside(counts.filter("toxic + clean > 1"))

    n_pos = col("toxic")
    n_neg = col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    term_score = log_likelihood(n_pos, n_neg) + log_likelihood(
        n_toxic - n_pos, n_clean - n_neg
    )
    selected = counts.orderBy(term_score.desc(), "term").limit(n_terms)
    selected = selected.union(
        counts.orderBy((n_pos + n_neg).desc(), "term").limit(n_terms // 8)
    )
    odds_ratio = (n_pos / toxic_rate + _PRIOR_EXAMPLES) / (
        n_neg / (1 - toxic_rate) + _PRIOR_EXAMPLES
    )
    evidence = greatest(log(odds_ratio), lit(0)) + _MIN_EVIDENCE
    return (
        selected.select("term", evidence.alias("evidence"))
        .distinct()
        .toArrow()
        .sort_by("term")
    )
