"""Score documents with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Contexts and counts are unbounded, so the model grows with the corpus and is stored in sharded
tables. Hot contexts (those too frequent for one shard) and their most common predictions are
broadcast to every task. This affects where a token is processed, but never the model itself.

A prediction has two components. The one for the longest hot context comes from the broadcast cache,
falling back to a shard of the hot counts. The one for all longer contexts comes from the shard that
holds their subtree.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedweir.cluster import configured, shuffle_partitions, write_aside
from feedweir.llm.batches import (
    broadcast,
    factorize,
    lookup_indices,
    run_starts,
    segment_sums,
    slice_by_bytes,
)
from feedweir.llm.corpus import fill_null_id, restore_null_id
from feedweir.llm.parcels import (
    PARCEL_SCHEMA,
    Columns,
    CompactRecordKind,
    RecordKind,
    partition_by_shard,
    concat_records,
    unpack_records,
)
from feedweir.llm.suffix_tree import (
    ROOT,
    ContextTree,
    Counts,
    StateFilter,
    Subtrees,
    Tokens,
    grow_subtrees,
)

Batches = Iterator[pa.RecordBatch]

# Record layouts, in order: (symbol, hot state, count), (context, symbol, count),
# (hot state with a subtree), (context).
_COUNTS = CompactRecordKind(0, "u8", "i8", "i8")
_SUBTREES = CompactRecordKind(1, "u8", "u8", "i8")
_ANCHORS = RecordKind(2, "i8")
_CONTEXTS = RecordKind(3, "u8")
# Record layouts: (document ID, symbol, hot state, subtree prediction), (document ID, *_SUM_COLUMNS).
_LOOKUP_REQUESTS = CompactRecordKind(4, "i8", "u8", "i8", "f8", "f8")
_PARTIAL_SCORES = CompactRecordKind(5, "i8", "i8", "i8", "i8", "i8")
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

_CHUNK_BYTES = 4 * 1024 * 1024
# A context is hot if it reaches both this fraction of a shard's tokens and _HOT_SHARE of all tokens.
_HOT_LOAD = 0.25
_HOT_SHARE = 2e-5
# Tokens with at least this frequency are encoded as small integers, and their counts are broadcast.
_FREQUENT_SHARE = 2e-7
# Predictions covering at least this fraction of the training tokens are broadcast. There are at most
# 1 / _COMMON_SHARE of them per depth.
_COMMON_SHARE = 2e-6
# Log probabilities are summed in fixed point so that the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-32
# Each fitting step materializes its result, so Spark can clean up its shuffle files immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TreeSettings:
    """Settings for selecting, smoothing and sharding the states of the suffix tree.

    To become a state, a context of up to ``depth`` tokens must occur at least ``least_count``
    times, regardless of corpus size. Its divergence from its suffix, multiplied by its count, must
    also reach ``least_divergence`` nats. Divergence uses a leave-one-out estimate, since the plug-in
    estimate is inflated for rare contexts. ``discount`` and ``strength`` control smoothing. Each
    shard handles about ``shard_tokens`` tokens.
    """

    depth: int = 3
    least_count: int = 8
    least_divergence: float = 2.0
    discount: float = 0.85
    strength: float = 20.0
    shard_tokens: int = 2_000_000


@dataclass(frozen=True)
class HotModel:
    """The hot contexts and their counts table, stored in the shared folder with one row per shard."""

    tree: ContextTree
    counts: DataFrame
    shards: int
    depth: int


@dataclass(frozen=True)
class LanguageModel(HotModel):
    """A fitted suffix tree: the hot model plus a table of all other states, one row per shard."""

    subtrees: DataFrame

    def count_states(self) -> int:
        """Return the number of retained contexts, including the root."""

        def count_contexts(batches: Batches) -> Batches:
            for _, (contexts, _, _) in unpack_records(batches, _SUBTREES):
                yield pa.record_batch({"states": [len(run_starts(contexts))]})

        n_subtree_states = (
            self.subtrees.mapInArrow(count_contexts, "states bigint")
            .agg(F.sum("states"))
            .first()[0]
        )
        return int(self.tree.retained.sum()) + (n_subtree_states or 0)


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a language model on the full ``text`` of every row, including duplicate rows.

    Null text is treated as empty. With no training text, the vocabulary contains only the unknown
    token, which has probability 1.
    """
    texts = docs.select("text")
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        tree, n_shards = _build_hot_tree(texts, settings)
        n_tokens = int(tree.totals[ROOT])
        hot_model = HotModel(
            tree, _count(texts, tree, n_shards), n_shards, settings.depth
        )

        tree.totals, tree.types = _sum_by_state(
            hot_model, _token_and_type_counts, "totals", "types"
        ).astype(np.int64)
        tree.totals[ROOT] = n_tokens
        tree.types[ROOT] += len(tree.frequent)
        (divergences,) = _sum_by_state(hot_model, _divergences, "divergence")
        subtree_records = _build_sharded_subtrees(texts, hot_model, settings)

    should_retain = (tree.totals >= settings.least_count) & (
        divergences >= settings.least_divergence
    )
    anchors = (
        subtree_records.filter(col("kind") == _ANCHORS.number).toArrow().to_batches()
    )
    for _, (states,) in unpack_records(anchors, _ANCHORS):
        should_retain[states] = True
    tree.retain(should_retain)
    subtrees = subtree_records.filter(col("kind") == _SUBTREES.number)
    return LanguageModel(tree, hot_model.counts, n_shards, settings.depth, subtrees)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents with the language model, returning one row per ``doc_id``.

    Each row has ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    ``score`` is the log10 probability of the full text, with each token conditioned on its longest
    retained context. ``base_score`` uses only the root, a unigram model with add-one smoothing. A
    null or empty text has a single end-of-text token. Rows that share an ID, including a null ID,
    are summed as parts of one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    n_shards = model.shards
    depth = model.depth
    cache_bc = broadcast(spark, _build_prediction_cache(model, left_out=0))
    state_filter_bc = broadcast(spark, _build_state_filter(model))
    # Record layout: (document ID, symbol, hot state, *history).
    position_kind = CompactRecordKind(6, "i8", "u8", "i8", *["u8"] * depth)

    def tokenize_and_route(batches: Batches) -> Batches:
        tree = cache_bc.value.tree
        base_log_probs = np.append(0, _fixed_point_log10(tree.base(tree.overall[1:])))
        for chunk in _split_batches(batches):
            doc_ids, tokens = chunk["id"].to_numpy(), Tokens(chunk["text"])
            symbols = tree.symbols(tokens)
            states = tree.states(tokens)
            history = tokens.history(symbols, np.arange(len(symbols)), depth)
            state_filter_bc.value.trim(history, tree.depths[states])
            keys = tree.subtrees(states, history)
            log_probs = np.zeros(len(symbols), np.int64)

            hot_indices = np.flatnonzero(keys == 0)
            cached_probs = cache_bc.value.predict(
                symbols[hot_indices], states[hot_indices]
            )
            cache_hits = hot_indices[cached_probs > 0]
            cache_misses = hot_indices[cached_probs == 0]
            log_probs[cache_hits] = _fixed_point_log10(cached_probs[cached_probs > 0])
            is_frequent = tree.is_frequent(symbols)
            metrics = (is_frequent, base_log_probs[symbols * is_frequent], log_probs)
            sums = [segment_sums(metric, tokens.offsets) for metric in metrics]
            yield _PARTIAL_SCORES.send(doc_ids, n_shards, doc_ids, tokens.counts, *sums)

            keys[cache_misses] = tree.shard_keys(
                symbols[cache_misses], states[cache_misses]
            )
            pending_indices = np.delete(np.arange(len(keys)), cache_hits)
            columns = (doc_ids.repeat(tokens.counts), symbols, states, *history)
            yield position_kind.send(
                keys[pending_indices],
                n_shards,
                *[column[pending_indices] for column in columns],
            )

    def look_up_subtrees(batches: Batches) -> Batches:
        subtrees = Subtrees(cache_bc.value.tree, *_SUBTREES.empty())
        for kind, columns in unpack_records(
            batches, _SUBTREES, _PARTIAL_SCORES, position_kind
        ):
            if kind is _SUBTREES:
                subtrees = Subtrees(cache_bc.value.tree, *columns)
            elif kind is _PARTIAL_SCORES:
                yield _PARTIAL_SCORES.send(columns[0], n_shards, *columns)
            else:
                yield from _emit_lookup_requests(
                    cache_bc.value, subtrees, columns, n_shards
                )

    def look_up_hot_counts(batches: Batches) -> Batches:
        tree = cache_bc.value.tree
        counts = Counts(tree, *_COUNTS.empty())
        for kind, columns in unpack_records(
            batches, _COUNTS, _LOOKUP_REQUESTS, _PARTIAL_SCORES
        ):
            if kind is _COUNTS:
                counts = Counts(tree, *columns)
                continue
            partials = _sum_partials(
                _resolve_lookup_requests(tree, counts, columns)
                if kind is _LOOKUP_REQUESTS
                else columns
            )
            yield _PARTIAL_SCORES.send(partials[0], n_shards, *partials)

    def aggregate_scores(batches: Batches) -> Batches:
        totals = _PARTIAL_SCORES.empty()
        for _, columns in unpack_records(batches, _PARTIAL_SCORES):
            totals = _sum_partials(concat_records([totals, columns]))
        yield pa.record_batch(totals, ["id", *_SUM_COLUMNS])

    token_records = docs.select(fill_null_id().alias("id"), "text").mapInArrow(
        tokenize_and_route, PARCEL_SCHEMA
    )
    subtree_results = partition_by_shard(
        token_records.unionByName(model.subtrees), n_shards
    ).mapInArrow(look_up_subtrees, PARCEL_SCHEMA)
    partial_scores = partition_by_shard(
        subtree_results.unionByName(model.counts), n_shards
    ).mapInArrow(look_up_hot_counts, PARCEL_SCHEMA)
    schema = ", ".join(f"{name} bigint" for name in ("id", *_SUM_COLUMNS))
    return (
        partition_by_shard(partial_scores, n_shards)
        .mapInArrow(aggregate_scores, schema)
        .select(
            restore_null_id("id").alias("doc_id"),
            "n_tokens",
            "n_known",
            lit(int(model.tree.totals[ROOT])).cast("bigint").alias("train_tokens"),
            (col("base_score") * _FIXED_POINT_UNIT).alias("base_score"),
            (col("score") * _FIXED_POINT_UNIT).alias("score"),
        )
    )


class _PredictionCache:
    """Cache of the hot ``tree``'s most common predictions and frequent-token root probabilities."""

    def __init__(
        self,
        tree: ContextTree,
        left_out: int,
        keys: np.ndarray,
        probabilities: np.ndarray,
    ):
        self.tree, self._left_out = tree, left_out
        self._keys = keys
        self._probabilities = np.append(probabilities, 0)

    def predict(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return each symbol's probability in its state's longest retained suffix (0 on a miss)."""
        tree = self.tree
        is_frequent = self.tree.is_frequent(symbols)
        probabilities = (
            tree.base(tree.overall[symbols * is_frequent] - self._left_out)
            * is_frequent
        )
        states = tree.retained_suffixes(states)
        non_root_indices = np.flatnonzero(is_frequent & (states != ROOT))
        cache_indices = lookup_indices(
            self._keys, _keys(tree, symbols[non_root_indices], states[non_root_indices])
        )
        probabilities[non_root_indices] = self._probabilities[cache_indices]
        return probabilities


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _CHUNK_BYTES)
    )


def _build_hot_tree(
    texts: DataFrame, settings: TreeSettings
) -> tuple[ContextTree, int]:
    """Find hot contexts and frequent tokens in one pass, and return their tree and the shard count.

    Unigrams are counted exactly. A chunk emits a longer context only if its local frequency reaches
    ``_HOT_SHARE / 2``, so a total is undercounted by less than that fraction of the corpus. Lowering
    the threshold by this margin keeps every hot context and admits at most ``2 / _HOT_SHARE``
    contexts per depth.
    """
    depth = settings.depth
    error_margin = _HOT_SHARE / 2

    def count_frequent_contexts(batches: Batches) -> Batches:
        for chunk in _split_batches(batches):
            yield from Tokens(chunk["text"]).frequent_contexts(depth, error_margin)

    partial_counts = texts.mapInArrow(
        count_frequent_contexts, "depth int, context bigint, suffix bigint, seen bigint"
    )
    context_counts = write_aside(
        partial_counts.groupBy("depth", "context", "suffix").agg(
            F.sum("seen").alias("seen")
        )
    )
    n_tokens = context_counts.filter("depth = 0").agg(F.sum("seen")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(n_tokens / settings.shard_tokens),
    )
    min_hot_count = (max(_HOT_LOAD / n_shards, _HOT_SHARE) - error_margin) * n_tokens
    hot_contexts = context_counts.filter(
        (col("seen") >= min_hot_count) & (col("depth") <= depth)
    )
    frequent_tokens = context_counts.filter(
        (col("seen") >= _FREQUENT_SHARE * n_tokens) & (col("depth") == 1)
    )
    frequent_tokens = frequent_tokens.select("context", "seen")
    tree = ContextTree(
        hot_contexts.toArrow(),
        frequent_tokens.toArrow(),
        settings.discount,
        settings.strength,
    )
    tree.totals[ROOT] = n_tokens
    return tree, n_shards


def _count(texts: DataFrame, hot_tree: ContextTree, n_shards: int) -> DataFrame:
    """Count (symbol, hot state) pairs not already counted in the tree, pre-aggregating per chunk."""
    tree_bc = broadcast(texts.sparkSession, hot_tree)

    def emit_partial_counts(batches: Batches) -> Batches:
        tree = tree_bc.value
        for chunk in _split_batches(batches):
            tokens = Tokens(chunk["text"])
            symbols = tree.symbols(tokens)
            states = tree.states(tokens)
            needs_count = (states != ROOT) | ~tree.is_frequent(symbols)
            unique_symbols, codes = factorize(symbols[needs_count])
            keys, counts = np.unique(
                codes * len(tree) + states[needs_count], return_counts=True
            )
            symbols = unique_symbols[keys // len(tree)]
            states = keys % len(tree)
            yield _COUNTS.send(
                tree.shard_keys(symbols, states), n_shards, symbols, states, counts
            )

    def merge_counts(batches: Batches) -> Batches:
        tree = tree_bc.value
        counts = Counts(tree, *_COUNTS.empty())
        for _, columns in unpack_records(batches, _COUNTS):
            counts = Counts(tree, *concat_records([counts.columns, columns]))
        shard_key = tree.shard_keys(counts.symbols[:1], counts.states[:1])
        counts = counts.with_suffixes()
        yield _COUNTS.send(
            shard_key.repeat(len(counts.counts)), n_shards, *counts.columns
        )

    return write_aside(
        partition_by_shard(
            texts.mapInArrow(emit_partial_counts, PARCEL_SCHEMA), n_shards
        ).mapInArrow(merge_counts, PARCEL_SCHEMA)
    )


def _build_sharded_subtrees(
    texts: DataFrame, hot_model: HotModel, settings: TreeSettings
) -> DataFrame:
    """Build and materialize each shard's subtrees and their anchors (parent hot states).

    Every token with a non-hot context is routed to its subtree's shard, going through the hot counts
    first on a cache miss. The texts are scanned once per route, which saves most tokens a shuffle.
    """
    cache_bc = broadcast(
        texts.sparkSession, _build_prediction_cache(hot_model, left_out=1)
    )
    n_shards = hot_model.shards
    thresholds = (settings.least_count, settings.least_divergence)
    # Record layout: (hot state, symbol, *history). Prediction records prepend the symbol's
    # probability in that state.
    dtypes = ("i8", "u8", *["u8"] * settings.depth)
    position_kind = CompactRecordKind(6, *dtypes)
    prediction_kind = CompactRecordKind(7, "f8", *dtypes)

    def emit_positions(batches: Batches, cached: bool) -> Batches:
        tree = cache_bc.value.tree
        for chunk in _split_batches(batches):
            tokens = Tokens(chunk["text"])
            symbols = tree.symbols(tokens)
            states = tree.states(tokens)
            indices = np.flatnonzero(
                (cache_bc.value.predict(symbols, states) > 0) == cached
            )
            columns = [
                states[indices],
                symbols[indices],
                *tokens.history(symbols, indices, settings.depth),
            ]
            subtree_keys = tree.subtrees(columns[0], columns[2:])
            keys = subtree_keys if cached else tree.shard_keys(columns[1], columns[0])
            if not subtree_keys.all():
                keys, *columns = (
                    column[subtree_keys != 0] for column in (keys, *columns)
                )
            yield position_kind.send(keys, n_shards, *columns)

    def look_up_hot_counts(batches: Batches) -> Batches:
        tree = cache_bc.value.tree
        counts = Counts(tree, *_COUNTS.empty())
        for kind, columns in unpack_records(batches, _COUNTS, position_kind):
            if kind is _COUNTS:
                counts = Counts(tree, *columns)
                continue
            states, symbols, *history = columns
            hot_probs, _ = counts.predict(symbols, states, left_out=1)
            yield prediction_kind.send(
                tree.subtrees(states, history), n_shards, hot_probs, *columns
            )

    def build_subtrees(batches: Batches) -> Batches:
        cache = cache_bc.value
        records = concat_records(
            (
                columns
                if kind is prediction_kind
                else [cache.predict(columns[1], columns[0]), *columns]
            )
            for kind, columns in unpack_records(batches, position_kind, prediction_kind)
        )
        if records:
            _, state, _, *history = (column[:1] for column in records)
            shard_key = cache.tree.subtrees(state, history)
            columns, anchors = grow_subtrees(cache.tree, records, *thresholds)
            yield _SUBTREES.send(shard_key.repeat(len(columns[0])), n_shards, *columns)
            yield _ANCHORS.send(shard_key.repeat(len(anchors)), n_shards, anchors)

    cache_hits, cache_misses = (
        texts.mapInArrow(partial(emit_positions, cached=is_cached), PARCEL_SCHEMA)
        for is_cached in (True, False)
    )
    resolved_misses = partition_by_shard(
        cache_misses.unionByName(hot_model.counts), n_shards
    ).mapInArrow(look_up_hot_counts, PARCEL_SCHEMA)
    token_records = cache_hits.unionByName(resolved_misses)
    return write_aside(
        partition_by_shard(token_records, n_shards).mapInArrow(
            build_subtrees, PARCEL_SCHEMA
        )
    )


def _map_shards(
    model: HotModel,
    shard_fn: Callable[[ContextTree, Counts], Columns],
    **column_types: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard's counts, using ``column_types`` as the output schema."""
    tree_bc = broadcast(model.counts.sparkSession, model.tree)

    def map_partition(batches: Batches) -> Batches:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            counts = Counts(tree_bc.value, *_COUNTS.unpack(payload.as_py()))
            yield pa.record_batch(
                list(shard_fn(tree_bc.value, counts)), list(column_types)
            )

    return model.counts.mapInArrow(
        map_partition, ", ".join(map(" ".join, column_types.items()))
    )


def _sum_by_state(
    model: HotModel,
    metrics_fn: Callable[[ContextTree, Counts], Columns],
    *metric_names: str,
) -> np.ndarray:
    """Sum per-entry metrics by state across all shards into an (n_metrics, n_nodes) array."""

    def compute_partial_sums(tree: ContextTree, counts: Counts) -> Columns:
        states, codes = factorize(counts.states)
        return [
            states,
            *[np.bincount(codes, metric) for metric in metrics_fn(tree, counts)],
        ]

    partials = _map_shards(
        model,
        compute_partial_sums,
        state="bigint",
        **dict.fromkeys(metric_names, "double"),
    )
    state_totals = (
        partials.groupBy("state")
        .agg(*[F.sum(name).alias(name) for name in metric_names])
        .toArrow()
    )
    sums = np.zeros((len(metric_names), len(model.tree)))
    sums[:, state_totals["state"].to_numpy()] = [
        state_totals[name].to_numpy() for name in metric_names
    ]
    return sums


def _token_and_type_counts(tree: ContextTree, counts: Counts) -> Columns:
    """Return token and type counts per entry. Frequent symbols at the root are counted elsewhere."""
    return [counts.counts, (counts.states != ROOT) | ~tree.is_frequent(counts.symbols)]


def _divergences(tree: ContextTree, counts: Counts) -> Columns:
    state_probs, _ = counts.predict(counts.symbols, counts.states, left_out=1)
    parent_probs, _ = counts.predict(
        counts.symbols, tree.parents[counts.states], left_out=1
    )
    return [counts.counts * np.log(state_probs / parent_probs)]


def _build_prediction_cache(model: HotModel, left_out: int) -> _PredictionCache:
    """Build a cache of the most common predictions in the retained hot states."""

    def select_common_predictions(tree: ContextTree, counts: Counts) -> Columns:
        should_cache = (counts.counts >= _COMMON_SHARE * tree.totals[ROOT]) & (
            counts.states != ROOT
        )
        should_cache &= tree.retained[counts.states] & tree.is_frequent(counts.symbols)
        symbols = counts.symbols[should_cache]
        states = counts.states[should_cache]
        return [
            _keys(tree, symbols, states),
            counts.predict(symbols, states, left_out)[0],
        ]

    predictions = _map_shards(
        model, select_common_predictions, key="bigint", probability="double"
    ).toArrow()
    return _PredictionCache(
        model.tree, left_out, *[column.to_numpy() for column in predictions.columns]
    )


def _build_state_filter(model: LanguageModel) -> StateFilter:
    """Build the membership filter for the sharded states. Each segment is populated by one task."""
    n_shards = model.shards

    def emit_contexts(batches: Batches) -> Batches:
        for _, (contexts, _, _) in unpack_records(batches, _SUBTREES):
            contexts = contexts[run_starts(contexts)]
            yield _CONTEXTS.send(StateFilter.piece_of(contexts), n_shards, contexts)

    def build_segments(batches: Batches) -> Batches:
        local_filter = StateFilter()
        for _, (contexts,) in unpack_records(batches, _CONTEXTS):
            local_filter.add(contexts)
        for segment in np.flatnonzero(local_filter.pieces.any(axis=1)):
            yield pa.record_batch(
                {"piece": [segment], "bits": [local_filter.pieces[segment].tobytes()]}
            )

    partitioned_contexts = partition_by_shard(
        model.subtrees.mapInArrow(emit_contexts, PARCEL_SCHEMA), n_shards
    )
    merged_filter = StateFilter()
    for segment, bits in partitioned_contexts.mapInArrow(
        build_segments, "piece bigint, bits binary"
    ).collect():
        merged_filter.pieces[segment] = np.frombuffer(bits, np.uint8)
    return merged_filter


def _emit_lookup_requests(
    cache: _PredictionCache, subtrees: Subtrees, positions: Columns, n_shards: int
) -> Batches:
    """Emit per-document partial scores for cache hits and a lookup request for each cache miss."""
    doc_ids, symbols, states, *history = positions
    subtree_probs, backoff_weights = subtrees.predict(symbols, history)
    cached_probs = cache.predict(symbols, states)
    cache_hits = np.flatnonzero(cached_probs)
    cache_misses = np.flatnonzero(cached_probs == 0)
    starts = run_starts(doc_ids[cache_hits])
    scores = np.add.reduceat(
        _fixed_point_log10(
            (subtree_probs + backoff_weights * cached_probs)[cache_hits]
        ),
        starts,
    )
    scored_ids = doc_ids[cache_hits[starts]]
    zeros = np.zeros_like(starts)
    yield _PARTIAL_SCORES.send(
        scored_ids, n_shards, scored_ids, zeros, zeros, zeros, scores
    )

    columns = [
        column[cache_misses]
        for column in (doc_ids, symbols, states, subtree_probs, backoff_weights)
    ]
    yield _LOOKUP_REQUESTS.send(
        cache.tree.shard_keys(symbols[cache_misses], states[cache_misses]),
        n_shards,
        *columns,
    )


def _resolve_lookup_requests(
    tree: ContextTree, counts: Counts, requests: Columns
) -> Columns:
    """Return per-token partial scores. Frequent tokens' root metrics were added at tokenization."""
    doc_ids, symbols, states, subtree_probs, backoff_weights = requests
    hot_probs, unigram_counts = counts.predict(symbols, tree.retained_suffixes(states))
    is_rare = ~tree.is_frequent(symbols)
    log_probs = _fixed_point_log10(subtree_probs + backoff_weights * hot_probs)
    root_metrics = [
        (is_rare & (unigram_counts > 0)).astype(np.int64),
        is_rare * _fixed_point_log10(tree.base(unigram_counts)),
    ]
    return [doc_ids, np.zeros_like(doc_ids), *root_metrics, log_probs]


def _sum_partials(partials: Columns) -> Columns:
    doc_ids, *sums = partials
    unique_ids, codes = factorize(doc_ids)
    totals = np.zeros((len(sums), len(unique_ids)), np.int64)
    for total, values in zip(totals, sums):
        np.add.at(total, codes, values)
    return [unique_ids, *totals]


def _keys(tree: ContextTree, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
    return symbols.astype(np.int64) * len(tree) + states


def _fixed_point_log10(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _FIXED_POINT_UNIT).astype(np.int64)
