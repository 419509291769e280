"""Upsample and downsample each source's documents to match target source proportions.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
``floor(rate)`` times, plus once more if a seeded hash of its id is below the fractional part of the
rate. Documents are sampled independently, so mixing needs no sort, large sources stay distributed
across partitions, and reruns are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedweir.cluster import write_aside
from feedweir.llm.corpus import WORD_PATTERN, join_packed
from feedweir.operators.joins import Lookup
from feedweir.operators.ordered import running_totals

WeightFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that weights sources by name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns ``weights`` to sources round-robin.

    Sources are sorted in code point order, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(sources, [asc_nulls_last("source")], {"place": lit(1)})
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(w) for w in weights])[index]
        ).drop("place")

    return assign_weights


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    return write_aside(docs.select("doc_id", "source", size.alias("size")))


class SourceMixer:
    """Resample each source to its weighted share of ``budget`` times the corpus size.

    ``sizes`` has the schema returned by :func:`document_sizes` and may use any unit. Each target
    is capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight
    among the uncapped sources. Null is treated as a regular source. Sources with zero weight or
    zero size get a target of zero.

    Sampling variance can leave a source with few documents far from its target. Each source
    therefore tries ``n_seeds`` consecutive seeds, starting at ``seed``, and uses the one that
    minimizes the error.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weight_fn: WeightFn,
        budget: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
        n_seeds: int = 32,
    ):
        totals = write_aside(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = weight_fn(totals)
        target_per_weight = _solve_target_per_weight(sources, budget, max_repeats)
        target = least(
            col("weight") * target_per_weight, col("source_size") * float(max_repeats)
        )
        rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
        rates = sources.select(
            _source_join_key().alias("key"),
            "source_size",
            target.alias("target"),
            rate.alias("rate"),
        )
        self._plan = Lookup(
            _select_best_seeds(
                sizes, Lookup(rates, "key"), range(seed, seed + n_seeds)
            ),
            "key",
        )

    def emit(self, docs: DataFrame) -> DataFrame:
        """Return the sampled number of copies of each row of ``docs``, preserving all columns.

        Rows with the same ``doc_id``, including null, share the same random draw. Sources missing
        from the sampling plan are dropped.
        """
        copies = _sample_copy_count(col("row.doc_id"), col("seed")).cast("int")
        joined = join_packed(docs, self._plan, "inner", key=_source_join_key())
        return joined.select("row", explode(array_repeat(lit(0), copies))).select(
            "row.*"
        )

    def with_targets(self, docs: DataFrame) -> DataFrame:
        """Add the ``source_size``, ``target`` and ``rate`` of each row's source to ``docs``."""
        plan_columns = ["source_size", "target", "rate"]
        joined = join_packed(
            docs.drop(*plan_columns), self._plan, "left", key=_source_join_key()
        )
        return joined.select("row.*", *plan_columns)


def mix_sources(docs: DataFrame, weight_fn: WeightFn, **options: float) -> DataFrame:
    """Resample the corpus with sizes in words, passing ``options`` to :class:`SourceMixer`."""
    return SourceMixer(document_sizes(docs), weight_fn, **options).emit(docs)


def summarize_sampling(sizes: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return the original ``size`` and sampled size (``taken``) per ``doc_id`` and ``source``.

    ``sampled`` is the output of :meth:`SourceMixer.emit` for ``sizes``, so ``taken`` includes
    repeats. Rows with the same id and source, including nulls, are summed into one document.
    """
    input_sizes = sizes.selectExpr("doc_id", "source", "size", "0L AS taken")
    sampled_sizes = sampled.selectExpr(
        "doc_id", "source", "0L AS size", "size AS taken"
    )
    sums = [F.sum(name).alias(name) for name in ("size", "taken")]
    return input_sizes.union(sampled_sizes).groupBy("doc_id", "source").agg(*sums)


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _sample_copy_count(doc_id: Column, seed: Column) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(seed.cast("bigint"), doc_id), 11) / 2.0**53
    )
    return floor("rate") + (uniform_draw < col("rate") % 1).cast("int")


def _solve_target_per_weight(
    sources: DataFrame, budget: float, max_repeats: int
) -> float:
    """Solve for the target size per unit of weight among the uncapped sources.

    Each iteration runs one aggregation and redistributes the excess from capped sources.
    """
    target_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (
            col("weight") * target_per_weight >= col("source_size") * max_repeats
        )
        totals = sources.agg(
            count_if(is_capped).alias("limited"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_size"),
            F.sum("source_size").alias("size"),
        ).first()
        if totals.limited <= prev_capped_count or not totals.open_weight:
            return target_per_weight
        target_per_weight = (
            budget * totals.size - max_repeats * totals.full_size
        ) / totals.open_weight
        prev_capped_count = totals.limited


def _select_best_seeds(
    sizes: DataFrame, rates: Lookup, seeds: Sequence[int]
) -> DataFrame:
    """Return ``rates`` with the ``seed`` that brings each source closest to its target size."""

    def score_seed(seed: int) -> Column:
        sampled_size = F.sum(
            col("row.size") * _sample_copy_count(col("row.doc_id"), lit(seed))
        )
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(score_seed, seeds)))["seed"].alias("seed")
    return (
        join_packed(sizes, rates, "inner", key=_source_join_key())
        .groupBy(*rates.rows.columns)
        .agg(best_seed)
    )
