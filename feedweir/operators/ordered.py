"""Order-dependent operators that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from feedweir.cluster import materialize, shuffle_partitions
from feedweir.operators.records import flatten_struct, union_sources
from feedweir.plans.feeds import MESSAGE_ORDER

_SALTS_PER_TASK = 16
# Maximum size, in 64-bit words, of the broadcast Bloom filter of duplicate values.
_FILTER_WORDS = 2**20


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = MESSAGE_ORDER,
) -> DataFrame:
    """Return ``columns`` from the first row of each key, skipping keys that contain a null.

    Partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    first_row = min_by(struct(*columns), struct(*order)).alias("_first")
    return flatten_struct(
        df.dropna(subset=list(key)).groupBy(*key).agg(first_row), "_first"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {n}")


def flag_duplicates(
    df: DataFrame, value: Column, flag: str, order: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Add ``flag``, true if an earlier row has the same non-null ``value``. All rows are kept.

    Rows are first ranked within salted buckets spread across all tasks, then only the first rows
    of those buckets are ranked against each other. ``order`` must uniquely identify each row.
    """

    def is_duplicate(bucket: Column) -> Column:
        rank = row_number().over(Window.partitionBy("_value", bucket).orderBy(*order))
        return col("_value").isNotNull() & (rank > 1)

    salt = pmod(
        xxhash64(*order), lit(_SALTS_PER_TASK * shuffle_partitions(df.sparkSession))
    )
    final_bucket = when(col(flag) | col("_value").isNull(), salt).otherwise(-1)
    return (
        df.withColumn("_value", value)
        .withColumn(flag, is_duplicate(salt))
        .withColumn(flag, col(flag) | is_duplicate(final_bucket))
        .drop("_value")
    )


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into possible duplicates on any of ``columns``, and unique rows.

    Only hashes are shuffled, and the repeated ones populate a Bloom filter of bounded size. False
    positives increase as the filter fills up, but there are no false negatives.
    """

    def hash_column(name: str) -> Column:
        return when(isnotnull(name), xxhash64(lit(name), name))

    def word_index(hash_col: Column) -> Column:
        return pmod(hash_col, lit(_FILTER_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        positions = (pmod(shiftright(hash_col, shift), lit(64)) for shift in (52, 58))
        one = lit(1).cast("bigint")
        low, high = (
            call_function("shiftleft", one, pos.cast("int")) for pos in positions
        )
        return low.bitwiseOR(high)

    hashes = df.select(
        explode(array(*map(hash_column, columns))).alias("hash")
    ).dropna()
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index(col("hash")).alias("_word")).agg(
        bit_or(bit_mask(col("hash"))).alias("_bits")
    )
    # Spark does not reuse exchanges above cached data and would rebuild the filter for each join.
    bloom_filter = materialize(bloom_filter)
    flagged_df = df.withColumn("_rival", lit(False))
    for hash_col in map(hash_column, columns):
        in_filter = bit_mask(hash_col).bitwiseAND(bitwise_not("_bits")).eqNullSafe(0)
        flagged_df = flagged_df.withColumn("_word", word_index(hash_col)).join(
            broadcast(bloom_filter), "_word", "left"
        )
        flagged_df = flagged_df.select(
            *df.columns, (col("_rival") | in_filter).alias("_rival")
        )
    return flagged_df.filter("_rival").drop("_rival"), flagged_df.filter(
        "NOT _rival"
    ).drop("_rival")


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition ID as ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )


def running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a global cumulative sum, including the current row, for each expression in ``totals``.

    Each range partition is summed independently, then offset by the totals of the preceding ones.
    There is one range per shuffle partition. ``order`` must uniquely identify each row.
    """
    df = _range_partition(df.withColumns(dict(totals)), order)
    sums_df = df.groupBy("_slice").agg(*[F.sum(name).alias(name) for name in totals])
    partition_sums = {row["_slice"]: row for row in sums_df.collect()}
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def cumulative_sum(name: str) -> Column:
        subtotals = (
            partition_sums[n][name] if n in partition_sums else 0
            for n in range(max(partition_sums, default=0))
        )
        with localcontext() as ctx:
            ctx.prec = 38
            offsets = split(
                lit(",".join(map(str, accumulate(subtotals, initial=0)))), ","
            )
        return F.sum(name).over(window) + offsets[col("_slice")].cast(
            sums_df.schema[name].dataType
        )

    return df.withColumns({name: cumulative_sum(name) for name in totals}).drop(
        "_slice"
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    state: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` into one row (gaps and islands).

    The result has the key, the state, a 1-based ``run_no``, and structs of the ``order`` columns
    for the run's ``first`` and ``last`` rows and the ``next`` row after it. Each entry of
    ``counts`` adds the number of rows in the run that meet its condition. ``state`` is compared
    with null-safe equality; the key must not be null.

    Runs are detected within range partitions. Only a key at a partition boundary can continue in
    another partition, so merging runs takes at most two boundary rows per shuffle partition.
    """
    flags = [condition.alias(name) for name, condition in counts.items()]
    projected_df = df.select(key, *order, struct(*state).alias("_state"), *flags)
    partitioned_df = _range_partition(projected_df, [key, *order]).withColumn(
        "_at", struct(*order)
    )

    window = Window.partitionBy(key, "_slice").orderBy(*order)
    is_run_start = ~col("_state").eqNullSafe(lag("_state").over(window))
    partial_runs = materialize(
        partitioned_df.withColumns(
            {"_starts": is_run_start, "_next": lead("_at").over(window)}
        )
        .withColumn("_piece", count_if("_starts").over(window))
        .groupBy(key, "_slice", "_piece", "_state")
        .agg(
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
            max_by("_next", "_at").alias("next"),
            *[count_if(name).alias(name) for name in counts],
        )
    )
    merged_runs = (
        partial_runs.join(
            broadcast(_partition_boundaries(partial_runs, key)), [key, "_slice"], "left"
        )
        .groupBy(
            key, expr("_piece + coalesce(_runs_before, 0)").alias("run_no"), "_state"
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by(coalesce("next", "_resumes_at"), "_slice").alias("next"),
            *[F.sum(name).alias(name) for name in counts],
        )
    )
    return flatten_struct(merged_runs, "_state")


def _partition_boundaries(partial_runs: DataFrame, key: str) -> DataFrame:
    """Return the run number offset and next row for the first and last key of each partition."""
    boundary_keys = partial_runs.groupBy("_slice").agg(
        explode(array(F.min(key), F.max(key))).alias(key)
    )
    boundary_stats = (
        partial_runs.join(broadcast(boundary_keys), [key, "_slice"], "left_semi")
        .groupBy(key, "_slice")
        .agg(
            count("*").alias("pieces"),
            F.min("first").alias("first"),
            min_by("_state", "_piece").alias("opening"),
            max_by("_state", "_piece").alias("closing"),
        )
    )
    window = Window.partitionBy(key).orderBy("_slice")
    continues_run = col("opening").eqNullSafe(lag("closing").over(window)).cast("int")
    return boundary_stats.withColumn("started", col("pieces") - continues_run).select(
        key,
        "_slice",
        (F.sum("started").over(window) - col("pieces")).alias("_runs_before"),
        lead("first").over(window).alias("_resumes_at"),
    )


def assign_overlapping_blocks(
    df: DataFrame, position: str, width: int, lookback: int
) -> DataFrame:
    """Assign rows to a ``block`` of ``width`` positions, for windows with a bounded ``lookback``.

    Rows within ``lookback`` of the next block are replicated into it with ``borrowed`` set, so a
    window partitioned by block sees its full frame. Drop the ``borrowed`` rows afterwards.
    """
    base_block = f"floor({position} / {width})"
    blocks = f"explode(sequence({base_block}, floor(({position} + {lookback}) / {width}))) AS block"
    return df.selectExpr("*", blocks).withColumn(
        "borrowed", expr(f"block <> {base_block}")
    )


def as_of_join(
    left: DataFrame, history: DataFrame, key: Sequence[str], position: str, width: int
) -> DataFrame:
    """Join each ``left`` row to its key's latest ``history`` row at or before ``position``.

    ``position`` is an integer column on both sides, unique per key in ``history``. Values are
    forward-filled in blocks of ``width`` positions, each seeded with the last value from earlier
    blocks, so the lookback is unbounded. Rows with no matching history get nulls.
    """
    join_cols = [*key, position]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*join_cols, struct(*df.drop(*join_cols).columns).alias(name))

    combined_df = union_sources(
        [pack_values(history, "_known"), pack_values(left, "_probe")]
    )
    combined_df = materialize(
        combined_df.withColumn("_block", expr(f"floor({position} / {width})"))
    )

    last_in_block = expr(f"max_by(_known, IF(_known IS NULL, NULL, {position}))")
    preceding_blocks = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = combined_df.groupBy(*key, "_block").agg(
        last(last_in_block, ignorenulls=True).over(preceding_blocks).alias("_known")
    )
    fill_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(asc_nulls_first(position), col("_probe").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_sources([combined_df, seed_df])
        .withColumn("_known", last("_known", ignorenulls=True).over(fill_window))
        .filter("_probe IS NOT NULL")
        .select(*join_cols, "_probe.*", "_known.*")
    )
