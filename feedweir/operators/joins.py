"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from copy import copy
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from feedweir.cluster import (
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
    write_aside,
)
from feedweir.plans.feeds import MESSAGE_ID

BROADCAST_SETTING = "spark.feedweir.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 24
_PROBE_ROWS_PER_SLOT = 500
_SAMPLE_STRIDE = 100
# Each row of a message bitmap covers 2**_BLOCK_BITS offsets.
_BLOCK_BITS = 11
_BLOCK = ("msg_partition", "_block")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """The dimension side of a join, with few rows per key, such as products referenced by sales.

    It is materialized and sized once, then reused across joins. It is broadcast if it fits within
    ``spark.feedweir.broadcastBytes``. Otherwise both sides are shuffled, and each hot key on the
    fact side is salted in proportion to its share of the rows.
    Additional aggregate metrics in ``measures`` are computed in the same pass.
    """

    _keep = staticmethod(materialize)

    def __init__(self, rows: DataFrame, *key: str, **measures: Column):
        self.key = list(key)
        self.rows, self.measured = materialize_with_metrics(
            rows,
            self._keep,
            count=count("*"),
            size=F.sum(_estimate_row_bytes(rows.schema)),
            **measures,
        )
        self.count: int = self.measured["count"]
        self.is_small: bool = (self.measured["size"] or 0) <= broadcast_limit(
            rows.sparkSession
        )

    def renamed(self, **new_names: str) -> Lookup:
        """Return a copy with renamed columns, reusing the materialized rows."""
        lookup = self.keyed_by(*[new_names.get(name, name) for name in self.key])
        lookup.rows = self.rows.withColumnsRenamed(new_names)
        return lookup

    def keyed_by(self, *key: str) -> Lookup:
        """Return a copy with a different join key, reusing the materialized rows."""
        lookup = copy(self)
        lookup.key = list(key)
        return lookup

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        stored: bool = False,
        probe: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this lookup. See :func:`join_lookups`."""
        return join_lookups(facts, [self], how, stored, probe)

    def needed_by(self, facts: DataFrame) -> Lookup:
        """Prune a large lookup to the keys of a small ``facts`` DataFrame to avoid a shuffle."""
        if self.is_small:
            return self
        return Lookup(filter_by_keys(self.rows, facts, *self.key), *self.key)

    @cached_property
    def bitmap(self) -> Lookup:
        """An exact, compact bitmap of this lookup's message IDs, with one bit per offset."""
        return _bitmaps(self.rows, _bits="true")


class ParquetLookup(Lookup):
    """A large lookup materialized as Parquet, which takes far less space than a checkpoint."""

    _keep = staticmethod(write_aside)


class KeyFilter(Lookup):
    """A set of keys used to filter a stored table.

    The min/max range of each integral or string key column is pushed down to the scan to skip row
    groups and pages. If keys increase over time, a batch reads only the recent part of the table.
    The key consists of all columns except ``passthrough_cols``.
    """

    def __init__(self, keys: DataFrame, *passthrough_cols: str, **measures: Column):
        range_types = (IntegralType, StringType)
        key_schema = keys.drop(*passthrough_cols).schema
        self._ranged = [
            field.name
            for field in key_schema
            if isinstance(field.dataType, range_types)
        ]
        min_aggs = {f"least_{name}": F.min(name) for name in self._ranged}
        max_aggs = {f"greatest_{name}": F.max(name) for name in self._ranged}
        super().__init__(keys, *key_schema.names, **min_aggs, **max_aggs, **measures)

    @property
    def in_range(self) -> Column:
        """A predicate that matches rows within the min/max bounds of these keys."""
        predicates = (
            col(name).between(
                self.measured[f"least_{name}"], self.measured[f"greatest_{name}"]
            )
            for name in self._ranged
        )
        return reduce(and_, predicates, lit(True))

    def found_in(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that match one of these keys."""
        stored = stored.filter(self.in_range)
        return (
            self.join(stored, "left_semi", stored=True)
            if self.count
            else stored.limit(0)
        )


class MessageLabels:
    """Maps each message in ``rows`` to its ``column`` value, one of a small set of ``labels``.

    The label index is bit-sliced into one bitmap per binary digit. At a few bits per message, wide
    rows can be labelled without a shuffle at sizes where a join on IDs would require one.
    """

    def __init__(self, rows: DataFrame, column: str, labels: Sequence[str]):
        self._column = column
        self._labels = array(*map(lit, labels)).cast("array<string>")
        self._digits = [f"_digit{n}" for n in range(max(len(labels).bit_length(), 1))]
        indexed_df = rows.withColumn(
            "_number", array_position(self._labels, col(column))
        )
        bit_conditions = {
            name: f"getbit(_number, {n}) = 1" for n, name in enumerate(self._digits)
        }
        self._bitmaps = _bitmaps(indexed_df, **bit_conditions)

    def applied_to(self, messages: DataFrame) -> DataFrame:
        """Set the label column on ``messages``. Unlabelled messages keep their existing value."""
        label_index = sum(
            _is_bit_set(name).cast("int") * 2**n for n, name in enumerate(self._digits)
        )
        label = coalesce(get(self._labels, label_index - 1), self._column)
        joined_df = self._bitmaps.join(_with_bitmap_position(messages))
        return joined_df.withColumn(self._column, label).select(*messages.columns)


def join_lookups(
    facts: DataFrame,
    lookups: Collection[Lookup],
    how: str = "left",
    stored: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to each lookup; ``how`` is left, inner, left_semi or left_anti.

    If a lookup is too large to broadcast, hot keys are salted. The facts are never materialized
    just to detect skew. Hot keys come from ``probe``, a cheap DataFrame with a similar key
    distribution; from the facts themselves if they are ``stored``; or, for messages, from a sample
    taken before parsing. If none of these applies, as with per-key aggregates, salting is skipped.

    A large lookup keyed by message ID is first tried as a bitmap, to filter the facts without a
    shuffle. An inner join then shuffles only matching facts, and a semi or anti join shuffles none.
    """
    has_message_id = set(MESSAGE_ID) <= set(facts.columns)
    if probe is None and not all(lookup.is_small for lookup in lookups):
        probe = facts if stored else sample_messages(facts) if has_message_id else None
    joined_df = facts
    for lookup in lookups:
        if lookup.is_small:
            joined_df = joined_df.join(broadcast(lookup.rows), lookup.key, how)
        elif (
            how != "left"
            and set(lookup.key) == set(MESSAGE_ID)
            and lookup.bitmap.is_small
        ):
            joined_df = _filter_by_bitmap(
                joined_df, lookup.bitmap, keep_marked=how != "left_anti"
            )
            if how == "inner":
                joined_df = joined_df.join(lookup.rows.hint("merge"), lookup.key)
        elif probe is None or set(MESSAGE_ID) <= set(lookup.key):
            joined_df = joined_df.join(lookup.rows.hint("merge"), lookup.key, how)
        else:
            salt_cols = MESSAGE_ID if has_message_id else _deterministic_columns(facts)
            joined_df = _salted_join(
                joined_df, salt_cols, lookup, how, _find_hot_keys(probe, lookup.key)
            )
    return joined_df


def sample_messages(messages: DataFrame) -> DataFrame:
    """Sample about 1% of messages. The filter uses only IDs, so it is pushed down to the scan."""
    return messages.filter(xxhash64(lit("sample"), *MESSAGE_ID) % _SAMPLE_STRIDE == 0)


def filter_by_keys(stored: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Return the stored rows whose key is in ``keys``. A small key set needs only a range scan."""
    return KeyFilter(keys.select(*key).distinct()).found_in(stored)


def build_key_lookup(rows: DataFrame, key: str, flag: str) -> Lookup:
    """Build a lookup of distinct non-null keys. A left join sets ``flag`` to true or null."""
    keys = rows.filter(f"`{key}` IS NOT NULL").select(key).distinct()
    return Lookup(keys.withColumn(flag, lit(True)), key)


def _with_bitmap_position(messages: DataFrame) -> DataFrame:
    block = f"shiftright(msg_offset, {_BLOCK_BITS})"
    bit = f"pmod(msg_offset, {2**_BLOCK_BITS}L)"
    return messages.selectExpr("*", f"{block} AS _block", f"{bit} AS _bit")


def _bitmaps(messages: DataFrame, **conditions: str) -> Lookup:
    """Build a bitmap of matching messages for each offset block and SQL condition."""
    bit_exprs = [
        f"IF({condition}, _bit, NULL) AS {name}"
        for name, condition in conditions.items()
    ]
    bits_df = _with_bitmap_position(
        messages.dropna(subset=list(MESSAGE_ID))
    ).selectExpr(*_BLOCK, *bit_exprs)
    bitmap_aggs = [
        substring(bitmap_construct_agg(name), 1, 2**_BLOCK_BITS // 8).alias(name)
        for name in conditions
    ]
    # Repartition first, or every task would emit a nearly empty partial bitmap for every block.
    lookup = Lookup(
        bits_df.repartition(*_BLOCK).groupBy(*_BLOCK).agg(*bitmap_aggs), *_BLOCK
    )
    lookup.rows = lookup.rows.withColumns(
        {name: _bitmap_to_words(name) for name in conditions}
    )
    return lookup


def _bitmap_to_words(bitmap_col: str) -> Column:
    """Convert a bitmap to big-endian 64-bit words, which makes bit tests much faster."""
    word_sql = f"bigint(conv(hex(substring({bitmap_col}, first, 8)), 16, -10))"
    return expr(
        f"transform(sequence(1, {2**_BLOCK_BITS // 8}, 8), first -> {word_sql})"
    )


def _is_bit_set(words_col: str) -> Column:
    bit_index = "int(56 - _bit % 64 div 8 * 8 + _bit % 8)"
    return expr(f"getbit({words_col}[int(_bit div 64)], {bit_index}) <=> 1")


def _filter_by_bitmap(
    messages: DataFrame, bitmap: Lookup, keep_marked: bool
) -> DataFrame:
    is_marked = _is_bit_set("_bits")
    filtered_df = bitmap.join(_with_bitmap_position(messages)).filter(
        is_marked if keep_marked else ~is_marked
    )
    return filtered_df.select(*MESSAGE_ID, *messages.drop(*MESSAGE_ID).columns)


def _estimate_row_bytes(schema: StructType) -> Column:
    terms = [f"{_BYTES_PER_VALUE * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"8L * coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(" + ".join(terms))


def _deterministic_columns(facts: DataFrame) -> list[str]:
    """Return columns stable across task retries. Salting on others could lose or duplicate rows."""
    exact_types = (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)
    return [
        field.name for field in facts.schema if isinstance(field.dataType, exact_types)
    ]


def _salted_join(
    facts: DataFrame,
    salt_cols: Sequence[str],
    lookup: Lookup,
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumn("_key", xxhash64(*lookup.key))
        joined_df = hashed_df.join(broadcast(hot_keys), "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_facts = add_salt(
        facts, pmod(xxhash64(*lookup.key, *salt_cols), num_salts).cast("int")
    )
    replicated_lookup = add_salt(lookup.rows, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*lookup.key, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that exceeds a quarter of an average partition.

    Key shares sum to one, so there are at most four hot keys per shuffle partition. Shares are
    estimated from a sample, which affects only partitioning and never the join result.
    """
    row_count = facts.count()
    num_slots = 4 * shuffle_partitions(facts.sparkSession)
    sample_size = min(max(row_count, 1), num_slots * _PROBE_ROWS_PER_SLOT)
    num_salts = ceil(count("*") / max(sample_size / num_slots, 1.0)).cast("int")
    sample_df = facts.sample(sample_size / max(row_count, 1), seed=0)
    salt_counts = sample_df.groupBy(xxhash64(*key).alias("_key")).agg(
        num_salts.alias("_salts")
    )
    return materialize(salt_counts.filter("_salts > 1"))
