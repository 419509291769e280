"""Corpus table loading and shared helpers for the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, nullif, struct

from feedweir.operators.joins import Lookup
from feedweir.sources.scans import repartition_if_needed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = -(2**63)

_ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, repartitioning if needed."""
    path = f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    return repartition_if_needed(
        spark.read.parquet(path), path, _ID_COLUMNS[table_name]
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fill_null_id() -> Column:
    """Replace a null ``doc_id`` with the minimum bigint so it can be used in joins and numpy."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))


def restore_null_id(col_name: str) -> Column:
    """Convert the sentinel from :func:`fill_null_id` back to null."""
    return nullif(col(col_name), lit(NULL_ID_SENTINEL))


def join_packed(rows: DataFrame, lookup: Lookup, how: str, **key: Column) -> DataFrame:
    """Join ``rows`` to a lookup on computed keys, nesting the input columns in the struct ``row``.

    The nesting prevents column name collisions with the lookup.
    """
    keyed_df = rows.select(
        struct("*").alias("row"), *[v.alias(name) for name, v in key.items()]
    )
    return lookup.join(keyed_df, how, stored=True)
