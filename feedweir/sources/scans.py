"""Increase parallelism for inputs that are small on disk but expensive to parse."""

import math

from pyspark.sql import DataFrame, SparkSession

from feedweir.files import FileSystem

# JSON compresses about 20x in Parquet, so this much input is enough parsing work for one task.
_MIN_BYTES_PER_TASK = 160 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024
# Spark's default minimum split size.
_MIN_BYTES_PER_SPLIT = 4 * 1024 * 1024


def estimate_parse_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks needed to parse ``size_bytes`` of landed Parquet."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return max(parallelism, math.ceil(size_bytes / _MAX_BYTES_PER_TASK), 1)


def repartition_if_needed(
    df: DataFrame, path: str, *columns: str, files_at_once: int | None = None
) -> DataFrame:
    """Repartition a batch or streaming read of ``path`` by ``columns`` if it has too few splits.

    An input with at least half as many splits as there are cores is never repartitioned.
    """
    spark = df.sparkSession
    file_count, size_bytes = FileSystem(spark, path).extent(path)
    batch_fraction = (
        min(files_at_once / file_count, 1) if files_at_once and file_count else 1
    )
    task_count = estimate_parse_tasks(spark, int(size_bytes * batch_fraction))

    def has_enough_splits(total_splits: int) -> bool:
        batch_splits = round(total_splits * batch_fraction)
        return (
            2 * batch_splits >= spark.sparkContext.defaultParallelism
            or 2 * batch_splits > task_count
        )

    split_count = max(file_count, size_bytes // _MIN_BYTES_PER_SPLIT)
    if (
        batch_fraction < 1
        and has_enough_splits(split_count)
        and not has_enough_splits(file_count)
    ):
        split_count = _count_nonempty_splits(spark.read.schema(df.schema).parquet(path))
    return (
        df if has_enough_splits(split_count) else df.repartition(task_count, *columns)
    )


def _count_nonempty_splits(df: DataFrame) -> int:
    """Count non-empty splits. Row groups are not splittable, so a large file may have only one."""
    return (
        df.select("_metadata.file_path", "_metadata.file_block_start")
        .distinct()
        .count()
    )
