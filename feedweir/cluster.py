"""Cluster utilities: shared storage, materialized intermediate results and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedweir.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Temporary paths created in each active ``passing_intermediates`` block, keyed by block ID. The ID
# is propagated to the block's threads through this Spark local property.
_BLOCK_PROPERTY = "feedweir.block"
_temp_paths_by_block: dict[str, list[str]] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedweir-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (temp_paths := _get_block_temp_paths(rows.sparkSession)) is not None:
        temp_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def write_aside(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use this instead of :func:`materialize` in loops.

    A checkpoint inherits its plan's size estimate, and every join multiplies these estimates. After
    a dozen iterations they have millions of digits and planning stalls. Parquet reports actual size.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "step")
    rows.write.parquet(path)
    if (temp_paths := _get_block_temp_paths(spark)) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate results on exit so streams do not accumulate temp files."""
    sc = spark.sparkContext
    block_id = uuid.uuid4().hex
    outer_block_id, _temp_paths_by_block[block_id] = (
        sc.getLocalProperty(_BLOCK_PROPERTY),
        [],
    )
    sc.setLocalProperty(_BLOCK_PROPERTY, block_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK_PROPERTY, outer_block_id)
        for path in _temp_paths_by_block.pop(block_id):
            FileSystem(spark, path).remove_own(path)


def _get_block_temp_paths(spark: SparkSession) -> list[str] | None:
    return _temp_paths_by_block.get(
        spark.sparkContext.getLocalProperty(_BLOCK_PROPERTY)
    )


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``materialize_fn`` and collect metrics in the same pass."""
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    materialized_df = materialize_fn(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, wait for all and raise the first failure."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
