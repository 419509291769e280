"""Test that batch parsing uses all cores regardless of file layout."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.cluster import configured
from feedweir.sources.scans import repartition_if_needed


@pytest.mark.parametrize("rows_per_group, is_shuffled", [(1000, True), (50, False)])
def test_large_files_are_repartitioned_only_if_unsplittable(
    spark, tmp_path, monkeypatch, rows_per_group, is_shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    rng = random.Random(0)
    # Use random, incompressible payloads so that each file is 10 MB.
    table = pa.table(
        {"id": range(1000), "payload": [rng.randbytes(10_000) for _ in range(1000)]}
    )
    for name in "ab":
        pq.write_table(
            table, tmp_path / f"{name}.parquet", row_group_size=rows_per_group
        )
    scan_df = spark.read.parquet(str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            repartition_if_needed(scan_df, str(tmp_path), "id", files_at_once=1)
            is not scan_df
        ) == is_shuffled
