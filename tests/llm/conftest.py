import pytest

from feedweir.cluster import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")
