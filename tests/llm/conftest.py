import pytest

from tests.support import settings


@pytest.fixture(scope="session")
def tiny_export(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def distributed(spark):
    """Force multiple partitions and shuffle joins on small datasets to simulate execution at scale."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(spark, spark_conf):
        yield
