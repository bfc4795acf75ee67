import pytest

from tests.helpers import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def like_a_cluster(spark):
    """Force small tables to use multiple shuffle partitions and Arrow batches, as on a cluster."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with session_settings(spark, settings):
        yield
