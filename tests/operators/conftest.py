import pytest


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
