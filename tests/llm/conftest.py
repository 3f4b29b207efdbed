import pytest


@pytest.fixture
def only_asked_broadcasts(spark):
    """Disable automatic broadcast joins so that only explicit broadcast hints apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
