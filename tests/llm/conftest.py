import pytest


@pytest.fixture
def rows(spark):
    """Makes a DataFrame of rows built by a test."""
    return lambda data, schema: spark.createDataFrame(data, schema).repartition(3)
