import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since the tables are tiny and the operators run many jobs."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
