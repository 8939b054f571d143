import pytest

from clickmill.session import configured


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since these tests run many short jobs on small inputs."""
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
