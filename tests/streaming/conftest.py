import pytest

from clickmill.session import configured


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    """Limit shuffle partitions to reduce checkpoint I/O, as these tests restart streams on tiny inputs."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
