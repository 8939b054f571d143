from concurrent.futures import ThreadPoolExecutor

from clickmill.streaming.archive import route_dead_letters
from clickmill.streaming.runner import run_until_stopped
from tests.support import eventually


def test_long_running_job_logs_each_batch_until_stopped(
    spark, warehouse, broker, caplog
):
    job = route_dead_letters(
        warehouse.settings.message_topics().stream(spark), warehouse
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_until_stopped, spark, job, interval_ms=100)
        try:
            broker.send(None)
            assert eventually(
                lambda: "batch 0 rejected 1 invalid records" in caplog.text
            )
            broker.send(None, "{")
            assert eventually(
                lambda: "batch 1 rejected 2 invalid records" in caplog.text
            )
        finally:
            for query in spark.streams.active:
                query.stop()

    assert future.exception() is None
    assert warehouse.dead_letters.read().count() == 3
