"""Load landing files into typed tables, a quarantine table or the activity topic."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickmill.functions.buckets import hour_label
from clickmill.functions.wire import activity_json
from clickmill.operators.parsing import (
    reject_count_aggs,
    get_rejected_rows,
    log_reject_counts,
    parse_valid_activities,
)
from clickmill.schemas import ACTIVITY_FACTS
from clickmill.scratch import save_table
from clickmill.session import observing
from clickmill.settings import Settings
from clickmill.sinks.folder import CommitId
from clickmill.sources.landing import list_landing_entries, read_lines
from clickmill.warehouse import Warehouse

# Maximum number of landing files per batch when processing a backlog.
FILES_PER_LOAD = 10_000


@contextmanager
def reporting_rejects(job: str, lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the valid activities in ``lines`` and log the reject counts on exit.

    Rejects are counted in the same pass, so the block must run a Spark action on the activities.
    """
    with observing(lines.sparkSession) as observation:
        yield parse_valid_activities(lines, "line_text", observation)
    log_reject_counts(job, observation.get)


def load_new_files(
    warehouse: Warehouse,
    commit_id: CommitId,
    write_batch: Callable[[DataFrame, CommitId], None],
) -> int:
    """Load a writer's unprocessed landing files through ``write_batch`` and return the file count.

    ``commit_id`` is the writer's first commit not yet applied to its table. Each batch's files are
    recorded in the writer's ledger before the write, so an interrupted batch is retried with the
    same files.
    """
    spark = warehouse.spark
    landing = warehouse.settings.landing()
    ledger = warehouse.ledger(commit_id.writer)
    landing_entries = list_landing_entries(spark, landing)
    file_count = 0
    ledger.recover(commit_id.writer)
    while True:
        ledger_entries = ledger.read()
        new_entries = (
            landing_entries.join(ledger_entries, "entry", "left_anti")
            .orderBy("entry")
            .limit(FILES_PER_LOAD)
        )
        pending = (
            ledger_entries.where(col("load_no") == commit_id.number).collect()
            or new_entries.collect()
        )
        if not pending:
            return file_count
        file_names = [row.entry for row in pending]
        batch_entries = spark.createDataFrame(pa.table({"entry": file_names})).coalesce(
            1
        )
        ledger.append(
            batch_entries.withColumn("load_no", lit(commit_id.number).cast("long")),
            commit_id,
        )
        with reporting_rejects(
            commit_id.writer, read_lines(spark, landing, file_names)
        ) as activities:
            write_batch(activities, commit_id)
        file_count = file_count + len(file_names)
        commit_id = CommitId(commit_id.writer, commit_id.number + 1)


def load_typed_activities(lines: DataFrame, path: str) -> DataFrame:
    """Write full activity records and their ``hour_label`` to a new table."""
    with reporting_rejects("typed load", lines) as activities:
        records = activities.select(hour_label(), *ACTIVITY_FACTS.names, "input_props")
        return save_table(records, path)


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid lines to a new table, each with its rejection ``reason``."""
    with observing(lines.sparkSession) as observation:
        rejected = get_rejected_rows(lines, "line_text").observe(
            observation, *reject_count_aggs()
        )
        quarantined = save_table(rejected, path)
    log_reject_counts("quarantine", observation.get)
    return quarantined


def publish_lines(lines: DataFrame, settings: Settings) -> None:
    """Publish each valid line to the activity topic in the wire format, with a null message key."""
    with reporting_rejects("publisher", lines) as activities:
        messages = activities.select(
            lit(settings.publish_topic).alias("topic"),
            lit(None).cast("string").alias("msg_key"),
            activity_json().alias("msg_value"),
        )
        settings.message_topics().publish(messages)
