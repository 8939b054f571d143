"""The command line: ``python -m clickmill --settings store.toml COMMAND``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickmill import schemas
from clickmill.functions.buckets import to_millis
from clickmill.jobs import exports, lake, loading, reports, serving
from clickmill.operators.layers import get_epoch_hours
from clickmill.operators.parsing import parse_valid_activities
from clickmill.plans.catalog import get_all_queries
from clickmill.session import get_session
from clickmill.settings import Settings
from clickmill.sources import landing
from clickmill.sources.tables import create_file_stream_reader
from clickmill.streaming import archive, carts, hourly, positions, runner, windows
from clickmill.streaming.consumer import ActivityConsumer
from clickmill.warehouse import Warehouse

# The jobs that read the activity topics, each a function of the messages and the warehouse.
MESSAGE_STREAM_JOBS = {
    "lake": archive.append_to_lake,
    "dead-letters": archive.route_dead_letters,
    "arrival-ranges": archive.log_arrival_ranges,
    "idle-timeout-totals": hourly.idle_timeout_totals,
    "watermarked-totals": hourly.watermarked_totals,
    "deduplicated-totals": hourly.deduplicated_totals,
    "closed-hours": hourly.closed_hours,
    "hourly-visitors": hourly.estimated_visitors,
    "sliding-counts": windows.sliding_counts,
    "open-carts": carts.open_carts,
    "cart-conversions": carts.cart_conversions,
}
# The jobs that read a log of snapshots, each a function of the snapshots and the warehouse.
SNAPSHOT_STREAM_JOBS = {
    "upsert": windows.upsert_snapshots,
    "windows": windows.last_snapshot_per_window,
}


def report(warehouse: Warehouse, output: str | None) -> None:
    """Count the landing files by product, referrer and hour, and print the watched products."""
    totals = reports.hourly_report(warehouse.spark, warehouse.settings)
    if output:
        totals.write.parquet(output)
    reports.print_rows(
        reports.filter_watched_products(totals, warehouse.settings.watched_products)
    )


def watched_report(warehouse: Warehouse) -> None:
    """Print the SQL report on the watched products."""
    reports.print_rows(
        reports.watched_products_report(warehouse.spark, warehouse.settings)
    )


def sql(warehouse: Warehouse, statement: str, output: str | None) -> None:
    """Run SQL over the landing files' valid lines, which form the table parsed_activities."""
    reports.register_activities(
        parse_valid_activities(_read_landing_lines(warehouse), "line_text")
    )
    _write_or_show(warehouse.spark.sql(statement), output)


def load(warehouse: Warehouse, path: str) -> None:
    """Write the valid lines of the landing files to a new table of typed records."""
    loading.load_typed_activities(_read_landing_lines(warehouse), path)


def quarantine(warehouse: Warehouse, path: str) -> None:
    """Write the invalid lines of the landing files to a new table, with place and reason."""
    lines = landing.read_numbered_lines(warehouse.spark, warehouse.settings.landing())
    loading.quarantine_lines(lines, path)


def publish(warehouse: Warehouse) -> None:
    """Send the valid lines of the landing files to the activity topic."""
    loading.publish_lines(_read_landing_lines(warehouse), warehouse.settings)


def export(warehouse: Warehouse, path: str) -> None:
    """Append the history to a folder of JSON lines."""
    exports.append_json_lines(_read_history(warehouse), path)


def dump(warehouse: Warehouse, path: str) -> None:
    """Save the history with its report key as text, in a new subfolder named by the time."""
    print(exports.dump_with_keys(_read_history(warehouse), path))


def backfill(warehouse: Warehouse) -> None:
    """Load the landing files that the lake does not hold yet."""
    print(f"loaded {lake.backfill(warehouse)} files")


def compact(warehouse: Warehouse, day: int | None) -> None:
    """Merge the small files of the lake, or of one day of it."""
    lake.compact(warehouse.lake, None if day is None else get_epoch_hours(day))


def rebuild_days(warehouse: Warehouse) -> None:
    """Rebuild the daily totals of every day in the history."""
    serving.rebuild_days(_read_history(warehouse), warehouse)


def merge_landing(warehouse: Warehouse) -> None:
    """Add the landing files that were not merged before to the daily totals."""
    print(f"merged {serving.merge_landing_files(warehouse)} files")


def repair_day(warehouse: Warehouse, day: int) -> None:
    """Replace one day of the hourly totals by a recount from the history."""
    serving.repair_day(_read_history(warehouse), warehouse, day)


def restore_day(warehouse: Warehouse, day: int) -> None:
    """Replace one day of the hourly totals by a recount from the lake."""
    serving.restore_day_from_lake(warehouse, day)


def merge_snapshots(warehouse: Warehouse) -> None:
    """Merge the log of snapshots into the hourly totals without lowering any stored row."""
    reader = warehouse.spark.read.schema(schemas.STATE_SNAPSHOT)
    serving.merge_peak_snapshots(
        reader.parquet(warehouse.settings.snapshots()), warehouse
    )


def age_out(warehouse: Warehouse, day: int) -> None:
    """Fold the hourly totals of the days before a day into day rows."""
    serving.age_out(warehouse, day)


def close_days(warehouse: Warehouse, day: int) -> None:
    """Count the days before a day from the lake into the daily totals, and remove their hours."""
    serving.close_days(warehouse, day)


def superseded(warehouse: Warehouse, table: str) -> None:
    """Print the files and folders of a keyed table that no reader needs any more."""
    for path in getattr(warehouse, table).superseded():
        print(path)


def import_offsets(warehouse: Warehouse, path: str) -> None:
    """Add another consumer's offset ranges to the offset log, to resume where it stopped."""
    ranges = warehouse.spark.read.schema(schemas.OFFSET_RANGE).parquet(path)
    ActivityConsumer(warehouse).import_offsets(ranges)


def resume_offsets(warehouse: Warehouse) -> None:
    """Print where the offset log ends, in the form of Kafka's startingOffsets option."""
    print(json.dumps(positions.get_resume_offsets(warehouse.offset_log.read())))


def consume(warehouse: Warehouse, once: bool) -> None:
    """Consume the activity topics into the lake, the hourly totals and the offset log."""
    _run_streaming_job(warehouse, ActivityConsumer(warehouse).job(), once)


def log_positions(warehouse: Warehouse, once: bool) -> None:
    """Log the offset range of every partition, silent or not, for each batch interval."""
    topics = warehouse.settings.message_topics()
    _run_streaming_job(
        warehouse, positions.log_offset_ranges(warehouse, topics, first={}), once
    )


def stream(warehouse: Warehouse, job: str, once: bool) -> None:
    """Run one streaming job over the activity topics."""
    _run_streaming_job(
        warehouse,
        MESSAGE_STREAM_JOBS[job](_read_message_stream(warehouse), warehouse),
        once,
    )


def follow_snapshots(warehouse: Warehouse, job: str, once: bool) -> None:
    """Run one streaming job over the log of snapshots."""
    reader = create_file_stream_reader(warehouse.spark).schema(schemas.STATE_SNAPSHOT)
    snapshots = reader.parquet(warehouse.settings.snapshots())
    _run_streaming_job(warehouse, SNAPSHOT_STREAM_JOBS[job](snapshots, warehouse), once)


def live_totals(warehouse: Warehouse, once: bool) -> None:
    """Print all live running totals at every tick."""
    feed = hourly.publish_live_state(
        _read_message_stream(warehouse), warehouse, reports.print_rows
    )
    _run_streaming_job(warehouse, feed, once, wall_clock=True)


def price_alerts(warehouse: Warehouse, once: bool) -> None:
    """Check streamed cart-adds and purchases against the catalogue."""
    products = warehouse.spark.read.schema(schemas.PRODUCT).parquet(
        warehouse.settings.catalogue()
    )
    _run_streaming_job(
        warehouse,
        archive.raise_price_alerts(
            _read_message_stream(warehouse), products, warehouse
        ),
        once,
    )


def watch_landing(warehouse: Warehouse, once: bool) -> None:
    """Load every landing file as it arrives, and keep a ledger."""
    lines = landing.stream_lines(warehouse.spark, warehouse.settings.landing())
    _run_streaming_job(warehouse, archive.ingest_landing_files(lines, warehouse), once)


def query(warehouse: Warehouse, name: str, data_dir: str, output: str | None) -> None:
    """Run a ready-made query over a data folder; preview its result or write all of it."""
    _write_or_show(get_all_queries()[name](warehouse.spark, data_dir), output)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    settings_file = arguments.pop("settings")
    settings = Settings.from_file(settings_file) if settings_file else Settings()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_session(settings.app_name, settings.spark_conf)
    command(Warehouse(spark, settings), **arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Click-stream jobs on Spark."
    )
    parser.add_argument("--settings", metavar="FILE", help="a TOML file of settings")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None], **defaults) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            name, help=summary, description=summary, **defaults
        )
        subparser.set_defaults(command=command)
        return subparser

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the result"
    )
    once = argparse.ArgumentParser(add_help=False)
    once.add_argument(
        "--once", action="store_true", help="stop when all available input is done"
    )

    for command in (watched_report, publish, backfill, resume_offsets):
        add(command)
    for command in (rebuild_days, merge_landing, merge_snapshots):
        add(command)
    add(report, parents=[output])
    add(sql, parents=[output]).add_argument("statement")
    add(import_offsets).add_argument("path", help="a Parquet table of offset ranges")
    add(superseded).add_argument("table", help="such as hourly_totals")
    for command in (load, quarantine, export, dump):
        add(command).add_argument("path", help="the folder to write to")
    for command in (repair_day, restore_day, age_out, close_days):
        add(command).add_argument(
            "day", type=to_millis, help="a UTC day, such as 2025-03-30"
        )
    add(compact).add_argument(
        "--day", type=to_millis, help="a UTC day, such as 2025-03-30"
    )
    for command in (consume, log_positions, live_totals, price_alerts, watch_landing):
        add(command, parents=[once])
    add(stream, parents=[once]).add_argument("job", choices=MESSAGE_STREAM_JOBS)
    add(follow_snapshots, parents=[once]).add_argument(
        "job", choices=SNAPSHOT_STREAM_JOBS
    )
    querying = add(query, parents=[output])
    querying.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    querying.add_argument("data_dir", help="the folder that holds the tables")
    return parser


def _read_landing_lines(warehouse: Warehouse) -> DataFrame:
    return landing.read_lines(warehouse.spark, warehouse.settings.landing())


def _read_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(schemas.ACTIVITY).parquet(
        warehouse.settings.history()
    )


def _read_message_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.settings.message_topics().stream(warehouse.spark)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _run_streaming_job(
    warehouse: Warehouse, job: DataStreamWriter, once: bool, wall_clock: bool = False
) -> None:
    if once:
        runner.run_available_now(warehouse.spark, job, idle_batches=not wall_clock)
    else:
        runner.run_until_stopped(
            warehouse.spark, job, warehouse.settings.batch_interval_ms
        )
