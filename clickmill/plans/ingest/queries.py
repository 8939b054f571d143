"""Queries that read, validate and export the JSON feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.wire import sorted_tags
from clickmill.jobs import exports, loading, reports
from clickmill.operators import quality
from clickmill.operators.offsets import with_provenance
from clickmill.operators.parsing import decode_activities, parse_valid_activities
from clickmill.plans.staging import stage_unordered_landing_files
from clickmill.schemas import ACTIVITY_SCALARS, MESSAGE_ID_COLUMNS
from clickmill.scratch import save_table, new_scratch_path
from clickmill.settings import Settings
from clickmill.sources.landing import read_lines
from clickmill.sources.tables import read_activities, read_feed
from clickmill.warehouse import Warehouse


def batch_hourly_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts per product, referrer and hour label from JSON-lines files."""
    return reports.hourly_report(spark, stage_unordered_landing_files(spark, data_dir))


def batch_watched_products_report(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[int] = Settings.watched_products,
) -> DataFrame:
    """Run the watched-products SQL report, counting every non-negative action code as a view."""
    settings = stage_unordered_landing_files(
        spark, data_dir, Settings(watched_products=products)
    )
    return reports.watched_products_report(spark, settings)


def batch_typed_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON-lines files as complete, typed activity records with an hour label."""
    lines = read_lines(spark, stage_unordered_landing_files(spark, data_dir).landing())
    records = loading.load_typed_activities(
        lines, new_scratch_path(spark, "typed-activities")
    )
    return records.withColumn("input_props", sorted_tags())


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing lines with their source location and rejection reason."""
    lines = read_feed(spark, data_dir, "activity_lines")
    return loading.quarantine_lines(lines, new_scratch_path(spark, "quarantine"))


def message_provenance(
    spark: SparkSession, data_dir: str, interval_ms: int = Settings.batch_interval_ms
) -> DataFrame:
    """Tag each valid message's activity with its topic, partition and batch offset range."""
    tagged = with_provenance(read_feed(spark, data_dir, "topic_messages"), interval_ms)
    return tagged.select(
        *MESSAGE_ID_COLUMNS, "time_stamp", "product_id", "user_id", sorted_tags()
    )


def arrival_delay_profile(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Profile arrival delays at the broker to help tune the idle timeout and allowed lateness."""
    activities = parse_valid_activities(
        read_feed(spark, data_dir, "topic_messages"), "msg_value"
    )
    return quality.profile_arrival_delays(
        activities, settings.batch_interval_ms, settings.lateness_ms
    )


def activity_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history's size, range and data quality in one row as a post-load check."""
    return quality.profile_activities(read_activities(spark, data_dir))


def referrer_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants that split a referrer's counts across report rows."""
    return quality.find_referrer_variants(read_activities(spark, data_dir))


def duplicate_activity_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and replayed activities and write the result to a new table."""
    deduplicated = quality.deduplicate_activities(read_activities(spark, data_dir))
    return save_table(deduplicated, new_scratch_path(spark, "cleaned-history"))


def activity_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the activity history as JSON-lines files, then read them back and decode them."""
    path = new_scratch_path(spark, "json-export")
    exports.append_json_lines(read_activities(spark, data_dir), path)
    decoded = decode_activities(read_lines(spark, path), "line_text")
    return decoded.select(*ACTIVITY_SCALARS.names, sorted_tags(), "line_text")


def activity_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landing lines to the activity topic and read the messages back."""
    settings = Warehouse.in_scratch(spark).settings
    loading.publish_lines(read_feed(spark, data_dir, "activity_lines"), settings)
    decoded = decode_activities(settings.message_topics().read(spark), "msg_value")
    fields = ("time_stamp", "product_id", "user_id", "referrer", "action_code")
    return decoded.select("topic", "msg_key", "msg_value", *fields)


def keyed_activity_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump activities as text with their report keys, then count the dumped rows per key."""
    activities = read_activities(spark, data_dir)
    path = exports.dump_with_keys(activities, new_scratch_path(spark, "dumps"))
    return exports.summarize_dump(spark, path)
