"""Parse JSON strings into typed activities, for both batch and streaming DataFrames."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, from_json, inline

from clickmill.functions.strict_json import REASONS, StrictJsonDecoder
from clickmill.functions.wire import COLUMN_NAMES, WIRE_SCHEMA, tags

log = logging.getLogger(__name__)

_ACTIVITY_JSON = StrictJsonDecoder(WIRE_SCHEMA)


def validate_activities(df: DataFrame, json_col: str) -> DataFrame:
    """Add the activity columns and ``reason`` (null if ``json_col`` is valid), keeping all rows."""
    decoded = _ACTIVITY_JSON.decode(df, json_col).withColumnsRenamed(COLUMN_NAMES)
    return decoded.withColumn("input_props", tags())


def is_valid() -> Column:
    """Return a predicate for rows that passed ``validate_activities``."""
    return col("reason").isNull()


def parse_valid_activities(
    df: DataFrame, json_col: str, observation: Observation | str | None = None
) -> DataFrame:
    """Replace ``json_col`` with the parsed activity columns and drop invalid rows.

    ``observation`` collects the number of rejected rows per reason in the same pass. Use an
    ``Observation`` for batch, or the name of an observed metric for streaming.
    """
    validated = validate_activities(df, json_col)
    if observation is not None:
        validated = validated.observe(observation, *reject_count_aggs())
    return validated.where(is_valid()).drop("reason", json_col)


def get_rejected_rows(df: DataFrame, json_col: str) -> DataFrame:
    """Return the original rows that ``parse_valid_activities`` drops, with their ``reason``."""
    return (
        validate_activities(df, json_col)
        .where(~is_valid())
        .select(*df.columns, "reason")
    )


def decode_activities(df: DataFrame, json_col: str) -> DataFrame:
    """Add the activity columns without validation, for JSON written by this package."""
    decoded = inline(array(from_json(json_col, WIRE_SCHEMA)))
    return df.select("*", decoded).withColumnsRenamed(COLUMN_NAMES)


def reject_count_aggs() -> list[Column]:
    """Return aggregates that count rejected rows per ``reason``."""
    return [count_if(col("reason") == reason).alias(reason) for reason in REASONS]


def log_reject_counts(job: str, counts: Mapping[str, int]) -> None:
    """Log a warning with any non-zero counts from ``reject_count_aggs``."""
    nonzero = {reason: counts[reason] for reason in REASONS if counts.get(reason)}
    if nonzero:
        log.warning(
            "%s rejected %d invalid records: %s", job, sum(nonzero.values()), nonzero
        )
