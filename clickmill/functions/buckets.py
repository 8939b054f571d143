"""Time bucketing over epoch milliseconds, independent of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    to_utc_timestamp,
    try_subtract,
    unix_millis,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Hour labels in the batch report are multiples of this many milliseconds.
LABEL_STEP_MS = 9999
# 1970-01-05, the first Monday after the epoch.
FIRST_MONDAY_MS = 4 * DAY_MS


def to_millis(instant: str) -> int:
    """Convert an ISO 8601 date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(instant)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * SECOND_MS)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def trunc_div(value: Column | str, divisor: int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", _to_column(value), lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    return trunc_div(value, divisor) - (_to_column(value) % divisor < 0).cast("long")


def floor_to(millis: Column | str, step: int, origin: Column | int = 0) -> Column:
    """Round ``millis`` down to the nearest ``origin + n * step``; return null on underflow."""
    millis = _to_column(millis)
    return try_subtract(millis, pmod(millis % step - origin, lit(step)))


def hour_floor(millis: Column | str = "time_stamp") -> Column:
    """Return the start of the UTC hour as ``hour_ms``."""
    return floor_to(millis, HOUR_MS).alias("hour_ms")


def day_floor(millis: Column | str = "time_stamp") -> Column:
    """Return the start of the UTC day as ``day_ms``."""
    return floor_to(millis, DAY_MS).alias("day_ms")


def week_floor(millis: Column | str = "time_stamp") -> Column:
    """Return the start of the week (Monday 00:00 UTC) as ``week_ms``."""
    return floor_to(millis, WEEK_MS, FIRST_MONDAY_MS).alias("week_ms")


def epoch_hour(millis: Column | str = "time_stamp") -> Column:
    """Return the speed layer's ``epoch_hour`` bucket: hours since the epoch, truncated toward zero."""
    return trunc_div(millis, HOUR_MS).alias("epoch_hour")


def hour_label(millis: Column | str = "time_stamp", zone: str = "+00:00") -> Column:
    """Return the batch report's ``hour_label`` bucket.

    The label is the start of the hour plus the timestamp's millisecond component, truncated toward
    zero to a multiple of ``LABEL_STEP_MS``. It usually falls just before its hour, and about one
    hour in ten has two labels, so use ``hour_floor`` unless the result must match existing reports.
    """
    millis = _to_column(millis)
    raw_label_ms = local_hour_start(millis, zone) + pmod(millis, lit(SECOND_MS))
    return (trunc_div(raw_label_ms, LABEL_STEP_MS) * LABEL_STEP_MS).alias("hour_label")


def batch_end(millis: Column | str, interval_ms: int) -> Column:
    """Return the end of the epoch-aligned batch interval containing ``millis`` as ``batch_ms``."""
    return (floor_to(millis, interval_ms) + interval_ms).alias("batch_ms")


def arrival_ms() -> Column:
    """Return the time the broker received the message, in epoch milliseconds."""
    return unix_millis("appended_at")


def in_time_range(millis: Column | str, start_ms: int, end_ms: int) -> Column:
    """Check whether ``millis`` is in the half-open interval ``[start_ms, end_ms)``."""
    return (_to_column(millis) >= start_ms) & (_to_column(millis) < end_ms)


def is_within_gap(current_ms: Column, previous_ms: Column, max_gap_ms: int) -> Column:
    """Check whether the elapsed time is at most ``max_gap_ms``; false if ``previous_ms`` is null."""
    return coalesce(try_subtract(current_ms, previous_ms) <= max_gap_ms, lit(False))


def _fixed_offset_ms(zone: str) -> int | None:
    match = re.fullmatch(r"([+-])(\d\d):(\d\d)", zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return int(sign + hours) * HOUR_MS + int(sign + minutes) * MINUTE_MS


def _zone_offset_ms(millis: Column, zone: str) -> Column:
    fixed_offset = _fixed_offset_ms(zone)
    if fixed_offset is not None:
        return lit(fixed_offset)
    return unix_millis(from_utc_timestamp(timestamp_millis(millis), zone)) - millis


def local_hour_start(millis: Column | str, zone: str) -> Column:
    """Return the start of the local hour. ``zone`` is a UTC offset (``+05:30``) or a region ID."""
    return floor_to(millis, HOUR_MS, -_zone_offset_ms(_to_column(millis), zone))


def local_day_start(millis: Column | str, zone: str) -> Column:
    """Return the start of the local day, accounting for DST transitions."""
    offset = _zone_offset_ms(_to_column(millis), zone)
    start = floor_to(millis, DAY_MS, -offset)
    if _fixed_offset_ms(zone) is not None:
        return start
    return unix_millis(to_utc_timestamp(timestamp_millis(start + offset), zone))


def local_hour_of_day(millis: Column | str, zone: str) -> Column:
    """Return the local hour of day (0 to 23)."""
    millis = _to_column(millis)
    ms_since_midnight = pmod(
        millis % DAY_MS + _zone_offset_ms(millis, zone), lit(DAY_MS)
    )
    return trunc_div(ms_since_midnight, HOUR_MS).cast("int")
