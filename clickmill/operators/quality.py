"""Data quality checks and deduplication for the activity feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    size,
    struct,
    try_subtract,
)

from clickmill.functions.actions import is_known_action
from clickmill.functions.buckets import arrival_ms, hour_floor
from clickmill.operators.joins import join_as_struct
from clickmill.schemas import ACTIVITY_SCALARS


def profile_activities(activities: DataFrame) -> DataFrame:
    """Compute a one-row profile of counts, time range and data quality in a single scan."""
    return activities.agg(
        count("*").alias("activity_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("referrer").alias("referrer_count"),
        count_if(col("referrer").isNull()).alias("null_referrer_rows"),
        count_if(~is_known_action()).alias("unknown_code_rows"),
        count_if(size("input_props") > 0).alias("tagged_rows"),
        F.min("time_stamp").alias("min_time_stamp"),
        F.max("time_stamp").alias("max_time_stamp"),
    )


def deduplicate_activities(activities: DataFrame) -> DataFrame:
    """Deduplicate activities, ignoring tags, and count the occurrences of each in ``copies``."""
    return activities.groupBy(*ACTIVITY_SCALARS.names).agg(count("*").alias("copies"))


def find_referrer_variants(activities: DataFrame) -> DataFrame:
    """Find referrers that differ only in case or padding from a more common ``usual_spelling``.

    Reports match referrers exactly, so a variant's rows are not counted under the canonical one.
    """
    spellings = (
        activities.where(col("referrer").isNotNull())
        .groupBy("referrer")
        .agg(count("*").alias("activity_count"))
        .withColumn("folded", lower(btrim("referrer", lit(" \t\r\n"))))
    )
    most_common = F.min(struct((-col("activity_count")).alias("rarity"), "referrer"))
    canonical = spellings.groupBy("folded").agg(most_common.alias("spelling"))
    variants = join_as_struct(
        spellings, canonical, ["folded"], "usual", "inner"
    ).select(
        "referrer",
        "activity_count",
        col("usual.spelling.referrer").alias("usual_spelling"),
        (-col("usual.spelling.rarity")).alias("usual_count"),
    )
    return variants.where(col("referrer") != col("usual_spelling"))


def profile_arrival_delays(
    activities: DataFrame, on_time_ms: int, overdue_ms: int
) -> DataFrame:
    """Summarize latency from event time to broker arrival, per topic and arrival hour."""
    event_ms = col("time_stamp")
    broker_ms = arrival_ms()
    return activities.groupBy(
        "topic", hour_floor(broker_ms).alias("arrival_hour_ms")
    ).agg(
        count_if(event_ms > broker_ms).alias("early_count"),
        count_if(event_ms.between(broker_ms - on_time_ms, broker_ms)).alias(
            "prompt_count"
        ),
        count_if(
            event_ms.between(broker_ms - overdue_ms, broker_ms - on_time_ms - 1)
        ).alias("delayed_count"),
        count_if(event_ms < broker_ms - overdue_ms).alias("overdue_count"),
        F.max(try_subtract(broker_ms, event_ms)).alias("max_delay_ms"),
    )
