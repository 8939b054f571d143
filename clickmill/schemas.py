"""Explicit schemas and key columns. No reader in this package infers a schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_MAP = MapType(STRING, STRING)


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Activity fields other than the timestamp and tags.
ACTIVITY_FACTS = record(
    product_id=LONG,
    user_id=LONG,
    referrer=STRING,
    retail_price=INT,
    product_discount_pct=INT,
    cart_discount_pct=INT,
    action_code=INT,
    margin_pct=INT,
)
ACTIVITY_SCALARS = record(record(time_stamp=LONG), ACTIVITY_FACTS)
ACTIVITY = record(ACTIVITY_SCALARS, input_props=STRING_MAP)
LAKE_ROW = record(record(epoch_hour=LONG), ACTIVITY_FACTS)

LANDING_LINE = record(file_name=STRING, line_no=LONG, line_text=STRING)

TOPIC_PARTITION = record(topic=STRING, partition_id=LONG)
TOPIC_MESSAGE = record(
    TOPIC_PARTITION,
    msg_offset=LONG,
    msg_key=STRING,
    msg_value=STRING,
    appended_at=TimestampType(),
)
# A range includes from_offset and excludes until_offset.
OFFSET_RANGE = record(TOPIC_PARTITION, from_offset=LONG, until_offset=LONG)

ACTION_COUNTS = record(view_count=LONG, cart_count=LONG, purchase_count=LONG)
HOURLY_KEY = record(product_id=LONG, referrer=STRING, epoch_hour=LONG)
DAILY_KEY = record(product_id=LONG, referrer=STRING, day_ms=LONG)
HOURLY_TOTALS = record(HOURLY_KEY, ACTION_COUNTS)
STATE_SNAPSHOT = record(record(batch_ms=LONG), HOURLY_TOTALS)

PRODUCT = record(product_id=LONG, list_price=INT)
SHOPPER = record(
    user_id=LONG,
    loyalty_tier=STRING,
    profile=record(device=STRING, member_days=INT, newsletter=BooleanType()),
    interests=ArrayType(STRING),
    account_closed=BooleanType(),
)
# One product impression in a trial where exposure to the offer was randomly assigned.
PROMO_TRIAL = record(
    record(
        time_stamp=LONG,
        product_id=LONG,
        user_id=LONG,
        referrer=STRING,
        retail_price=INT,
    ),
    offer_pct=INT,
    promoted=BooleanType(),
    bought=BooleanType(),
)

COUNT_COLUMNS = tuple(ACTION_COUNTS.names)
HOURLY_KEY_COLUMNS = tuple(HOURLY_KEY.names)
DAILY_KEY_COLUMNS = tuple(DAILY_KEY.names)
TOPIC_PARTITION_COLUMNS = tuple(TOPIC_PARTITION.names)
MESSAGE_ID_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "msg_offset")
