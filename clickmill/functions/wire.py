"""The wire format: one JSON object per activity, as a file line or a topic message."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    map_entries,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from clickmill.schemas import ACTIVITY, STRING_MAP

# The JSON field name of each activity column.
WIRE_NAMES = {
    "time_stamp": "timeStamp",
    "product_id": "productId",
    "user_id": "userId",
    "referrer": "referrer",
    "retail_price": "retailPrice",
    "product_discount_pct": "productDiscountPct",
    "cart_discount_pct": "cartDiscountPct",
    "action_code": "actionCode",
    "margin_pct": "marginPct",
    "input_props": "inputProps",
}
COLUMN_NAMES = {field: column for column, field in WIRE_NAMES.items()}

WIRE_SCHEMA = StructType(
    [
        StructField(
            WIRE_NAMES[field.name], field.dataType, nullable=field.name == "input_props"
        )
        for field in ACTIVITY
    ]
)


def tags() -> Column:
    """Return ``input_props``, or an empty map if it is null."""
    return coalesce("input_props", create_map().cast(STRING_MAP))


def sorted_tags() -> Column:
    """Return the tags as an array of entries sorted by key, since maps are not comparable."""
    return sort_array(map_entries(tags())).alias("input_props")


def to_json_line(struct_col: Column) -> Column:
    """Serialize a struct to a single JSON line, including null fields."""
    return to_json(struct_col, {"ignoreNullFields": "false"})


def activity_json() -> Column:
    """Serialize a row's activity columns to the wire format."""
    columns = {name: col(name) for name in WIRE_NAMES} | {"input_props": tags()}
    return to_json_line(
        struct(*(columns[name].alias(WIRE_NAMES[name]) for name in columns))
    )
