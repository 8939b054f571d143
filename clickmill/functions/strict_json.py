"""Strict decoding of JSON objects using only built-in expressions.

On its own ``from_json`` is too lenient for validation: it ignores trailing content after the first
value, and coerces numbers and objects in string fields. Each input is therefore wrapped in a
frame, ``{"items": [TEXT, {"#": CHECKSUM}]}``, whose second item holds the checksum only if the input
is exactly one JSON value. String fields are parsed as variants, which preserve their JSON type.

Most inputs take a fast path that skips the parser. Producers write *compact* objects: the declared
fields in schema order, without escapes. A single regex validates these, and their values are
extracted by position. This makes strict validation about as cheap as a lenient parse.
"""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat,
    create_map,
    exists,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    regexp_extract,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from clickmill.schemas import INT, LONG, STRING, STRING_MAP

EMPTY = "empty"
NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"
# Rejection reasons in order of precedence; the first that applies is reported.
REASONS = (EMPTY, NOT_JSON, WRONG_TYPE, MISSING_FIELD)

_CHECKSUM_FIELD = "#"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_PARSE_TYPES = {STRING: VariantType(), STRING_MAP: MapType(STRING, VariantType())}

# Compact values: strings without commas or escapes, and integers too short to overflow.
_PLAIN_STRING_PATTERN = r'"[^",\\\x00-\x1f]*+"'
_COMPACT_VALUE_PATTERNS = {
    INT: r"-?(?:0|[1-9][0-9]{0,8}+)",
    LONG: r"-?(?:0|[1-9][0-9]{0,17}+)",
    STRING: _PLAIN_STRING_PATTERN,
    STRING_MAP: rf"\{{(?:{_PLAIN_STRING_PATTERN}: ?{_PLAIN_STRING_PATTERN}(?:, ?{_PLAIN_STRING_PATTERN}: ?{_PLAIN_STRING_PATTERN})*+)?\}}",
}
_WHITESPACE = " \t\r\n"


class StrictJsonDecoder:
    """Decodes JSON against a flat schema of integers, strings and at most one trailing string map.

    Non-nullable fields are required. Fields outside the schema are ignored. For duplicate keys,
    the last value is used.
    """

    def __init__(self, schema: StructType):
        data_types = [field.dataType for field in schema]
        if (
            not set(data_types) <= _COMPACT_VALUE_PATTERNS.keys()
            or STRING_MAP in data_types[:-1]
        ):
            raise ValueError(f"cannot decode {schema.simpleString()} strictly")
        self.schema = schema

    def decode(self, df: DataFrame, json_col: str) -> DataFrame:
        """Add ``reason`` and the decoded fields, which are valid only where ``reason`` is null.

        The parser runs in a generator expression. Unlike a projection, the optimizer never inlines
        it into downstream filters, so each input is parsed once however many fields are used.
        """
        parsed = df.withColumn("_text", col(json_col)).withColumn(
            "_parsed", self._parser
        )
        return parsed.select(*df.columns, "_parsed.reason", *self._fields)

    @cached_property
    def _parser(self) -> Column:
        """Generator that yields null for compact JSON, otherwise a struct of reason and fields."""
        text = col("_text")
        is_compact = text.rlike(_compact_pattern(self.schema))
        raw_fields = [
            StructField(field.name, _PARSE_TYPES.get(field.dataType, field.dataType))
            for field in self.schema
        ]
        frames = array(_parse_framed(text, raw_fields))
        validated = transform(frames, lambda frame: self._check(text, frame))
        return explode_outer(when(is_compact, None).otherwise(validated))

    @cached_property
    def _fields(self) -> list[Column]:
        text, parsed = col("_text"), col("_parsed")
        return [
            when(
                parsed.isNull(), _extract_compact_value(text, position, field.dataType)
            )
            .otherwise(parsed[field.name])
            .alias(field.name)
            for position, field in enumerate(self.schema)
        ]

    def _check(self, text: Column, frame: Column) -> Column:
        has_wrong_type = lit(False)
        has_missing_field = lit(False)
        values = []
        for field in self.schema:
            raw = _get_frame_item(frame, 0)[field.name]
            value = raw.cast(field.dataType)
            if field.dataType == STRING:
                has_wrong_type |= _is_non_string(raw) & ~is_variant_null(raw)
            elif field.dataType == STRING_MAP:
                has_wrong_type |= exists(map_values(raw), _is_non_string)
                value = _deduplicate_map_keys(value)
            if not field.nullable:
                has_missing_field |= value.isNull()
            values.append(value.alias(field.name))

        # Reparse failed inputs without any fields to distinguish syntax errors from type errors.
        field_error = when(has_wrong_type, WRONG_TYPE).when(
            has_missing_field, MISSING_FIELD
        )
        reason = (
            when(_is_single_object(text, frame), field_error)
            .when(text.isNull() | (_trim_whitespace(text) == ""), EMPTY)
            .when(_is_single_object(text, _parse_framed(text, [])), WRONG_TYPE)
            .otherwise(NOT_JSON)
        )
        return struct(reason.alias("reason"), *values)


def _compact_pattern(schema: StructType) -> str:
    """Build the regex for compact JSON. An optional trailing map may be null or absent."""
    members = ""
    for field in schema:
        key_pattern = (", ?" if members else "") + f'"{re.escape(field.name)}": ?'
        value_pattern = _COMPACT_VALUE_PATTERNS[field.dataType]
        is_optional = field.nullable and field.dataType == STRING_MAP
        members += (
            f"(?:{key_pattern}(?:{value_pattern}|null))?"
            if is_optional
            else key_pattern + value_pattern
        )
    return rf"\A[{_WHITESPACE}]*+\{{{members}\}}[{_WHITESPACE}]*+\z"


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _extract_compact_value(text: Column, position: int, data_type: DataType) -> Column:
    """Extract a value by position from compact JSON, where only the trailing map may contain commas."""
    if data_type == STRING_MAP:
        # Skip the preceding members and the map's field name, then capture up to the closing brace.
        map_json = regexp_extract(
            text, rf"\A(?:[^,]*+,){{{position}}}[^:]*+: ?(\{{(?s:.*))\}}", 1
        )
        parsed_map = _deduplicate_map_keys(from_json(map_json, data_type))
        return when(text.endswith(":{}}"), create_map().cast(data_type)).otherwise(
            parsed_map
        )
    prefix = substring_index(text, ",", position + 1)
    if data_type == STRING:
        return substring_index(substring_index(prefix, '"', -2), '"', 1)
    return substring_index(substring_index(prefix, ":", -1), "}", 1).cast(data_type)


def _deduplicate_map_keys(map_col: Column) -> Column:
    def keep_last_per_key(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        return F.filter(
            entries,
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == size(entries) - index,
        )

    return map_from_entries(
        transform(array(map_entries(map_col)), keep_last_per_key)[0]
    )


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_framed(text: Column, fields: list[StructField]) -> Column:
    framed = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{_CHECKSUM_FIELD}":"'),
        _checksum(text),
        lit('"}]}'),
    )
    item_schema = StructType([*fields, StructField(_CHECKSUM_FIELD, STRING)])
    frame_schema = (
        StructType().add("items", ArrayType(item_schema)).add("unparsed", STRING)
    )
    # Parse failures are slow, so skip inputs that cannot be JSON objects.
    has_braces = _trim_whitespace(text).startswith("{") & _trim_whitespace(
        text
    ).endswith("}")
    return when(has_braces, from_json(framed, frame_schema, _PARSER_OPTIONS))


def _get_frame_item(frame: Column, index: int) -> Column:
    return get(frame["items"], index)


def _is_single_object(text: Column, frame: Column) -> Column:
    return (
        frame["unparsed"].isNull()
        & (size(frame["items"]) == 2)
        & _get_frame_item(frame, 0).isNotNull()
        & (_get_frame_item(frame, 1)[_CHECKSUM_FIELD] == _checksum(text))
    )


def _is_non_string(variant: Column) -> Column:
    return schema_of_variant(variant) != "STRING"
