"""Tests for strict JSON decoding. All inputs, even deliberately malformed ones, are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql.types import StructType

from clickmill.functions.strict_json import REASONS, StrictJsonDecoder
from clickmill.functions.wire import WIRE_SCHEMA
from clickmill.operators.parsing import validate_activities, parse_valid_activities
from clickmill.schemas import ACTIVITY, INT, LONG, STRING, STRING_MAP
from tests.support import activity, make_df, line, to_wire_fields


def decode(spark, texts):
    """Map each input text to its rejection reason, or to its parsed activity if it is valid."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    validated_rows = validate_activities(df, "text").collect()
    return {
        row.text: row.reason or {name: row[name] for name in ACTIVITY.names}
        for row in validated_rows
    }


def decode_in_python(text):
    def matches_type(value, data_type):
        if data_type == STRING_MAP:
            return type(value) is dict and all(
                isinstance(v, str) for v in value.values()
            )
        if data_type == STRING:
            return isinstance(value, str)
        limit = {INT: 2**31, LONG: 2**63}[data_type]
        return type(value) is int and -limit <= value < limit

    if not text.strip(" \t\r\n"):
        return "empty"
    try:
        document = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    values = [document.get(field.name) for field in WIRE_SCHEMA]
    if any(
        v is not None and not matches_type(v, f.dataType)
        for v, f in zip(values, WIRE_SCHEMA)
    ):
        return "wrong_type"
    if None in values[:-1]:
        return "missing_field"
    return dict(zip(ACTIVITY.names, [*values[:-1], values[-1] or {}]))


INVALID_TEXTS_BY_REASON = {
    "empty": [None, "", " \t\r\n"],
    "not_json": [
        "null",
        "7",
        " ",
        f"[{line()}]",
        line()[:-1],
        line() + line(),
        f"{line()},{line()}",
        line() + " x",
        line() + ',{"#":"0"}]}',
        line().replace('"', "'"),
        line().replace(":10,", ":010,"),
        line().replace(":10,", ":NaN,"),
        line().replace("site", "si\tte"),
        line()[:-1] + ",}",
        line(user_id="7")[:-1],
    ],
    "wrong_type": [
        line(user_id="7"),
        line(user_id=""),
        line(user_id=7.0),
        line(user_id=True),
        line(user_id=2**63),
        line(retail_price=2**31),
        line(referrer=7),
        line(referrer={}),
        line(referrer=["site"]),
        line(input_props=[]),
        line(input_props=""),
        line(input_props={"a": 1}),
        line(input_props={"a": None}),
        line(input_props={"a": {}}),
        '{"userId": "7"}',
    ],
    "missing_field": [
        "{}",
        line(referrer=None),
        line(margin_pct=None),
        line().replace("userId", "UserId"),
        json.dumps({"activity": to_wire_fields(activity())}),
    ],
}


@pytest.mark.parametrize("reason", REASONS)
def test_rejects_invalid_input_with_first_matching_reason(spark, reason):
    assert decode(spark, INVALID_TEXTS_BY_REASON[reason]) == dict.fromkeys(
        INVALID_TEXTS_BY_REASON[reason], reason
    )


def test_equivalent_json_decodes_to_same_activity(spark):
    fields = to_wire_fields(activity())
    variants = [
        line(),
        f" {line()}\r",
        line(input_props=None),
        line().replace(',"inputProps":{}', ""),
        line().replace("site", "\\u0073ite"),
        json.dumps(fields),
        json.dumps(fields, indent=2, sort_keys=True),
        json.dumps(fields | {"#": [1], "unparsed": "x", "items": None}),
        '{"userId":99,' + line()[1:],
    ]
    assert decode(spark, variants) == dict.fromkeys(variants, activity())


def test_accepts_edge_case_values(spark):
    rows = [
        activity(
            time_stamp=-(2**63),
            user_id=2**63 - 1,
            retail_price=-(2**31),
            action_code=-7,
        ),
        *(
            activity(referrer=text)
            for text in ["", "null", "7", 'a,"b":{', "a:b}", "😀", " "]
        ),
        activity(referrer="{", input_props={"": "", "a:b": "{}", "é": " "}),
        activity(input_props={"a": "null", "b": "x,y"}),
        activity(
            referrer="r" * 100_000, input_props={str(n): "v" for n in range(3000)}
        ),
    ]
    assert decode(spark, [line(**row) for row in rows]) == {
        line(**row): row for row in rows
    }


def test_duplicate_map_key_keeps_last_value(spark):
    tag_variants = ['{"a":"1","b":"2","a":"3"}', '{ "a":"1","b":"2","a":"3"}']
    texts = [line().replace("{}", variant) for variant in tag_variants]
    assert decode(spark, texts) == dict.fromkeys(
        texts, activity(input_props={"a": "3", "b": "2"})
    )


def test_matches_reference_parser_on_fuzzed_input(spark):
    rng = Random(1)
    tagged = activity(input_props={"device": "phone", "x": ""})
    seed_texts = [
        line(),
        line(input_props=None),
        line(**tagged),
        json.dumps(to_wire_fields(tagged)),
    ]
    texts = set()
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(
                [*'{}[]",:\\ \t\n-+.09eé', "", "null", "true", "9" * 9]
            )
            text = text[:pos] + replacement + text[pos + rng.choice([0, 1, 2]) :]
        texts.add(text)

    assert decode(spark, texts) == {text: decode_in_python(text) for text in texts}


def test_rejects_are_counted_in_the_same_pass(spark):
    reject_metrics = Observation()
    df = make_df(spark, "text string", [(line(),), ("",), ("{",), ("[]",), ("{}",)])

    assert len(parse_valid_activities(df, "text", reject_metrics).collect()) == 1
    assert reject_metrics.get == {
        "empty": 1,
        "not_json": 2,
        "wrong_type": 0,
        "missing_field": 1,
    }


def test_decodes_custom_flat_schema(spark):
    decoder = StrictJsonDecoder(StructType().add("id", INT, False).add("name", STRING))
    texts = ['{"id":1,"name":"a"}', '{"id":2}', '{"name":"c"}']

    decoded = decoder.decode(
        make_df(spark, "text string", zip(texts)), "text"
    ).collect()

    assert [row.reason or (row.id, row.name) for row in decoded] == [
        (1, "a"),
        (2, None),
        "missing_field",
    ]


def test_unsupported_schema_raises():
    with pytest.raises(ValueError, match="cannot decode"):
        StrictJsonDecoder(StructType().add("tags", STRING_MAP).add("id", INT))
