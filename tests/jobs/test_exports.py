import json
import logging
from collections import Counter

from clickmill.functions.wire import WIRE_NAMES
from clickmill.jobs import exports
from clickmill.plans.catalog import load_expected_sql
from clickmill.plans.ingest import queries
from clickmill.schemas import ACTIVITY_FACTS, ACTIVITY_SCALARS
from tests.support import (
    activities,
    activity,
    read_rows,
    collect_sorted_rows,
    connect_duckdb,
    to_wire_fields,
)


def test_json_export_round_trips_activities(spark, odd_store):
    expected = Counter(
        (
            *(row[name] for name in ACTIVITY_SCALARS.names),
            *sorted(row["input_props"] or []),
        )
        for row in read_rows(odd_store, "activities")
    )

    exported = queries.activity_json_export(spark, odd_store).collect()

    assert Counter((*row[:9], *row.input_props) for row in exported) == expected
    for row in exported:
        values = dict(
            zip(ACTIVITY_SCALARS.names, row), input_props=dict(row.input_props)
        )
        assert json.loads(row.line_text) == to_wire_fields(values)


def test_publishes_all_valid_lines_with_exact_wire_fields(spark, odd_store):
    valid_activities = connect_duckdb(odd_store).sql(
        load_expected_sql(queries.batch_typed_activity_load)
    )
    expected = Counter(
        (*facts, *(tuple(tag.values()) for tag in tags))
        for _, *facts, tags in valid_activities.fetchall()
    )

    published = Counter()
    for message in queries.activity_topic_publish(spark, odd_store).collect():
        fields = json.loads(message.msg_value)
        assert list(fields) == list(WIRE_NAMES.values())
        assert (message.topic, message.msg_key) == ("web-activity", None)
        assert message[3:] == tuple(
            fields[WIRE_NAMES[name]] for name in message.__fields__[3:]
        )
        facts = (fields[WIRE_NAMES[name]] for name in ACTIVITY_FACTS.names)
        published[*facts, *sorted(fields["inputProps"].items())] += 1

    assert published == expected


def test_dump_logs_record_count_and_preserves_previous_dumps(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "clickmill")
    rows = [activity(referrer=referrer) for referrer in (None, "", "null")]

    first_path = exports.dump_with_keys(activities(spark, rows), str(tmp_path))
    second_path = exports.dump_with_keys(activities(spark, rows[:1]), str(tmp_path))

    assert first_path < second_path
    counts = collect_sorted_rows(
        exports.summarize_dump(spark, first_path), "referrer", "record_count"
    )
    assert counts == [(None, 1), ("", 1), ("null", 1)]
    assert f"dumped 3 records to {first_path}" in caplog.text
