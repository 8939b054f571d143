"""Generate a small synthetic test dataset with many edge cases.

Timestamps fall on or within a millisecond of the boundaries that queries check. The data is skewed
so that a third of the rows share one user and product, and each table is a multi-file directory.
"""

import json
from collections import Counter
from pathlib import Path
from random import Random
from typing import Any

from clickmill.functions.buckets import DAY_MS, HOUR_MS, MINUTE_MS
from clickmill.sources.tables import TABLE_SCHEMAS
from tests.support import (
    FIRST_HOUR,
    MIDNIGHT_MS,
    activity,
    append_file,
    line,
    to_wire_fields,
)

HALF_HOUR_MS = 30 * MINUTE_MS

REFERRERS = (
    ["site"] * 8 + ["bing"] * 4 + ["", " site", "Bing", "null", 'a,"b"\n', "～", "😀"]
)
TAGS = [
    {},
    {"Z": None},
    None,
    {"device": "phone"},
    {"topic": "x", "é": "", "Z": "z"},
    {"a,b": "}"},
]
IMPLAUSIBLE_TIMESTAMPS = [0, -1, -HOUR_MS - 1, 5000, MIDNIGHT_MS + 365 * DAY_MS]
# Synthetic payloads that are deliberately malformed or violate the schema.
INVALID_TEXTS = [
    "",
    " \t",
    "null",
    "[1]",
    "{}",
    "no json at all",
    line()[:40],
    line() + line(),
    line(user_id="7"),
    line(retail_price=2**31),
    line(referrer=None),
    line(input_props={"a": 1}),
]


def write_edge_case_store(output_dir: Path) -> str:
    rng = Random(7)
    messages = _make_messages(rng)
    tables = {
        "activities": make_edge_case_activities(rng, 1500),
        "activity_lines": _make_landing_lines(rng),
        "topic_messages": messages,
        "offset_log": _make_offset_log(rng, messages),
        "hourly_totals": [
            (*key, *_make_counts(rng)) for key in _make_hourly_keys(rng, 120)
        ],
        "state_snapshots": _make_snapshots(rng),
        "products": [
            (product, rng.choice([0, 10, 10, 60])) for product in range(1000, 1021)
        ],
    }
    for table_name, rows in tables.items():
        for file_index in range(3):
            append_file(
                output_dir / f"{table_name}.parquet",
                TABLE_SCHEMAS[table_name],
                rows[file_index::3],
            )
    return str(output_dir)


def make_edge_case_activities(rng: Random, count: int) -> list[dict[str, Any]]:
    """Generate four weeks of activity rows, including null referrers and exact duplicates."""
    rows = []
    for _ in range(count):
        day_ms = MIDNIGHT_MS - rng.choice([0, 0, 1, 6, 7, 8, 14, 20, 27]) * DAY_MS
        row = _make_activity(
            rng, day_ms + _random_boundary_ms(rng, 8), range(999, 1030)
        )
        rows.append(row | {"referrer": None} if rng.random() < 0.05 else row)
    return rows + rng.sample(rows, count // 20)


def _random_boundary_ms(rng: Random, num_half_hours: int) -> int:
    return rng.randrange(num_half_hours) * HALF_HOUR_MS + rng.choice([-1, 0, 0, 1, 999])


def _make_activity(
    rng: Random, event_time_ms: int, product_ids: range
) -> dict[str, Any]:
    is_hot_key = rng.random() < 1 / 3
    return activity(
        time_stamp=(
            rng.choice(IMPLAUSIBLE_TIMESTAMPS) if rng.random() < 0.03 else event_time_ms
        ),
        product_id=1001 if is_hot_key else rng.choice(product_ids),
        user_id=(
            1
            if is_hot_key
            else rng.choice([-5, 1, 2**40, *range(2, 2 + len(product_ids))])
        ),
        referrer=rng.choice(REFERRERS),
        retail_price=rng.choice([10, 10, 10, 60, 0, -3, 2**31 - 1]),
        product_discount_pct=rng.choice([0, 0, 0, 20, 25, -5, 120]),
        cart_discount_pct=rng.choice([0, 0, 5, 10]),
        action_code=rng.choice([0, 0, 0, 1, 1, 2, 2, -1, 3]),
        margin_pct=rng.choice([10, 30, -1]),
        input_props=rng.choice(TAGS),
    )


def _text(rng: Random, event_time_ms: int) -> str:
    row = _make_activity(rng, event_time_ms, range(999, 1003))
    fields = to_wire_fields(row)
    json_variants = [
        line(**row),
        line(**row),
        f" {json.dumps(fields)}\t",
        json.dumps({"extra": [1]} | fields, sort_keys=True),
        json.dumps(
            {name: value for name, value in fields.items() if name != "inputProps"}
        ),
    ]
    return rng.choice(INVALID_TEXTS if rng.random() < 0.1 else json_variants)


def _make_landing_lines(rng: Random) -> list[tuple]:
    line_counts = {"web 1/a=b+c%20.jsonl": 200, "_späť.jsonl": 60}
    return [("broken.jsonl", 1, ""), ("broken.jsonl", 2, "{")] + [
        (
            file_name,
            line_no + 1,
            _text(rng, MIDNIGHT_MS + 22 * HOUR_MS + _random_boundary_ms(rng, 8)),
        )
        for file_name, line_count in line_counts.items()
        for line_no in range(line_count)
    ]


def _make_messages(rng: Random) -> list[tuple]:
    offsets = Counter({("web", 0): 5, ("web", 1): 2**33, ("kiosk", 0): 1})
    active_hours = [22, 23, 26, 31, 33]
    arrival_times = sorted(
        MIDNIGHT_MS + rng.choice(active_hours) * HOUR_MS + _random_boundary_ms(rng, 4)
        for _ in range(600)
    )
    rows = []
    for arrival_ms in arrival_times:
        delay_ms = rng.choice(
            [0, 0, 0, 4000, HALF_HOUR_MS, 3 * HALF_HOUR_MS, -3 * HALF_HOUR_MS]
        )
        value = _text(
            rng, arrival_ms - delay_ms + rng.choice([-1, 0, 0, 1, -4 * HOUR_MS])
        )
        if rows and rng.random() < 0.15:
            value = rng.choice(
                [None, *(recent_message[4] for recent_message in rows[-60:])]
            )
        topic_partition = rng.choice(list(offsets))
        rows.append(
            (*topic_partition, offsets[topic_partition], None, value, arrival_ms)
        )
        offsets[topic_partition] += 1
    return [*rows, ("web", 9, 70, "key", line(), arrival_times[-1] + 1)]


def _make_offset_log(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = [("retired", 0, 0, 10), ("retired", 0, 20, 20)]
    for topic_partition in [("web", 0), ("web", 1)]:
        from_offset = min(row[2] for row in messages if row[:2] == topic_partition) - 4
        for _ in range(40):
            until_offset = from_offset + rng.choice([0, 1, 4, 8])
            rows.append((*topic_partition, from_offset, until_offset))
            from_offset = max(until_offset + rng.choice([0, 0, 0, 1, 2, -1, -6]), 0)
    return rows + rng.sample(rows, 8)


def _make_hourly_keys(rng: Random, count: int) -> list[tuple]:
    hours = [FIRST_HOUR + hour for hour in (-24, -1, 0, 1, 23, 24, 26)]
    key_domains = [range(1001, 1003), REFERRERS, hours]
    return sorted({tuple(map(rng.choice, key_domains)) for _ in range(count)})


def _make_counts(rng: Random) -> tuple[int, int, int]:
    return rng.randrange(4), rng.randrange(2), rng.randrange(2)


def _make_snapshots(rng: Random) -> list[tuple]:
    rows = []
    for key in _make_hourly_keys(rng, 60):
        batch_ms = MIDNIGHT_MS + DAY_MS
        for _ in range(rng.randint(1, 8)):
            batch_ms += rng.choice(
                [4000, 4000, 8000, 90 * MINUTE_MS, 90 * MINUTE_MS + 4000]
            )
            rows.append((batch_ms, *key, *_make_counts(rng)))
    return rng.sample(rows, len(rows)) + rng.sample(rows, 20)
