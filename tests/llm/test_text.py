import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.arrays import Ragged
from clickmill.llm.batches import slices, to_strings
from clickmill.llm.text import (
    tokenize_alphanumeric,
    shingles,
    tokenize_whitespace,
    window_minima,
)

property_test_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.text("aAbéÉİı1_-. \t\n\x0b\x1c\xa0\x00😀", max_size=14), max_size=6)
int_rows_strategy = st.lists(
    st.lists(st.integers(1, 4), max_size=9), min_size=1, max_size=6
)


def make_ragged(rows):
    return Ragged.of([np.array(row, np.uint64) for row in rows])


def assert_hashed_one_to_one(hashes, rows):
    assert hashes.sizes.tolist() == [len(row) for row in rows]
    items = [item for row in rows for item in row]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@property_test_settings
@given(texts)
def test_tokenize_whitespace_splits_and_lowercases_ascii_only(texts):
    expected = [text.encode().lower().split() for text in texts]
    assert_hashed_one_to_one(tokenize_whitespace(texts).hashes, expected)


@property_test_settings
@given(texts)
def test_tokenize_alphanumeric_returns_token_offsets(texts):
    tokens = tokenize_alphanumeric(texts)

    expected = [
        match.span() for text in texts for match in re.finditer(r"[^\W_]+", text)
    ]
    assert list(zip(tokens.starts, tokens.ends)) == expected


@property_test_settings
@given(int_rows_strategy, st.integers(1, 5))
def test_shingles_do_not_cross_row_boundaries(rows, width):
    expected = [
        [
            tuple(row[start : start + width])
            for start in range(max(len(row) - width + 1, bool(row)))
        ]
        for row in rows
    ]
    assert_hashed_one_to_one(shingles(make_ragged(rows), width), expected)


@property_test_settings
@given(int_rows_strategy, st.integers(1, 5))
def test_window_minima_match_brute_force(rows, width):
    def is_window_minimum(row, index):
        starts = range(
            max(index - width + 1, 0), max(min(index, len(row) - width), 0) + 1
        )
        return any(row[index] == min(row[start : start + width]) for start in starts)

    expected = [
        is_window_minimum(row, index) for row in rows for index in range(len(row))
    ]
    assert window_minima(make_ragged(rows), width).tolist() == expected


@property_test_settings
@given(int_rows_strategy)
def test_sets_round_trip_through_sliced_binary_column(rows):
    column = make_ragged([[7], *rows]).distinct().to_binary()[1:]

    decoded_rows = Ragged.from_binary(column, np.uint64).rows()
    assert [row.tolist() for row in decoded_rows] == [sorted(set(row)) for row in rows]


def test_batch_slices_preserve_texts_and_replace_invalid_utf8():
    raw_column = pa.array([b"x" * 500, None, b"\xff", b"", b"y" * 90]).view(pa.string())

    text_batches = [
        to_strings(batch["text"])
        for batch in slices([pa.record_batch({"text": raw_column})], size=100)
    ]

    assert len(text_batches) > 1
    assert sum(text_batches, []) == ["x" * 500, "", "�", "", "y" * 90]
