"""Helpers for running NumPy code on text inside Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickmill.llm.arrays import find_runs

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17
_ROW_BYTES = 16

Batches = Iterable[pa.RecordBatch]


def slices(batches: Batches, column: str = "text", size: int = SLICE_BYTES) -> Batches:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``column``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, count in zip(*find_runs(np.cumsum(row_sizes) // size)):
            yield batch.slice(start, count)


def text_slices(texts: list[str], size: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Like ``slices``, but for an in-memory list of strings."""
    row_sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + _ROW_BYTES
    for start, count in zip(*find_runs(np.cumsum(row_sizes) // size)):
        yield texts[start : start + count]


def to_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a text column, converting nulls to empty strings and replacing invalid UTF-8."""
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") if value else "" for value in values]


def iter_tuples(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of the given columns."""
    return zip(*(batch[name].to_pylist() for name in columns))


def to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Call this on the driver, not inside a task."""
    return pa.schema(to_arrow_type(DataType.fromDDL(ddl)))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def make_text_udf(
    batch_fn: Callable[[list[str]], Mapping[str, Any]],
    ddl: str,
    size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the schema ``ddl``.

    ``batch_fn`` takes a list of texts and returns the output columns keyed by field name.
    """
    schema = to_arrow_schema(ddl)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], size=size)
        results = [
            pa.record_batch(batch_fn(to_strings(batch["text"])), schema)
            for batch in batches
        ]
        return pa.Table.from_batches(results, schema).to_struct_array().combine_chunks()

    # Marked nondeterministic only so that Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(apply, DataType.fromDDL(ddl)).asNondeterministic()
    return lambda text: udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )
