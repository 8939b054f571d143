"""Bin packing of tokenized documents into fixed-length sequences without unnecessary splits.

Only the histogram of piece lengths (at most ``capacity`` entries) is collected to the driver. It
is packed with the minimum bin slack heuristic, and each piece is assigned a slot by its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched
from math import isqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from clickmill.llm.batches import Batches, to_arrow_schema, to_record_batch, slices
from clickmill.llm.bin_slack import minimum_slack_bins
from clickmill.llm.documents import select_id_and_text, deduplicate_by_id
from clickmill.llm.tokens import ID_BYTES, TextEncoder, pack_ids
from clickmill.operators.joins import MAX_BROADCAST_ROWS
from clickmill.operators.ordered import with_running_aggregate
from clickmill.scratch import materialize

# Bytes of text per tokenization batch. Larger batches benefit more from repeated words.
TOKENIZED_BYTES = 1 << 25

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "size long, low long, high long, per_bin long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign positions with ``place_pieces``."""
    return place_pieces(
        tokenize_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token IDs followed by ``eos_id``, and is split only if it
    exceeds ``capacity`` tokens. ``ids`` holds little-endian uint32 values. Null or empty text
    yields only ``eos_id``. Document IDs are resolved by ``deduplicate_by_id``, other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = to_arrow_schema(_PIECE_SCHEMA)

    def split_document(doc_id: int, ids: bytes) -> Iterator[tuple]:
        for piece_no, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
            piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
            yield doc_id, piece_no, start, len(piece) // ID_BYTES, piece

    def tokenize(batches: Batches) -> Batches:
        encoder = TextEncoder(tokenizer_json)
        eos_bytes = pack_ids([eos_id])
        for batch in slices(batches, size=TOKENIZED_BYTES):
            encoded = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
            rows = (
                row
                for doc_id, ids in encoded
                for row in split_document(doc_id, ids + eos_bytes)
            )
            yield from (to_record_batch(chunk, schema) for chunk in batched(rows, 1000))

    return select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, fullest first, and filled from offset 0 without gaps. Ties in
    length are broken by ``doc_id`` and ``piece``, so the result does not depend on partitioning.
    """
    spark, pieces = pieces.sparkSession, materialize(pieces, "pieces")
    length_counts = dict(
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    plan = to_record_batch(
        _allocate_slots(length_counts, capacity), to_arrow_schema(_SLOT_SCHEMA)
    )
    slots = spark.createDataFrame(pa.table(plan))
    if plan.num_rows <= MAX_BROADCAST_ROWS:
        slots = broadcast(slots)

    # To limit skew, even the most frequent length is ranked in blocks of about sqrt(count) rows.
    num_blocks = isqrt(max(length_counts.values(), default=1))
    order_by = "row.doc_id", "row.piece"
    wrapped = pieces.select("length", struct("*").alias("row"))
    block = pmod(xxhash64(*order_by), lit(num_blocks))
    ranked = with_running_aggregate(wrapped, ["length"], block, order_by, F.sum, lit(1))

    relative_rank = col("running") - col("low")
    join_condition = (col("length") == col("size")) & col("running").between(
        slots.low, slots.high
    )
    placement = {
        "sequence_id": col("first_sequence") + expr("(running - low) div per_bin"),
        "offset": col("first_offset") + relative_rank % col("per_bin") * col("size"),
    }
    input_columns = (
        col("row")[name].alias(name) for name in pieces.columns if name not in placement
    )
    placement_columns = (column.alias(name) for name, column in placement.items())
    return ranked.join(slots, join_condition).select(*input_columns, *placement_columns)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _allocate_slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the 1-based rank range assigned to each piece length in each run of identical bins."""
    assigned_counts, sequence_id = Counter(), 0
    for bin_contents, num_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(bin_contents.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * num_bins
            yield length, first_rank, assigned_counts[
                length
            ], count, sequence_id, offset
            offset += length * count
        sequence_id += num_bins
