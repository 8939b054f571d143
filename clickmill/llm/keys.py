"""Corpus-wide aggregations over hashed keys, such as counts and first occurrences.

A corpus has about as many n-grams as words, and nearly all are unique. With one row per n-gram,
aggregating and joining back would cost several times the corpus size. Instead, each block of
documents pre-aggregates its keys, shuffles them as one array per key bucket, and receives results
only for keys that also occur in other blocks. Even a hot key is sent to its bucket only once per
block. The number of blocks and buckets scales with the corpus, so their size stays bounded.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from clickmill.llm.arrays import Ragged, change_mask, find_runs
from clickmill.llm.batches import Batches
from clickmill.llm.workspace import Store
from clickmill.session import get_shuffle_partition_count

# Target number of keys per document block and per bucket.
GROUP_KEYS = 1 << 19

_COUNT_MESSAGE_SCHEMA = "receiver long, sender long, key binary, count binary"
_LABEL_MESSAGE_SCHEMA = (
    "receiver long, sender long, key binary, first binary, second binary"
)
_VALUE_MESSAGE_SCHEMA = "receiver long, sender long, key binary, value binary"
_MAX_MESSAGE_SCHEMA = "receiver long, sender long, value binary"
_FLAG_MESSAGE_SCHEMA = "receiver long, sender long, flags binary"
_POSTING_MESSAGE_SCHEMA = (
    "receiver long, sender long, key binary, doc_id binary, place binary,"
    " first_doc_id binary, first_place binary"
)


def map_with_counts(
    docs: DataFrame,
    key_count: int,
    extract_keys: Callable[[pa.Table], Ragged],
    map_fn: Callable[[pa.Table, Ragged, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(block, keys, counts)`` to each block of ``docs``.

    ``key_count`` is the estimated total number of keys. ``counts`` holds the corpus-wide count of
    each 64-bit key in the block. About one key in ten thousand collides with another on the same
    counter, which inflates its count by the same amount in every block.
    """
    num_groups = _group_count(docs, key_count)

    def get_counter_ids(keys: Ragged) -> np.ndarray:
        return _assign_buckets(keys.values, num_groups) << 32 | keys.values.astype(
            np.uint32
        )

    def count_block_keys(block: pa.Table) -> pa.Table:
        unique_keys, counts = np.unique(
            get_counter_ids(extract_keys(block)), return_counts=True
        )
        payload = {
            "key": unique_keys.astype(np.uint32),
            "count": counts.astype(np.uint32),
        }
        return _pack_messages(unique_keys >> 32, block["block"][0].as_py(), payload)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = extract_keys(block)
        unique_keys, inverse, counts = np.unique(
            get_counter_ids(keys), return_inverse=True, return_counts=True
        )
        if responses.num_rows:
            shared_keys = Ragged.from_binary(responses["key"], np.uint32)
            indices = np.searchsorted(
                unique_keys,
                _expand_senders(responses, shared_keys) << 32 | shared_keys.values,
            )
            counts[indices] = Ragged.from_binary(responses["count"], np.uint32).values
        return map_fn(block, keys, counts[inverse])

    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_groups))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(count_block_keys, _COUNT_MESSAGE_SCHEMA)
    totals = partial_counts.groupBy("receiver").applyInArrow(
        _sum_counts, _COUNT_MESSAGE_SCHEMA
    )
    return blocks.cogroup(totals.groupBy("receiver")).applyInArrow(map_block, schema)


def _sum_counts(bucket: pa.Table) -> pa.Table:
    keys = Ragged.from_binary(bucket["key"], np.uint32)
    counts = Ragged.from_binary(bucket["count"], np.uint32).values
    inverse = np.unique(keys.values, return_inverse=True)[1]
    totals = np.bincount(inverse, counts).clip(max=np.iinfo(np.uint32).max)[inverse]
    is_shared = totals > counts
    payload = {
        "key": keys.values[is_shared],
        "count": totals[is_shared].astype(np.uint32),
    }
    return _pack_messages(
        _expand_senders(bucket, keys)[is_shared], bucket["receiver"][0].as_py(), payload
    )


def map_with_label_variation(
    docs: DataFrame,
    key_count: int,
    extract_keys: Callable[[pa.Table], tuple[Ragged, np.ndarray]],
    map_fn: Callable[[pa.Table, Ragged, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    store: Store,
) -> DataFrame:
    """Apply ``map_fn(block, keys, shared, varied)`` to each block of ``docs``.

    ``extract_keys`` returns the keys and two rows of 16-bit labels. ``shared`` flags keys that also
    occur in another document. ``varied`` flags, for each label, whether it is 0 or differs across
    the key's occurrences. Keys that collide on the same counter are treated as one key.
    Responses are materialized with ``store`` to free the disk used by the much larger requests.
    """
    num_groups = _group_count(docs, key_count)

    def aggregate_block(block: pa.Table) -> tuple:
        keys, labels = extract_keys(block)
        counter_ids = _assign_buckets(
            keys.values, num_groups
        ) << 32 | keys.values.astype(np.uint32)
        return keys, *_merge_labels_by_key(counter_ids, [*labels, keys.owners + 1])

    def build_requests(block: pa.Table) -> pa.Table:
        _, unique_keys, _, (first, second, _) = aggregate_block(block)
        payload = {
            "key": unique_keys.astype(np.uint32),
            "first": first,
            "second": second,
        }
        return _pack_messages(unique_keys >> 32, block["block"][0].as_py(), payload)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, inverse, (*_, doc_labels) = aggregate_block(block)
        flags = (doc_labels == 0).astype(np.uint8)
        if responses.num_rows:
            flags |= Ragged.from_binary(
                responses.sort_by("sender")["flags"], np.uint8
            ).values
        flags = flags[inverse]
        return map_fn(
            block, keys, flags & 1 > 0, np.stack([flags & 2 > 0, flags & 4 > 0])
        )

    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_groups))
    ).groupBy("block")
    requests = blocks.applyInArrow(build_requests, _LABEL_MESSAGE_SCHEMA)
    responses = store(
        requests.groupBy("receiver").applyInArrow(_compare_labels, _FLAG_MESSAGE_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(map_block, schema)


def _compare_labels(bucket: pa.Table) -> pa.Table:
    """Return three bit flags per key, in request order: repeated, first label varies, second varies."""
    keys = Ragged.from_binary(bucket["key"], np.uint32)
    labels = [
        Ragged.from_binary(bucket[name], np.uint16).values
        for name in ("first", "second")
    ]
    _, inverse, (first, second) = _merge_labels_by_key(keys.values, labels)
    flags = ((np.bincount(inverse) > 1) + 2 * (first == 0) + 4 * (second == 0)).astype(
        np.uint8
    )
    return _pack_messages(
        _expand_senders(bucket, keys),
        bucket["receiver"][0].as_py(),
        {"flags": flags[inverse]},
    )


def _merge_labels_by_key(
    keys: np.ndarray, labels: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the unique keys, inverse indices and per-key labels, using 0 where labels conflict."""
    unique_keys, inverse = _factorize_keys(keys)
    merged_labels = [np.empty(len(unique_keys), values.dtype) for values in labels]
    for merged, values in zip(merged_labels, labels):
        merged[inverse] = values
        merged[inverse[merged[inverse] != values]] = 0
    return unique_keys, inverse, merged_labels


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices."""
    index_bits = len(keys).bit_length()
    if (
        keys.min(initial=0) < 0
        or int(keys.max(initial=0)).bit_length() + index_bits > 63
    ):
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    inverse = np.empty(len(keys), np.int64)
    is_new = change_mask(sorted_keys)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return sorted_keys[is_new].astype(keys.dtype), inverse


def map_with_maxima(
    docs: DataFrame,
    key_count: int,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(block, maxima)`` to each block of ``docs``.

    ``extract_keys`` returns the keys and one row of integers per key. ``maxima`` holds each key's
    column-wise maxima across the corpus. Every document must have at least one key, and keys that
    collide on the same counter are treated as one key.
    """
    num_groups = _group_count(docs, key_count)

    def aggregate_block(block: pa.Table) -> tuple:
        keys, values = extract_keys(block)
        return _max_by_key(
            _assign_buckets(keys, num_groups) << 32 | keys.astype(np.uint32), values
        )

    def build_requests(block: pa.Table) -> pa.Table:
        unique_keys, _, maxima = aggregate_block(block)
        payload = {"key": unique_keys.astype(np.uint32), "value": maxima}
        return _pack_messages(unique_keys >> 32, block["block"][0].as_py(), payload)

    def build_responses(bucket: pa.Table) -> pa.Table:
        keys = Ragged.from_binary(bucket["key"], np.uint32)
        bucket_id = bucket["receiver"][0].as_py()
        values = Ragged.from_binary(bucket["value"], np.int64).values
        _, inverse, maxima = _max_by_key(
            keys.values, values.reshape(len(keys.values), -1)
        )
        return _pack_messages(
            _expand_senders(bucket, keys), bucket_id, {"value": maxima[inverse]}
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        unique_keys, inverse, _ = aggregate_block(block)
        maxima = Ragged.from_binary(
            responses.sort_by("sender")["value"], np.int64
        ).values
        return map_fn(block, maxima.reshape(len(unique_keys), -1)[inverse])

    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_groups))
    ).groupBy("block")
    requests = blocks.applyInArrow(build_requests, _VALUE_MESSAGE_SCHEMA)
    responses = requests.groupBy("receiver").applyInArrow(
        build_responses, _MAX_MESSAGE_SCHEMA
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(map_block, schema)


def _max_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, inverse indices and column-wise maxima packed as one item per key."""
    unique_keys, inverse = _factorize_keys(keys)
    maxima = np.full((len(unique_keys), values.shape[1]), np.iinfo(np.int64).min)
    for max_column, value_column in zip(maxima.T, values.T):
        np.maximum.at(max_column, inverse, value_column)
    return unique_keys, inverse, maxima.view(f"V{maxima[0].nbytes}").ravel()


class Postings(NamedTuple):
    """Occurrences of 64-bit keys, each with the earliest known occurrence of the same key."""

    key: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray
    first_doc_id: np.ndarray
    first_place: np.ndarray

    @classmethod
    def of(
        cls, key: np.ndarray, doc_id: np.ndarray, position: np.ndarray
    ) -> "Postings":
        position = position.astype(np.int32)
        return cls(key, doc_id, position, doc_id, position)

    def pick(self, indices: np.ndarray) -> "Postings":
        return Postings(*(column[indices] for column in self))


def map_duplicates(
    docs: DataFrame,
    key_count: int,
    extract_postings: Callable[[Batches], Iterator[Postings]],
    map_fn: Callable[[Postings], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(duplicates)`` to each block of ``docs``.

    ``key_count`` is the estimated total number of keys from ``extract_postings``. A posting is a
    duplicate if its key occurs at a lower (doc_id, place) anywhere in the corpus, and it references
    the first occurrence. Postings that are yielded together are passed to the same call.
    """
    num_buckets = _group_count(docs, key_count)

    def build_requests(batches: Batches) -> Batches:
        for block_index, block in enumerate(_batch_postings(extract_postings(batches))):
            block_id = TaskContext.get().partitionId() << 32 | block_index
            yield from _route_block(block, block_id, num_buckets).to_batches()

    def map_block(messages: pa.Table) -> pa.Table:
        postings = _unpack_postings(messages)
        return map_fn(_find_duplicates(postings, np.argsort(postings.key))[1])

    # Sort deterministically so that a retried task produces the same blocks.
    requests = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        build_requests, _POSTING_MESSAGE_SCHEMA
    )
    responses = requests.groupBy("receiver").applyInArrow(
        _find_first_occurrences, _POSTING_MESSAGE_SCHEMA
    )
    return responses.groupBy("receiver").applyInArrow(map_block, schema)


def _batch_postings(chunks: Iterator[Postings]) -> Iterator[Postings]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.key)
        if size >= GROUP_KEYS:
            block = Postings(*map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield block
    if size:
        yield Postings(*map(np.concatenate, zip(*buffer)))


def _route_block(block: Postings, name: int, num_buckets: int) -> pa.Table:
    """Route each key's first posting to its bucket and the rest to a negative pass-through id."""
    sort_order = np.argsort(block.key)
    duplicate_indices, duplicates = _find_duplicates(block, sort_order)
    is_first = np.ones(len(sort_order), bool)
    is_first[duplicate_indices] = False
    first_indices = sort_order[is_first[sort_order]]
    payload = {
        field: getattr(block, field)[first_indices]
        for field in ("key", "doc_id", "place")
    }
    requests = _pack_messages(
        _assign_buckets(payload["key"], num_buckets), name, payload
    )
    passthrough = _pack_messages(
        np.full(len(duplicate_indices), ~name), name, duplicates._asdict()
    )
    return pa.concat_tables([passthrough, requests], promote_options="default")


def _find_first_occurrences(bucket: pa.Table) -> pa.Table:
    bucket_id = bucket["receiver"][0].as_py()
    if bucket_id < 0:
        return bucket.set_column(0, "receiver", bucket["sender"])
    postings = _unpack_postings(bucket)
    duplicate_indices, duplicates = _find_duplicates(
        postings, np.argsort(postings.key, kind="stable")
    )
    request_order = np.argsort(duplicate_indices)
    senders = _expand_senders(bucket, Ragged.from_binary(bucket["place"], np.int32))
    return _pack_messages(
        senders[duplicate_indices[request_order]],
        bucket_id,
        duplicates.pick(request_order)._asdict(),
    )


def _find_duplicates(
    postings: Postings, sort_order: np.ndarray
) -> tuple[np.ndarray, Postings]:
    """Return the indices and postings of duplicates, each referencing its key's first occurrence."""
    keys = postings.key[sort_order]
    is_known_duplicate = _is_duplicate(postings)[sort_order]
    same_as_next = keys[1:] == keys[:-1]
    indices = sort_order[
        is_known_duplicate
        | np.append(same_as_next, False)
        | np.append(False, same_as_next)
    ]
    shared = postings.pick(indices)
    starts, sizes = find_runs(shared.key)
    first_doc_id = np.repeat(np.minimum.reduceat(shared.first_doc_id, starts), sizes)
    positions = np.where(
        shared.first_doc_id == first_doc_id, shared.first_place, np.iinfo(np.int32).max
    )
    first_position = np.repeat(np.minimum.reduceat(positions, starts), sizes)
    resolved = shared._replace(first_doc_id=first_doc_id, first_place=first_position)
    duplicate_mask = _is_duplicate(resolved)
    return indices[duplicate_mask], resolved.pick(duplicate_mask)


def _is_duplicate(postings: Postings) -> np.ndarray:
    return (postings.doc_id != postings.first_doc_id) | (
        postings.place != postings.first_place
    )


def _unpack_postings(messages: pa.Table) -> Postings:
    def decode_column(dtype: type, *columns: str) -> np.ndarray:
        return Ragged.from_binary(
            pc.coalesce(*messages.select(columns).columns), dtype
        ).values

    return Postings(
        decode_column(np.uint64, "key"),
        decode_column(np.int64, "doc_id"),
        decode_column(np.int32, "place"),
        decode_column(np.int64, "first_doc_id", "doc_id"),
        decode_column(np.int32, "first_place", "place"),
    )


def _group_count(docs: DataFrame, key_count: int) -> int:
    return max(get_shuffle_partition_count(docs.sparkSession), key_count // GROUP_KEYS)


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition keys into equal-width buckets, so sorting by key also sorts by bucket."""
    return ((keys >> 32) * num_buckets >> 32).view(np.int64)


def _pack_messages(
    receivers: np.ndarray, sender: int, payload: dict[str, np.ndarray]
) -> pa.Table:
    """Build one row per run of equal ``receivers``, with its slice of each ``payload`` array."""
    starts, sizes = find_runs(receivers)
    packed = {
        name: Ragged(values, sizes).to_binary() for name, values in payload.items()
    }
    return pa.table(
        {"receiver": receivers[starts], "sender": np.full(len(sizes), sender)} | packed
    )


def _expand_senders(messages: pa.Table, payload: Ragged) -> np.ndarray:
    return np.repeat(messages["sender"].to_numpy(), payload.sizes)
