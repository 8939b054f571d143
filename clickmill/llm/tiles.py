"""Pairwise comparison within groups that may be too large for a single task.

Each group is split into slices of bounded weight. A tile is a pair of slices, or one slice paired
with itself. Member pairs are generated only within a tile and are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.batches import (
    Batches,
    to_arrow_schema,
    to_record_batch,
    slices,
    iter_tuples,
)
from clickmill.operators.graphs import connected_components
from clickmill.operators.joins import join_as_struct
from clickmill.session import get_shuffle_partition_count

# Approximate number of input edges per union-find task.
LINKS_PER_TASK = 1_000_000

_TILE_KEY = ("group", "low", "high")
_RESULT_ROWS = 10_000


def assign_slice(count: Column) -> Column:
    """Hash each member into one of its group's ``count`` slices."""
    return pmod(xxhash64("group", "member"), count)


def replicate_to_tiles(members: DataFrame, settled: Column) -> DataFrame:
    """Replicate each ``member`` of a ``group`` to its tiles, keyed by slices ``low`` and ``high``.

    ``weight`` is the fraction of a slice the member occupies; the added ``slice`` column is its
    assigned slice. Any two members of a group share a tile, unless both are ``settled``.
    """
    flagged = members.withColumn("settled", settled)
    weights = when(~col("settled"), col("weight")), when(col("settled"), col("weight"))
    open_count, settled_count = (zeroifnull(ceil(F.sum(weight))) for weight in weights)
    slice_counts = flagged.groupBy("group").agg(
        open_count.alias("open"), settled_count.alias("settled")
    )

    num_open = col("slices.open")
    num_settled = col("slices.settled")
    is_settled = col("settled")
    slice_id = when(is_settled, num_open + assign_slice(num_settled)).otherwise(
        assign_slice(num_open)
    )
    paired_slices = sequence(
        lit(0), when(is_settled, num_open).otherwise(num_open + num_settled) - 1
    )
    return (
        join_as_struct(
            flagged, slice_counts.where("open > 0"), ["group"], "slices", "inner"
        )
        .select(
            *members.columns,
            slice_id.alias("slice"),
            explode(paired_slices).alias("met"),
        )
        .withColumns({"low": least("slice", "met"), "high": greatest("slice", "met")})
        .drop("met")
    )


def map_tiles(
    tiled: DataFrame,
    payload_col: str,
    read_members: Callable[..., Iterable],
    compare: Callable[[list, list[int]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows from ``compare(members, sides)`` for every tile with more than one member.

    ``read_members`` converts a batch, sized by ``payload_col``, into one member per row. Two
    members form a pair in the tile if their ``sides`` sum to 0.
    """
    arrow_schema = to_arrow_schema(schema)

    def compare_tiles(batches: Batches) -> Iterator[tuple]:
        rows = (
            (keys[:-1], keys[-1], member)
            for batch in slices(batches, payload_col)
            for keys, member in zip(
                iter_tuples(batch, *_TILE_KEY, "slice"), read_members(batch)
            )
        )
        for (_, low, high), tile in groupby(rows, itemgetter(0)):
            _, slice_ids, members = zip(*tile)
            if len(members) > 1:
                yield from compare(
                    members, [(s == high) - (s == low) for s in slice_ids]
                )

    def process_partition(batches: Batches) -> Batches:
        for rows in batched(compare_tiles(batches), _RESULT_ROWS):
            yield to_record_batch(rows, arrow_schema)

    # Use a fixed partition count, since a tile's compute cost is not proportional to its byte size.
    partitioned = tiled.repartition(
        get_shuffle_partition_count(tiled.sparkSession), *_TILE_KEY
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        process_partition, schema
    )


def resolve_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``member`` to its ``component``, identified by its smallest member.

    ``edges`` should already be materialized. Each task runs union-find on its partition, and
    iterative joins merge the resulting forests.
    """
    coalesced = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(coalesced).toDF("member", "component")
