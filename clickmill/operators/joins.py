"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

# Broadcast threshold for narrow rows, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def join_as_struct(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    struct_name: str,
    how: str = "left",
) -> DataFrame:
    """Add the matching row of ``right`` as the struct ``struct_name``, using a null-safe join.

    Also use this to join rows to their own per-key aggregate. A plain join would reuse the
    aggregate's partitioning, which stops adaptive query execution from splitting skewed keys.
    """
    values = struct(*(column for column in right.columns if column not in join_keys))
    return _null_safe_join(
        left, right.select(*join_keys, values.alias(struct_name)), join_keys, how
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key occurs in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right.select(*join_keys), join_keys, "left_semi")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {column: f"_other_{column}" for column in join_keys}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
