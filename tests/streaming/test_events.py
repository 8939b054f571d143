from pyspark.sql.functions import col, lit, when

from clickmill.streaming.events import pre_aggregate_batches
from tests.support import collect_sorted_rows


def test_hot_key_is_pre_aggregated_to_one_row_per_partition(spark):
    key_col = when(col("id") == 0, "rare").alias("key")
    skewed_df = spark.range(0, 4000, numPartitions=2).select(
        key_col, "id", lit(1).cast("long").alias("n")
    )

    aggregated_df = pre_aggregate_batches(skewed_df, ["key"], {"id": "max", "n": "sum"})

    assert collect_sorted_rows(aggregated_df) == [
        (None, 1999, 1999),
        (None, 3999, 2000),
        ("rare", 0, 1),
    ]
