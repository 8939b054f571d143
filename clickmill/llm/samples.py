"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from clickmill.llm.batches import to_strings
from clickmill.scratch import cached


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and bytes of text held in memory during training."""

    rows: int
    text_bytes: int


class Sample(NamedTuple):
    texts: list[str]
    labels: np.ndarray

    def pick(self, indices: np.ndarray) -> "Sample":
        return Sample([self.texts[index] for index in indices], self.labels[indices])


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> Sample:
    """Join ``docs`` to ``labels`` on ``doc_id`` and sample untruncated texts within ``limits``.

    Texts are sampled in hash order, so the result does not depend on partitioning and duplicate
    texts count once. Null text is treated as empty, and rows without an ID or ``label`` are ignored.
    ``balanced`` samples equally from each class until the minority classes are exhausted.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    hashed_docs = docs.select("doc_id", xxhash64(text).alias("key"), text.alias("text"))
    sizes = hashed_docs.select("doc_id", "key", octet_length("text").alias("size"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    with cached(
        sizes.join(valid_labels, "doc_id").select("key", "label", "size").distinct()
    ) as pool:
        sort_key = col("key") / 2.0**64 + 0.5
        if balanced:
            pool, sort_key = pool.join(
                pool.groupBy("label").count(), "label"
            ), sort_key * col("count")
        candidates = pool.orderBy(sort_key, "key", "label").limit(limits.rows).collect()

    selected, remaining_bytes = [], limits.text_bytes
    for row in candidates:
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    keys = pa.table({"key": pa.array([row.key for row in selected], pa.int64())})
    broadcast_keys = broadcast(docs.sparkSession.createDataFrame(keys))
    text_table = (
        hashed_docs.join(broadcast_keys, "key", "left_semi")
        .select("key", "text")
        .distinct()
        .toArrow()
    )
    text_by_key = dict(
        zip(text_table["key"].to_pylist(), to_strings(text_table["text"]))
    )
    return Sample(
        [text_by_key[row.key] for row in selected],
        np.array([row.label for row in selected]),
    )
