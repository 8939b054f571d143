"""Document fingerprints that keep a fixed fraction of all shingle hashes (FracMinHash).

A sketch grows with its text, so unlike a fixed-size signature it can estimate the containment of a
short text in a very long one. The sketch of a union is the union of the sketches.

A text with no hash below the threshold falls back to its minimum hash, so that short texts do not
all have the same empty sketch. This fallback is used only by ``estimate_jaccard``.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    lit,
    size,
    split,
    transform,
    try_divide,
)

from clickmill.llm.batches import make_text_udf
from clickmill.llm.text import shingles, tokenize_whitespace


@dataclass(frozen=True)
class ScaledSketch:
    """Samples shingles of ``words`` words that hash to the lowest 1/``scale`` of the hash space."""

    scale: int = 8
    words: int = 5

    @property
    def threshold(self) -> int:
        """The largest 63-bit hash that a sketch retains."""
        return ((1 << 63) - 1) // self.scale

    def of(self, text: Column | str) -> Column:
        """Compute a text's sketch as a sorted array, empty for null, empty or blank text."""

        def compute_sketches(texts: list[str]) -> dict:
            hashes = shingles(tokenize_whitespace(texts).hashes, self.words)
            hashes = hashes.holding((hashes.values >> 1).view(np.int64))
            thresholds = np.maximum(hashes.reduce(np.minimum), self.threshold)
            sampled = hashes.where(hashes.values <= np.repeat(thresholds, hashes.sizes))
            return {"hashes": sampled.distinct().to_lists()}

        return make_text_udf(compute_sketches, "hashes array<long>")(text)["hashes"]

    def merge(self, *sketches: Column | str) -> Column:
        """Return the union of the sketches, downsampling any built with a smaller scale."""
        union = array_sort(array_distinct(concat(*sketches)))
        return F.filter(
            union, lambda value, index: (value <= self.threshold) | (index == 0)
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        The result is null if the query text is too short for an estimate.
        """
        sample = self._sample(query)
        return try_divide(size(array_intersect(sample, reference)), size(sample))

    def merge_all(self, sketches: DataFrame, column: str = "sketch") -> DataFrame:
        """Merge a collection's sketches into one row per ``hash``, since the union is unbounded."""
        return sketches.select(explode(self._sample(column)).alias("hash")).distinct()

    def containment_in(
        self, sketches: DataFrame, collection: DataFrame, column: str = "sketch"
    ) -> DataFrame:
        """Estimate each ``doc_id``'s ``containment`` in a collection sketched by ``merge_all``."""
        hashes = sketches.select(
            "doc_id", explode_outer(self._sample(column)).alias("hash")
        )
        joined = hashes.join(
            collection.select("hash", lit(1).alias("found")), "hash", "left"
        )
        containment = try_divide(count("found"), count("hash"))
        return joined.groupBy("doc_id").agg(containment.alias("containment"))

    def _sample(self, sketch: Column | str) -> Column:
        return F.filter(sketch, lambda value: value <= self.threshold)


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty texts score 1."""
    overlap = size(array_intersect(first, second))
    return coalesce(try_divide(overlap, size(first) + size(second) - overlap), lit(1.0))


def serialize_sketch(sketch: Column | str) -> Column:
    """Serialize a sketch as comma-separated base-36 hashes."""
    return array_join(transform(sketch, lambda value: conv(value, 10, 36)), ",")


def deserialize_sketch(fingerprint: Column | str) -> Column:
    """Parse a sketch from a string produced by ``serialize_sketch``."""
    encoded_hashes = array_remove(split(fingerprint, ","), "")
    return transform(encoded_hashes, lambda value: conv(value, 36, 10).cast("long"))
