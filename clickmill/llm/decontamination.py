"""Detect benchmark items in training text, including reworded or edited copies.

1. Count the items' word n-grams across the corpus and select each item's rare n-grams as seeds.
   Rarity is relative to the item, so an item that leaked a million times still has seeds.
2. Join the seeds with the documents. Hits on nearby diagonals mark a candidate passage for an item.
3. Score each passage by Smith-Waterman alignment with the item.

The benchmark can be any size: only a bit filter of bounded size is sent to every task.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    least,
    length,
    lit,
    median,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from clickmill.llm.alignment import AlignmentScoring, smith_waterman
from clickmill.llm.batches import (
    Batches,
    to_arrow_schema,
    to_record_batch,
    slices,
    to_strings,
    iter_tuples,
)
from clickmill.llm.documents import (
    filter_by_id,
    select_id_and_text,
    deduplicate_by_id,
    with_results,
)
from clickmill.llm.text import tokenize_alphanumeric, shingles
from clickmill.llm.workspace import workspace
from clickmill.scratch import limit_partitions, materialize

SCORING = AlignmentScoring(match=2, edit=1)
# An n-gram is rare if it occurs at most this many times as often as its item's median n-gram.
RARITY_FACTOR = 4
# The rarest n-gram in each sliding window of this size is also a seed.
SEED_WINDOW = 4
# An n-gram is template text if it is in this many times as many items as the item's most specific.
TEMPLATE_FACTOR = 16
# Hits are chained if at most this many words were inserted or deleted between them.
MAX_DRIFT = 16
# The filter uses about 512 bits per n-gram, capped at 32 MB.
MAX_FILTER_BITS = 1 << 28

_ALIGNMENT_SCHEMA = "doc_id long, item long, specific boolean, start int, end int, points int, score double"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak.

    A passage is a leak if its alignment score, normalised by that of a verbatim copy of the item,
    is at least ``min_score``. For a long item, the raw score of ``min_words`` verbatim words is
    enough, unless the passage contains only text shared by many items, such as a template.
    """

    min_score: float = 0.5
    min_words: int = 13
    seed_words: int = 3


def find_benchmark_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, ``start`` and ``end`` for each document's leaks.

    ``items`` has an integer ``item_id`` and a ``text``; duplicate texts use their lowest id. The
    score ranges from 0 to 1, and the offsets are those of the best passage, in code points. Text is
    tokenized with ``tokenize_alphanumeric``. An item shorter than a seed only matches an entire
    document. Null texts, empty texts and items without an id never match. Documents are
    deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input produces an
    empty result.
    """
    return _find_leaks(select_id_and_text(deduplicate_by_id(docs)), items, rule)


def flag_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array, highest score first, to each document."""
    docs = deduplicate_by_id(docs)
    leaks = collect_list(struct("score", "item_id", "start", "end"))
    leaks_by_doc = _find_leaks(select_id_and_text(docs), items, rule).groupBy("doc_id")
    return with_results(
        docs, leaks_by_doc.agg(sort_array(leaks, False).alias("leaks"))
    ).withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents reported by ``find_benchmark_leaks``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_id(
        docs, _find_leaks(select_id_and_text(docs), items, rule), keep=False
    )


def _find_leaks(texts: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    with workspace(texts.sparkSession) as store:
        items = select_id_and_text(items, "item_id").dropna().groupBy("text")
        items = store(limit_partitions(items.agg(F.min("item_id").alias("item"))))
        item_ngrams = store(
            _extract_ngrams(items, "item", rule.seed_words).drop("start")
        )
        corpus_ngrams = _extract_ngrams(
            texts, "doc_id", rule.seed_words, among=item_ngrams
        )
        seeds = store(
            limit_partitions(
                _select_rare_seeds(item_ngrams, corpus_ngrams.groupBy("ngram").count())
            )
        )
        hits = _extract_ngrams(texts, "doc_id", rule.seed_words, among=seeds).join(
            seeds, "ngram"
        )
        passages = _extract_passages(
            store(limit_partitions(_find_candidate_sites(hits))), items, texts
        )
        alignments = passages.mapInArrow(
            partial(_align_passages, to_arrow_schema(_ALIGNMENT_SCHEMA)),
            _ALIGNMENT_SCHEMA,
        )
        is_long_match = col("specific") & (
            col("points") >= rule.min_words * SCORING.match
        )
        best_matches = (
            alignments.where((col("score") >= rule.min_score) | is_long_match)
            .groupBy("doc_id", col("item").alias("item_id"))
            .agg(F.max(struct("score", "start", "end")).alias("best"))
        )
        return materialize(
            limit_partitions(best_matches.select("doc_id", "item_id", "best.*")),
            "leaks",
        )


def _build_bit_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter as bytes, indexed by the low bits of each n-gram hash."""
    num_bits = min(512 << ngrams.count().bit_length(), MAX_FILTER_BITS)
    bit_index = col("ngram").bitwiseAND(num_bits - 1)
    word_mask = bit_or(expr("shiftleft(1L, int(ngram & 63))"))
    nonzero_words = ngrams.groupBy(shiftright(bit_index, 6)).agg(word_mask).toArrow()
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset.view(np.uint8)


def _extract_ngrams(
    texts: DataFrame, id_column: str, ngram_size: int, among: DataFrame | None = None
) -> DataFrame:
    """Extract each text's n-grams with their word index ``place`` and character offset ``start``.

    If ``among`` is given, n-grams missing from that table are filtered out before rows are
    emitted, apart from a few false positives.
    """
    bit_filter = (
        np.array([255], np.uint8) if among is None else _build_bit_filter(among)
    )

    def extract_partition(batches: Batches) -> Batches:
        for batch in slices(batches):
            words = tokenize_alphanumeric(to_strings(batch["text"]))
            ngrams = shingles(words.hashes, ngram_size)
            hashes = ngrams.values.view(np.int64)
            hit_indices = np.flatnonzero(
                bit_filter[hashes >> 3 & len(bit_filter) - 1] >> (hashes & 7) & 1
            )
            row_indices = ngrams.offsets.searchsorted(hit_indices, "right") - 1
            positions = hit_indices - ngrams.starts[row_indices]
            starts = words.starts[words.hashes.starts[row_indices] + positions]
            columns = [
                batch[id_column].take(row_indices),
                hashes[hit_indices],
                positions,
                starts,
            ]
            yield pa.record_batch(columns, names=[id_column, "ngram", "place", "start"])

    return texts.mapInArrow(
        extract_partition, f"{id_column} long, ngram long, place long, start long"
    )


def _select_rare_seeds(ngrams: DataFrame, corpus_counts: DataFrame) -> DataFrame:
    """Return the ``ngram`` and ``item_place`` of each ``item``'s seeds.

    Seeds are selected separately for an item's ``specific`` text and its template text. The
    ``seeds`` column holds the number of seeds in each group.
    """
    group_window = Window.partitionBy("item", "specific")
    min_item_count = F.min("items").over(Window.partitionBy("item"))
    leading_window = group_window.orderBy("place").rowsBetween(0, SEED_WINDOW - 1)
    trailing_window = group_window.orderBy("place").rowsBetween(1 - SEED_WINDOW, 0)
    count = col("count")
    is_full_window = F.count("*").over(leading_window) == least(
        F.count("*").over(group_window), lit(SEED_WINDOW)
    )
    is_rare = count <= RARITY_FACTOR * (median(count).over(group_window) + 1)
    item_counts = ngrams.groupBy("ngram").agg(count_distinct("item").alias("items"))
    return (
        ngrams.join(item_counts, "ngram")
        .join(corpus_counts, "ngram", "left")
        .fillna({"count": 0})
        .withColumn("specific", col("items") < TEMPLATE_FACTOR * min_item_count)
        .withColumn("rarest", when(is_full_window, F.min(count).over(leading_window)))
        .withColumn(
            "is_seed", is_rare | (count == F.max("rarest").over(trailing_window))
        )
        .where("is_seed")
        .withColumn("seeds", F.count("*").over(group_window))
        .select("item", "ngram", col("place").alias("item_place"), "specific", "seeds")
    )


def _find_candidate_sites(hits: DataFrame) -> DataFrame:
    """Chain seed hits on nearby diagonals into candidate alignment sites.

    A site needs two or more of an item's seeds, or one if it is the only item-specific seed. It is
    ``specific`` if it qualifies on item-specific seeds alone.
    """
    diagonal_window = Window.partitionBy("doc_id", "item").orderBy("diagonal")
    starts_new_chain = (
        col("diagonal") - lag("diagonal").over(diagonal_window) > MAX_DRIFT
    )
    bounds = F.min("start").alias("first"), F.max("start").alias("last")
    has_multiple_seeds = F.min("item_place") < F.max("item_place")
    specific_position = when(col("specific"), col("item_place"))
    is_specific = (F.min(specific_position) < F.max(specific_position)) | bool_or(
        expr("specific and seeds = 1")
    )
    return (
        hits.withColumn("diagonal", col("place") - col("item_place"))
        .withColumn("line", count_if(starts_new_chain).over(diagonal_window))
        .groupBy("doc_id", "item", "line")
        .agg(
            *bounds,
            has_multiple_seeds.alias("several"),
            is_specific.eqNullSafe(True).alias("specific"),
        )
        .where("several or specific")
        .select("doc_id", "item", "specific", "first", "last")
    )


def _extract_passages(
    sites: DataFrame, items: DataFrame, texts: DataFrame
) -> DataFrame:
    """Extract the text around each site, with a margin of twice the item's length on each side."""
    margin = 2 * length("item_text")
    offset = greatest(col("first") - margin, lit(0))
    passage = substring("text", offset + 1, col("last") + margin - offset)
    passage_columns = offset.alias("offset"), passage.alias("passage")
    return (
        sites.join(items.withColumnRenamed("text", "item_text"), "item")
        .join(filter_by_id(texts, sites, keep=True), "doc_id")
        .select("doc_id", "item", "specific", "item_text", *passage_columns)
    )


def _align_passages(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in slices(batches, "passage"):
        items = tokenize_alphanumeric(to_strings(batch["item_text"])).hashes.rows()
        words = tokenize_alphanumeric(to_strings(batch["passage"]))
        passages = zip(words.hashes.rows(), words.hashes.starts)
        rows = []
        for (*site, offset), pattern, (passage, word_offset) in zip(
            iter_tuples(batch, "doc_id", "item", "specific", "offset"), items, passages
        ):
            raw_score, start, end = smith_waterman(pattern, passage, SCORING)
            if raw_score:
                span = (
                    offset + words.starts[word_offset + start],
                    offset + words.ends[word_offset + end - 1],
                )
                rows.append(
                    (
                        *site,
                        *span,
                        raw_score,
                        raw_score / (SCORING.match * len(pattern)),
                    )
                )
        yield to_record_batch(rows, schema)
