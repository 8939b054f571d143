"""Exact set similarity self-join of documents on their word n-grams.

Implements PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). When every set is sorted by ascending n-gram frequency, two similar sets must share an
n-gram within their short prefixes.

1. Count n-grams across all documents. N-grams that occur once cannot match, so each document keeps
   only their count. Documents whose prefix contains only such n-grams are pruned.
2. Deduplicate identical sets into a single member with a copy count.
3. Join members on prefix n-grams. N-grams with the same minimum member id form one group, so a
   set is shuffled to a few groups instead of once per prefix n-gram.
4. Assign each pair to the group of its first common n-gram, so that the length, positional and
   suffix filters and the final verification run only once per pair.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    md5,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from clickmill.llm.arrays import Ragged, spans
from clickmill.llm.batches import slices, to_strings, iter_tuples
from clickmill.llm.documents import filter_by_id, select_id_and_text, deduplicate_by_id
from clickmill.llm.keys import map_with_counts
from clickmill.llm.text import shingles, tokenize_whitespace
from clickmill.llm.tiles import replicate_to_tiles, map_tiles, resolve_components
from clickmill.llm.workspace import workspace
from clickmill.operators.joins import join_as_struct
from clickmill.scratch import limit_partitions, materialize

# Approximate limits on sets and n-grams per group slice; whichever is reached first applies.
SLICE_SETS, SLICE_NGRAMS = 1024, 1 << 18
# Number of pivot n-grams in the suffix filter, equivalent to a recursion depth of three.
SUFFIX_PIVOTS = 7

_BYTES_PER_WORD = 6
# Hash bits in an n-gram's sort key. The bits above them hold its frequency as 4 * log2(count).
_HASH_BITS = 56


def similar_documents(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its distinct hashed shingles of ``words`` tokens (see
    ``tokenize_whitespace``); a shorter document forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum id in the
    connected component, and ``n_links`` is the number of directly linked documents.

    Null, empty or blank texts have no shingles and no links. Input is deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with workspace(docs.sparkSession) as store:
        sets = store(
            _build_ordered_sets(
                select_id_and_text(deduplicate_by_id(docs)), words, exact_threshold
            )
        )
        agg_exprs = F.min("doc_id").alias("member"), count("*").alias("copies")
        distinct_sets = store(
            limit_partitions(
                sets.where("digest is not null").groupBy("digest").agg(*agg_exprs)
            )
        )
        members = distinct_sets.join(
            sets.drop("digest"), col("member") == col("doc_id")
        )
        tiled = replicate_to_tiles(
            store(limit_partitions(_build_prefix_groups(members))), settled=lit(False)
        )
        links = map_tiles(
            tiled.join(
                members.select("member", "copies", "n_shingles", "shared"), "member"
            ),
            "shared",
            _read_members,
            partial(_join_tile, exact_threshold),
            "member long, peer long, links long",
        )
        result = _expand_to_documents(
            sets, distinct_sets, store(limit_partitions(links))
        )
        return materialize(limit_partitions(result), "similar-documents")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each ``similar_documents`` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = similar_documents(docs, words, threshold).where(
        "doc_id != component_id"
    )
    return filter_by_id(docs, duplicates, keep=False)


def _ceil_fraction(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _build_ordered_sets(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Return each document's ``shared`` n-grams, sorted by ascending frequency, and its ``prefix``.

    Identical sets have the same ``digest``, which is null for sets that cannot match any other.
    """

    def extract_shingle_sets(block: pa.Table) -> Ragged:
        tokenized = (
            tokenize_whitespace(to_strings(part["text"]))
            for part in slices(block.to_batches())
        )
        return Ragged.stack(
            [shingles(tokens.hashes, words).distinct() for tokens in tokenized]
        )

    def sort_by_frequency(
        block: pa.Table, sets: Ragged, counts: np.ndarray
    ) -> pa.Table:
        shared_sizes = sets.holding(counts > 1).reduce()
        prefix_sizes = shared_sizes - _ceil_fraction(threshold, sets.sizes) + 1
        can_match = (counts > 1) & np.repeat(prefix_sizes > 0, sets.sizes)
        hashes = sets.where(can_match)
        frequency = (4 * np.log2(counts[can_match])).astype(np.uint64)
        sort_keys = frequency << _HASH_BITS | hashes.values >> (64 - _HASH_BITS)
        shared = hashes.holding(sort_keys.view(np.int64)).sorted()
        prefix = shared.where(shared.positions < np.repeat(prefix_sizes, shared.sizes))
        return pa.table(
            [block["doc_id"], sets.sizes, shared.to_binary(), prefix.to_lists()],
            names=["doc_id", "n_shingles", "shared", "prefix"],
        )

    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    schema = "doc_id long, n_shingles long, shared binary, prefix array<long>"
    ordered = map_with_counts(
        texts,
        total_bytes // _BYTES_PER_WORD,
        extract_shingle_sets,
        sort_by_frequency,
        schema,
    )
    # A set containing a globally unique n-gram cannot be identical to another set.
    all_shared = octet_length("shared") == 8 * col("n_shingles")
    digest = when(all_shared, md5("shared")).otherwise(col("doc_id").cast("string"))
    return ordered.withColumn("digest", when(F.size("prefix") > 0, digest))


def _build_prefix_groups(members: DataFrame) -> DataFrame:
    """Return a row per ``group`` and ``member``, with the matching prefix positions in ``places``."""
    weight = greatest(lit(1 / SLICE_SETS), col("n_shingles") / SLICE_NGRAMS).alias(
        "weight"
    )
    postings = members.select(
        "member", weight, posexplode("prefix").alias("place", "ngram")
    )
    ngram_stats = postings.groupBy("ngram").agg(
        F.min("member").alias("least"), count("*").alias("n")
    )
    return (
        join_as_struct(
            postings,
            ngram_stats.where("n > 1").drop("n"),
            ["ngram"],
            "holders",
            "inner",
        )
        .groupBy(col("holders.least").alias("group"), "member", "weight")
        .agg(collect_list("place").alias("places"))
    )


class _Member(NamedTuple):
    size: int
    member: int
    copies: int
    places: list[int]
    shared: np.ndarray


def _read_members(part: pa.RecordBatch) -> Iterator[_Member]:
    shared = Ragged.from_binary(part["shared"], np.int64).rows()
    for row, ngrams in zip(
        iter_tuples(part, "n_shingles", "member", "copies", "places"), shared
    ):
        yield _Member(*row, ngrams)


class _TileIndex:
    """Inverted index over the prefixes of a tile's members, which must be sorted by size."""

    def __init__(
        self, members: Sequence[_Member], sides: Sequence[int], threshold: Fraction
    ):
        self.members = members
        self.sides = np.array(sides)
        self.threshold = threshold
        self.overlap_share = threshold / (1 + threshold)
        self.sizes = np.array([member.size for member in members])
        shared = Ragged.of([member.shared for member in members])
        vocabulary, ranks = np.unique(shared.values, return_inverse=True)
        self.sets = shared.holding(ranks)
        self.starts = shared.starts
        self.width = len(vocabulary)
        member_indices = shared.owners
        positions = shared.positions
        self.searchable = member_indices * self.width + ranks
        # A set is only probed by sets at least as large, so a shorter prefix can be indexed.
        max_positions = shared.sizes - _ceil_fraction(
            self.overlap_share, 2 * self.sizes
        )
        indexed = np.flatnonzero(positions <= max_positions[member_indices])
        indexed = indexed[np.argsort(ranks[indexed])]
        self.ngrams = ranks[indexed]
        self.owners = member_indices[indexed]
        self.places = positions[indexed]

    def partners(self, probe: int) -> np.ndarray:
        """Return the indices of similar members before ``probe``, for pairs assigned to this tile."""
        probe_set = self.sets.values[self.starts[probe] :][: self.sets.sizes[probe]]
        candidates, probe_positions, positions = self._first_matches(probe, probe_set)
        min_overlap = _ceil_fraction(
            self.overlap_share, self.sizes[probe] + self.sizes[candidates]
        )
        length_ok = self.sizes[candidates] >= _ceil_fraction(
            self.threshold, self.sizes[probe]
        )
        position_ok = (
            np.minimum(
                len(probe_set) - probe_positions,
                self.sets.sizes[candidates] - positions,
            )
            >= min_overlap
        )
        remaining = np.flatnonzero(length_ok & position_ok)
        if not len(remaining):
            return remaining
        upper_bound = self._suffix_bound(
            probe_set,
            candidates[remaining],
            probe_positions[remaining],
            positions[remaining],
        )
        remaining = remaining[upper_bound >= min_overlap[remaining]]
        return candidates[
            remaining[
                self._overlaps(probe_set, candidates[remaining])
                >= min_overlap[remaining]
            ]
        ]

    def _first_matches(
        self, probe: int, probe_set: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidates whose first common n-gram is in this group, and its position in both sets."""
        prefix = probe_set[: max(self.members[probe].places) + 1]
        starts = self.ngrams.searchsorted(prefix)
        counts = self.ngrams.searchsorted(prefix, "right") - starts
        entries = spans(starts, counts)
        first_entry = np.full(len(self.members), len(self.ngrams))
        np.minimum.at(first_entry, self.owners[entries], entries)
        is_candidate = (first_entry < len(self.ngrams)) & (
            self.sides == -self.sides[probe]
        )
        candidates = np.flatnonzero(is_candidate[:probe])
        probe_positions = prefix.searchsorted(self.ngrams[first_entry[candidates]])
        is_group_position = np.zeros(len(prefix), bool)
        is_group_position[self.members[probe].places] = True
        in_group = is_group_position[probe_positions]
        return (
            candidates[in_group],
            probe_positions[in_group],
            self.places[first_entry[candidates[in_group]]],
        )

    def _suffix_bound(
        self,
        probe_set: np.ndarray,
        candidates: np.ndarray,
        probe_positions: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap by summing the shorter segment between pivots."""
        pivots = len(probe_set) * np.arange(SUFFIX_PIVOTS + 1) // (SUFFIX_PIVOTS + 1)
        pivot_keys = (
            np.append(probe_set[pivots], self.width) + candidates[:, None] * self.width
        )
        split_points = (
            self.searchable.searchsorted(pivot_keys) - self.starts[candidates, None]
        )
        segment_sizes = np.diff(np.maximum(split_points, positions[:, None]))
        probe_segment_sizes = np.diff(
            np.maximum(np.append(pivots, len(probe_set)), probe_positions[:, None])
        )
        return np.minimum(segment_sizes, probe_segment_sizes).sum(axis=1)

    def _overlaps(self, probe_set: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self.width, bool)
        in_probe[probe_set] = True
        candidate_sets = self.sets.take(candidates)
        return candidate_sets.holding(in_probe[candidate_sets.values]).reduce()


def _join_tile(
    threshold: Fraction, members: Sequence[_Member], sides: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Return (id, minimum connected id, link count) for each member linked within this tile."""
    members, sides = zip(*sorted(zip(members, sides), key=lambda pair: pair[0][:2]))
    index = _TileIndex(members, sides, threshold)
    ids = np.array([member.member for member in members])
    copies = np.array([member.copies for member in members])
    components = ids.copy()
    link_counts = np.zeros_like(ids)
    for probe in range(1, len(members)):
        matches = index.partners(probe)
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merged = np.union1d(components[matches], components[probe])
            components[
                merged.take(merged.searchsorted(components), mode="clip") == components
            ] = merged[0]
    return zip(
        *(column[link_counts > 0].tolist() for column in (ids, components, link_counts))
    )


def _expand_to_documents(
    sets: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = resolve_components(links.select("member", "peer"))
    link_counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    member_results = distinct_sets.join(components, "member", "left").join(
        link_counts, "member", "left"
    )
    n_links = zeroifnull("links") + col("copies") - 1
    compared_docs = sets.join(member_results, "digest").select(
        "doc_id", "n_shingles", coalesce("component", "member"), n_links
    )
    pruned_docs = sets.where("digest is null").select(
        "doc_id", "n_shingles", "doc_id", lit(0)
    )
    return compared_docs.union(pruned_docs).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
