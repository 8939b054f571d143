"""Corpus-wide exact and near-duplicate line removal.

1. Compute a MinHash signature of each line's character shingles and split it into LSH bands. A
   bucket's *leader* is the first line in the corpus with that band hash, and a leader's group is
   all lines that match it in any band. Exact duplicates are detected here and skip the next steps.
2. Link lines in a group that share a band if the exact Jaccard similarity of their shingle sets
   meets the threshold.
3. Find connected components with union-find, first within tasks and then across them, and keep
   the first line of each component.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.arrays import mix_bits, find_runs
from clickmill.llm.batches import Batches, slices, to_strings, iter_tuples
from clickmill.llm.documents import select_id_and_text, deduplicate_by_id, with_results
from clickmill.llm.keys import Postings, map_duplicates
from clickmill.llm.minhash import MinHash
from clickmill.llm.text import code_points, shingles
from clickmill.llm.tiles import (
    replicate_to_tiles,
    map_tiles,
    assign_slice,
    resolve_components,
)
from clickmill.llm.workspace import Store, workspace
from clickmill.operators.joins import join_as_struct
from clickmill.scratch import limit_partitions, materialize

# Target size of a group slice, in lines or bytes, whichever limit is reached first.
SLICE_LINES, SLICE_TEXT_BYTES = 256, 1 << 20

# The low bits of a key store the band index; the index after the last band marks the whole-line key.
_BAND_BITS = 6
_ALL_BANDS = -1


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection."""

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 20
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.bands < (1 << _BAND_BITS) - 1:
            raise ValueError(f"bands must be from 1 to {(1 << _BAND_BITS) - 2}")

    @property
    def recall(self) -> float:
        """Probability that a pair exactly at the threshold shares a band (0.9996 by default)."""
        return 1 - (1 - self.threshold**self.band_rows) ** self.bands


def deduplicate_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first by (doc_id, line number).

    Rewrites ``text`` and adds ``removed_lines``, the zero-based numbers of the removed lines.
    Lines are split on line feeds, stripped, lowercased and compared in full. A line shorter than a
    shingle only matches exact duplicates, and blank lines are always kept. Null text stays null,
    and a document with all lines removed gets an empty string. IDs are resolved by
    ``deduplicate_by_id``, other columns pass through, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession) as store:
        band_matches = store(limit_partitions(_find_band_matches(texts, likeness)))
        candidates = store(
            limit_partitions(
                _build_candidates(texts, band_matches.where("not is_copy"))
            )
        )
        components = _find_components(candidates, likeness, store)
        duplicates = band_matches.where("is_copy").select("doc_id", "line_no")
        duplicates = duplicates.union(_find_lines_to_remove(candidates, components))
        line_nos = sort_array(collect_list("line_no")).alias("removed_lines")
        removals = materialize(
            limit_partitions(duplicates.groupBy("doc_id").agg(line_nos)),
            "removed-lines",
        )

    removed_lines = col("removed_lines")
    return with_results(docs, removals.hint("shuffle_hash")).withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _remove_lines(removed_lines)
            ),
            "removed_lines": coalesce(removed_lines, array()),
        }
    )


def _normalize_line(line: str) -> str:
    return line.strip().lower()


def _find_band_matches(texts: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return one row per exact duplicate and per other (line, leader) pair, with shared ``bands``."""
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    line_count = texts.agg(zeroifnull(F.sum(newline_count + 1))).first()[0]
    return map_duplicates(
        texts,
        line_count * (likeness.bands + 1),
        partial(_emit_band_postings, likeness),
        partial(_pair_with_leaders, likeness),
        "doc_id long, line_no int, lead_doc_id long, lead_line_no int, bands long, is_copy boolean",
    )


def _emit_band_postings(
    likeness: LineSimilarityConfig, batches: Batches
) -> Iterator[Postings]:
    minhash = MinHash(likeness.bands, likeness.band_rows)
    band_indices = np.arange(likeness.bands + 1, dtype=np.uint64)
    for batch in slices(batches):
        lines = [
            (doc_id, line_no, line)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), to_strings(batch["text"])
            )
            for line_no, line in enumerate(map(_normalize_line, text.split("\n")))
            if line
        ]
        if not lines:
            continue
        doc_ids, line_nos, contents = zip(*lines)
        hashes = shingles(code_points(contents, ending=""), likeness.shingle_chars)
        band_keys = minhash.band_keys(hashes)
        line_keys = mix_bits(band_keys.sum(axis=1) + hashes.reduce())
        keys = np.column_stack([band_keys, line_keys]) << _BAND_BITS | band_indices
        yield Postings.of(
            keys.ravel(), *np.repeat([doc_ids, line_nos], len(band_indices), axis=1)
        )


def _pair_with_leaders(likeness: LineSimilarityConfig, repeats: Postings) -> pa.Table:
    repeats = repeats.pick(np.lexsort((repeats.place, repeats.doc_id)))
    match_counts = find_runs(repeats.doc_id, repeats.place)[1]
    is_exact_duplicate = np.repeat(match_counts > likeness.bands, match_counts)
    band_indices = (repeats.key % (1 << _BAND_BITS)).astype(np.int64)
    # Use only the whole-line key for exact duplicates, and only the band keys for other lines.
    selected = np.flatnonzero(is_exact_duplicate == (band_indices == likeness.bands))
    order = selected[np.lexsort(repeats.pick(selected)[1:])]
    _, *pair_columns = repeats.pick(order)
    starts = find_runs(*pair_columns)[0]
    band_masks = np.bitwise_or.reduceat(1 << band_indices[order], starts)
    return pa.table(
        [
            *(column[starts] for column in pair_columns),
            band_masks,
            is_exact_duplicate[order[starts]],
        ],
        names=["doc_id", "line_no", "lead_doc_id", "lead_line_no", "bands", "is_copy"],
    )


def _build_candidates(texts: DataFrame, band_matches: DataFrame) -> DataFrame:
    """Return each leader and matched line with a unique ``member`` ID, its text and its ``groups``."""
    leader_key = "lead_doc_id", "lead_line_no"
    leaders = band_matches.select(*leader_key, *leader_key, lit(_ALL_BANDS)).distinct()
    membership = struct(xxhash64(*leader_key).alias("group"), "bands")
    candidates_by_doc = (
        band_matches.drop("is_copy")
        .union(leaders)
        .repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(collect_list(membership).alias("groups"))
        .groupBy("doc_id")
        .agg(collect_list(struct("line_no", "groups")).alias("wanted"))
    )
    return (
        texts.join(candidates_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "wanted", split("text", "\n").alias("lines"))
        .select("doc_id", "lines", inline("wanted"))
        .select("doc_id", "line_no", "groups", get("lines", "line_no").alias("line"))
        .withColumn("size", octet_length("line"))
        .withColumn("member", monotonically_increasing_id())
    )


def _find_components(
    candidates: DataFrame, likeness: LineSimilarityConfig, store: Store
) -> DataFrame:
    """Return the connected ``component`` of each linked ``member``.

    Large groups are first linked within slices that each include the leader. This takes linear
    time and connects most of the group. Only members outside the largest component are then
    compared against every slice.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        lines = tiled.join(candidates.select("member", "line"), "member")
        read = partial(_read_lines, likeness)
        link = partial(_link_lines, likeness)
        return store(
            limit_partitions(
                map_tiles(lines, "line", read, link, "node long, peer long")
            )
        )

    weight = greatest(lit(1 / SLICE_LINES), col("size") / SLICE_TEXT_BYTES)
    members = candidates.select("member", weight.alias("weight"), inline("groups"))
    slice_counts = store(
        limit_partitions(
            members.groupBy("group").agg(ceil(F.sum("weight")).alias("count"))
        )
    )
    leader_slices = when(col("bands") == _ALL_BANDS, sequence(lit(0), col("count") - 1))
    sliced = (
        members.join(slice_counts, "group")
        .withColumn(
            "slice", explode(leader_slices.otherwise(array(assign_slice(col("count")))))
        )
        .withColumns(
            {"low": col("slice"), "high": col("slice"), "component": col("member")}
        )
    )
    components = resolve_components(find_edges(sliced))
    large_groups = slice_counts.where("count > 1")
    if large_groups.isEmpty():
        return components

    skewed = members.join(large_groups, "group", "left_semi").join(
        components, "member", "left"
    )
    skewed = store(
        limit_partitions(
            skewed.withColumn("component", coalesce("component", "member"))
        )
    )
    largest = F.max(struct("count", "component"))["component"].alias("component")
    main_components = (
        skewed.groupBy("group", "component").count().groupBy("group").agg(largest)
    )
    in_main = col("component") == col("main.component")
    cross_edges = find_edges(
        replicate_to_tiles(
            join_as_struct(skewed, main_components, ["group"], "main"), in_main
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else resolve_components(components.union(cross_edges))
    )


def _read_lines(
    likeness: LineSimilarityConfig, part: pa.RecordBatch
) -> Iterator[tuple]:
    codes = code_points(
        [_normalize_line(line) for line in to_strings(part["line"])], ending=""
    )
    shingle_sets = shingles(
        codes.holding(codes.values.astype(np.uint64)), likeness.shingle_chars
    )
    return zip(iter_tuples(part, "component", "bands"), shingle_sets.distinct().rows())


def _link_lines(
    likeness: LineSimilarityConfig, lines: Sequence[tuple], sides: Sequence[int]
) -> list[tuple[int, int]]:
    """Run union-find over one tile, skipping pairs that are already in the same component."""
    parents = {node: node for (node, _), _ in lines}

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for index, ((node, bands), hashes) in enumerate(lines):
        for ((peer, peer_bands), peer_hashes), side in zip(lines[:index], sides):
            if (
                bands & peer_bands
                and side == -sides[index]
                and find(node) != find(peer)
            ):
                overlap = np.count_nonzero(
                    hashes.take(hashes.searchsorted(peer_hashes), mode="clip")
                    == peer_hashes
                )
                if (
                    overlap / (len(hashes) + len(peer_hashes) - overlap)
                    >= likeness.threshold
                ):
                    min_root, max_root = sorted((find(node), find(peer)))
                    parents[max_root] = min_root
    return [(node, find(node)) for node in parents if find(node) != node]


def _find_lines_to_remove(candidates: DataFrame, components: DataFrame) -> DataFrame:
    position = struct("doc_id", "line_no")
    linked = candidates.select("member", position.alias("place")).join(
        components, "member"
    )
    first_occurrences = linked.groupBy("component").agg(F.min("place").alias("place"))
    return linked.join(first_occurrences, "place", "left_anti").select("place.*")


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    return transform(array(split("text", "\n")), join_remaining)[0]
