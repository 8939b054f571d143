import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickmill.llm.bin_slack import minimum_slack_bins
from clickmill.llm.packing import assemble_sequences, pack_documents, place_pieces
from clickmill.llm.queries import packed_pieces, resolve_tokenizer_file
from clickmill.llm.tokens import ID_BYTES, TextEncoder, pack_ids
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import make_df, read_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [*"aZéÉßİΣςЖ中J1²'.!<|>= \n\x1c\x85\xa0\x00̸́̌Å😀", "'s", "'LL"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "word"]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = (
        resolve_tokenizer_file().with_name(name).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    rng = Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 9)) for i in range(10_000)]
    texts += [f"a{character}b {character}." for character in map(chr, range(0x3000))]

    for batch in (texts, [None], [""], ["..."], ["<|endoftext|>\u0338"]):
        expected = (
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        )
        assert list(encoder.encode(pa.array(batch, pa.string()))) == list(
            map(pack_ids, expected)
        )


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_minimises_slack_for_remaining_items(seed):
    rng, capacity = Random(seed), 50
    remaining = Counter(rng.choices(rng.sample(range(1, capacity + 1), 9), k=60))

    for pattern, num_bins in minimum_slack_bins(dict(remaining), capacity):
        for _ in range(num_bins):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length
                    for total in subset_sums
                    if total + length <= capacity
                }
            assert pattern <= remaining and sum(pattern.elements()) == max(subset_sums)
            remaining -= pattern
    assert not remaining


def test_billions_of_items_produce_few_bin_patterns():
    plan = list(minimum_slack_bins({3: 10**10, 4: 10**10, 6: 5 * 10**9}, 10))

    assert plan == [({6: 1, 4: 1}, 5 * 10**9), ({4: 1, 3: 2}, 5 * 10**9)]


def get_sequence_lengths(pieces):
    """Return the token count per sequence, asserting that pieces have no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


def test_documents_round_trip_through_packed_sequences(spark, token_ids):
    generator, capacity = TextGenerator(), 32
    texts = (
        [generator.text(i % 25) for i in range(120)]
        + ["a b"] * 60
        + ["a " * 31, "a " * 32]
    )
    packed_df = pack_documents(
        documents(spark, texts), resolve_tokenizer_file(), capacity
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = {}
    pieces = sorted(packed_df.collect())
    for piece in pieces:
        assert piece.start == piece.piece * capacity
        ids = sequences[piece.sequence_id][piece.offset * ID_BYTES :][
            : piece.length * ID_BYTES
        ]
        restored[piece.doc_id] = restored.get(piece.doc_id, b"") + ids

    assert list(restored.values()) == [pack_ids(token_ids(text)) for text in texts]
    assert max(get_sequence_lengths(pieces).values()) == capacity
    assert [piece.length for piece in pieces[-3:]] == [32, 32, 1]


def test_place_pieces_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = make_df(
        spark, "doc_id long, piece int, length long", [(1, 0, 6), (2, 0, 4)]
    )
    extra_columns = {name: lit(name) for name in ("row", "size", "running", "offset")}

    packed_df = place_pieces(pieces_df.withColumns(extra_columns), 10)

    assert collect_sorted_rows(packed_df, "doc_id", "running", "offset") == [
        (1, "running", 0),
        (2, "running", 6),
    ]
    with pytest.raises(ValueError, match="from 1 to 5"):
        place_pieces(pieces_df, 5)


def test_handles_edge_case_rows_and_long_text(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark, "word " * 300_000), resolve_tokenizer_file()
    )

    lengths = collect_sorted_rows(packed_df.groupBy("doc_id").sum("length"))
    assert lengths == [(1, 1), (2, 1), (3, 1), (4, 300_001), (5, 300_001)]


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_sorted_rows(
            pack_documents(documents(spark, []), resolve_tokenizer_file())
        )
        == []
    )


def test_sample_store_packing_is_lossless_and_near_optimal(
    spark, medium_store, token_ids
):
    expected = []
    for row in read_rows(medium_store, "documents"):
        ids = token_ids(row["text"])
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_ids(piece_tokens)),
                )
            )

    pieces = packed_pieces(spark, medium_store).collect()

    sequence_lengths = get_sequence_lengths(pieces)
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2
    )
