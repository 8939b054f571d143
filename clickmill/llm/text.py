"""Vectorized tokenization and n-gram hashing for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clickmill.llm.arrays import Ragged, mix_bits, spans, find_true_runs

# Odd multipliers derived from the golden ratio, for 4-byte and 8-byte polynomial hashes.
_MULTIPLIERS = {4: 0x9E3779B1, 8: 0x9E3779B97F4A7C15}
_CODE_POINT_BITS = 21


class Words(NamedTuple):
    """The 64-bit word hashes of each text, with each word's code point offsets within that text."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def code_points(texts: Sequence[str], ending: str = "\n") -> Ragged:
    """Return each text's code points, appending ``ending`` so words cannot span adjacent texts."""
    joined = ending.join([*texts, ""]).encode("utf-32-le")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(ending)
    return Ragged(np.frombuffer(joined, np.uint32), sizes)


def folded_code_points(texts: Sequence[str]) -> Ragged:
    """Return ``code_points`` of the lowercased texts, preserving character offsets."""
    # The dotted capital I is the only character that gets longer when lowercased.
    return code_points([text.replace("İ", "I").lower() for text in texts])


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _classify_non_ascii((codes | 32) - ord("a") < 26, codes, np.strings.isalpha)


def is_letter_or_digit(codes: np.ndarray) -> np.ndarray:
    is_ascii_alnum = ((codes | 32) - ord("a") < 26) | (codes - ord("0") < 10)
    return _classify_non_ascii(is_ascii_alnum, codes, np.strings.isalnum)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return (codes == ord(" ")) | (codes - ord("\t") < 5)


def _classify_non_ascii(
    mask: np.ndarray, codes: np.ndarray, predicate: np.ufunc
) -> np.ndarray:
    non_ascii = np.flatnonzero(codes > 127)
    mask[non_ascii] = predicate(codes[non_ascii].view("U1"))
    return mask


def row_hashes(codes: Ragged) -> np.ndarray:
    """Return a 64-bit hash for each row of code points."""
    indexed_codes = spans(1, codes.sizes).view(np.uint64)
    indexed_codes <<= _CODE_POINT_BITS
    indexed_codes |= codes.values
    return codes.holding(mix_bits(indexed_codes)).reduce()


def find_words(codes: Ragged, word_mask: np.ndarray) -> Words:
    """Extract words as runs of True in ``word_mask``, which must be False at each text's terminator."""
    starts, ends = find_true_runs(word_mask)
    counts = np.diff(np.searchsorted(starts, codes.offsets))
    hashes = row_hashes(Ragged(codes.values[word_mask], ends - starts))
    text_starts = np.repeat(codes.starts, counts)
    return Words(Ragged(hashes, counts), starts - text_starts, ends - text_starts)


def padded_word_chars(codes: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return the code points of the given words, each padded with a space on both sides."""
    sizes = ends - starts + 2
    padded = Ragged(codes.values[spans(starts - 1, sizes)], sizes)
    padded.values[padded.starts] = padded.values[padded.offsets[1:] - 1] = ord(" ")
    return padded


def tokenize_alphanumeric(texts: Sequence[str]) -> Words:
    """Tokenize texts into runs of letters and digits, ignoring case and punctuation."""
    codes = folded_code_points(texts)
    return find_words(codes, is_letter_or_digit(codes.values))


def tokenize_whitespace(texts: Sequence[str]) -> Words:
    """Tokenize texts on ASCII whitespace, lowercasing only A-Z."""
    codes = code_points(texts)
    lowered = codes.values + (codes.values - ord("A") < 26) * np.uint8(32)
    return find_words(codes.holding(lowered), ~is_space(lowered))


def ngrams(items: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` consecutive items in each row, keeping the items' bit width."""
    hashes, window_size = items.values, 1
    base = _MULTIPLIERS[hashes.itemsize]
    modulus = 256**hashes.itemsize
    # Polynomial hash: for each bit of width after the first, double the window, then add 1 if set.
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-window_size] * pow(base, window_size, modulus)
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + items.values[window_size:]
            window_size += 1
    sizes = np.maximum(items.sizes - width + 1, 0)
    within_row = np.ones(len(items.values), bool)
    within_row[spans(items.starts + sizes, items.sizes - sizes)] = False
    return Ragged(mix_bits(hashes[within_row[: len(hashes)]]), sizes)


def shingles(items: Ragged, width: int) -> Ragged:
    """Like ``ngrams``, but zero-pad non-empty rows shorter than ``width`` to produce one shingle."""
    pad_sizes = np.where(items.sizes > 0, np.maximum(width - items.sizes, 0), 0)
    if pad_sizes.any():
        padded = np.insert(items.values, np.repeat(items.offsets[1:], pad_sizes), 0)
        items = Ragged(padded, items.sizes + pad_sizes)
    return ngrams(items, width)


def window_minima(items: Ragged, width: int) -> np.ndarray:
    """Return a mask of the minima of each ``width``-item sliding window, or of a shorter row.

    This is winnowing: rows that share ``width`` consecutive values select a common fingerprint.
    """
    sizes = np.maximum(items.sizes, width)
    positions = spans(np.cumsum(sizes) - sizes, items.sizes)
    padded = np.full(sizes.sum(), np.iinfo(items.values.dtype).max, items.values.dtype)
    padded[positions] = items.values
    dtype_min = np.iinfo(padded.dtype).min
    minima = np.pad(
        _sliding_extreme(np.minimum, padded, width),
        width - 1,
        constant_values=dtype_min,
    )
    minima[spans(np.cumsum(sizes), np.full(len(sizes), width - 1))] = dtype_min
    return _sliding_extreme(np.maximum, minima, width)[positions] == items.values


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values
