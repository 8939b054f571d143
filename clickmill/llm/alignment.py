"""Dynamic-programming alignment of encoded word sequences, vectorised row by row."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

_STRIP_WORDS = 4096


class AlignmentScoring(NamedTuple):
    """The score for a matching word and the penalty for a substitution, insertion or deletion."""

    match: int
    edit: int


class AlignmentEnd(NamedTuple):
    """The score of an alignment and its end position in each sequence."""

    score: int
    first: int
    second: int


def _rows(
    first: np.ndarray,
    second: np.ndarray,
    scoring: AlignmentScoring,
    local: bool = False,
) -> Iterator[np.ndarray]:
    """Yield the rows of the score matrix, one for each word of ``first``."""
    gap_costs = scoring.edit * np.arange(len(second) + 1)
    row = np.zeros_like(gap_costs) if local else -gap_costs
    for word in first:
        row = row - scoring.edit
        diagonal = row[:-1] + (scoring.match + scoring.edit) * (second == word)
        np.maximum(row[1:], diagonal, out=row[1:])
        if local:
            np.maximum(row, 0, out=row)
        # With linear gap costs, the horizontal gap recurrence reduces to a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        yield row


def _find_best_cell(rows: Iterator[np.ndarray], x_drop: float = np.inf) -> AlignmentEnd:
    best = AlignmentEnd(0, 0, 0)
    for row_number, row in enumerate(rows, 1):
        column = int(row.argmax())
        if row[column] > best.score:
            best = AlignmentEnd(int(row[column]), row_number, column)
        elif row[column] < best.score - x_drop:
            break
    return best


def smith_waterman(
    pattern: np.ndarray, text: np.ndarray, scoring: AlignmentScoring
) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in ``text``."""
    end = _find_best_cell(_rows(pattern, text, scoring, local=True))
    reverse_end = _find_best_cell(
        _rows(pattern[: end.first][::-1], text[: end.second][::-1], scoring)
    )
    return end.score, end.second - reverse_end.second, end.second


def common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    (mismatches,) = (first[:size] != second[:size]).nonzero()
    return int(mismatches[0]) if len(mismatches) else size


def extend(
    first: np.ndarray, second: np.ndarray, scoring: AlignmentScoring, x_drop: int
) -> AlignmentEnd:
    """Find the best prefix alignment, stopping once the score drops by more than ``x_drop``."""
    prefix_len = common_prefix_length(first, second)
    rest = _find_best_cell(
        _rows(first[prefix_len:], second[prefix_len:], scoring), x_drop
    )
    return AlignmentEnd(
        rest.score + prefix_len * scoring.match,
        rest.first + prefix_len,
        rest.second + prefix_len,
    )


def edit_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Return the word-level Levenshtein distance between two sequences."""
    for _ in ("front", "back"):
        matches = common_prefix_length(first, second)
        first = first[matches:][::-1]
        second = second[matches:][::-1]
    if set(first.tolist()).isdisjoint(second.tolist()):
        return max(len(first), len(second))
    # Myers' bit-vector algorithm, one block of columns at a time. The vectors mark the positive
    # and negative horizontal (h) and vertical (v) deltas of the distance matrix.
    words, carries = first.tolist(), [1] * len(first)
    for block in batched(second.tolist(), _STRIP_WORDS):
        match_masks, high_bit = {}, len(block) - 1
        for position, word in enumerate(block):
            match_masks[word] = match_masks.get(word, 0) | 1 << position
        block_mask = (1 << len(block)) - 1
        h_pos, h_neg = block_mask, 0
        for row, (word, carry) in enumerate(zip(words, carries)):
            matches = match_masks.get(word, 0) | h_neg | (carry < 0)
            diag_zero = (((matches & h_pos) + h_pos) ^ h_pos | matches) & block_mask
            v_pos = h_neg | block_mask ^ (diag_zero | h_pos)
            v_neg = diag_zero & h_pos
            carries[row] = (v_pos >> high_bit) - (v_neg >> high_bit)
            v_pos = v_pos << 1 | (carry > 0)
            v_neg = v_neg << 1 | (carry < 0)
            h_pos = (v_neg | ~(diag_zero | v_pos)) & block_mask
            h_neg = v_pos & diag_zero
    return len(second) + sum(carries)
