"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of lengths, yielding each bin pattern and the number of bins that use it.

    A pattern maps lengths to counts and is the fullest that the remaining items allow. Removing
    items cannot make a fuller bin possible, so a pattern is repeated until its items run out. The
    running time therefore depends on the capacity and not on the number of items.
    """
    histogram = +Counter(histogram)
    lengths = sorted(histogram)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    max_load = capacity
    while lengths:
        # On ties, prefer a bin with the longest item, leaving short items to fill later gaps.
        longest = lengths[-1]
        histogram[longest] -= 1
        pattern = _find_fullest_bin(histogram, lengths, max_load - longest) + Counter(
            [longest]
        )
        histogram[longest] += 1
        if _load(pattern) < max_load:
            pattern = max(
                pattern, _find_fullest_bin(histogram, lengths, max_load), key=_load
            )
        max_load = _load(pattern)
        num_bins = min(histogram[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            histogram[length] -= count * num_bins
            if not histogram[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _load(counts: Counter) -> int:
    return sum(length * count for length, count in counts.items())


def _find_fullest_bin(
    histogram: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter:
    """Solve subset sum with a bitset, where bit n is set if some of the items so far sum to n."""
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        # Binary splitting: groups of 1, 2, 4 and so on can form any count of the usable items.
        remaining = min(histogram[length], capacity // length)
        group_size = 1
        while remaining:
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break

    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not total:
            break
        if not prev_reachable >> total & 1:
            pattern[length] += group_size
            total -= length * group_size
    return pattern
