"""Banded MinHash signatures computed in one pass per set, regardless of signature length."""

import numpy as np

from clickmill.llm.arrays import Ragged, mix_bits

_EMPTY = np.iinfo(np.uint32).max


class MinHash:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    The hash space is split into one bin per signature value, and each bin stores the set's minimum
    hash. An empty bin copies the first non-empty bin in its own random probe sequence. Two sets
    then match at each signature position with probability equal to their Jaccard similarity.
    """

    def __init__(self, bands: int, band_rows: int):
        self.bands, self.size = bands, bands * band_rows
        random_keys = mix_bits(
            np.arange(1, self.size**2 + 1, dtype=np.uint64)
        ).reshape(self.size, self.size)
        self._donors = np.argsort(random_keys, axis=0)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return a MinHash signature for each row of 32-bit hashes."""
        minima = np.full(len(sets.sizes) * self.size, _EMPTY, np.uint32)
        flat_indices = np.repeat(np.arange(0, len(minima), self.size), sets.sizes)
        flat_indices += (sets.values >> 16) * self.size >> 16
        np.minimum.at(minima, flat_indices, sets.values)

        densified = minima.copy()
        empty_indices = np.flatnonzero(minima == _EMPTY)
        bins = empty_indices % self.size
        for source_bins in self._donors:
            if not len(empty_indices):
                break
            densified[empty_indices] = fill_values = minima[
                empty_indices - bins + source_bins[bins]
            ]
            still_empty = fill_values == _EMPTY
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return densified.reshape(-1, self.size)

    def band_keys(self, sets: Ragged) -> np.ndarray:
        """Return a 64-bit hash for each band of each set's signature."""
        banded = self.signatures(sets).reshape(len(sets.sizes), -1, self.bands)
        keys = np.zeros((len(banded), self.bands), np.uint64)
        for row in banded.swapaxes(0, 1):
            keys = mix_bits(keys + row)
        return keys
