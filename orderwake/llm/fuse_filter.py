"""A binary fuse filter: approximate membership for a static set of 64-bit keys, at about nine bits per key.

A key matches if three bytes, in three consecutive segments, XOR to its fingerprint. There are no false negatives,
and the false positive rate is 1/256. See Graf and Lemire, "Binary Fuse Filters" (ACM JEA 27, 2022).
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np

from orderwake.llm.words import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned keys. Duplicates are allowed."""
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        # Sizing follows the paper's 3-wise filter. Each retry uses a new seed and one more segment.
        segment_length = 1 << min(18, int(math.log(num_keys, 3.33) + 2.25))
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        for seed in itertools.count():
            num_segments = max(3, math.ceil(capacity / segment_length)) + seed
            empty_filter = cls(
                seed, segment_length, bytes(num_segments * segment_length)
            )
            cell_indices, fingerprints = empty_filter._places(keys)
            layers = _peel(cell_indices, len(empty_filter.cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        cells = np.zeros(len(empty_filter.cells), np.uint8)
        for peeled, assigned_cells in reversed(layers):
            cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[cell_indices[peeled]], axis=1
            )
        return empty_filter._replace(cells=cells.tobytes())

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._places(keys)
        return (
            np.bitwise_xor.reduce(
                np.frombuffer(self.cells, np.uint8)[cell_indices], axis=1
            )
            == fingerprints
        )

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each key to three cell indices and a fingerprint."""
        hashes = mix64(keys + np.uint64(self.seed))
        first_segments = (hashes >> 32) * (
            len(self.cells) // self.segment_length - 2
        ) >> 32
        segment_offsets = np.arange(3, dtype=np.uint64)
        cell_offsets = (mix64(hashes)[:, None] >> 20 * segment_offsets) & (
            self.segment_length - 1
        )
        cell_indices = (
            first_segments[:, None] + segment_offsets
        ) * self.segment_length + cell_offsets
        return cell_indices.astype(np.int64), hashes.astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that occupy a singleton cell. Return the key and cell indices of each layer."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(
        key_index_sums, cell_indices.ravel(), np.repeat(np.arange(len(cell_indices)), 3)
    )
    layers = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(key_index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        affected_cells = cell_indices[peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.repeat(peeled, 3))
        singletons = affected_cells[key_counts[affected_cells] == 1]
    return layers
