"""Vectorised tokenization and shingling over flat arrays, avoiding per-token Python code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(29))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, counts: np.ndarray) -> RaggedArray:
        """Build lists of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
        offsets = counts_to_offsets(counts)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the integer ``weights``, which are aligned with ``values``, within each list."""
        return np.diff(counts_to_offsets(weights)[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], counts_to_offsets(mask)[self.offsets])

    def distinct(self) -> RaggedArray:
        """Return each list deduplicated and sorted in ascending order."""
        return self.tallied()[0]

    def tallied(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's sorted distinct values and their counts within that list."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_lists.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def expanded(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the elements of the list at that index in ``lookup``."""
        indices = RaggedArray.ranges(
            lookup.offsets[self.values], lookup.counts[self.values]
        )
        return RaggedArray(lookup.values[indices.values], indices.offsets[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: each is a sequence of indices into a vocabulary of unique tokens."""

    ids: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Texts must not be null."""
        return cls.from_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_pieces(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of tokens, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        offsets = counts_to_offsets(is_non_empty)[
            counts_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    def vocabulary_hashes(self) -> np.ndarray:
        tokens = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )

    def shingle_hashes(self, width: int) -> RaggedArray:
        """Return a 64-bit hash for each shingle of ``width`` tokens. A shorter non-empty text is one shingle."""
        starts, ends = self._shingles(width)
        token_hashes = np.append(self.vocabulary_hashes(), _GOLDEN_RATIO_64)
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(width):
            hashes = mix64(
                hashes + token_hashes[self._word_at(starts.values + offset, ends)]
            )
        return RaggedArray(hashes, starts.offsets)

    def shingle_numbers(self, width: int) -> RaggedArray:
        """Like ``shingle_hashes``, but return collision-free ids that are only comparable within this batch."""
        starts, ends = self._shingles(width)
        shingle_ids = self._word_at(starts.values, ends)
        for offset in range(1, width):
            combined_ids = shingle_ids.astype(np.int64) * (
                len(self.vocabulary) + 1
            ) + self._word_at(starts.values + offset, ends)
            shingle_ids = pa.array(combined_ids).dictionary_encode().indices.to_numpy()
        return RaggedArray(shingle_ids, starts.offsets)

    def _shingles(self, width: int) -> tuple[RaggedArray, np.ndarray]:
        """Return each shingle's start offset and the end offset of its text."""
        counts = np.maximum(self.ids.counts - width + 1, self.ids.counts > 0)
        return RaggedArray.ranges(self.ids.offsets[:-1], counts), np.repeat(
            self.ids.offsets[1:], counts
        )

    def _word_at(self, positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the token id at each position, or an out-of-vocabulary padding id past the end of its text."""
        return np.where(
            positions < ends,
            self.ids.values.take(positions, mode="clip"),
            len(self.vocabulary),
        )
