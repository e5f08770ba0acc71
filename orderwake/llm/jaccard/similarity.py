"""Jaccard similarity threshold and size bounds, using integer arithmetic so ties at the threshold are exact."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwake.llm.words import RaggedArray, TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` / 100.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    yields a single shingle containing all of its words.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return (
            TokenizedTexts.split(pc.ascii_lower(texts))
            .shingle_hashes(self.width)
            .distinct()
        )

    def exact_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted integer ids that are collision-free within ``texts``."""
        return (
            TokenizedTexts.split(pc.ascii_lower(texts))
            .shingle_numbers(self.width)
            .distinct()
        )

    def reached[Sizes: (np.ndarray, Column)](
        self, overlap: Sizes, size: Sizes, other_size: Sizes
    ) -> Sizes:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def widest_partner(self, size: Column, shared_count: Column) -> Column:
        """Return the maximum size of a matching set, given that only ``shared_count`` shingles occur in other sets."""
        return F.floor(shared_count * (100 + self.percent) / self.percent) - size

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)
