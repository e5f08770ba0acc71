"""Integer bitsets stored as 64-bit words.

Grouping by ``word_index`` and aggregating ``bit_mask`` with ``bit_or`` gives an exact, mergeable
set. Ids and offsets are mostly consecutive, so up to 64 of them are shuffled as one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: str) -> Column:
    """Return the index of the word that contains the value's bit."""
    return F.expr(f"shiftright({value}, 6)")


def bit_mask(value: str) -> Column:
    """Return a word with only the value's bit set, or null if the value is null."""
    return F.expr(f"shiftleft(1L, int({value} & 63))")


def gap_lengths(word: str) -> Column:
    """Return the lengths of the runs of zeros between a word's first and last set bits."""
    return F.expr(
        f"transform(regexp_extract_all(bin({word}), '(0+)1'), hole -> bigint(length(hole)))"
    )
