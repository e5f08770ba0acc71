"""Document fingerprints made of closed syncmers, with SQL functions alone.

A text is a sequence of symbols. A k-mer of it is a closed syncmer if the least of its inner s-mers is its first
or its last (Edgar, PeerJ 9:e10805, 2021). That depends on the k-mer alone, so a passage has the same anchors
wherever it stands, and any ``k - s`` consecutive k-mers include one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.expressions import let
from orderwake.llm.tasks import select_id_and_text

# Thai, kana and the common Han characters: scripts that are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"

# What counts as one symbol: a word, or in a script without spaces one character; or else every character.
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# An anchor is one long: 32 bits of hash, one bit that tells two fingerprints apart in a merge, and the position.
_SIDE_BIT = 1 << 31
_POSITION_MASK = _SIDE_BIT - 1


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchors of ``k`` symbols, chosen by their inner runs of ``s``. About ``2 / (k - s + 1)`` of all k-mers are."""

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column) -> Column:
        """The distinct anchors of a text, each at its first position, in ascending order.

        A text too short to have a syncmer is one anchor as a whole. A null, empty or blank text has none.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol), F.lit(0)
        )
        return let(
            F.sort_array(
                let(F.transform(symbols, lambda symbol: F.hash(symbol)), self._choose)
            ),
            _deduplicate_anchors,
        )

    def _choose(self, symbols: Column) -> Column:
        def run_hash(start: Column, length: int) -> Column:
            return F.hash(*(F.get(symbols, start + step) for step in range(length)))

        def closed_starts(inner: Column) -> Column:
            def is_closed(start: Column) -> Column:
                window = [inner[start + step] for step in range(self.k - self.s + 1)]
                return F.least(window[0], window[-1]) <= F.least(*window)

            return F.filter(F.sequence(F.lit(0), F.size(symbols) - self.k), is_closed)

        starts = let(
            F.transform(symbols, lambda _, start: run_hash(start, self.s)),
            closed_starts,
        )
        found = F.when(
            F.size(symbols) >= self.k,
            F.transform(starts, lambda at: _pack_anchor(run_hash(at, self.k), at)),
        )
        whole = F.array_repeat(
            _pack_anchor(F.hash(symbols), F.lit(0)), F.least(F.size(symbols), F.lit(1))
        )
        return let(
            found, lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(whole)
        )


DEFAULT_SYNCMER_CONFIG = SyncmerConfig()


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerConfig = DEFAULT_SYNCMER_CONFIG
) -> DataFrame:
    """For every ``(doc_id, text)`` row, repeated ones too: ``doc_id, anchors``. Nothing is shuffled."""
    return select_id_and_text(docs).select(
        "doc_id", syncmers.anchors(F.col("text")).alias("anchors")
    )


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint as hexadecimal numbers, separated by spaces."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def shifts(anchors: Column, others: Column) -> Column:
    """For each anchor that two fingerprints share, how many symbols later it stands in the second; ascending."""

    def of_neighbours(merged: Column) -> Column:
        def shift(anchor: Column, index: Column) -> Column:
            before = F.get(merged, index - 1)
            return F.when(
                _same_hash(anchor, before),
                anchor.bitwiseAND(_POSITION_MASK) - before.bitwiseAND(_POSITION_MASK),
            )

        return F.sort_array(F.array_compact(F.transform(merged, shift)))

    marked = F.transform(others, lambda anchor: anchor.bitwiseOR(_SIDE_BIT))
    return let(F.sort_array(F.concat(anchors, marked)), of_neighbours)


def likeness(anchors: Column, others: Column) -> Column:
    """The share of two fingerprints' anchors that match in position, from 0 to 1; 1 if neither has any.

    A shared anchor matches if it has not moved, or has moved as far as another. A passage therefore matches
    wherever it stands, and a phrase that two texts share by chance does not.
    """

    def matching(moves: Column) -> Column:
        def in_line(move: Column, index: Column) -> Column:
            return (
                (move == 0)
                | (move == F.get(moves, index - 1))
                | (move == F.get(moves, index + 1))
            )

        return F.size(F.filter(moves, in_line))

    def share(matched: Column) -> Column:
        return F.coalesce(
            F.try_divide(matched, F.size(anchors) + F.size(others) - matched),
            F.lit(1.0),
        )

    return let(let(shifts(anchors, others), matching), share)


def _pack_anchor(digest: Column, position: Column) -> Column:
    return F.shiftleft(digest.cast("long"), 32).bitwiseOR(position)


def _same_hash(anchor: Column, other: Column) -> Column:
    return F.shiftright(anchor, 32).eqNullSafe(F.shiftright(other, 32))


def _deduplicate_anchors(anchors: Column) -> Column:
    return F.filter(
        anchors, lambda anchor, index: ~_same_hash(anchor, F.get(anchors, index - 1))
    )
