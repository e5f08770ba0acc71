"""Split a table's keys into contiguous ranges and assign keys to those ranges."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.sources.commits import Key

# Session setting for the mean number of rows in a newly written range.
ROWS_PER_RANGE_SETTING = "spark.orderwake.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 250_000

_SAMPLES_PER_SPLIT_POINT = 32


def ascending(keys: Iterable[Key]) -> list[Key]:
    """Deduplicate keys and sort them in Spark's ascending order (nulls first)."""
    return sorted(set(keys), key=sort_order)


def sort_order(key: Key) -> list[tuple]:
    return [(value is not None, value) for value in key]


@dataclass(frozen=True)
class KeySpace:
    """A key space over integer, string or timestamp columns. Outside Spark, timestamps are epoch microseconds."""

    columns: Mapping[str, str]

    @property
    def lowest(self) -> Key:
        return (None,) * len(self.columns)

    def with_range(
        self, df: DataFrame, output_col: str, starts: Sequence[Key], prefix: str = ""
    ) -> DataFrame:
        """Add each row's range index: that of the last of the sorted ``starts`` at or below its key, or 0 if none.

        The binary search is unrolled into projections, which use codegen. A loop over an array would be interpreted.
        """
        df = df.withColumn(output_col, F.lit(0))
        if len(starts) < 2:
            return df
        fields = ", ".join(
            f"{name}: {data_type.replace('timestamp', 'bigint')}"
            for name, data_type in self.columns.items()
        )
        starts_json = json.dumps(
            [dict(zip(self.columns, start, strict=True)) for start in starts]
        )
        starts_array = F.from_json(F.lit(starts_json), f"array<struct<{fields}>>")
        key = F.struct(*self._plain(prefix))
        for bit in reversed(range((len(starts) - 1).bit_length())):
            probe = F.col(output_col) + (1 << bit)
            df = df.withColumn(
                output_col,
                F.when(F.get(starts_array, probe) <= key, probe).otherwise(
                    F.col(output_col)
                ),
            )
        return df

    def natural_cuts(self, df: DataFrame) -> list[Key]:
        """Select split points by key hash, so that ranges have the configured number of rows on average.

        This needs no row count and is deterministic, so a rewritten range gets the same split points.
        """
        rows_per_range = int(
            df.sparkSession.conf.get(
                ROWS_PER_RANGE_SETTING, str(DEFAULT_ROWS_PER_RANGE)
            )
        )
        boundary_rows = df.where(F.xxhash64(*self.columns) % rows_per_range == 0)
        return [tuple(key) for key in boundary_rows.select(*self._plain()).collect()]

    def even_cuts(self, df: DataFrame, num_ranges: int) -> list[Key]:
        """Sample split points that divide the rows into ``num_ranges`` ranges of roughly equal size."""
        sample = (
            df.orderBy(F.xxhash64(*self.columns))
            .limit(num_ranges * _SAMPLES_PER_SPLIT_POINT)
            .select(*self._plain())
        )
        keys = ascending(map(tuple, sample.collect()))
        return [
            keys[len(keys) * index // num_ranges]
            for index in range(1, num_ranges)
            if keys
        ]

    def _plain(self, prefix: str = "") -> list[Column]:
        return [
            (
                F.unix_micros(prefix + name)
                if data_type == "timestamp"
                else F.col(prefix + name).cast(data_type)
            ).alias(name)
            for name, data_type in self.columns.items()
        ]
