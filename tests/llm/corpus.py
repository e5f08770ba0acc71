"""Builders for small test corpora. All words, pages, URLs and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.session import create_local_dataframe

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "key salt row node size score rate copies kept rank text_sha256 host words label domain ids page".split()

LONG_TEXT = " ".join(f"w{i * i % 40_009}" for i in range(60_000))

# Null, empty and whitespace-only texts, a duplicate row, a reused ID, a null ID and a very long text.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one text of a reused id"),
    (905, "quite another under that id"),
    (None, "a text without an id"),
    (906, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(
            spark, list(rows), {"doc_id": "bigint", "text": "string"}
        )
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    columns = {"page_id": "bigint", "url": "string", "html": "string"}
    return with_conflicting_columns(create_local_dataframe(spark, list(rows), columns))


def labels(
    spark: SparkSession, rows: Iterable[Sequence], label_column: str
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(
            spark, list(rows), {"doc_id": "bigint", label_column: "int"}
        )
    )


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu ra se ti vo"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, num_sentences: int, syllables: str = "ka lo mi nu ra se ti vo"
) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14), syllables))
        for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``comparing.rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
