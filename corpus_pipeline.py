"""Corpus pipeline from raw documents to token ids: quality filter, exact and near dedup, language mixing, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes all of ``docs``.
All stages but the last return the five ``documents`` columns with values unchanged, including nulls; other columns
are dropped. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.llm import queries
from orderwake.llm.bpe import encode_and_decode
from orderwake.llm.exact_dedup import find_duplicate_groups
from orderwake.llm.jaccard.join import find_near_duplicate_groups
from orderwake.llm.mixing import resample_documents
from orderwake.llm.selection import keep_documents
from orderwake.llm.staging import scratch_tables, stored
from orderwake.llm.training import filter_by_min_score

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the corpus labels. Blank texts are dropped; duplicate rows score the same."""
    model = queries.train_quality_model(spark, sf_dir)
    return filter_by_min_score(
        docs.select(*DOCUMENT_COLUMNS), model, queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text equals empty text, and identical rows are kept once."""
    return keep_documents(
        docs.select(*DOCUMENT_COLUMNS), find_duplicate_groups(docs).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are all kept."""
    return keep_documents(
        docs.select(*DOCUMENT_COLUMNS), find_near_duplicate_groups(docs).where("kept")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each language has its target share of the original token count.

    Rows with a null ``lang`` are classified like any other, and texts without words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return resample_documents(
        docs, queries.train_language_classifier(docs), queries.LANGUAGE_MIX
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, decoded, n_tokens`` for every row, including duplicates. Null text yields no ids."""
    return encode_and_decode(docs, queries.get_tokenizer_path()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
