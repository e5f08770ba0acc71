"""Queries that run the operators on a corpus directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``labels.parquet`` (doc_id, quality, toxic). It is treated as read-only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.llm.bpe import encode_and_decode
from orderwake.llm.capture_index import build_capture_index
from orderwake.llm.domains import DomainModel, fit_domain_model
from orderwake.llm.exact_dedup import find_duplicate_groups
from orderwake.llm.jaccard.join import find_near_duplicate_groups
from orderwake.llm.main_text import extract_main_text
from orderwake.llm.mixing import MixtureConfig, compute_mixing_rates
from orderwake.llm.quality import QualityModel, fit_quality
from orderwake.llm.toxicity import fit_toxicity
from orderwake.llm.training import in_fold, score_documents
from orderwake.llm.url_filter import apply_url_rules
from orderwake.llm.warc import write_archives
from orderwake.session import create_local_dataframe, new_work_folder

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER = "word_bpe_49k.json"
LANGUAGE_MIX = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})

# Each classifier holds out one fold of labels for evaluation.
QUALITY_HELD_OUT = {"fold": 2, "folds": 4}
QUALITY_THRESHOLD = 0.7
TOXICITY_HELD_OUT = {"fold": 0, "folds": 5}
TOXICITY_THRESHOLD = 0.5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_labels(spark, data_dir).where(~in_fold(**QUALITY_HELD_OUT))
    return fit_quality(read_documents(spark, data_dir), labels)


def train_language_classifier(docs: DataFrame) -> DomainModel:
    """Train a domain model for the languages in ``LANGUAGE_MIX``, using the ``lang`` column as the label."""
    return fit_domain_model(docs, "lang", list(LANGUAGE_MIX.weights))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and build a single capture index."""
    index = build_capture_index(
        write_archives(read_pages(spark, data_dir), new_work_folder(spark))
    )
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "position",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict from ``URL_RULES`` for each page's URL."""
    rules = create_local_dataframe(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    return apply_url_rules(read_pages(spark, data_dir), rules)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return encode_and_decode(
        read_documents(spark, data_dir), get_tokenizer_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def language_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and its sampling rate for the ``LANGUAGE_MIX`` target mixture."""
    docs = read_documents(spark, data_dir)
    model = train_language_classifier(docs)
    share_cols = {
        f"share_{domain}": F.col("posteriors")[index]
        for index, domain in enumerate(model.domains)
    }
    return (
        compute_mixing_rates(docs, model, LANGUAGE_MIX)
        .withColumns(share_cols)
        .drop("posteriors")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    scored = score_documents(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _to_predictions(scored, in_fold(**QUALITY_HELD_OUT), QUALITY_THRESHOLD)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its connected component of near-duplicates."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(**TOXICITY_HELD_OUT)
    model = fit_toxicity(docs, read_labels(spark, data_dir).where(~held_out))
    return _to_predictions(score_documents(docs, model), held_out, TOXICITY_THRESHOLD)


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
