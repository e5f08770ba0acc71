"""Join selected document keys back to their full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwake.llm.tasks import text_or_empty


def text_sha256() -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded ``text`` column."""
    return F.sha2(text_or_empty(), 256)


def document_key(digest: Column) -> Column:
    """Build a join key from ``doc_id`` and the text digest, so null or duplicate IDs still match the right row."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), digest)


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, text_sha256)`` in ``selected``.

    Rows with the same key are deduplicated by keeping the one with the lowest hash over all columns.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), document_key(text_sha256()).alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64("row"))
    )
    deduplicated = keyed.withColumn("copy", row_number).where("copy = 1")
    return deduplicated.join(
        selected.select(document_key(F.col("text_sha256")).alias("key")), "key", "semi"
    ).select("row.*")
