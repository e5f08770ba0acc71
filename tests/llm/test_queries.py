"""The corpus queries on the sample tables, against SQL or held-out labels, and on empty tables."""

from __future__ import annotations

import html
import re
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderwake.llm import queries, queries_sql
from tests.comparing import rows
from tests.test_executor_loss import simulate_executor_loss

QUERIES_WITH_SQL = [queries.url_verdicts, queries.exact_copies, queries.near_copies]
CLASSIFIER_CASES = [
    (queries.quality_scores, "quality", 2, 4),
    (queries.toxicity_scores, "toxic", 0, 5),
]
OTHER_QUERIES = [
    queries.archived_captures,
    queries.token_digests,
    queries.page_texts,
    queries.language_mix_rates,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_results_equal_their_sql_even_if_executors_are_lost_after_every_write(
    spark, exports, monkeypatch, query
):
    writer = type(spark.range(0).write)
    write = writer.parquet

    def write_and_lose(*arguments):
        write(*arguments)
        simulate_executor_loss(spark)

    monkeypatch.setattr(writer, "parquet", write_and_lose)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{exports}/sf0.001/{table}.parquet'"
            )
        expected = pa.table(
            connection.sql(getattr(queries_sql, query.__name__.upper()))
        )
    result = query(spark, str(exports / "sf0.001"))
    assert result.columns == expected.column_names
    assert rows(result) == rows(expected)


def test_sample_pages_give_the_text_of_their_article(spark, exports):
    expected = []
    for page_id, page in rows(
        queries.read_pages(spark, str(exports / "sf0.1")), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert (
        rows(queries.page_texts(spark, str(exports / "sf0.1")), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize(("query", "label", "fold", "folds"), CLASSIFIER_CASES)
def test_held_out_labels_are_predicted(spark, exports, query, label, fold, folds):
    data_dir = str(exports / "sf0.1")
    judged = (
        query(spark, data_dir)
        .where("held_out")
        .join(queries.read_labels(spark, data_dir), "doc_id")
    )
    # In the sample, a toxic text that has been turned into junk keeps its label but often none of its insults.
    held_out = rows(
        judged.where("quality = 1") if label == "toxic" else judged,
        "doc_id",
        label,
        "predicted",
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id, _, _ in held_out
    )
    for value in (0, 1):
        predictions = [predicted for _, truth, predicted in held_out if truth == value]
        assert predictions.count(value) > 0.9 * len(predictions)


@pytest.mark.parametrize(("query", "label", "fold", "folds"), CLASSIFIER_CASES)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, exports, place, query, label, fold, folds
):
    data_dir = str(exports / "sf0.001")
    flipped = F.expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    queries.read_labels(spark, data_dir).withColumn(label, flipped).write.parquet(
        place("labels.parquet")
    )
    queries.read_documents(spark, data_dir).select("doc_id", "text").write.parquet(
        place("documents.parquet")
    )
    assert rows(query(spark, place(""))) == rows(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    QUERIES_WITH_SQL + OTHER_QUERIES + [query for query, *_ in CLASSIFIER_CASES],
)
def test_empty_tables_give_empty_results(spark, exports, place, query):
    for table in ("documents.parquet", "pages.parquet", "labels.parquet"):
        spark.read.parquet(str(exports / "sf0.001" / table)).limit(0).write.parquet(
            place(table)
        )
    assert rows(query(spark, place(""))) == []
