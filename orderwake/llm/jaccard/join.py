"""Exact Jaccard similarity self-join that returns near-duplicate groups or similar pairs.

Identical shingle sets are deduplicated before any comparison. Candidate pairs come from the posting lists
of the pigeonhole index and are verified against the actual words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.bloom import build_bloom_filter, apply_bloom_filter
from orderwake.llm.jaccard.candidates import find_all_edges, find_connected_components
from orderwake.llm.jaccard.census import compute_shingle_stats
from orderwake.llm.jaccard.pigeonhole import postings
from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.selection import document_key, text_sha256
from orderwake.llm.staging import Store, salted_lookup, scratch_tables, stored
from orderwake.llm.tasks import select_id_and_text

DEFAULT_SIMILARITY = Similarity()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, text_sha256`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags that document.
    A pair skips verification only if it is already connected or is pruned by shingle count bounds.

    A null, empty or blank text has no shingles and forms its own component. Duplicate rows match each
    other and get identical output. Rows that only share an id are separate documents. Null ids sort
    last, and ties on id are broken by the smaller digest.
    """
    with scratch_tables(docs.sparkSession) as store:
        members, classes, sets = _prepare_shingle_sets(docs, similarity, store)
        roots = find_connected_components(
            postings(sets, similarity, store), sets, similarity, store
        )
        class_roots = store(
            classes.join(roots, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        )
        canonical_by_root = class_roots.groupBy("root").agg(
            F.min("first").alias("first")
        )
        canonical_by_class = salted_lookup(
            class_roots.select("set_digest", "root"),
            canonical_by_root,
            ["root"],
            ["set_digest"],
        )
        canonical_by_member = salted_lookup(
            members, canonical_by_class, ["set_digest"], ["node"]
        )
        canonical_rank = F.coalesce("first", "rank")
        return stored(
            canonical_by_member.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                canonical_rank["doc_id"].alias("component_id"),
                (canonical_rank == F.col("rank")).alias("kept"),
                "text_sha256",
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return the full join as edges between classes of identical shingle sets, plus class membership.

    Edges are ``(class_id, other_class_id, overlap, union_size)``, one row per pair, with no cap on output
    size. Membership rows are ``(doc_id, class_id)``, where ``class_id`` is the smallest id in the class.
    Nulls, blank texts and duplicates are handled as in ``find_near_duplicate_groups``.
    """
    with scratch_tables(docs.sparkSession) as store:
        members, classes, sets = _prepare_shingle_sets(docs, similarity, store)
        edges = find_all_edges(
            postings(sets, similarity, store), sets, similarity, store
        )
        class_ids = classes.selectExpr("node", "first.doc_id AS one")
        labeled_edges = edges.join(class_ids, "node").join(
            class_ids.toDF("other", "another"), "other"
        )
        pairs = labeled_edges.selectExpr(
            "if(one <= another, one, another) AS class_id",
            "if(one <= another, another, one) AS other_class_id",
            "overlap",
            "union_size",
        )
        membership = salted_lookup(
            members, classes.select("set_digest", "first"), ["set_digest"], ["node"]
        )
        return stored(pairs), stored(
            membership.selectExpr("doc_id", "coalesce(first, rank).doc_id AS class_id")
        )


def _prepare_shingle_sets(
    docs: DataFrame, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row stats, the classes of identical sets with enough shared shingles to match, and one text per class."""
    docs = select_id_and_text(docs)
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_sha256")
    members = compute_shingle_stats(docs, similarity, store).withColumn("rank", rank)
    is_candidate = (F.col("size") > 0) & similarity.reached(
        F.col("shared"), F.col("size"), F.col("shared")
    )
    classes = store(
        members.where(is_candidate)
        .groupBy("set_digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("rank").alias("first"),
            F.min("shared").alias("shared"),
        )
    )
    representatives = classes.select("node", "size", "shared", "first.*").withColumn(
        "key", document_key(F.col("text_sha256"))
    )
    keyed_docs = docs.select(document_key(text_sha256()).alias("key"), "text")
    texts = (
        apply_bloom_filter(keyed_docs, store(build_bloom_filter(representatives)))
        .join(representatives, "key")
        .dropDuplicates(["node"])
    )
    sets = texts.select(
        "node",
        "size",
        similarity.widest_partner(F.col("size"), F.col("shared")).alias("widest"),
        F.octet_length("text").cast("long").alias("text_bytes"),
        "text",
    )
    return members, classes, store(sets)
