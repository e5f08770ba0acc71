"""Tests for fuse filters, deduplication snapshots and exact duplicate groups."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from orderwake.llm import snapshots
from orderwake.llm.exact_dedup import add_batch, find_duplicate_groups
from orderwake.llm.fuse_filter import FuseFilter
from orderwake.llm.snapshots import DedupSnapshot
from tests.comparing import physical_plan, rows, settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows


def brute_force_exact_dedup(batch, corpus):
    results = []
    for doc_id, text in batch:
        ids = [
            other_id
            for other_id, other_text in corpus
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    return sort_rows(results)


def corpus(count):
    rng = random.Random(count)
    return [
        (n, f"{rng.choice('Tt')}ext {rng.randrange(99)}" if n % 3 else "a hot text")
        for n in range(count)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 100, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys, absent_keys = np.split(
        np.random.default_rng(count).integers(0, 2**64, count + 100_000, np.uint64),
        [count],
    )
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.might_contain(keys).all()
    assert fuse_filter.might_contain(absent_keys).mean() < 0.005
    assert len(fuse_filter.cells) < 1.2 * count + 500


def test_duplicate_groups_match_brute_force_including_edge_cases(spark):
    docs = (
        corpus(300) + EDGE_CASE_DOCUMENTS + [(None, "a hot text"), (999, "a hot text ")]
    )
    assert rows(
        find_duplicate_groups(documents(spark, docs))
    ) == brute_force_exact_dedup(docs, docs)


def test_each_batch_is_deduplicated_against_previous_snapshots(spark, place):
    docs = random.Random(0).sample(corpus(150), 150)
    previous_snapshots = []
    for end in (50, 100, 150):
        result_df, _ = add_batch(
            documents(spark, docs[end - 50 : end]),
            previous_snapshots,
            place(f"batch {end}"),
        )
        assert rows(result_df) == brute_force_exact_dedup(
            docs[end - 50 : end], docs[:end]
        )
        previous_snapshots.append(DedupSnapshot.open(spark, place(f"batch {end}")))
    assert not [
        table for table in spark.catalog.listTables() if "snapshot" in table.name
    ]


def test_bucket_lookup_prefilters_candidates_and_does_not_shuffle_text(
    spark, place, monkeypatch
):
    monkeypatch.setattr(snapshots, "KEYS_PER_TASK", 100)
    old = DedupSnapshot.write(
        spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text"), place("old")
    )
    new = DedupSnapshot.write(
        spark.range(990, 6000).selectExpr("id AS doc_id", "string(id) AS text"),
        place("new"),
    )
    assert 10 < old.screen(new).count() < 60
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(old.copies_of(new), "keep_id") == [
            (doc_id,) for doc_id in range(990, 1000)
        ]
        assert not re.search(
            r"\) Exchange\nInput .*(text|claimed)#", physical_plan(old.copies_of(new))
        )


def test_hash_collisions_are_not_treated_as_duplicates(spark, place, monkeypatch):
    # Stub the digest so that all texts collide.
    monkeypatch.setattr(snapshots, "text_sha256", lambda: snapshots.F.lit("0" * 64))
    old, new = (
        DedupSnapshot.write(documents(spark, [(1, text)]), place(text))
        for text in ("a", "ab")
    )
    assert old.screen(new).count() == 1
    assert old.copies_of(new).isEmpty()
    with pytest.raises(Exception, match="different texts share"):
        DedupSnapshot.write(documents(spark, [(1, "a"), (2, "b")]), place("both"))
