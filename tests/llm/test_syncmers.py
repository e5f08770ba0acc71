"""Tests that anchors are exactly the closed syncmers and that similarity counts aligned anchors."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwake.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    fingerprint_documents,
    likeness,
    shifts,
)
from orderwake.session import create_local_dataframe
from tests.comparing import physical_plan, rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, words


def compute_pair_scores(spark, score_fn, pairs):
    pairs_df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        {"n": "int", "a": "string", "b": "string"},
    )
    anchors_df = pairs_df.withColumns(
        {name: SyncmerConfig().anchors(F.col(name)) for name in "ab"}
    )
    return [
        value
        for _, value in rows(
            anchors_df.select("n", score_fn(F.col("a"), F.col("b")).alias("value"))
        )
    ]


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(k=12, s=4, symbol=CHARACTER_PATTERN)]
)
def test_anchors_match_brute_force_closed_syncmers(spark, syncmers):
    text = " ".join(words(random.Random(0), 100) * 2)
    symbols = list(text) if syncmers.symbol == CHARACTER_PATTERN else text.split()
    k = syncmers.k
    s = syncmers.s
    symbols_df = create_local_dataframe(
        spark, list(enumerate(symbols)), {"at": "int", "symbol": "string"}
    )
    smer_hash = F.hash(
        *(
            F.lead(F.hash("symbol"), offset).over(Window.orderBy("at"))
            for offset in range(s)
        )
    )
    smer_hashes = [
        value for _, value in rows(symbols_df.select("at", smer_hash.alias("inner")))
    ]
    first_positions = {}
    for pos in range(len(symbols) - k + 1):
        if min(smer_hashes[pos : pos + k - s + 1]) in (
            smer_hashes[pos],
            smer_hashes[pos + k - s],
        ):
            first_positions.setdefault(tuple(symbols[pos : pos + k]), pos)
    ((_, anchors),) = rows(
        fingerprint_documents(documents(spark, [(1, text)]), syncmers)
    )
    assert sorted(anchor % 2**31 for anchor in anchors) == list(
        first_positions.values()
    )


def test_passage_anchors_are_context_independent(spark):
    passage, prefix, suffix = (
        " ".join(words(random.Random(seed), 50)) for seed in range(3)
    )
    baseline_shifts, embedded_shifts = compute_pair_scores(
        spark, shifts, [(passage, passage), (passage, f"{prefix} {passage} {suffix}")]
    )
    assert embedded_shifts == [50] * len(baseline_shifts) and len(baseline_shifts) > 10


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (
        " ".join(words(random.Random(seed), 600)) for seed in range(3)
    )
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(400))
    cases = {
        (LONG_TEXT, LONG_TEXT): 1,
        ("la " * 50, "la " * 50): 1,
        ("two words", "two\nwords"): 1,
        (None, " "): 1,
        (None, text_a): 0,
        ("two words", "other words"): 0,
        (text_a, text_b): 0,
        (f"{text_a} {text_b}", f"{text_c} {text_a}"): pytest.approx(1 / 3, abs=0.05),
        (f"{text_a} {text_b}", f"{text_b} {text_a}"): pytest.approx(1, abs=0.02),
        (cjk_text, cjk_text[200:]): pytest.approx(1 / 2, abs=0.1),
    }
    assert compute_pair_scores(spark, likeness, cases) == list(cases.values())


def test_isolated_misaligned_anchor_does_not_match(spark):
    left_anchors, right_anchors = (
        F.array(F.lit(7 << 32 | 3), F.lit(9 << 32 | pos)) for pos in (20, 40)
    )
    assert rows(spark.range(1).select(likeness(left_anchors, right_anchors))) == [
        (1 / 3,)
    ]


def test_fingerprints_edge_case_rows_without_shuffle_or_python_udf(spark):
    fingerprints_df = fingerprint_documents(documents(spark, EDGE_CASE_DOCUMENTS))
    assert [doc_id for doc_id, anchors in rows(fingerprints_df) if anchors] == [
        None,
        904,
        904,
        905,
        905,
        906,
    ]
    assert fingerprints_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert not re.search("Exchange|Python|InArrow", physical_plan(fingerprints_df))
