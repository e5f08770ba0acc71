"""Tests that the URL filter matches brute-force rule evaluation regardless of Bloom filter false positives."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from orderwake.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter, apply_bloom_filter
from orderwake.llm.url_filter import apply_url_rules
from orderwake.session import create_local_dataframe
from tests.comparing import physical_plan, rows
from tests.llm.corpus import sort_rows, pages

EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "http://",
    "http://A.ORG",
    "http://a.org?x=/",
    "http://É.org/#/x",
    "http://notorg/x",
    "http://a.org:80/x",
    "http://a.org./x",
    "x?y=http://a.org/x\ny",
    "://.org/X",
    "http://" + "a." * 5_000 + "org/" + "x" * 100_000,
]


def create_rules_df(spark, rules):
    rules_df = create_local_dataframe(
        spark, rules, {"host": "string", "path": "string", "verdict": "string"}
    )
    return rules_df.withColumn("key", F.lit("clash"))


def match_url_brute_force(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


@pytest.mark.parametrize("max_filter_bytes", [1, MAX_FILTER_BYTES])
def test_verdicts_match_brute_force_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    rng = random.Random(0)

    def generate_host_and_path():
        labels = [*rng.choices("abc", k=rng.randint(0, 3)), rng.choice(["org", "com"])]
        return ".".join(labels), "/" + "".join(rng.choices("xyz/", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ] + [("org", "/", "allow")]
    urls = [
        *enumerate(
            ["https://" + "".join(generate_host_and_path()) for _ in range(400)]
            + EDGE_CASE_URLS
        )
    ]
    urls += [urls[0], (None, "http://org/"), (None, "http://net/")]
    pages_df = pages(spark, [(page_id, url, None) for page_id, url in urls])
    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), max_filter_bytes=max_filter_bytes
    )
    assert rows(verdicts_df) == sort_rows(
        (page_id, *match_url_brute_force(url, rules)) for page_id, url in urls
    )
    assert not re.search(
        r"Python|InArrow|Pandas|NestedLoop|Cartesian| AS words#",
        physical_plan(verdicts_df),
    )


def test_normalizes_rules_and_ignores_incomplete_ones(spark):
    pages_df = pages(
        spark,
        [
            (1, "http://a.org", None),
            (2, "http://b.org/xy", None),
            (3, "http://c.org/", None),
        ],
    )
    rules = [
        ("A.org", None, "allow"),
        ("b.org", "x", "allow"),
        ("c.org", "/", None),
        (None, "/", "allow"),
    ]
    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), unlisted="block"
    )
    assert rows(verdicts_df, "rule", "verdict") == [
        (None, "block"),
        ("a.org", "allow"),
        ("b.org/x", "allow"),
    ]
    assert (
        rows(apply_url_rules(pages_df, create_rules_df(spark, [])), "rule", "verdict")
        == [(None, "allow")] * 3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).withColumn("key", F.col("id").cast("string"))
    filtered_df = apply_bloom_filter(
        keys_df, build_bloom_filter(keys_df.where("id < 10000"))
    )
    true_positives, false_positives = filtered_df.agg(
        F.expr("count_if(id < 10000)"), F.expr("count_if(id >= 10000)")
    ).first()
    assert true_positives == 10_000 and false_positives < 150
