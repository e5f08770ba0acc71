"""Tests for WARC archive round trips and the sort order of the merged capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderwake.llm.capture_index import build_capture_index, url_key
from orderwake.llm.loser_tree import merge_runs
from orderwake.llm.warc import (
    read_archive,
    read_archives,
    read_manifest,
    write_archives,
)
from tests.comparing import rows, settings
from tests.llm.corpus import LONG_TEXT, sort_rows, pages

# Page 8 is crafted to mimic a WARC record boundary.
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (None, "", "<p>alone ünï</p>"),
    (7, None, None),
    (0, "http://d.example/", ""),
    (
        8,
        "http://e.example/a b\r\nWARC-Type: x",
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (9, "http://f.example/", LONG_TEXT),
]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 45])
def test_loser_tree_merge_matches_stable_sort(count):
    rng = random.Random(count)
    runs = [
        sorted([rng.randrange(9)] for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]
    assert list(map(id, merge_runs(runs))) == list(
        map(id, sorted(item for run in runs for item in run))
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@www.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("No URL", "no url"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, place):
    write_archives(pages(spark, EDGE_CASE_PAGES), place("crawl"))
    manifest_df = read_manifest(spark, place("crawl"))
    expected = []
    for (page_id, _, html), refers_to in zip(
        EDGE_CASE_PAGES, [3, None, None, 3, None, 0, None, None, None]
    ):
        payload = (html or "").encode()
        is_response = refers_to is None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if is_response else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                refers_to,
                payload if is_response else None,
            )
        )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert rows(read_archives(manifest_df), *columns, "payload") == sort_rows(expected)
    assert rows(build_capture_index(manifest_df), *columns) == sort_rows(
        row[:-1] for row in expected
    )


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, place):
    records_df = read_archives(
        write_archives(
            pages(spark, EDGE_CASE_PAGES), place("crawl"), min_revisit_bytes=1
        )
    )
    assert rows(records_df.where("record_type = 'revisit'"), "page_id") == [
        (None,),
        (5,),
    ]


def test_index_sorts_and_numbers_captures_with_skewed_urls(spark, place):
    rng = random.Random(0)
    crawl = [
        (n, f"http://{'hot' if n % 2 else rng.randrange(40)}.example/", str(n % 500))
        for n in range(900)
    ]
    pages_df = pages(spark, crawl).withColumn(
        "fetched", F.timestamp_seconds(F.col("page_id") * 7919 % 100)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_archives(pages_df, place("crawl"), time_column="fetched")
    assert manifest_df.count() > 2

    expected, capture_counts = [], Counter()
    for position, (key, _, page_id) in enumerate(
        sorted((url_key(url), n * 7919 % 100, n) for n, url, _ in crawl)
    ):
        capture_counts[key] += 1
        expected.append((position, key, capture_counts[key], page_id))
    index_df = build_capture_index(manifest_df)
    assert rows(index_df, "position", "url_key", "capture_no", "page_id") == expected

    for page_id, archive, offset, length in rows(
        index_df, "page_id", "archive", "offset", "length"
    )[::100]:
        record = gzip.decompress(
            Path(archive.removeprefix("file:")).read_bytes()[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Page-ID: {page_id}\r\n".encode() in record
        )


def test_corrupt_archive_raises_error(spark, place, tmp_path):
    ((archive, _),) = rows(
        write_archives(pages(spark, EDGE_CASE_PAGES[:1]), place("crawl"))
    )
    archive_bytes = Path(archive.removeprefix("file:")).read_bytes()
    # Deliberately corrupt both copies: truncate one and alter the payload of the other.
    corrupt_archives = {
        "ends inside": archive_bytes[:-5],
        "digest": gzip.compress(
            gzip.decompress(archive_bytes).replace(b"same", b"sane")
        ),
    }
    for expected_error, content in corrupt_archives.items():
        (tmp_path / "copy.gz").write_bytes(content)
        with pytest.raises(ValueError, match=expected_error):
            list(read_archive(place("copy.gz")))
