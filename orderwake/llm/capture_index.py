"""Build a capture index across archives, ordered by URL key and time, using an external merge sort.

Each archive is read into a sorted run. Spark range-partitions the runs, and one task per range merges its run
segments with a loser tree. Partition boundaries can fall within a URL, so the captures of a hot URL are spread
across tasks and numbered globally afterwards.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderwake.llm.loser_tree import merge_runs
from orderwake.llm.staging import (
    num_partitions_for,
    scratch_tables,
    shuffle_partitions,
    stored,
)
from orderwake.llm.tasks import Batches, map_batches
from orderwake.llm.warc import (
    CAPTURE_SCHEMA,
    iter_archive_paths,
    repartition_by_archive,
    read_archive,
)

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "captured_at", "page_id", "archive", "offset")
_ENTRY_SCHEMA = CAPTURE_SCHEMA.insert(0, pa.field("url_key", pa.string()))
_RUN_SCHEMA = _ENTRY_SCHEMA.append(pa.field("place_in_run", pa.int64()))
_MERGED_SCHEMA = pa.schema(
    [
        *_ENTRY_SCHEMA,
        ("range_no", pa.int64()),
        ("position", pa.int64()),
        ("capture_no", pa.int64()),
    ]
)
_URL_PATTERN = re.compile(
    r"[^:/?#]+://(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?"
)


def build_capture_index(manifest: DataFrame) -> DataFrame:
    """Index the archives in a manifest, returning ``position, url_key, capture_no`` and the ``Capture`` fields.

    ``position`` is the 0-based global row number and ``capture_no`` the 1-based row number per URL key. Timestamp
    ties are broken by page id (nulls first), then archive and offset. Duplicate records are separate captures.
    """
    spark = manifest.sparkSession
    with scratch_tables(spark) as store:
        runs = store(
            map_batches(
                repartition_by_archive(manifest),
                _build_sorted_runs,
                from_arrow_schema(_RUN_SCHEMA),
            )
        )
        num_ranges = max(
            num_partitions_for(runs.count(), CAPTURES_PER_RANGE),
            shuffle_partitions(spark),
        )
        segments = runs.repartitionByRange(
            num_ranges, *_SORT_COLUMNS
        ).sortWithinPartitions("archive", "place_in_run")
        merged = stored(
            map_batches(segments, _merge_range, from_arrow_schema(_MERGED_SCHEMA))
        )
    return merged.join(
        F.broadcast(stored(_compute_range_offsets(merged))), "range_no"
    ).selectExpr(
        "position + captures_before AS position",
        "url_key",
        "capture_no + if(capture_no > position, history_before, 0) AS capture_no",
        *CAPTURE_SCHEMA.names,
    )


def url_key(url: str | None) -> str:
    """A form of the URL that sorts a site's pages together, such as ``org,example)/a?x=1&y=2``.

    Case, scheme, user, ``www.``, a default port, the fragment and the order of parameters do not count. Text
    that is no URL is its own key, and null gives the empty key.
    """
    text = (url or "").lower().partition("#")[0]
    parts = _URL_PATTERN.fullmatch(text)
    if not parts:
        return text
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = "" if parts["port"] in (None, ":", ":80", ":443") else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def _build_sorted_runs(batches: Batches) -> Batches:
    for archive in iter_archive_paths(batches):
        entries = [
            (url_key(capture.url), *capture) for capture, _ in read_archive(archive)
        ]
        if entries:
            table = pa.table(list(zip(*entries, strict=True)), schema=_ENTRY_SCHEMA)
            run = table.sort_by(
                [(name, "ascending") for name in _SORT_COLUMNS],
                null_placement="at_start",
            )
            yield from run.append_column(
                "place_in_run", pa.array(np.arange(len(run)))
            ).to_batches()


def _merge_range(batches: Batches) -> Batches:
    """Merge one range's sorted segments, which arrive grouped by run, and assign partition-local row numbers."""
    input_batches = list(batches)
    if not input_batches:
        return
    segments = pa.Table.from_batches(input_batches)
    keys = list(
        zip(
            segments["url_key"].to_pylist(),
            segments["captured_at"].cast("int64").to_pylist(),
            segments["page_id"].is_valid().to_pylist(),
            segments["page_id"].fill_null(0).to_pylist(),
            range(len(segments)),
            strict=True,
        )
    )
    run_starts = np.flatnonzero(_differs_from_previous(segments["archive"])).tolist()
    order = [
        key[-1]
        for key in merge_runs(
            [keys[start:end] for start, end in pairwise([*run_starts, len(keys)])]
        )
    ]
    merged = segments.drop_columns("place_in_run").take(order)
    positions = np.arange(len(merged))
    url_starts = np.maximum.accumulate(
        np.where(_differs_from_previous(merged["url_key"]), positions, 0)
    )
    index_columns = [
        np.full(len(merged), TaskContext.get().partitionId()),
        positions,
        positions - url_starts + 1,
    ]
    yield from pa.table(
        [*merged.columns, *index_columns], names=_MERGED_SCHEMA.names
    ).to_batches()


def _differs_from_previous(column: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the values that differ from the previous value."""
    values = column.to_numpy()
    return np.append(True, values[1:] != values[:-1])


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures before each range, in total and for its first URL key. Returns one row per merge task."""
    range_stats = merged.groupBy("range_no").agg(
        F.count("*").alias("captures"),
        F.sha2(F.min("url_key"), 256).alias("first_key"),
        F.sha2(F.max("url_key"), 256).alias("last_key"),
        F.max_by("capture_no", "position").alias("of_last_key"),
    )
    window_sql = "OVER (ORDER BY range_no)"
    totals = range_stats.selectExpr(
        "*",
        "sum(of_last_key) OVER (PARTITION BY last_key ORDER BY range_no) AS history",
    )
    return totals.selectExpr(
        "range_no",
        f"sum(captures) {window_sql} - captures AS captures_before",
        f"if(lag(last_key) {window_sql} = first_key, lag(history) {window_sql}, 0) AS history_before",
    )
