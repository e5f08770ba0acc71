"""Column expressions on the metadata of a row's source Parquet file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_ID = "row_id"


def row_id() -> Column:
    """Identify a row by file path hash and row index. Unlike a generated id, this is stable across task retries."""
    return F.expr(
        f"struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS position) AS {ROW_ID}"
    )
