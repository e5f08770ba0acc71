"""Run NumPy and Arrow code inside Spark tasks on size-limited batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwake.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed per slice. The derived arrays use roughly 20 times as much memory.
SLICE_BYTES = 2 << 20

# Each Arrow batch is held off-heap in both the executor and its Python worker. Spark only reads this setting at
# query execution time, so if it is unset, the default applied here stays in effect for the rest of the session.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for the document operators, replacing null texts with empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``.

    Python workers are reused across tasks, so unused Arrow memory is released at the end of each task.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about ``slice_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), slice_bytes
        )


def slice_by_weight(batch: pa.RecordBatch, weights: np.ndarray, limit: int) -> Batches:
    """Split a batch into consecutive slices whose total weight, excluding the last row, is at most ``limit``."""
    weight_offsets = np.cumsum(weights, dtype=np.int64) - weights
    _, starts, lengths = np.unique(
        weight_offsets // limit, return_index=True, return_counts=True
    )
    for start, length in zip(starts, lengths, strict=True):
        yield batch.slice(start, length)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    new_cols_ddl: str,
    passthrough_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the columns in ``new_cols_ddl``, which ``func`` computes from ``text``.

    Does not shuffle. A new column replaces a passthrough column with the same name.
    """
    new_fields = StructType.fromDDL(new_cols_ddl)
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in new_fields.names
    ]
    schema = StructType([*(df.schema[name] for name in passthrough_cols), *new_fields])
    output_cols = schema.names

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches, slice_bytes):
            computed = func(batch["text"].cast(pa.string()).fill_null(""))
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *computed],
                names=output_cols,
            )

    return map_batches(
        df.select(*dict.fromkeys([*passthrough_cols, "text"])),
        process_partition,
        schema,
    )
