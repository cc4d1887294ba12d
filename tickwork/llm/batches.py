"""Arrow batches and slices of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2_000_000
BATCH_BYTES = 6_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a few megabytes at a time.

    Otherwise a batch has 10,000 texts of any length, and both the executor and
    each of its Python workers hold it whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose texts hold about ``limit`` bytes; a longer text has a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        new = np.diff(group, prepend=-1) != 0
        new[::rows or batch.num_rows] = True
        starts = np.flatnonzero(new)
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)
