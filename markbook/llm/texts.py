"""Helpers for passing text columns to Python workers and reading the resulting Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_for_arrow(df: DataFrame, column_name: str = "text") -> Column:
    """Cast a text column to binary so that invalid UTF-8 can't fail a task.

    Also sets the session's Arrow batch size to 4 MB unless already configured. With Spark's 64 MB default, the
    buffers in the JVM and in every Python worker, including idle ones, use hundreds of megabytes off-heap.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, "4m")
    return df[column_name].cast("binary").alias(column_name)


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode each text as UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return ((text.as_py() or b"").decode(errors="replace") for text in texts)


def chunk_by_bytes(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield `(start_index, chunk)` pairs of about `target_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=0) + 1
    start_indices = np.flatnonzero(
        np.diff(
            end_offsets * max(round(total_bytes / target_bytes), 1) // total_bytes,
            prepend=-1,
        )
    ).tolist()
    return (
        (start, texts[start:stop])
        for start, stop in pairwise([*start_indices, len(texts)])
    )
