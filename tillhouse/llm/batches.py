"""Helpers for processing Arrow batches in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays can use up to 100 times the memory of the input text.
MAX_SLICE_BYTES = 1 << 20

_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    added_schema: str,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `compute` returns for each slice of `df`. `added_schema` is their DDL schema.

    Columns in `drop_columns` are available to `compute` but omitted from the output.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in drop_columns
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_names).columns, *compute(batch)],
                output_names,
            )

    return df.mapInArrow(append_columns, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that each slice has at most `MAX_SLICE_BYTES` of text, excluding its first row."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // MAX_SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
