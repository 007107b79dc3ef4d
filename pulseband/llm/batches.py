"""Utilities for running NumPy code over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseband.runtime import ship_package

SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair `(i, j)` with `j < counts[i]`, in order, as two arrays."""
    row_ids = np.repeat(np.arange(len(counts)), counts)
    return row_ids, np.arange(len(row_ids)) - sizes_to_offsets(counts)[row_ids]


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string or binary array. The array must not contain nulls."""
    _, offsets, data = strings.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_binary_array(rows: Ragged) -> pa.BinaryArray:
    """Convert each row to a binary value containing its raw bytes."""
    offsets = pa.array(rows.offsets * rows.values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(rows.offsets) - 1, [None, offsets, pa.py_buffer(rows.values)]
    )


def iter_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch`, each with at most `limit` bytes of string data plus one row."""
    row_bytes = np.full(batch.num_rows, 1024)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.unique(sizes_to_offsets(row_bytes)[:-1] // limit, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `df` in slices of about `limit` bytes. `func` returns arrays keyed by column name."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, limit):
                yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)

    return df.mapInArrow(process_partition, schema)
