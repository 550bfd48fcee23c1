"""Helpers for slicing Arrow batches to a bounded size and accessing them as NumPy buffers in tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Spark batches hold thousands of documents, and intermediate arrays are many times larger than the text.
SLICE_SIZE = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB instead of 64 MB, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def slice_bounds(values: pa.Array) -> list[tuple[int, int]]:
    """Return the (offset, length) of consecutive slices of about `SLICE_SIZE` bytes or list items each."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [(start, stop - start) for start, stop in pairwise([*starts, len(values)])]


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield each batch in slices of bounded size."""
    for values in batches:
        for bounds in slice_bounds(values):
            yield values.slice(*bounds)


def map_rows(func: Callable, batches: Iterable[Sequence[pa.Array]]) -> Iterator[list]:
    """Apply `func` to each row of multi-column batches, yielding one list of results per slice.

    Slices are sized by the first column. `func` receives text as `str` or `bytes`, and lists as NumPy arrays.
    """
    for columns in batches:
        for bounds in slice_bounds(columns[0]):
            values = (
                column.slice(*bounds).to_numpy(zero_copy_only=False).tolist()
                for column in columns
            )
            yield list(map(func, *values))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array, and each value's start offset plus the final end offset."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))
