"""Apply NumPy functions to a text column in size-bounded slices of whole rows."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    Both the JVM and Python hold each batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer, along with their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes``. Longer texts are never split."""
    _, offsets = texts_to_buffer(texts)
    start_rows = np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*start_rows, len(texts)]))


def measure_texts(
    text: Column, schema_ddl: str, batch_fn: Callable[[pa.Array], Mapping[str, Any]]
) -> Column:
    """Compute columns from ``text`` with an Arrow UDF, treating null as an empty string.

    ``batch_fn`` takes a slice of texts and returns one array per field name in ``schema_ddl``.
    Only the text column is sent from the JVM to Python.
    """
    configure_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Mapping[str, Any]) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(batch_fn(texts[row_slice]))
                for row_slice in iter_slices(texts)
            ]
        )

    # Wrap the UDF in a generator expression so that downstream filters cannot re-evaluate it.
    return inline(array(process_batch(coalesce(text, lit("")))))
