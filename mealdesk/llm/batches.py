"""Run vectorised Python functions over texts, a few megabytes at a time.

Array operations need tens of bytes of memory per byte of text, so Spark's Arrow batches are sliced
first. Task memory then depends only on the slice size and the longest single text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from mealdesk.session import add_package_to_worker_path

SLICE_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings."""
    add_package_to_worker_path(SparkSession.active())

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    return apply_to_slices(text.cast("string"))


def split_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds up to roughly ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in text_slices(batch["text"], max_bytes))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split an array of non-null texts into slices of up to roughly ``max_bytes``."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose weight, excluding the last item, is below ``limit``."""
    splits = np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    return [
        slice(start, end) for start, end in zip([0, *splits], [*splits, len(weights)])
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets into that buffer."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from a byte buffer and its ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return each element's position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
