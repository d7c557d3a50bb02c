"""Slice Arrow batches by size to limit Python worker memory on long texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return starmap(slice, pairwise([*starts.tolist(), len(sizes)]))


def sizes_of(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of each batch.

    Each slice holds about ``limit`` bytes or list elements of the first input column.
    """

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(sizes_of(columns[0]), limit):
                yield func(*[column[row_slice] for column in columns])

    return F.arrow_udf(apply_to_slices, return_type)
