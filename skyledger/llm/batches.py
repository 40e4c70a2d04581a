"""Helpers for processing Arrow record batches inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence, Sized
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column with no nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch cast to ``schema``. Scalars are repeated for every row, and missing columns are null."""
    n_rows = next(
        len(values) for values in columns.values() if isinstance(values, Sized)
    )

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if not isinstance(values, Sized):
            return pa.repeat(pa.scalar(values, field.type), n_rows)
        return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
            field.type
        )

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into Arrow binary values at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices that each cost at most ``budget``, excluding their last element."""
    chunk_ids = lengths_to_offsets(costs)[:-1] // budget
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(costs)]
        )
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``columns`` total about ``target_bytes`` per batch."""
    for batch in batches:
        row_sizes = sum(
            numbers(pc.binary_length(batch[column]).fill_null(0)) + 1
            for column in columns
        )
        yield from (batch[chunk] for chunk in chunk_by_cost(row_sizes, target_bytes))


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group sorted batches by their non-null ``keys``, yielding one iterator of batches per group."""
    slices = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(_find_group_boundaries(batch, keys))
    )
    return (
        group
        for _, group in groupby(
            slices, lambda batch: [batch[key][0].as_py() for key in keys]
        )
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], cost_col: str, budget: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input at group boundaries so that ``cost_col`` sums to about ``budget`` per batch.

    Yields each batch along with the group index of each of its rows.
    """

    def split_batch(
        rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        sizes = np.diff(bounds)
        for chunk in chunk_by_cost(
            np.diff(lengths_to_offsets(numbers(rows[cost_col]))[bounds]), budget
        ):
            yield rows[bounds[chunk.start] : bounds[chunk.stop]], np.repeat(
                np.arange(len(sizes[chunk])), sizes[chunk]
            )

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = _find_group_boundaries(rows, keys)[:-1]
        yield from split_batch(rows, bounds)
        pending = [rows[bounds[-1] :]]
    for rows in pending:
        yield from split_batch(rows, np.array([0, len(rows)]))


def _find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any(
        [numbers(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys], axis=0
    )
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
