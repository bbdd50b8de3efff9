"""Utilities for running vectorised code over a column in blocks of bounded size.

An Arrow batch can hold many megabytes of text, and processing it takes several times that much
memory. Batches are therefore split into blocks on row boundaries, so task memory scales with the
block size or the largest row rather than with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")


def sanitize_text(column: str | Column) -> Column:
    """Sanitise operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def block_udf(kernel: Kernel, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to blocks of non-null strings or lists."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_blocks(batch))

    return F.arrow_udf(apply_kernel, return_type)


def iter_blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `BLOCK_SIZE` bytes or elements, or one oversized row."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + BLOCK_SIZE, "right") - 1,
        )
        yield values.slice(start, stop - start)
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list and the final end offset, rebased to zero."""
    offsets = _get_raw_offsets(values)
    return offsets - offsets[0]


def get_data_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    offsets = _get_raw_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    dtype = values.type
    is_large = dtype in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(dtype)
    if not len(values):
        return np.zeros(1, np.int64)
    raw_offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return raw_offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from the UTF-8 bytes in `data` and their `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> pa.ListArray:
    """Split each text into words, defined as maximal runs of `word_bytes`."""
    data = get_data_bytes(texts)
    offsets = get_offsets(texts)
    in_word = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = build_string_array(data[in_word], sizes_to_offsets(ends - starts))
    return build_list_array(words, np.searchsorted(starts, offsets))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors of length `dim` to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting only `chunk_size` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def iter_row_blocks(
    rows: Iterable[dict], size_fn: Callable[[dict], int]
) -> Iterator[list[dict]]:
    """Chunk `rows` into blocks of about `BLOCK_SIZE`. `size_fn` measures a row's large values."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += size_fn(row) + 32 * len(row)
        if size >= BLOCK_SIZE:
            yield block
            block, size = [], 0
    if block:
        yield block


def to_record_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    size_fn: Callable[[dict], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Convert each block from `iter_row_blocks` to a record batch."""
    return (
        pa.RecordBatch.from_pylist(block, schema)
        for block in iter_row_blocks(rows, size_fn)
    )
