"""NumPy and Arrow helpers for processing rows within a partition."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this many bytes to bound per-task memory.
SLICE_BYTES = 1 << 19


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; an oversized row gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` without splitting individual texts."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by applying :func:`chunk_texts` to their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def flattened(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the size of each list."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list sizes; the inverse of :func:`flattened`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting about ``SLICE_BYTES`` at a time."""
    for batch in batches:
        step = len(batch) * SLICE_BYTES // (batch.nbytes + 1) + 1
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``SLICE_BYTES``."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row.values()))
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
