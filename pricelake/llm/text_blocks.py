"""Arrow text columns as NumPy arrays, in blocks of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and each row's bounds in it.

    Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a NULL counts as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def give_back_memory() -> None:
    """Return freed memory to the system, which a Python worker would keep until its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 18, most_rows: int = 1 << 16
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into row ranges of about ``most_bytes`` of text, and ``most_rows`` rows at most.

    Yields the rows with their bytes and bounds.  A longer text is a block of
    its own, so memory follows the longest text, not the batch size.
    """
    for batch in batches:
        data, bounds = utf8_arrays(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
            last = min(max(last, first + 1), first + most_rows, batch.num_rows)
            yield (
                batch.slice(first, last - first),
                data[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last
        del batch, data, bounds
    give_back_memory()


def small_batches(batches: Iterator[pa.RecordBatch], sizes: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row ranges whose column ``sizes`` adds up to about ``most``."""
    for batch in batches:
        ends = np.concatenate([[0], np.cumsum(batch.column(sizes).to_numpy(), dtype=np.int64)])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + most, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
        del batch, ends
    give_back_memory()


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """A block as one Python string, its code points, and the rows' bounds in them."""
    text = data.tobytes().decode("utf-8")
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), bounds - np.searchsorted(inner, bounds)


def runs_of(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of true bytes within each text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.append(False, inside)[:-1]
    after = np.append(inside, False)[1:]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i]`` of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow binary column whose rows hold the bytes of the values up to each of ``ends``."""
    bounds = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])
