"""Token ids packed in patched frame-of-reference blocks.

A file holds the ids of many documents.  Ids are cut into blocks of 1,024.
A block stores its minimum and the differences to it at a bit width that fits
most of them; the few larger differences follow in an exception list.  An
index of block starts lets a reader unpack any range of ids by itself.
"""

from __future__ import annotations

import numpy as np

from pricelake.llm.text_blocks import ragged_ranges

MAGIC = b"IDBLOCK1"
BLOCK = 1024
LANES = 64
PERCENTILE = 90
HEADER = 5 * 8


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below ``2**width`` as rows of ``width`` 64-bit words."""
    lanes = np.ascontiguousarray(values.T).astype(np.uint64)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(words.T)
    lanes = np.empty((LANES, words.shape[1]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        lanes[lane] = value & mask
    return np.ascontiguousarray(lanes.T)


def pack_file(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents: their keys, their numbers of ids, and all ids in order."""
    blocks = -(-len(ids) // BLOCK)
    rest = np.zeros(blocks * BLOCK, np.uint32)
    rest[: len(ids)] = ids
    rest[len(ids) :] = ids[-1:]
    rest = rest.reshape(blocks, BLOCK)
    least = rest.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rest - least[:, None]
    cut = BLOCK * PERCENTILE // 100
    widths = np.frexp(np.partition(rest, cut, axis=1)[:, cut].astype(np.float64))[1].astype(np.uint8)
    large_row, large_at = np.nonzero(rest.astype(np.uint64) >> widths[:, None].astype(np.uint64))
    large = rest[large_row, large_at]
    rest[large_row, large_at] = 0
    sizes = widths.astype(np.int64) * (BLOCK // LANES)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        words[ragged_ranges(starts[rows], sizes[rows])] = _pack(rest[rows].reshape(-1, LANES), int(width)).ravel()
    large_starts = np.searchsorted(large_row, np.arange(blocks + 1))
    parts = (
        np.array([len(keys), len(ids), len(words), len(large)], np.int64),
        keys.astype(np.int64), counts.astype(np.int64), least, widths, starts, large_starts.astype(np.int64),
        large_at.astype(np.uint16), large, words,
    )
    return MAGIC + b"".join(np.ascontiguousarray(p).tobytes() for p in parts)


class PackedFile:
    """Reads a packed file, all of it or any range of its ids."""

    def __init__(self, data: bytes):
        if memoryview(data)[:8] != MAGIC:
            raise ValueError("not a file of packed ids")
        documents, self.n_ids, n_words, n_large = np.frombuffer(data, np.int64, 4, 8)
        blocks = -(-int(self.n_ids) // BLOCK)
        at = HEADER
        found = []
        for kind, n in (
            (np.int64, documents), (np.int64, documents), (np.uint32, blocks), (np.uint8, blocks),
            (np.int64, blocks + 1), (np.int64, blocks + 1), (np.uint16, n_large), (np.uint32, n_large),
            (np.uint64, n_words),
        ):
            found.append(np.frombuffer(data, kind, int(n), at))
            at += found[-1].nbytes
        self.keys, self.counts, self.least, self.widths, self.starts = found[:5]
        self.large_starts, self.large_at, self.large, self.words = found[5:]

    def read(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from position ``first`` up to, not including, ``last``."""
        last = int(self.n_ids) if last is None else min(last, int(self.n_ids))
        if first >= last:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, -(-last // BLOCK)
        widths, starts = self.widths[low:high], self.starts[low : high + 1]
        values = np.zeros((high - low, BLOCK), np.uint32)
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            words = self.words[ragged_ranges(starts[rows], starts[rows + 1] - starts[rows])]
            values[rows] = _unpack(words.reshape(-1, int(width)), int(width)).reshape(-1, BLOCK)
        bounds = self.large_starts[low : high + 1]
        rows = np.repeat(np.arange(high - low), np.diff(bounds))
        values[rows, self.large_at[bounds[0] : bounds[-1]]] = self.large[bounds[0] : bounds[-1]]
        values += self.least[low:high, None]
        return values.ravel()[first - low * BLOCK : last - low * BLOCK]
