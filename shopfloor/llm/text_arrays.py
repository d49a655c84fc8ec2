"""Whole-batch numpy views of text columns: words, lines and rolling hashes.

Arrow hands a text column over as one byte buffer with offsets. The functions
here work on that buffer at once, so a task spends its time in vectorised
array code and not in per-document Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def text_blocks(batches, column: str, block_bytes: int = BLOCK_BYTES):
    """Split Arrow batches so that each block holds about ``block_bytes`` of text.

    A single longer document forms a block of its own. Null texts become empty.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        if batch.num_rows == 0:
            continue
        sizes = np.diff(_offsets(batch.column(at)))
        block_of = (np.cumsum(sizes) - sizes) // block_bytes
        cuts = np.flatnonzero(np.diff(block_of, prepend=-1))
        for lo, hi in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each row starts (plus the end)."""
    if column.null_count:
        column = column.fill_null("")
    bounds = _offsets(column).astype(np.int64)
    data = column.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs_of(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values that stays inside one row."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: runs of bytes other than ASCII white space."""
    return runs_of(~((data == 32) | ((data - np.uint8(9)) < 5)), bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers(dict):
    """Powers of the hash base and of its inverse modulo 2**64, by table size.

    Sent to executors empty; each task fills its own.
    """

    def __reduce__(self):
        return _Powers, ()

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        def series(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[:1] = 1
            return np.multiply.accumulate(steps)

        self.clear()
        self[size] = series(_BASE), series(pow(_BASE, -1, 1 << 64))
        return self[size]


_POWERS = _Powers()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _POWERS[1 << max(16, int(n).bit_length())]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which ``span_hashes`` reads any span's hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each span; equal contents give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums) - 1)[1][starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[data]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the index of each row's first word (plus the end)."""
    starts, ends = word_spans(data, bounds)
    return span_hashes(prefix_hashes(byte_values(data)), starts, ends), np.searchsorted(starts, bounds)


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` items that stay inside one row, and the
    index of each row's first window (plus the end)."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], counts), first


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)
