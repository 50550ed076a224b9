"""Whole columns of text as flat numpy arrays: words, their hashes, rolling window hashes.

Tasks of the text operators receive Arrow batches.  Instead of looping over
words in Python, they view the UTF-8 bytes of many texts as one array and use
array operations.  Hashes are 64-bit; they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of running text: everything but ASCII white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Letters and digits only: every other ASCII character separates words.
NOT_ALPHANUMERIC = bytes(c for c in range(0x80) if not chr(c).isalnum())

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def powers(multiplier: int, n: int) -> np.ndarray:
    """multiplier ** 0 .. n - 1 modulo 2 ** 64, kept between calls."""
    if len(_powers[multiplier]) < n:
        steps = np.full(max(n, 1 << 16), multiplier, np.uint64)
        steps[0] = 1
        _powers[multiplier] = np.multiply.accumulate(steps)
    return _powers[multiplier][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 positions where they begin and end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if pa.types.is_large_binary(column.type) else column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, at least one row each; no row is cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    bounds = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the n + 1 positions in that list where the texts begin and end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    firsts, lasts = inside.copy(), inside.copy()
    firsts[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    firsts[bounds[:-1][full]] = inside[bounds[:-1][full]]
    lasts[bounds[1:][full] - 1] = inside[bounds[1:][full] - 1]
    starts = np.flatnonzero(firsts)
    return starts, np.flatnonzero(lasts) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive hashes; item i begins the i-th run."""
    n = len(items)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(items * powers(_MULTIPLIER, n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_INVERSE, n + 1)[: n - width + 1])


def byte_values(data: np.ndarray) -> np.ndarray:
    """One 64-bit value for each byte, to be hashed by ``window_hashes``."""
    return _BYTE_VALUES[data]


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """For every position but the last ``width - 1``: whether ``width`` items from there stay in one text."""
    n = int(bounds[-1])
    fits = np.ones(max(0, n - width + 1), bool)
    for end in bounds[1:-1]:
        fits[max(0, end - width + 1) : end] = False
    return fits


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: ``values`` cut at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
