"""Remove byte strings that a document with a smaller id also holds, by one doubling of prefixes.

Only whether strings of the threshold's length are equal matters, not how they
sort, so hashes stand for ranks and one doubling is enough.  Round one names the prefix of half the threshold at sampled positions and
drops all those whose name is unique.  Round two sorts, in buckets, the pairs
of names that stand half a threshold apart, which name prefixes of the full
length; the smallest document id of every pair decides who keeps the string.
Of equal stretches of text, a block sends only that of its smallest document:
what that one loses, or holds first, all others lose.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from weldledger.llm import blocks as b
from weldledger.llm.arrays import byte_values, mix, text_bytes, window_hashes, word_hashes

_CODEC = "zstd"
_LAST = np.iinfo(np.int64).max


def _pack(arrays: list[np.ndarray]) -> bytes:
    raw = b"".join(a.tobytes() for a in arrays)
    return np.array([len(arrays[0]), len(raw)], np.int64).tobytes() + pa.compress(raw, _CODEC, asbytes=True)


def _unpack(data: bytes) -> tuple[np.ndarray, ...]:
    n, size = np.frombuffer(data, np.int64, 2)
    raw = pa.decompress(data[16:], int(size), _CODEC, asbytes=True)
    docs, hashes, sizes = (np.frombuffer(raw, t, n, k * n) for t, k in ((np.int64, 0), (np.uint64, 8), (np.uint8, 16)))
    return docs, hashes, sizes, np.frombuffer(raw, np.uint8, offset=17 * n)


def _gather(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - first, sizes)]


class _Stretches:
    """The text of all windows that each anchor of a part stands for."""

    def __init__(self, part: pa.RecordBatch, width: int, half: int):
        self.data, self.bounds = text_bytes(part.column("text"))
        starts, anchor, seeds = b.anchors(byte_values(self.data), self.bounds, width, half)
        new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)]) if len(starts) else starts
        self.first, last = starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1]
        self.seeds, self.sizes = seeds[anchor[new]], last - self.first + width
        self.hashes = word_hashes(self.data, self.first, last + width) + self.sizes.astype(np.uint64)
        ids = part.column("key").fill_null(int(_LAST)).to_numpy()
        self.docs = ids[np.searchsorted(self.bounds, self.first, "right") - 1]


def _smallest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Position of the smallest document of every distinct hash, in the order of the hashes."""
    order = np.lexsort((docs, hashes))
    return order[np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])] if len(order) else order


def _double(rows: pd.DataFrame, width: int, half: int) -> pd.DataFrame:
    """Per message of one bucket, the windows that stand in a document with a smaller id."""
    sent = [_unpack(x) for x in rows["data"]]
    docs, stretches, sizes, data = (np.concatenate(x) for x in zip(*sent))
    sizes = sizes.astype(np.int64)
    names, ends = window_hashes(byte_values(data), half), np.cumsum(sizes)
    windows = sizes - width + 1
    stretch = np.repeat(np.arange(len(sizes)), windows)
    nth = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (ends - sizes)[stretch] + nth
    pair = mix(names[at] * np.uint64(3) + names[at + width - half])
    order = np.argsort(pair, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(pair[order]) != 0])
    smallest = np.repeat(np.minimum.reduceat(docs[stretch[order]], new), np.diff(np.append(new, len(order))))
    gone = order[docs[stretch[order]] > smallest]
    bits = np.zeros(len(sizes), np.uint64)
    np.bitwise_or.at(bits, stretch[gone], np.uint64(1) << nth[gone].astype(np.uint64))
    out, done = [], 0
    for x in sent:
        mine = slice(done, done + len(x[0]))
        use = bits[mine] > 0
        out.append(stretches[mine][use].tobytes() + bits[mine][use].tobytes())
        done = mine.stop
    return rows.assign(data=out)[[len(x) > 0 for x in out]]


def remove_repeated_bytes(
    docs: DataFrame, key: str = "doc_id", width: int = 50, others: Sequence[str] = (), whole_characters: bool = False
) -> DataFrame:
    """Per row of ``docs`` (key, text): key, n_bytes, n_removed, removed_spans, kept_bytes and the columns ``others``.

    A byte is removed if it lies in a string of ``width`` UTF-8 bytes that also
    begins in a document with a smaller ``key``.  ``removed_spans`` has the
    first byte and the end of every removed run.  ``key`` is an integer; a
    null one is larger than all others.  Rows with the same key keep what only
    they hold.  Null texts are empty.  ``width`` is 2 to 120.  With
    ``whole_characters``, a character that loses a byte goes as a whole, so
    that what is kept is text.
    """
    blocks, n = b.write_blocks(docs, key, "strings", others)
    half = (width + 1) // 2

    def seeds(block: int, payload: bytes, _: dict) -> Iterator[pa.RecordBatch]:
        found = []
        for part in b.parts_of(payload):
            data, bounds = text_bytes(part.column("text"))
            _, anchor, hashes = b.anchors(byte_values(data), bounds, width, half)
            found.append(hashes[np.flatnonzero(np.bincount(anchor))])
        yield b.send_hashes(block, b.at_most_twice(found), n, np.uint32)

    def stretches(block: int, payload: bytes, replies: dict) -> Iterator[pa.RecordBatch]:
        """Round two gets the text around every anchor left."""
        known, found = b.Received(replies, n, np.uint32), []
        for part in b.parts_of(payload):
            x = _Stretches(part, width, half)
            use = np.flatnonzero(known.holds(x.seeds))
            use = use[_smallest(x.hashes[use], x.docs[use])]
            found.append((x.seeds[use], x.docs[use], x.hashes[use], x.sizes[use], _gather(x.data, x.first[use], x.sizes[use])))
        seeds, docs, hashes, sizes, data = (np.concatenate(x) for x in zip(*found))
        ends = np.cumsum(sizes)

        def pack(at: np.ndarray) -> bytes:
            at = at[_smallest(hashes[at], docs[at])]
            own = _gather(data, (ends - sizes)[at], sizes[at])
            return _pack([docs[at], hashes[at], sizes[at].astype(np.uint8), own])

        yield b.messages(block, (seeds % np.uint64(n)).astype(np.int64), pack)

    def remove(block: int, payload: bytes, replies: dict) -> Iterator[pa.RecordBatch]:
        pairs = [np.frombuffer(x, np.uint64).reshape(2, -1) for data in replies.values() for x in data]
        told, bits = np.concatenate(pairs, 1) if pairs else np.zeros((2, 1), np.uint64)
        order = np.argsort(told)
        told, bits = told[order], bits[order]
        found = [(x.hashes, x.docs) for x in (_Stretches(part, width, half) for part in b.parts_of(payload))]
        hashes, docs = (np.concatenate(x) for x in zip(*found))
        holder = _smallest(hashes, docs)
        hashes, docs = hashes[holder], docs[holder]
        for part in b.parts_of(payload):
            x = _Stretches(part, width, half)
            data, bounds = x.data, x.bounds
            at = np.minimum(np.searchsorted(told, x.hashes), len(told) - 1)
            mask = np.where(told[at] == x.hashes, bits[at], np.uint64(0))
            mask = np.where(x.docs > docs[np.searchsorted(hashes, x.hashes)], ~np.uint64(0), mask)
            starts = [
                x.first[((mask >> np.uint64(i)) & np.uint64(1) > 0) & (x.sizes >= width + i)] + i
                for i in range(width - half + 1)
            ]
            gone = b.covered(len(data), np.concatenate(starts), width)
            if whole_characters:
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = (np.bincount(character, gone) > 0)[character] if len(data) else gone
            left = np.r_[0, np.cumsum(~gone)][bounds].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(bounds)), *b.removal(gone, bounds), kept, *part.columns[2:]],
                [key, "n_bytes", "n_removed", "removed_spans", "kept_bytes", *others],
            )

    found = b.repeated(b.visit(blocks, None, seeds, b.MESSAGE), np.uint32)
    sent = b.visit(blocks, found, stretches, b.MESSAGE)
    found = sent.groupBy("bucket").applyInPandas(lambda rows: _double(rows, width, half), b.MESSAGE)
    schema = f"`{key}` long, n_bytes long, n_removed long, removed_spans array<int>, kept_bytes binary"
    return b.visit(blocks, found, remove, ", ".join([schema, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)]))
