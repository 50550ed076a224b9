"""Remove passages that occur more than once, found by hashes of word windows.

No suffix tree is built.  A repeat of a given length only needs to know which
windows of that length begin twice, so windows are hashed, dealt into buckets
by their hash, and counted.  Seeds of about half the length go first: a window
whose chosen seed stands nowhere else is unique and never sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weldledger.llm import blocks as b
from weldledger.llm.arrays import WHITE_SPACE, text_bytes, window_hashes, word_hashes, word_spans


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(part.column("text"))
    starts, ends, at = word_spans(data, bounds, WHITE_SPACE)
    return word_hashes(data, starts, ends), at


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", width: int = 35) -> DataFrame:
    """Per row of ``docs`` (key, text): key, n_words, n_removed, removed_spans and kept_text.

    Words are separated by ASCII white space.  A word is removed if it lies in
    a run of ``width`` words that also begins anywhere else, in the same text
    or another.  ``removed_spans`` has the first word and the end of every
    removed run; ``kept_text`` joins the other words by single spaces.  Null
    texts have no words.  Repeated rows repeat each other's text, so both lose
    it.  ``key`` is an integer or null and need not be unique; other columns
    are left out.
    """
    blocks, n = b.write_blocks(docs, key, "passages")
    seed = (width + 1) // 2

    def seeds(block: int, payload: bytes, _: dict) -> Iterator[pa.RecordBatch]:
        found = []
        for part in b.parts_of(payload):
            _, anchor, hashes = b.anchors(*_words(part), width, seed)
            found.append(hashes[np.unique(anchor)])
        yield b.send_hashes(block, b.at_most_twice(found), n, np.uint32)

    def candidates(part: pa.RecordBatch, known: b.Received) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, at = _words(part)
        starts, anchor, hashes = b.anchors(words, at, width, seed)
        places, which = np.unique(anchor, return_inverse=True)
        starts = starts[known.holds(hashes[places])[which]]
        return at, starts, window_hashes(words, width)[starts]

    def suffixes(block: int, payload: bytes, replies: dict) -> Iterator[pa.RecordBatch]:
        known = b.Received(replies, n, np.uint32)
        yield b.send_hashes(block, b.at_most_twice([candidates(p, known)[2] for p in b.parts_of(payload)]), n, np.uint64)

    def remove(block: int, payload: bytes, replies: dict) -> Iterator[pa.RecordBatch]:
        known = b.Received(replies, n, np.uint64)
        for part in b.parts_of(payload):
            data, bounds = text_bytes(part.column("text"))
            first, last, at = word_spans(data, bounds, WHITE_SPACE)
            hashes = window_hashes(word_hashes(data, first, last), width)
            starts, _, _ = b.anchors(np.zeros(len(first), np.uint64), at, width, seed)
            gone = b.covered(len(first), starts[known.holds(hashes[starts])], width)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(at)), *b.removal(gone, at), kept_words(data, first, last, at, gone)],
                [key, "n_words", "n_removed", "removed_spans", "kept_text"],
            )

    found = b.repeated(b.visit(blocks, None, seeds, b.MESSAGE), np.uint32)
    found = b.repeated(b.visit(blocks, found, suffixes, b.MESSAGE), np.uint64)
    return b.visit(
        blocks, found, remove, f"`{key}` long, n_words long, n_removed long, removed_spans array<int>, kept_text string"
    )


def kept_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, gone: np.ndarray) -> pa.Array:
    """Texts of the words that are not ``gone``, joined by single spaces."""
    keep = ~gone
    number = np.r_[0, np.cumsum(keep)][at]
    first, last = first[keep], last[keep]
    sizes = last - first + 1
    ends = np.r_[0, np.cumsum(sizes)]
    # Every word and a space after it; a text's last space goes.
    source = np.arange(ends[-1]) - np.repeat(ends[:-1] - first, sizes)
    text = data[np.minimum(source, max(0, len(data) - 1))] if len(source) else np.zeros(0, np.uint8)
    text[ends[1:] - 1] = 32
    bounds = ends[number]
    filled = number[1:] > number[:-1]
    drop = np.ones(len(text), bool)
    drop[bounds[1:][filled] - 1] = False
    bounds = bounds - np.r_[0, np.cumsum(filled)]
    return pa.Array.from_buffers(
        pa.large_string(), len(at) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text[drop])]
    ).cast(pa.string())
