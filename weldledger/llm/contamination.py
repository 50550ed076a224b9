"""Find passages of benchmark items in documents by multi-pattern search over words.

All windows of the items are searched at once (Wu and Manber).  A table over
pairs of words tells how far a search position can move on without missing a
window; where it cannot move, the pair selects a bucket of windows, and these
are compared word by word.  Many positions of a batch move at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.llm.arrays import (
    NOT_ALPHANUMERIC,
    lower_ascii,
    mix,
    ragged,
    slices,
    text_bytes,
    word_hashes,
    word_spans,
)
from weldledger.session import ship_package

#: Words of text that one search position covers.
_STRETCH = 256


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where each text's words begin and end."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, at = word_spans(data, bounds, NOT_ALPHANUMERIC)
    return word_hashes(data, starts, ends), at


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word and the one before it."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


class Patterns:
    """Distinct windows of one length, ready to be searched."""

    def __init__(self, windows: np.ndarray, items: list[np.ndarray]):
        """``windows`` has a row of word hashes per window; ``items`` the numbers of the items that hold it."""
        self.windows, self.items, self.width = windows, items, windows.shape[1]
        self.block = min(2, self.width)
        blocks = np.stack([self._blocks(w) for w in windows])
        self.most = blocks.shape[1]
        # How far from its end each pair stands at least, in any window.
        last = np.arange(self.most)[::-1]
        keys, where = np.unique(blocks, return_inverse=True)
        shifts = np.full(len(keys), self.most)
        np.minimum.at(shifts, where.ravel(), np.tile(last, len(blocks)))
        self.bits = np.uint64(64 - max(12, int(len(keys) * 8).bit_length()))
        self.shifts = np.full(1 << (64 - int(self.bits)), self.most)
        np.minimum.at(self.shifts, keys >> self.bits, shifts)
        order = np.argsort(blocks[:, -1], kind="stable")
        self.order, self.suffixes = order, blocks[order, -1]

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return _pairs(words) if self.block == 2 else mix(words)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word of every occurrence inside one text, and the window that occurs."""
        none = np.zeros(0, np.int64)
        if len(words) < self.width:
            return none, none
        blocks = self._blocks(words)
        # Positions are those of a window's last block.
        at = np.arange(self.most - 1, len(blocks), _STRETCH)
        ends = np.minimum(at + _STRETCH, len(blocks))
        stops = []
        while len(at):
            shift = self.shifts[blocks[at] >> self.bits]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < ends
            at, ends = at[going], ends[going]
        at = np.concatenate(stops)
        low, high = (np.searchsorted(self.suffixes, blocks[at], side) for side in ("left", "right"))
        sizes = high - low
        first = np.repeat(at - self.most + 1, sizes)
        nth = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        window = self.order[np.repeat(low, sizes) + nth]
        same = np.ones(len(first), bool)
        for i in range(self.width):
            same &= words[first + i] == self.windows[window, i]
        text = np.searchsorted(bounds, first, "right")
        same &= first + self.width <= bounds[np.minimum(text, len(bounds) - 1)]
        return first[same], window[same]


def benchmark_patterns(texts: list[str | None], width: int = 13) -> list[Patterns]:
    """The windows of all texts, grouped by length; a shorter text is one window, one without words none."""
    words, at = text_words(pa.array(texts, pa.large_string()))
    rows: dict[int, dict[bytes, set[int]]] = {}
    for item, (start, end) in enumerate(zip(at[:-1], at[1:])):
        size = min(width, end - start)
        for i in range(start, end - size + 1) if size else ():
            rows.setdefault(int(size), {}).setdefault(words[i : i + size].tobytes(), set()).add(item)
    return [
        Patterns(np.frombuffer(b"".join(found), np.uint64).reshape(-1, size), [np.array(sorted(x)) for x in found.values()])
        for size, found in sorted(rows.items())
    ]


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05, block_bytes: int = 32 << 20
) -> DataFrame:
    """All rows and columns of ``docs`` with what they hold of ``benchmark`` (item_id, text).

    New columns: ``n_words``, ``n_hit`` (words inside an occurrence of a
    window of ``width`` item words), ``item_ids`` (items with an occurring
    window, as strings in order), ``hit_spans`` (first word and end of every
    run of hit words) and ``contaminated`` (words are hit, and at least
    ``share`` of all).  An item of fewer words is one window; null texts have
    none.  Input columns with these names are replaced.

    The items are sent to every task in blocks of at most ``block_bytes`` of
    text (or one item); each block adds one more pass over the rows at hand.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ("n_words", "n_hit", "item_ids", "hit_spans", "contaminated")
    docs = docs.drop(*added)
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
    blocks, size = [[]], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if size + len(row.text) > block_bytes and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item_id, row.text))
        size += len(row.text)
    schema = f"{_ddl(docs)}, n_words long, item_ids array<string>, hit_spans array<int>"
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("item_ids"), F.array().cast("array<int>").alias("hit_spans"))
    for block in blocks:
        found = found.mapInArrow(_searcher(spark.sparkContext.broadcast(block), width), schema)
    ends = F.transform("hit_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    hit = F.aggregate(ends, F.lit(0).cast("long"), lambda a, x: a + x)
    return found.withColumns({"n_hit": hit, "contaminated": (hit > 0) & (hit >= F.lit(share) * F.col("n_words"))}).select(
        *docs.columns, *added
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _searcher(block, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, names = None, [name for name, _ in block.value]
        for batch in batches:
            patterns = benchmark_patterns([text for _, text in block.value], width) if patterns is None else patterns
            for part in slices(batch):
                words, at = text_words(part.column("text"))
                spans, items = part.column("hit_spans").to_pylist(), part.column("item_ids").to_pylist()
                change = np.zeros(len(words) + 1, np.int64)
                for x in patterns:
                    first, window = x.search(words, at)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + x.width, -1)
                    text = np.searchsorted(at, first, "right") - 1
                    for row, w in set(zip(text.tolist(), window.tolist())):
                        items[row] = {*items[row], *(names[i] for i in x.items[w])}
                for row, old in enumerate(spans):
                    for start, end in zip(old[::2], old[1::2]):
                        change[at[row] + start] += 1
                        change[at[row] + end] -= 1
                hit = np.r_[False, np.cumsum(change[:-1]) > 0, False]
                firsts, ends = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
                inner = at[:-1][at[:-1] < at[1:]]
                firsts[inner] = hit[1:-1][inner]
                ends[at[1:][at[:-1] < at[1:]] - 1] = hit[1:-1][at[1:][at[:-1] < at[1:]] - 1]
                firsts, ends = np.flatnonzero(firsts), np.flatnonzero(ends) + 1
                row_of = np.searchsorted(at, firsts, "right") - 1
                flat = np.stack([firsts - at[row_of], ends - at[row_of]], 1).ravel()
                new = {
                    "n_words": pa.array(np.diff(at)),
                    "item_ids": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    "hit_spans": ragged(flat, 2 * np.searchsorted(firsts, at), pa.int32()),
                }
                yield pa.RecordBatch.from_arrays([new.get(n, part.column(i)) for i, n in enumerate(part.schema.names)], part.schema.names)

    return run


def id_digest(ids: Column | str) -> Column:
    """SHA-256 of sorted ids, joined by commas, in lower-case hexadecimal digits."""
    return F.sha2(F.array_join(F.array_sort(ids), ","), 256)
