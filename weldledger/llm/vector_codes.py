"""Compress vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into parts, and every part has a small codebook that is learnt
from all vectors.  The nearest entry is found in a tree over the entries
(GNAT).  A node holds a few split points; for each split point and each group
of entries below the node it knows the least and the greatest distance between
them.  With a part's distance to the split points, these ranges rule out whole
groups.  Components are integers, and so are the distances that decide: a
group goes only if, with all roundings against it, none of its entries can
be as near as the best one known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.session import ship_package

#: Integer steps of a component between 0 and 1.
SCALE = 256
#: Components are smaller than this, so that squared distances fit 64 bits.
LIMIT = float(1 << 20)
#: Relative room for rounding in distances that are no integers.
_ROOM = 1e-12
#: Components that a task turns into integers at a time.
_AT_ONCE = 1 << 20


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(2)


class EntryTree:
    """The entries ``numbers`` of a codebook, for exact search of the nearest; the smaller number wins a tie."""

    def __init__(self, codebook: np.ndarray, numbers: np.ndarray | None = None, splits: int = 8):
        numbers = np.arange(len(codebook)) if numbers is None else numbers
        chosen = [0]
        squares = _squares(codebook[numbers], codebook[numbers[:1]])
        # Each further split point is the entry farthest from those chosen.
        while len(chosen) < min(splits, len(numbers)) and squares.min(1).max() > 0:
            chosen.append(int(squares.min(1).argmax()))
            squares = np.column_stack([squares, _squares(codebook[numbers], codebook[numbers[chosen[-1:]]])])
        self.numbers, self.points = numbers[chosen], codebook[numbers[chosen]]
        others = np.setdiff1d(np.arange(len(numbers)), chosen)
        nearest = squares[others].argmin(1)
        self.groups = []
        for split in np.unique(nearest):
            members = others[nearest == split]
            distances = np.sqrt(squares[members])
            low, high = distances.min(0) * (1 - _ROOM), distances.max(0) * (1 + _ROOM)
            self.groups.append((split, low, high, EntryTree(codebook, numbers[members], splits)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry."""
        best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), *best)
        return best

    def _search(self, points: np.ndarray, rows: np.ndarray, numbers: np.ndarray, least: np.ndarray) -> None:
        """Bring ``numbers`` and ``least`` of the points ``rows`` up to date with the entries of this node and below."""
        squares = _squares(points[rows], self.points)
        for number, found in zip(self.numbers, squares.T):
            nearer = (found < least[rows]) | ((found == least[rows]) & (number < numbers[rows]))
            numbers[rows[nearer]], least[rows[nearer]] = number, found[nearer]
        closest, distances = squares.argmin(1), np.sqrt(squares)
        # A point visits the group of its closest split point first, as that brings the others' limit down.
        for first in (True, False):
            for split, low, high, tree in self.groups:
                asked = np.flatnonzero((closest == split) == first)
                reach, to_splits = np.sqrt(least[rows[asked]])[:, None] * (1 + _ROOM), distances[asked]
                beyond = to_splits * (1 - _ROOM) > high + reach
                within = to_splits * (1 + _ROOM) + reach < low
                asked = asked[~(beyond | within).any(1)]
                if len(asked):
                    tree._search(points, rows[asked], numbers, least)


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector the entries that may stand for it, a row of integers each."""

    entries: list[np.ndarray]

    @property
    def length(self) -> int:
        return sum(x.shape[1] for x in self.entries)

    def cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([x.shape[1] for x in self.entries])[:-1], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, in decimal, joined by commas."""
        return hashlib.sha256(",".join(str(c) for x in self.entries for c in x.ravel().tolist()).encode()).hexdigest()

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for: the middle of each component's step."""
        numbers = bytes.fromhex(code)
        return [(c + 0.5) / SCALE for x, i in zip(self.entries, numbers) for c in x[i].tolist()]


def whole(vector: Column) -> Column:
    """Whether a vector has components, all present, finite and below LIMIT in size."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _integers(column: pa.Array, length: int) -> np.ndarray:
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64).reshape(-1, length)


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, _AT_ONCE // length)
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _taking_part(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.where(whole(F.col("embedding")) & (F.size("embedding") == length))


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Learn a codebook of up to ``entries`` (at most 256) for each of ``parts`` from all ``vectors`` (vec_id, embedding).

    The vectors with the smallest ids give the first entries.  In each round
    every part goes to its nearest entry, and an entry moves to the mean of
    its parts, rounded down.  Vectors that are null or hold a null, infinite,
    undefined or huge component take no part, nor do those of another length
    than the one with the smallest id; rows without an id only serve the
    means.  None if no vector is left.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 256 entries")
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(whole(F.col("embedding"))).select("vec_id", "embedding")
    # Bounded by its limit.
    first = usable.where("vec_id is not null").orderBy("vec_id", "embedding").limit(1).collect()
    if not first:
        return None
    length = len(first[0].embedding)
    rows = _taking_part(usable, length)
    first = rows.where("vec_id is not null").orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    start = _integers(first["embedding"].combine_chunks(), length)
    edges = [length * i // parts for i in range(1, parts)]
    books = Codebooks(np.split(start, edges, axis=1))
    for _ in range(rounds):
        books = _moved(rows.select("embedding"), books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the mean of the parts nearest to it; an entry without any stays."""
    shared, length = rows.sparkSession.sparkContext.broadcast(books), books.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        trees = [EntryTree(x) for x in books.entries]
        # For each entry the sums of its parts' components, and how many parts.
        sums = [np.zeros((len(x), x.shape[1] + 1), np.int64) for x in books.entries]
        for batch in batches:
            for some in _parts(batch, length):
                for tree, part, total in zip(trees, books.cut(_integers(some.column(0), length)), sums):
                    np.add.at(total, tree.nearest(part)[0], np.column_stack([part, np.ones(len(part), np.int64)]))
        flat = np.concatenate([x.ravel() for x in sums])
        found = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(flat[found])], ["place", "total"])

    # One row for each component of the codebooks at most.
    table = rows.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat = np.zeros(sum(x.size + len(x) for x in books.entries), np.int64)
    flat[table["place"].to_numpy()] = table["total"].to_numpy()
    shared.unpersist()
    moved, at = [], 0
    for x in books.entries:
        sums = flat[at : at + x.size + len(x)].reshape(len(x), -1)
        counts, at = sums[:, -1:], at + sums.size
        moved.append(np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), x))
    return Codebooks(moved)


def encode_vectors(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """All rows of ``vectors`` (embedding) that can take part, with ``code`` and ``error`` instead of ``embedding``.

    A code has two hexadecimal digits for each part, the number of its
    nearest entry; ``error`` is the squared distance between the vector and
    what its code stands for, in integer steps.  Other columns stay, but for
    those with the new names.  Without codebooks no row can take part.
    """
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    spark = vectors.sparkSession
    ship_package(spark)
    length = books.length if books else 0
    shared = spark.sparkContext.broadcast(books)
    rows = _taking_part(vectors, length).select(*others, "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, trees = shared.value, None
        for batch in batches:
            trees = trees or [EntryTree(x) for x in books.entries]
            for some in _parts(batch, length):
                parts = books.cut(_integers(some.column(some.num_columns - 1), length))
                numbers, squares = zip(*(tree.nearest(part) for tree, part in zip(trees, parts)))
                digits = np.column_stack(numbers).astype(np.uint8).tobytes().hex()
                size = 2 * len(trees)
                codes = [digits[i : i + size] for i in range(0, len(digits), size)]
                columns = [*some.columns[:-1], pa.array(codes, pa.string()), pa.array(sum(squares))]
                yield pa.RecordBatch.from_arrays(columns, [*others, "code", "error"])

    schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(run, f"{schema}code string, error long")


def error_by_label(coded: DataFrame) -> DataFrame:
    """All rows and columns of ``coded`` (label, error), with ``label_error``: the sum of its label's errors.

    Rows without a label share one sum.  Errors are summed before the join,
    so that a common label costs no more than a rare one.
    """
    sums = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    coded = coded.drop("label_error")
    return coded.join(sums, coded["label"].eqNullSafe(sums["__label"])).drop("__label")
