"""Compressed blocks of documents, and exchanges between them.

Finding repeated text takes several passes over all documents.  Between the
passes only hashes travel, so documents are first written as blocks of a few
megabytes, compressed, in the shared folder.  A block sends one row for each
bucket of hashes, in which a hash stands at most twice; a string that a third
of all documents hold thus adds two entries for each block, not one for each
document, and no bucket grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.llm.arrays import ragged, slices, window_hashes
from weldledger.session import run_dir, ship_package

#: What a block sends or gets: the bucket and packed arrays.
MESSAGE = "block long, bucket int, data binary"


def write_blocks(
    docs: DataFrame, key: str, name: str, others: Sequence[str] = (), block_bytes: int = 4 << 20
) -> tuple[DataFrame, int]:
    """Write all rows as blocks, and give the table (block, payload) and the number of buckets to use.

    A payload has the columns key, text, and ``others`` under their positions.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for part in slices(batch, max_bytes=block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=small) as out:
                    out.write_batch(part)
                row = [[number], [part.get_total_buffer_size()], pa.array([sink.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["block", "size", "payload"])
                number += 1

    path = f"{run_dir(spark, name)}/blocks"
    rest = [docs[c].alias(str(i)) for i, c in enumerate(others)]
    rows = docs.select(docs[key].cast("long").alias("key"), docs["text"].cast("string").alias("text"), *rest)
    rows.mapInArrow(run, "block long, size long, payload binary").write.option("compression", "none").parquet(path)
    blocks = spark.read.schema("block long, size long, payload binary").parquet(path)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return blocks.select("block", "payload"), max(256, size >> 23)


def parts_of(payload: bytes) -> Iterator[pa.RecordBatch]:
    """The rows of a block, some hundred kilobytes of text at a time."""
    for batch in pa.ipc.open_stream(payload):
        yield from slices(batch)


def visit(
    blocks: DataFrame, replies: DataFrame | None, work: Callable[[int, bytes, dict], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``work(block, payload, replies by bucket)`` on every block; it yields batches of ``schema``."""
    names = ["block", "payload"]
    if replies is not None:
        sent = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias("replies"))
        blocks, names = blocks.join(sent, "block", "left"), [*names, "replies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                got: dict[int, list[bytes]] = {}
                for reply in (batch.column(2)[i].as_py() or ()) if len(names) > 2 else ():
                    got.setdefault(reply["bucket"], []).append(reply["data"])
                yield from work(batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), got)

    return blocks.select(names).mapInArrow(run, schema)


def messages(block: int, buckets: np.ndarray, pack: Callable[[np.ndarray], bytes]) -> pa.RecordBatch:
    """One row for each bucket in ``buckets``; ``pack`` gets the positions that belong to it."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    data = [pack(x) for x in np.split(order, first[1:])] if len(order) else []
    columns = [pa.array(np.full(len(found), block, np.int64)), pa.array(found.astype(np.int32)), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "bucket", "data"])


def at_most_twice(hashes: list[np.ndarray]) -> np.ndarray:
    """All distinct hashes; those that occur more than once stand twice."""
    found, counts = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
    return np.repeat(found, np.minimum(counts, 2))


def send_hashes(block: int, hashes: np.ndarray, n: int, kind: type) -> pa.RecordBatch:
    """Messages with hashes; of a 4-byte ``kind`` with their upper half."""
    values = hashes if kind is np.uint64 else (hashes >> np.uint64(32)).astype(np.uint32)
    return messages(block, (hashes % np.uint64(n)).astype(np.int64), lambda at: values[at].tobytes())


def repeated(sent: DataFrame, kind: type) -> DataFrame:
    """Answer each message with those of its hashes that stand twice in their bucket."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(x, kind) for x in rows["data"]]
        values, counts = np.unique(np.concatenate(own), return_counts=True)
        values = values[counts > 1]
        own = [np.unique(x) for x in own]
        data = [x[_inside(x, values)].tobytes() for x in own]
        return rows.assign(data=data)[[len(x) > 0 for x in data]]

    return sent.groupBy("bucket").applyInPandas(run, MESSAGE)


def _inside(x: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``x`` are among the sorted ``values``."""
    if not len(values):
        return np.zeros(len(x), bool)
    return values[np.minimum(np.searchsorted(values, x), len(values) - 1)] == x


class Received:
    """The repeated hashes that a block was told of."""

    def __init__(self, replies: dict[int, list[bytes]], n: int, kind: type):
        self.n, self.kind = np.uint64(n), kind
        arrays = [(bucket, np.frombuffer(x, kind).astype(np.uint64)) for bucket, data in replies.items() for x in data]
        known = [x if kind is np.uint64 else (np.uint64(bucket) << np.uint64(32)) | x for bucket, x in arrays]
        self.known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if self.kind is not np.uint64:
            hashes = ((hashes % self.n) << np.uint64(32)) | (hashes >> np.uint64(32))
        return _inside(hashes, self.known)


def anchors(items: np.ndarray, bounds: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of ``width`` items within one text, their anchors' positions, and hashes of all seeds.

    A window's anchor is the seed (``seed`` items) of smallest hash in it, the
    leftmost of equals.  Equal windows have equal anchors in the same place,
    so a window whose anchor's seed stands nowhere else is unique.
    """
    seeds = window_hashes(items, seed)
    if len(items) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), seeds
    bits = np.uint64(int(len(seeds)).bit_length())
    lowest = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    span, reach = width - seed + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if span > reach:
        lowest = np.minimum(lowest[: reach - span], lowest[span - reach :])
    change = np.zeros(len(items) + 1, np.int64)
    sizes = np.diff(bounds)
    long = sizes >= width
    change[bounds[:-1][long]] += 1
    change[bounds[1:][long] - width + 1] -= 1
    starts = np.flatnonzero(np.cumsum(change[:-1]))
    return starts, (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), seeds


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` items lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def removal(gone: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Per text: how many of its items are gone, and first item and end of every run of them."""
    sums = np.r_[0, np.cumsum(gone)]
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    full = bounds[:-1] < bounds[1:]
    first[bounds[:-1][full]] = gone[bounds[:-1][full]]
    last[bounds[1:][full] - 1] = gone[bounds[1:][full] - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = bounds[np.searchsorted(bounds, first, "right") - 1]
    spans = np.stack([first - base, last - base], 1).ravel()
    return pa.array(sums[bounds[1:]] - sums[bounds[:-1]]), ragged(spans, 2 * np.searchsorted(first, bounds), pa.int32())
