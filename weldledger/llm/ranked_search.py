"""Ranked word search: impact lists read from the top until no other document can win.

Documents are indexed in shards.  For a question, a shard orders each of its
words' documents by what the word adds to their score: one impact list a word.
The lists are read from the top together, and each document met is looked up
in all of them at once, which also marks its places there.  A list's best
position is the last before its first unmarked place; no document still
unknown can score more than the sum of the impacts that follow these positions
(the best position algorithm).  Reading stops once that sum is below the score
of the last document to return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weldledger.llm.arrays import NOT_ALPHANUMERIC, lower_ascii, slices, text_bytes, word_hashes, word_spans
from weldledger.session import run_dir, ship_package

#: A shard: its documents and their sizes, its words, where each word's postings begin, and the postings.
_ARRAYS = {
    "ids": np.int64,
    "sizes": np.int64,
    "words": np.uint64,
    "starts": np.int64,
    "docs": np.int32,
    "counts": np.int32,
}


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where each text's words begin and end."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, at = word_spans(data, bounds, NOT_ALPHANUMERIC)
    return word_hashes(data, starts, ends), at


def _postings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words; and word, text and number of occurrences, by text."""
    words, at = _words(column)
    rows = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    new = np.r_[True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])] if len(words) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return np.diff(at), words[first], rows[first], np.diff(np.r_[first, len(words)]).astype(np.int32)


@dataclass(frozen=True)
class WordIndex:
    """An index in the shared folder, and what scores need of all documents."""

    path: str
    documents: int
    words: int

    def shards(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).select(*_ARRAYS)


def index_documents(docs: DataFrame, shard_bytes: int = 16 << 20) -> WordIndex:
    """Index the whole text of every row of ``docs`` (doc_id, text) that has an id and a word.

    A shard holds about ``shard_bytes`` of text, or one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def pack(parts: list[tuple]) -> pa.RecordBatch:
        ids, sizes, words, at, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(words, kind="stable")
        found, starts = np.unique(words[order], return_index=True)
        arrays = (ids, sizes, found, np.r_[starts, len(words)], at[order], counts[order])
        columns = [pa.array([a.astype(kind).tobytes()], pa.binary()) for a, kind in zip(arrays, _ARRAYS.values())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([len(ids)]), pa.array([int(sizes.sum())])], [*_ARRAYS, "n", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, n = [], 0, 0
        for batch in batches:
            for part in slices(batch):
                sizes, words, at, counts = _postings(part.column("text"))
                # Texts without words take no place.
                place = np.cumsum(sizes > 0, dtype=np.int32) - 1 + n
                ids = part.column("doc_id").to_numpy()[sizes > 0]
                parts.append((ids, sizes[sizes > 0], words, place[at], counts))
                n, held = n + len(ids), held + part.column("text").nbytes
                if held >= shard_bytes:
                    yield pack(parts)
                    parts, held, n = [], 0, 0
        if n:
            yield pack(parts)

    path = run_dir(spark, "words")
    schema = ", ".join([*(f"{name} binary" for name in _ARRAYS), "n long", "size long"])
    # Parquet writers and readers hold many rows at once, however long they are; a file for each shard keeps that to one.
    rows.mapInArrow(run, schema).write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    total = spark.read.parquet(path).agg(F.sum("n"), F.sum("size")).first()
    return WordIndex(path, total[0] or 0, total[1] or 0)


def _weight(documents: int, holding: int) -> int:
    """Rare words weigh more; a word that most documents hold weighs next to nothing."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ImpactList:
    """A word's documents in a shard: by number for direct access, and by impact for reading from the top."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        self.docs, self.impacts = docs, impacts
        self.ranked = np.argsort(-impacts, kind="stable")
        self.place = np.empty(len(docs), np.int64)
        self.place[self.ranked] = np.arange(len(docs))

    def find(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` are in the list, and where they stand by number."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        inside = self.docs[at] == docs
        return inside, at[inside]


Best = tuple[np.ndarray, np.ndarray]


def best_documents(lists: list[ImpactList], ids: np.ndarray, k: int, best: Best) -> Best:
    """The ``k`` best ids and scores of a shard's documents and of ``best``; equal scores by smaller id."""
    known = np.zeros(len(ids), bool)
    marked = [np.zeros(len(x.docs), bool) for x in lists]
    position = [0] * len(lists)
    depth, step = 0, k
    while True:
        # What an unknown document can score at most.
        most = sum(int(x.impacts[x.ranked[p]]) for x, p in zip(lists, position) if p < len(x.docs))
        if most == 0 or (len(best[0]) == k and most < best[1][-1]):
            return best
        met = np.concatenate([x.docs[x.ranked[depth : depth + step]] for x in lists])
        met = np.unique(met[~known[met]])
        known[met] = True
        scores = np.zeros(len(met), np.int64)
        for x, marks in zip(lists, marked):
            inside, at = x.find(met)
            scores[inside] += x.impacts[at]
            marks[x.place[at]] = True
        found, scores = np.r_[best[0], ids[met]], np.r_[best[1], scores]
        order = np.lexsort((found, -scores))[:k]
        best = found[order], scores[order]
        for i, marks in enumerate(marked):
            rest = marks[position[i] :]
            position[i] += len(rest) if rest.all() else int(rest.argmin())
        depth, step = depth + step, 2 * step


def _arrays(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for i in range(batch.num_rows):
        yield {name: np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in _ARRAYS.items()}


def _inside(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` a shard's sorted ``words`` hold, and where."""
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    inside = np.flatnonzero(words[at] == wanted)
    return inside, at[inside]


def _holding(index: WordIndex, wanted: np.ndarray, spark: SparkSession) -> np.ndarray:
    """How many documents hold each of the ``wanted`` words."""
    shared = spark.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for shard in _arrays(batch):
                inside, at = _inside(shard["words"], shared.value)
                counts[inside] += np.diff(shard["starts"])[at]
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "n"])

    table = index.shards(spark).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(wanted), np.int64)
    counts[table["word"].to_numpy()] = table["n"].to_numpy()
    shared.unpersist()
    return counts


def _search_block(index: WordIndex, items: list[np.ndarray], k: int, spark: SparkSession) -> DataFrame:
    """The ``k`` best documents for each list of words: item (its place), rank, doc_id, score."""
    wanted = np.unique(np.concatenate(items))
    weights = np.array([_weight(index.documents, int(n)) for n in _holding(index, wanted, spark)], np.int64)
    shared = spark.sparkContext.broadcast((wanted, weights, [np.searchsorted(wanted, x) for x in items]))
    documents, words = index.documents, index.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, items = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for shard in _arrays(batch):
                # In Python integers, as a very long text among very many would exceed 64 bits.
                length = 50 + (50 * documents * shard["sizes"].astype(object) // words).astype(np.int64)
                lists = {}
                for word, at in zip(*_inside(shard["words"], wanted)):
                    if weights[word] > 0:
                        part = slice(shard["starts"][at], shard["starts"][at + 1])
                        docs, counts = shard["docs"][part], shard["counts"][part].astype(np.int64)
                        impacts = weights[word] * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
                        lists[word] = ImpactList(docs, impacts)
                for i, item in enumerate(items):
                    best[i] = best_documents([lists[w] for w in item if w in lists], shard["ids"], k, best[i])
        place = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in best])
        columns = [place, *(np.concatenate(x) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    found = index.shards(spark).mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.select("item", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def search(index: WordIndex, items: DataFrame, k: int = 50, block_words: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A score adds up the item's distinct words, each weighed by its rarity and
    by its share of the document.  Equal scores rank by smaller doc_id; only
    scores above 0 count, so an item may have fewer documents or none.  Items
    without an id are left out; texts under the same id are one item.

    Items are searched in blocks of about ``block_words`` words (or one item);
    each block reads the index once for counts and once for the search.
    """
    spark = items.sparkSession
    ship_package(spark)
    key = items.schema["item_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, words, rows, _ = _postings(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(rows)), pa.array(words.view(np.int64))], ["item_id", "word"])

    texts = items.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("text")).distinct()
    words = texts.mapInArrow(split, f"item_id {key}, word long").groupBy("item_id").agg(F.collect_set("word").alias("words"))
    folder = run_dir(spark, "search")
    words.write.parquet(f"{folder}/items")
    blocks, block, held = [], [], 0

    def answer() -> None:
        found = _search_block(index, [np.array(r.words, np.int64).view(np.uint64) for r in block], k, spark)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {key}")
        blocks.append(f"{folder}/found-{len(blocks)}")
        found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").write.parquet(blocks[-1])

    for row in spark.read.parquet(f"{folder}/items").select("item_id", "words").toLocalIterator():
        if block and held + len(row.words) > block_words:
            answer()
            block, held = [], 0
        block.append(row)
        held += len(row.words)
    if block and index.documents:
        answer()
    schema = f"item_id {key}, rank int, doc_id long, score long"
    return spark.read.schema(schema).parquet(*blocks) if blocks else spark.createDataFrame([], schema)
