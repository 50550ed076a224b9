"""Count the tokens of a byte-level BPE vocabulary by merging whole batches of words at once.

Pre-tokens are held as ragged numpy arrays.  Each step merges, in every
sequence at the same time, the pair of lowest rank that it holds; sequences
without a known pair are done, and their remaining symbols are counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from weldledger.llm.arrays import slices
from weldledger.session import ship_package

#: Byte-level pre-tokens: contractions, then words, numbers and symbols with a leading space, then space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.int64(1 << 40)
_WIDE_SPACE = re.compile(r"\s (?:\s|$)|\s $").search


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merger:
    """Counts symbols of pre-tokens under the merges of a vocabulary."""

    def __init__(self, vocabulary: bytes, remember: int = 500_000):
        """``vocabulary`` is the content of a tokenizer's JSON file; counts of up to ``remember`` words are kept."""
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 24) | ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.made = np.append(made, 0)
        # Small tables, each for the pairs whose slot was taken in the one before.
        self.tables, left = [], np.arange(len(keys))
        while len(left):
            shift = np.uint64(44 + 4 * bool(self.tables))
            multiplier = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slot, table = (keys[left].astype(np.uint64) * multiplier) >> shift, np.full(1 << (64 - int(shift)), -1)
            table[slot] = left
            self.tables.append((multiplier, shift, table))
            left = left[table[slot] != left]
        self.keys = np.append(keys, -1)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.find = regex.compile(SPLIT).findall
        self.remember, self.known = remember, {}

    def ranks(self, pair: np.ndarray) -> np.ndarray:
        """Rank of each pair among the merges, or a large number."""
        found = np.full(len(pair), _NONE)
        for multiplier, shift, table in self.tables:
            rank = table[(pair.astype(np.uint64) * multiplier) >> shift]
            found = np.where(self.keys[rank] == pair, rank, found)
        return found

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of every word when no pair can be merged any more."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            rank = np.where(owner[:-1] == owner[1:], self.ranks((symbols[:-1] << 24) | symbols[1:]), _NONE)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.append(rank, _NONE), first)
            lengths = np.diff(np.append(first, len(symbols)))
            goal = np.repeat(lowest, lengths)
            hit = np.flatnonzero((rank == goal[:-1]) & (rank < _NONE))
            if not len(hit):
                break
            # Of overlapping pairs (aaa), every other one merges, from the left.
            run = np.r_[True, np.diff(hit) != 1]
            begin = np.flatnonzero(run)
            inside = np.arange(len(hit)) - np.repeat(begin, np.diff(np.append(begin, len(hit))))
            hit = hit[inside % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            keep = np.repeat(lowest < _NONE, lengths)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of every text.

        A space before another character always begins a pre-token, unless
        white space stands on both its sides.  Texts without such places are
        cut at spaces, and each distinct piece is split and merged once.
        """
        pieces, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            if len(parts) == 1 and not _WIDE_SPACE(text):
                first, *rest = text.split(" ")
                pieces.append(rest)
                extra.append([first])
            else:
                pieces.append([])
                extra.append([*parts, None])
        new = [" " + w for w in set().union(*pieces).difference(self.known)]
        if len(self.known) + len(new) > self.remember:
            self.known = {}
            new = [" " + w for w in set().union(*pieces)]
        whole = [p for parts in extra for p in parts if p]
        found = [self.find(p) for p in [*new, *whole]]
        words = list(set().union(*found))
        size = dict(zip(words, self.count(words).tolist())).__getitem__
        counts = [sum(map(size, x)) for x in found]
        self.known.update(zip((w[1:] for w in new), counts))
        known, rest = self.known.__getitem__, iter(counts[len(new) :])
        return [
            sum(map(known, words)) + sum(next(rest) for p in parts if p) + (len(parts) - 2 if parts[-1] is None else 0)
            for words, parts in zip(pieces, extra)
        ]


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file on the machine that plans the job; it is a few megabytes and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", limit: int = 1024) -> DataFrame:
    """Per row of ``docs`` (key, text): key, n_bytes (UTF-8), n_tokens and whether these are over ``limit``.

    ``vocabulary`` is a byte-level BPE tokenizer's JSON file.  Strings of its
    special tokens inside a text count as one token each.  Null texts are
    empty; rows that repeat stay; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = None
        for batch in batches:
            merger = merger or Merger(shared.value)
            for part in slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = pa.array(merger.totals(texts), pa.int64())
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                over = pa.array([n > limit for n in tokens.to_pylist()], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, tokens, over], [key, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
