"""Score documents with two classifiers that teach each other.

One classifier sees the words of a text, the other its source, language, size
and layout.  Both start from labelled documents.  In every round each marks
those unlabelled documents that it is sure about, and the other one learns
from them.  Held-out labels then weigh the two opinions into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.llm.arrays import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    lower_ascii,
    mix,
    slices,
    text_bytes,
    word_hashes,
    word_spans,
)
from weldledger.session import run_dir, ship_package

#: Feature numbers are hashes below this.
SIZE = 1 << 20
#: (row, feature) pairs that training counts at a time.
_PAIRS = 1 << 21
#: Slopes are added in steps of one part in this many.
_UNIT = 1 << 30


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows.astype(np.uint64) << np.uint64(20)) | (features & np.uint64(SIZE - 1)))
    return (pairs >> np.uint64(20)).astype(np.int64), (pairs & np.uint64(SIZE - 1)).astype(np.int64)


def _shares(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags)]
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def views(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) pairs of the text view and of the metadata view; only ``wanted`` text features, if given.

    Text features are words in lower case and the last two bytes of every
    word as written.  Metadata features are source, language and binned
    measures of size and layout.
    """
    data, bounds = text_bytes(batch.column("text"))
    small = lower_ascii(data)
    starts, ends, at = word_spans(small, bounds, NOT_ALPHANUMERIC)
    words, row_of = word_hashes(small, starts, ends), np.repeat(np.arange(batch.num_rows), np.diff(at))
    first, last, written = word_spans(data, bounds, WHITE_SPACE)
    tails = data[last - 1].astype(np.uint64) + (data[np.maximum(last - 2, first)].astype(np.uint64) << np.uint64(8))
    tail_rows = np.repeat(np.arange(batch.num_rows), np.diff(written))
    found, rows = np.concatenate([words, mix(tails + np.uint64(1))]), np.concatenate([row_of, tail_rows])
    if wanted is not None:
        keep = wanted[found & np.uint64(SIZE - 1)]
        found, rows = found[keep], rows[keep]
    text = _distinct(rows, found)

    n = batch.num_rows
    repeats = np.zeros(n)
    if len(words):
        own = np.unique(words ^ mix(row_of.astype(np.uint64)), return_index=True)[1]
        repeats = np.bincount(row_of[own], minlength=n) / np.maximum(np.diff(at), 1)
    letter = ((small >= 97) & (small <= 122)) | (small >= 128)
    measures = [
        np.log2(np.diff(bounds) + 1),
        np.log2(np.diff(written) + 1),
        20 * repeats,
        40 * _shares(data != small, bounds),
        40 * _shares(~letter & (data > 32), bounds),
        200 * _shares(data == 10, bounds),
        2 * np.diff(bounds) / np.maximum(np.diff(written), 1),
    ]
    columns = [np.minimum(m, 60).astype(np.uint64) for m in measures]
    for name in ("source", "lang"):
        labels = [hash_text(x) for x in batch.column(name).to_pylist()]
        columns.append(np.array(labels, np.uint64))
    features = np.concatenate([mix(c * np.uint64(64) + np.uint64(i)) for i, c in enumerate(columns)])
    return [text, _distinct(np.tile(np.arange(n), len(columns)), features)]


def hash_text(value: str | None) -> int:
    """A stable number for a label; null has its own."""
    return 0 if value is None else int.from_bytes(value.encode(), "little") % ((1 << 58) - 27) + 1


@dataclass
class Classifier:
    """Logistic regression: the features that it knows, their weights and the bias."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def knows(self) -> np.ndarray:
        """Whether it knows each feature."""
        flags = np.zeros(SIZE, bool)
        flags[self.known] = True
        return flags

    def logit(self, n: int, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        weights = np.zeros(SIZE)
        weights[self.known] = self.weights
        return np.clip(self.bias + np.bincount(rows, weights[features], minlength=n), -30, 30)


#: Sums over many documents for one view: features, in order, and two sums for each; feature ``SIZE`` stands for all documents.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


class Lessons:
    """Training of one view's classifier on labelled documents, and on sums over any number of others.

    It learns those features that go with the label beyond chance.
    """

    def __init__(self, rows: np.ndarray, features: np.ndarray, good: np.ndarray, least: float = 5.0):
        """``least`` is the number of standard errors by which a feature's documents must differ from all."""
        self.rows, self.features, self.good, self.least = rows, features, good, least
        self.seen, self.kept = np.zeros(SIZE + 1, np.int64), np.zeros(SIZE + 1, np.int64)
        for at in range(0, len(rows), _PAIRS):
            some = features[at : at + _PAIRS]
            self.seen += np.bincount(some, minlength=SIZE + 1)
            self.kept += np.bincount(some[good[rows[at : at + _PAIRS]] > 0], minlength=SIZE + 1)
        self.seen[SIZE], self.kept[SIZE] = len(good), good.sum()
        self.weights, self.speed = np.zeros(SIZE), np.full(SIZE, 1e-8)
        self.bias, self.bias_speed = None, 1e-8

    def choose(self, others: Sums | None = None) -> None:
        """Choose the features to learn; ``others`` counts the other documents, and the good ones of them."""
        seen, kept = self.seen, self.kept
        if others:
            seen, kept = seen.copy(), kept.copy()
            seen[others[0]] += others[1]
            kept[others[0]] += others[2]
        self.n, base = seen[SIZE], np.clip(kept[SIZE] / seen[SIZE], 0.01, 0.99)
        often = np.flatnonzero(seen[:SIZE] >= 5)
        seen, kept = seen[often], kept[often]
        self.use = often[np.abs(kept - seen * base) > self.least * np.sqrt(seen * base * (1 - base))]
        number = np.full(SIZE, -1, np.int32)
        number[self.use] = np.arange(len(self.use))
        found = []
        for at in range(0, len(self.rows), _PAIRS):
            columns = number[self.features[at : at + _PAIRS]]
            found.append((self.rows[at : at + _PAIRS][columns >= 0], columns[columns >= 0]))
        self.at = tuple(np.concatenate(x) for x in zip(*found)) if found else (self.rows, self.features)
        self.bias = np.log(base / (1 - base)) if self.bias is None else self.bias

    def step(self, others: Sums | None = None) -> None:
        """One step down the slope of the loss; ``others`` has the other documents' part of it."""
        (rows, columns), w = self.at, self.weights[self.use]
        error = 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(rows, w[columns], minlength=len(self.good)), -30, 30))) - self.good
        slope, bias_slope = np.bincount(columns, error[rows], minlength=len(w)), error.sum()
        if others:
            slopes = np.zeros(SIZE + 1)
            slopes[others[0]] = others[1] / _UNIT
            slope, bias_slope = slope + slopes[self.use], bias_slope + slopes[SIZE]
        slope, bias_slope = slope / self.n + 1e-4 * w, bias_slope / self.n
        self.speed[self.use] += slope**2
        self.bias_speed += bias_slope**2
        self.weights[self.use] = w - 0.5 * slope / np.sqrt(self.speed[self.use])
        self.bias -= 0.1 * bias_slope / np.sqrt(self.bias_speed)

    def classifier(self) -> Classifier:
        return Classifier(self.use, self.weights[self.use], float(self.bias))


@dataclass
class QualityModel:
    """Two trained views, and the bias and weights that combine their logits."""

    classifiers: list[Classifier]
    combine: np.ndarray

    def score(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Probability of being fit for training by text, by metadata, and by both."""
        n, found = batch.num_rows, views(batch, self.classifiers[0].knows())
        logits = [c.logit(n, *v) for c, v in zip(self.classifiers, found)]
        both = self.combine[0] + self.combine[1] * logits[0] + self.combine[2] * logits[1]
        return [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*logits, both)]


def _combine(logits: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on both logits, by Newton's method."""
    x = np.column_stack([np.ones(len(good)), *logits])
    w = np.array([0.0, 0.5, 0.5])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - good) + 0.1 * (w - [0, 0.5, 0.5])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return np.r_[w[0], np.maximum(w[1:], 0)]


def _features(docs: DataFrame) -> DataFrame:
    """The feature numbers of both views as packed 32-bit integers, for ``docs`` (doc_id, good, text, source, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [np.split(f, np.searchsorted(r, np.arange(1, part.num_rows))) for r, f in views(part)]
                lists = [pa.array([x.astype(np.int32).tobytes() for x in view], pa.binary()) for view in found]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.string()), part["good"], *lists], ["id", "good", "text", "about"])

    return docs.mapInArrow(run, "id string, good int, text binary, about binary")


def _pairs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(packed.cast(pa.large_binary()))
    return np.repeat(np.arange(len(packed), dtype=np.int32), np.diff(bounds) // 4), data.view(np.int32)


def _sums(others: DataFrame, markers: list[Classifier], sure: float, learners: list[Classifier] | None = None) -> list[Sums]:
    """Sums over those documents of ``others`` that a view's marker is sure about, for the other view's features.

    For each view the number of documents and of good ones; with ``learners``
    the slope of their loss in ``_UNIT`` parts instead, and 0.  Slopes are added
    as integers, so that the order of tasks does not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, SIZE + 1))
        wanted = [c.knows() for c in learners or markers]
        useful = [a | c.knows() for a, c in zip(wanted, markers)]
        for batch in batches:
            n, found = batch.num_rows, [_pairs(batch[name]) for name in ("text", "about")]
            if learners:
                found = [(rows[keep], features[keep]) for keep, (rows, features) in ((u[f[1]], f) for u, f in zip(useful, found))]
            chances = [1 / (1 + np.exp(-c.logit(n, *f))) for c, f in zip(markers, found)]
            for view, (rows, features) in enumerate(found):
                chance = chances[1 - view]
                certain, good = (chance > sure) | (chance < 1 - sure), chance > 0.5
                keep = certain[rows]
                if learners:
                    keep &= wanted[view][features]
                    error = 1 / (1 + np.exp(-learners[view].logit(n, rows, features))) - good
                    values = [np.rint(error * _UNIT)]
                else:
                    values = [np.ones(n), good.astype(float)]
                rows, features = rows[keep], features[keep]
                for i, value in enumerate(values):
                    sums[view, i] += np.bincount(features, value[rows], minlength=SIZE + 1)
                    sums[view, i, SIZE] += value[certain].sum()
        view, feature = np.nonzero(sums.any(axis=1))
        columns = [view.astype(np.int32), feature.astype(np.int32), *(sums[view, i, feature].astype(np.int64) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["view", "feature", "a", "b"])

    found = others.mapInArrow(run, "view int, feature int, a long, b long").groupBy("view", "feature").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    # At most one row for each feature of a view.
    table = found.toArrow()
    view, *columns = (table[c].to_numpy() for c in ("view", "feature", "a", "b"))
    return [tuple(c[view == i] for c in columns) for i in (0, 1)]


def train(
    docs: DataFrame, labels: DataFrame, labelled: int = 20_000, rounds: int = 3, sure: float = 0.98, steps: int = 8
) -> QualityModel | None:
    """Train on at most ``labelled`` labelled documents, chosen by a hash of doc_id, and on all without a label.

    A document is good if all its labels say quality 1 and none says toxic 1.
    Every fifth labelled document is held out to weigh the two views.  The
    documents without a label stay in Spark: each of the ``steps`` that a
    classifier learns in a round takes sums over all that the other one marked.
    None if the labels do not hold both kinds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("doc_id is not null and quality is not null")
    good = F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"))
    known = labels.groupBy("doc_id").agg(good.alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    docs = docs.select("doc_id", "text", "source", "lang")
    # The sample is bounded by its limit.
    table = _features(docs.join(F.broadcast(chosen), "doc_id")).toArrow().sort_by("id")
    good = table["good"].to_numpy().astype(float)
    if len({*good}) < 2:
        return None
    held = np.arange(1, len(good) + 1) % 5 == 0
    place, lessons, tests = np.where(held, np.cumsum(held), np.cumsum(~held)) - 1, [], []
    for name in ("text", "about"):
        rows, features = _pairs(table[name].combine_chunks())
        out = held[rows]
        tests.append((place[rows[out]], features[out]))
        lessons.append(Lessons(place[rows[~out]].astype(np.int32), features[~out], good[~held]))
    del table, rows, features, out
    pa.default_memory_pool().release_unused()
    for lesson in lessons:
        lesson.choose()
        for _ in range(150):
            lesson.step()

    folder = run_dir(spark, "quality")
    # The features are joined, not the texts.  A merge join moves them alike at every size of the labels.
    others = _features(docs.withColumn("good", F.lit(None).cast("int")))
    labelled = known.select(F.col("doc_id").cast("string").alias("id")).hint("merge")
    others.join(labelled, "id", "left_anti").select("text", "about").write.parquet(folder)
    others = spark.read.parquet(folder)
    for _ in range(rounds):
        markers = [x.classifier() for x in lessons]
        for lesson, counts in zip(lessons, _sums(others, markers, sure)):
            lesson.choose(counts)
        for _ in range(steps):
            slopes = _sums(others, markers, sure, [x.classifier() for x in lessons])
            for lesson, slope in zip(lessons, slopes):
                lesson.step(slope)
    classifiers = [x.classifier() for x in lessons]
    return QualityModel(classifiers, _combine([c.logit(held.sum(), *t) for c, t in zip(classifiers, tests)], good[held]))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, source, lang) with their scores.

    New columns: ``text_score``, ``metadata_score`` and ``score``, each the
    probability of being fit for training, and ``keep`` (``score`` is at least
    ``threshold``).  Null and empty texts are scored like any other.  Without
    a model the scores are null and every document is kept.  Input columns
    with these names are replaced.
    """
    added = ["text_score", "metadata_score", "score"]
    docs = docs.drop(*added, "keep")
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in added} | {"keep": F.lit(True)})
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = shared.value.score(part)
                keep = pa.array(scores[2] >= threshold)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, scores), keep], [*part.schema.names, *added, "keep"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, {', '.join(f'{c} double' for c in added)}, keep boolean")
