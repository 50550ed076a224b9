"""Approximate nearest neighbours by counting collisions on sorted projections.

Vectors are dealt over shards.  A shard sorts its vectors along many random
directions, one sorted array each.  Around every query a window opens on each
array; widening all windows together stands for hashing again with a larger
bucket.  A vector that lies in enough windows is compared exactly.  The best
of every shard are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weldledger.session import run_dir, ship_package


class ProjectionIndex:
    """Sorted projections of a set of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = 96, seed: int = 11):
        """``vectors`` has a row of doubles for each id."""
        self.ids, self.vectors = ids, vectors
        self.norms = (vectors**2).sum(1)
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        along = vectors @ self.directions
        self.order = np.argsort(along, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(along.T, self.order, 1)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, verify: float = 0.1, collisions: float = 0.6):
        """Up to ``k`` nearest vectors of each query: (query row, vector id, distance), a query's own id left out.

        Windows widen until at least ``k`` vectors, and the share ``verify``
        of all, lie in ``collisions`` of them; all of these are compared.
        """
        n, m = len(self.ids), len(self.order)
        need, enough = int(np.ceil(collisions * m)), min(n, max(4 * k + 1, int(verify * n)))
        rows, found, distances = [], [], []
        for q, along in enumerate(queries @ self.directions):
            # The first window holds about a fifth of an array's middle.
            width = np.median([s[n // 2 + n // 10] - s[n // 2 - n // 10] for s in self.sorted]) / 2
            width = max(width, np.abs(along).max() * 1e-9, 1e-300)
            low = high = [np.searchsorted(s, a) for s, a in zip(self.sorted, along)]
            hits = np.zeros(n, np.int64)
            while True:
                wider = [np.searchsorted(s, a - width, "left") for s, a in zip(self.sorted, along)]
                further = [np.searchsorted(s, a + width, "right") for s, a in zip(self.sorted, along)]
                new = [o[x:y] for o, x, y in zip(self.order, wider, low)] + [o[x:y] for o, x, y in zip(self.order, high, further)]
                low, high = wider, further
                hits += np.bincount(np.concatenate(new), minlength=n)
                near = np.flatnonzero(hits >= need)
                if len(near) >= enough or min(y - x for x, y in zip(low, high)) == n:
                    break
                width *= 1.25
            near = near[self.ids[near] != ids[q]]
            d = np.sqrt(((self.vectors[near] - queries[q]) ** 2).sum(1))
            best = np.lexsort((self.ids[near], d))[:k]
            rows.append(np.full(len(best), q))
            found.append(self.ids[near][best])
            distances.append(d[best])
        return np.concatenate(rows), np.concatenate(found), np.concatenate(distances)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 20_000,
    query_rows: int = 5_000,
    projections: int = 96,
) -> DataFrame:
    """For each query the ``k`` nearest vectors found: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  ``score`` is the Euclidean distance
    in double precision; ties go to the smaller vec_id.  A vector is not its
    own neighbour.  Rows that repeat count once.  Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do rows without
    an id; vectors of another length than the query's are not compared.
    A task holds one shard (about ``shard_rows`` vectors) and at most about
    ``query_rows`` queries at a time.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        df = df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return df.dropDuplicates(["vec_id", "embedding"])

    folder = run_dir(spark, "neighbours")
    clean(vectors).write.parquet(f"{folder}/vectors")
    clean(queries).write.parquet(f"{folder}/queries")
    vectors, queries = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    size = F.size("embedding").alias("size")

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("vec_id", "embedding", size, deal(blocks).alias("block"), every(shards).alias("shard"))
    right = vectors.select("vec_id", "embedding", size, deal(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = ProjectionIndex(given["vec_id"].to_numpy(), np.stack(given["embedding"].to_numpy()), projections)
        ids = asked["vec_id"].to_numpy()
        row, found, distance = index.search(ids, np.stack(asked["embedding"].to_numpy()), k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": distance})

    key = ["shard", "block", "size"]
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
