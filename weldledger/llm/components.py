"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): node and component, the smallest node that links lead to.

    Large stars and small stars alternate: every node hands its neighbours to
    the smallest one, until each component is one star.  Minima are
    pre-aggregated and joined back, so a node with very many links is split.
    Every step is a table in the shared folder.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    links = written(links.where("a <> b").select(pair.alias("p")).select("p.*").distinct(), "0")
    step, before = 0, None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        # Larger neighbours go to the smallest one.
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        # So do smaller ones, and the node itself.
        smaller = links.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        links = written(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), str(step))
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
