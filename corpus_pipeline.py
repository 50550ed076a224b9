"""Turn raw documents into a training mix, one stage after the other.

Every stage takes the documents that the one before it left and returns them
with the same columns; the last adds how many words the mix takes of each.
``run`` writes each stage's result in the folder that spark.checkpoint.dir
names, so that a lost executor never costs more than the stage at work.

A stage's result has to be written before the next stage begins, which removes
the folders that the one before it worked in.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weldledger.llm.contamination import find_benchmark_text
from weldledger.llm.mixing import mix_sources
from weldledger.llm.quality import score_quality, train
from weldledger.llm.repeated_bytes import remove_repeated_bytes
from weldledger.llm.similar_texts import keep_one_of_each
from weldledger.session import made_dirs, remove_dirs, run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Folders of stages that have begun, by what made them in this process.
_worked_in: list[str] = []


def stage(work: Stage) -> Stage:
    """Remove what earlier stages left, unless ``docs`` still reads from it, and note what this one makes."""

    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        files = docs.inputFiles() if _worked_in else []
        done = [path for path in _worked_in if not any(path.split("://")[-1] in file for file in files)]
        remove_dirs(spark, done)
        with made_dirs() as made:
            result = work(spark, docs, base_dir)
        _worked_in[:] = [path for path in _worked_in if path not in done] + made
        return result

    return run_stage


@stage
def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier finds fit for training."""
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, model).where("keep").select(docs.columns)


@stage
def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the strings that an earlier one holds; those of which nothing is left go.

    A character that a cut would halve goes with it.  Null texts stay null.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    given = docs.withColumn("__empty", F.col("text").isNull())
    left = remove_repeated_bytes(given, others=[*others, "__empty"], whole_characters=True)
    left = left.where("n_removed < n_bytes or n_bytes = 0")
    left = left.withColumn("text", F.when(~F.col("__empty"), F.col("kept_bytes").cast("string")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


@stage
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.where("not contaminated").select(docs.columns)


@stage
def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the words it takes of each."""
    return mix_sources(docs).where("taken > 0 or size = 0")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated strings", cut_repeats),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, work) in enumerate(STAGES):
        work(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
