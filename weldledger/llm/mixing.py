"""Mix sources to target weights, cutting every source at its exact word budget.

Documents get a hash-random key.  Sums of their sizes over ranges of that key
show in which range a source's budget ends; only that range is sorted.  The
result is one small table of cuts, one row per source, so that texts are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weldledger.session import run_dir

#: Words of running text: everything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``max_epochs`` times its source's
    size; what is over goes to the others by weight.  With sources sorted by
    the share at which they fill up, running sums tell which ones do.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_epochs)
    rows = totals.withColumn("_weight", weight).withColumn("_most", most).withColumn("_full_at", most / F.col("_weight"))
    before = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(1))
    filled = F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    waiting = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_full", filled + F.col("_full_at") * waiting <= F.sum("source_size").over(every))
    rest = F.sum("source_size").over(every) - F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(every)
    share = F.col("_weight") * rest / F.when(open_weight > 0, open_weight)
    target = F.when(F.col("_full"), F.col("_most")).otherwise(F.least(F.col("_most"), share))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 7,
    ranges: int = 1 << 14,
) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, source) with size, source_size, target and taken.

    ``taken`` is the number of words that the mix takes from the document,
    repeated epochs included; 0 leaves it out.  Every document of a source is
    taken for the whole epochs of its target, and those with the smallest keys
    once more until the target is met; the document at the cut is taken in
    part.  Rows that repeat share that part by size, each rounded down.  Empty
    and null texts have size 0.  The same rows and ``seed`` always give the
    same mix.  ``ranges`` is the number of key ranges that are summed first.
    Input columns with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "taken").select(
        "*", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")
    )
    folder = run_dir(spark, "mix")
    docs.select("source", "_key", "size").write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes").withColumn("_range", F.pmod("_key", F.lit(ranges)))

    by_range = sizes.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    by_range.write.parquet(f"{folder}/ranges")
    by_range = spark.read.parquet(f"{folder}/ranges")
    targets = source_targets(by_range.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("_budget", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    # A budget that rounds up to the whole source is one more epoch.
    whole = (F.col("source_size") > 0) & (F.col("_budget") >= F.col("source_size"))
    targets = targets.withColumns({"_epochs": F.col("_epochs") + whole.cast("int"), "_budget": F.when(whole, 0).otherwise(F.col("_budget"))})
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    # The range in which a source's budget ends, then the key, by running sums.
    def ending(rows: DataFrame, position: str, budget: str) -> DataFrame:
        upto = Window.partitionBy("source").orderBy(position)
        rows = rows.withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
        return rows.where((F.col("_before") <= F.col(budget)) & (F.col(budget) < F.col("_before") + F.col("_words")))

    budgets = targets.select(F.col("source").alias("_source"), "_budget")
    in_source = by_range.join(budgets, by_range["source"].eqNullSafe(F.col("_source"))).drop("_source")
    last = ending(in_source, "_range", "_budget").select(
        F.col("source").alias("_source"), F.col("_range").alias("_last"), (F.col("_budget") - F.col("_before")).alias("_left")
    )
    in_range = sizes.join(last, sizes["source"].eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last")))
    in_range = in_range.groupBy("source", "_last", "_left", "_key").agg(F.sum("size").alias("_words"))
    cuts = ending(in_range, "_key", "_left").select(
        F.col("source").alias("_source"), "_last", F.col("_key").alias("_cut"), "_words", (F.col("_left") - F.col("_before")).alias("_part")
    )
    targets.join(cuts, targets["source"].eqNullSafe(F.col("_source")), "left").drop("_source").withColumnRenamed(
        "source", "_source"
    ).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    at = F.struct(F.pmod("_key", F.lit(ranges)).alias("r"), F.col("_key").alias("k"))
    cut = F.struct(F.col("_last").alias("r"), F.col("_cut").alias("k"))
    part = (
        F.when(F.col("_cut").isNull(), F.lit(0))
        .when(at < cut, F.col("size"))
        .when(at == cut, F.floor(F.col("_part") * F.col("size") / F.col("_words")))
        .otherwise(0)
    )
    rows = docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]))
    taken = (F.col("_epochs") * F.col("size") + part).cast("long")
    kept = [c for c in docs.columns if c != "_key"]
    return rows.select(*kept, "source_size", "target", taken.alias("taken"))
