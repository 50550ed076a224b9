"""Finding many searched values in all cells at once, by partial match.

Comparing every value with every cell would cost their product.  Instead each
distinct cell text is taken apart into runs of three characters, and a value
is looked up by the one of its own runs that the fewest texts hold.  Only
texts with that run are compared with it in full.  Values of one or two
characters are looked up whole.

What people search for is small next to the registers, so its runs go to every
task, and the runs of the texts are counted and looked up where they are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.functions.text import strip_ws
from weldledger.operators.quality import cells_by_column
from weldledger.session import run_dir

_RUN = 3


def searched_values(events: DataFrame) -> DataFrame:
    """The distinct values of all filters, trimmed and in upper case; choices of empty cells are left out."""
    value = F.upper(strip_ws(F.col("pair.value"))).alias("value")
    values = events.select(F.explode("filters").alias("pair")).select(value)
    return values.where("value not in ('', 'NAN')").distinct()


def _runs(text: str, length: int) -> Column:
    """The distinct runs of ``length`` characters in a text; none if it is shorter.

    One pass with a look-ahead at every place, as ``substring`` would count
    from the start of the text each time.
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def trace_values(values: DataFrame, rows: DataFrame) -> DataFrame:
    """Where each of the distinct ``values`` (value) occurs in cleaned register rows.

    One row per value, snapshot_id and column_name with a cell that contains
    it as literal text: rows (that many rows) and first_row_id.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "trace")
    cells = cells_by_column(rows, ["snapshot_id", "row_id"]).withColumnRenamed("value", "text")
    # Empty cells count as 0 and go afterwards: a filter on the text would repeat the cleaning of the cell.
    cells = cells.groupBy("snapshot_id", "column_name", "text")
    cells = cells.agg(F.count_if(F.col("text") != "").alias("rows"), F.min("row_id").alias("first_row_id")).where("rows > 0")
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{folder}/cells")

    values.write.parquet(f"{folder}/values")
    values = spark.read.schema("value string").parquet(f"{folder}/values")
    texts = cells.select("text").distinct()
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema("text string").parquet(f"{folder}/texts")

    own = F.when(F.char_length("value") >= _RUN, _runs("value", _RUN)).otherwise(F.array("value"))
    asked = values.select("value", F.explode(own).alias("run"))
    # Short runs are only needed for values as short.
    lengths = sorted(r[0] for r in values.select(F.least(F.char_length("value"), F.lit(_RUN))).distinct().collect())
    every = F.concat(*[_runs("text", n) for n in lengths or [_RUN]])
    held = texts.select("text", F.explode(every).alias("run"))

    # A value with a run that no text holds occurs nowhere.
    counts = held.join(F.broadcast(asked.select("run").distinct()), "run")
    counts = counts.groupBy("run").agg(F.count("*").alias("texts"))
    rarest = asked.join(counts, "run", "left").groupBy("value").agg(
        F.min_by("run", F.struct(F.coalesce("texts", F.lit(0)), "run")).alias("run")
    )
    found = held.join(F.broadcast(rarest), "run").where(F.contains("text", "value")).select("text", "value")
    return cells.join(found, "text").groupBy("value", "snapshot_id", "column_name").agg(
        F.sum("rows").alias("rows"), F.min("first_row_id").alias("first_row_id")
    )
