"""Filter menus: the values each filter box offers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.functions.text import strip_ws
from weldledger.operators.filters import NULL_CHOICE, Chain, step_condition
from weldledger.operators.numbering import number_rows
from weldledger.operators.quality import cells_by_column
from weldledger.schema import TEXT_COLUMNS, col


def offered_value(column: str):
    """What a cell offers in a menu: its trimmed value, or 'nan' for null."""
    return F.coalesce(strip_ws(col(column)), F.lit(NULL_CHOICE))


def facet_values(df: DataFrame, chain: Chain) -> DataFrame:
    """(step, column, value, rank) for every step of a chain that names a column.

    One scan: each row emits a (step, value) pair for every step whose earlier
    steps it survives; the pairs are made distinct and ranked in code-point
    order within each step without a single-task window.
    """
    offers = []
    prefix = F.lit(True)
    for i, (column, value) in enumerate(chain, start=1):
        if column:
            offers.append(
                F.when(prefix, F.struct(F.lit(i).alias("step"), F.lit(column).alias("column"), offered_value(column).alias("value")))
            )
        cond = step_condition(column, value)
        if cond is not None:
            prefix = prefix & cond
    if not offers:
        return df.sparkSession.createDataFrame([], "step int, column string, value string, rank int")
    pairs = df.select(F.explode(F.filter(F.array(*offers), lambda o: o.isNotNull())).alias("o")).select("o.*")
    distinct = pairs.filter(F.col("value") != "").distinct()
    ranked = number_rows(distinct, ["value"], "rank", by=["step"])
    return ranked.select("step", "column", "value", F.col("rank").cast("int").alias("rank"))


def facet_value_counts(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Rows per (snapshot, column, offered value), for every menu at once."""
    cells = cells_by_column(df, ["snapshot_id"], offered_value, columns)
    # Empty cells offer nothing.  They are counted as 0 and dropped afterwards: a
    # filter on the text would repeat the whole cleaning of the cell.
    counts = cells.groupBy("snapshot_id", "column_name", "value").agg(F.count_if(F.col("value") != "").alias("rows"))
    return counts.filter(F.col("rows") > 0)
