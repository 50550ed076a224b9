"""How a workbook export types each cell: integer, decimal number or text.

Zero-padded codes such as ``007`` must stay text, numbers become numbers, and
long identifiers must not lose digits through a float.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.functions.text import DECIMAL_PATTERN, strip_ws

# A float carries at most this many significant decimal digits faithfully.
MAX_SIGNIFICANT_DIGITS = 15


def _significant_digits(s: Column) -> Column:
    """Number of significant digits in the mantissa of decimal text."""
    mantissa = F.regexp_replace(F.regexp_replace(s, "[eE].*$", ""), "[^0-9]", "")
    return F.length(F.regexp_replace(mantissa, "^0+|0+$", ""))


def type_cells(df: DataFrame, column: str) -> DataFrame:
    """Add kind, int_value, float_value and text_value for a non-empty text column.

    Staged projections: the trimmed text and its double value are computed
    once per cell and then reused by every test.
    """
    c = F.col("`" + column + "`")
    out = df.withColumn("_s", strip_ws(c))
    out = out.withColumn(
        "_numeric",
        ~((F.length("_s") > 1) & F.col("_s").startswith("0") & (F.substring("_s", 2, 1) != "."))
        & F.col("_s").rlike(DECIMAL_PATTERN)
        & (_significant_digits(F.col("_s")) <= MAX_SIGNIFICANT_DIGITS),
    )
    out = out.withColumn("_x", F.when(F.col("_numeric"), F.col("_s").try_cast("double")))
    x = F.col("_x")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(2.0**63))
    out = out.withColumn(
        "kind", F.when(finite & whole, F.lit("int")).when(finite, F.lit("float")).otherwise(F.lit("text"))
    )
    return out.select(
        *[F.col("`" + n + "`") for n in df.columns],
        "kind",
        F.when(F.col("kind") == "int", x.cast("bigint")).alias("int_value"),
        F.when(F.col("kind") == "float", x).alias("float_value"),
        F.when(F.col("kind") == "text", c).alias("text_value"),
    )
