"""Data-quality views of the register: profiles, empty columns, repeated joints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.operators.clean import clean_register_text
from weldledger.schema import TEXT_COLUMNS, col

# Cleaned cells that the display and exports treat as empty (case-sensitive).
EMPTY_DISPLAY_TOKENS: tuple[str, ...] = ("", "None", "none", "NAN", "nan")

# Cleaned cells that are placeholders rather than data.
PLACEHOLDERS: tuple[str, ...] = ("NONE", "N/A", "-")


def unpivot_text(df: DataFrame, keys: Sequence[str], columns: Sequence[str] = TEXT_COLUMNS, value: str = "value") -> DataFrame:
    """(keys..., column_name, value) for every text cell, via one explode of structs."""
    cells = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in columns])).alias("_c"),
    )
    return cells.select(*keys, "_c.column_name", f"_c.{value}")


def cells_by_column(df: DataFrame, keys: Sequence[str], value: Callable[[str], Column] = col, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """(keys..., column_name, value) for every text cell, each task taking cells of one column.

    For aggregates over a stored table: a task that counts the distinct values
    of all columns at once needs many times the memory.  Each column is read
    by itself, which a columnar file allows at little cost.
    """
    parts = [df.select(*keys, F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns]
    return reduce(DataFrame.unionAll, parts)


def quality_profile(joints: DataFrame) -> DataFrame:
    """Per snapshot and text column: rows, nulls, blanks, placeholders, distinct values.

    Two aggregation levels, both with partial aggregation: cells are first
    counted per distinct cleaned value, then those counts are summed per column.
    """
    cleaned = clean_register_text(joints.select("snapshot_id", *TEXT_COLUMNS))
    cells = cells_by_column(cleaned, ["snapshot_id"])
    per_value = cells.groupBy("snapshot_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    prof = per_value.groupBy("snapshot_id", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(v.isin(*PLACEHOLDERS), F.col("n")).otherwise(0)).alias("placeholders"),
        F.count_if(v.isNotNull() & (v != "")).alias("distinct_values"),
    )
    return prof.select(
        "snapshot_id", "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "placeholders", "distinct_values")]
    )


def approx_cardinality(cleaned: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct non-empty values per snapshot and column, from mergeable HLL sketches."""
    cells = unpivot_text(cleaned.select("snapshot_id", *TEXT_COLUMNS), ["snapshot_id"])
    kept = cells.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    sk = kept.groupBy("snapshot_id", "column_name").agg(F.hll_sketch_agg("value", lg_k).alias("_s"))
    est = sk.select("snapshot_id", "column_name", F.hll_sketch_estimate("_s").cast("bigint").alias("approx_distinct"))
    # Columns with no non-empty cell have no sketch; they count zero.
    pairs = cleaned.select("snapshot_id").distinct().select(
        "snapshot_id", F.explode(F.array(*[F.lit(c) for c in TEXT_COLUMNS])).alias("column_name")
    )
    return pairs.join(est, ["snapshot_id", "column_name"], "left").select(
        "snapshot_id", "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def empty_columns(cleaned: DataFrame) -> DataFrame:
    """(snapshot_id, column_name) for text columns empty throughout a snapshot.

    One wide aggregate of 18 ``bool_or`` flags per snapshot, then unpivoted.
    """
    flags = cleaned.groupBy("snapshot_id").agg(
        *[F.bool_or(F.coalesce(~F.col(c).isin(*EMPTY_DISPLAY_TOKENS), F.lit(False))).alias(c) for c in TEXT_COLUMNS]
    )
    cells = unpivot_text(flags, ["snapshot_id"], value="filled")
    return cells.filter(~F.col("filled")).select("snapshot_id", "column_name")


def duplicate_joints(cleaned: DataFrame) -> DataFrame:
    """Joint keys entered more than once on the same line within one snapshot."""
    keyed = cleaned.filter(
        F.col("line_no").isNotNull() & (F.col("line_no") != "") & F.col("joint_no").isNotNull() & (F.col("joint_no") != "")
    )
    key = ["snapshot_id", "line_no", "joint_no"]
    # Count exact copies first so that a key on very many rows is reduced in
    # parallel; then count the distinct row contents per key.  A digest of
    # fixed size stands for the contents, as remarks can be very long; each
    # cell is led by its length, so that no two rows give the same text.
    cells = [F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in TEXT_COLUMNS]
    contents = keyed.groupBy(*key, F.unhex(F.sha2(F.concat(*cells), 256)).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = contents.groupBy(*key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("rows") >= 2).select(
        *key, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )
