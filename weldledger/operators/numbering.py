"""Gapless 1..N numbering of a large result in a global order.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key, each partition is
sorted, and the result is written once, with partition and position.  From
that copy the rows of each (partition, group) are counted, running offsets are
computed over that small count table, and each row gets offset + position.
(Range boundaries are sampled: partitioning twice could cut the rows in two
ways, and the offsets would not fit.)
The count table has at most (partitions x groups-per-partition) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weldledger.session import run_dir

# Bits of monotonically_increasing_id() that hold the row's position in its partition.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output: str = "serial_no",
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``output`` = 1..N within each ``by`` group, in ``order``.

    ``by + order`` must be unique per row so that the numbering is repeatable
    however the input is split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    path = run_dir(spark, "numbering")
    ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).write.parquet(path)
    tagged = spark.read.parquet(path)
    pos_mask = (1 << _POSITION_BITS) - 1
    counts = tagged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.col("_mono").bitwiseAND(F.lit(pos_mask))).alias("_first"),
    )
    w = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not by:
        w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *by, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    # Without groups the offset table has one row per partition, a proven bound.
    numbered = tagged.join(F.broadcast(offsets) if not by else offsets, ["_part", *by])
    serial = F.col("_offset") + (F.col("_mono").bitwiseAND(F.lit(pos_mask)) - F.col("_first")) + 1
    return numbered.select(*df.columns, serial.cast("bigint").alias(output))
