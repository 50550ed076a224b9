"""Welding and radiography sums per workbook and line, kept up to date as register rows arrive.

Every micro-batch adds the sums of its own rows as a small table named after
its epoch; sums of one line are added up when the summary is read, so rows of
a workbook may come in any order and number of pieces.  A batch that runs again
after a stop overwrites its own table.  Now and then all tables so far are
folded into one, so that a read never opens more than ``FOLD`` of them.  Only
tables whose write has finished are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weldledger.operators.clean import clean_register_text
from weldledger.operators.progress import finish_weld_progress, rt_aggregates, weld_aggregates
from weldledger.schema import RT_STATUSES, TEXT_COLUMNS

#: So many epochs are folded into one table.
FOLD = 16

_KEYS = ("snapshot_id", "line_no")
_COUNTS = ("total_joints", "done_joints", *(f"j_{s}" for s in RT_STATUSES))
_DIAMETERS = ("_total", "_done", *(f"d_{s}" for s in RT_STATUSES))
_SCHEMA = ", ".join(
    ["snapshot_id bigint", "line_no string", *(f"{c} bigint" for c in _COUNTS), *(f"{c} decimal(38,6)" for c in _DIAMETERS)]
)


def _typed(sums: DataFrame) -> DataFrame:
    counts = [F.col(c).cast("bigint").alias(c) for c in _COUNTS]
    return sums.select(*_KEYS, *counts, *(F.col(c).cast("decimal(38,6)").alias(c) for c in _DIAMETERS))


def line_sums(rows: DataFrame) -> DataFrame:
    """The sums of stored register rows per workbook and line; null and '' are two lines."""
    cleaned = clean_register_text(rows.select("snapshot_id", *TEXT_COLUMNS))
    return _typed(cleaned.groupBy(*_KEYS).agg(*weld_aggregates(), *rt_aggregates()))


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Epochs whose tables in ``folder`` are complete."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName()) for mark in found or [])


def _added_up(spark: SparkSession, table: str, until: int | None = None) -> DataFrame:
    """The sums of all finished epochs, or of those up to ``until``."""
    folds = [e for e in _finished(spark, f"{table}/folded") if until is None or e < until]
    base = folds[-1] if folds else -1
    added = [e for e in _finished(spark, f"{table}/added") if e > base and (until is None or e <= until)]
    paths = [f"{table}/folded/{e:012d}" for e in folds[-1:]] + [f"{table}/added/{e:012d}" for e in added]
    if not paths:
        return spark.createDataFrame([], _SCHEMA)
    sums = spark.read.schema(_SCHEMA).parquet(*paths)
    return _typed(sums.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in (*_COUNTS, *_DIAMETERS))))


def start_progress_summary(rows: DataFrame, table: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summary at ``table`` up to date from a stream of stored register rows.

    The stream's own progress is stored with the table, so a restart goes on
    where the last run stopped.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, epoch: int) -> None:
        line_sums(batch).write.mode("overwrite").parquet(f"{table}/added/{epoch:012d}")
        if (epoch + 1) % FOLD == 0:
            _added_up(spark, table, epoch).write.mode("overwrite").parquet(f"{table}/folded/{epoch:012d}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{table}/progress")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_progress_summary(spark: SparkSession, table: str) -> DataFrame:
    """One row per workbook and line: joints and diameter in all, welded, and per radiography status."""
    names = {"_total": "total_dia", "_done": "done_dia"}
    for s in RT_STATUSES:
        names |= {f"j_{s}": f"{s.lower()}_joints", f"d_{s}": f"{s.lower()}_dia"}
    sums = _added_up(spark, table)
    statuses = [c for s in RT_STATUSES for c in (f"j_{s}", f"d_{s}")]
    columns = ["total_joints", "done_joints", "_total", "_done", *statuses]
    return sums.select(*_KEYS, *(F.col(c).cast("double" if c in _DIAMETERS else "bigint").alias(names.get(c, c)) for c in columns))


def welding_progress_from_summary(spark: SparkSession, table: str) -> DataFrame:
    """Welding progress per workbook, from the stored sums alone."""
    by = ["snapshot_id"]
    sums = _added_up(spark, table).groupBy(*by)
    return finish_weld_progress(sums.agg(*(F.sum(c).alias(c) for c in ("total_joints", "done_joints", "_total", "_done"))), by)
