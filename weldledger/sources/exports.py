"""Downloads of a search result: one CSV file, or typed workbooks per line.

Both take the numbered, pruned result.  Every export ends with a blank row
and a row holding a note in its first cell.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weldledger.functions.cells import type_cells
from weldledger.operators.numbering import number_rows
from weldledger.operators.quality import EMPTY_DISPLAY_TOKENS
from weldledger.session import ship_package
from weldledger.sources.logs import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from weldledger.sources.xlsx import MAX_SHEET_ROWS, workbook_bytes, write_file

# Header of the serial-number column in files.
SERIAL_HEADER = "Sl. No."

# Sheet that holds an exported result.
RESULT_SHEET = "Search_Result"

# A sheet holds the header, the data rows, a blank row and the note row.
MAX_DATA_ROWS = MAX_SHEET_ROWS - 3

LOCAL_OFFSET = dt.timedelta(hours=5, minutes=30)


def file_stamp(clock_utc: dt.datetime) -> str:
    """yyyyMMdd_hhmmss_AM of a UTC clock read at UTC+05:30."""
    return (clock_utc + LOCAL_OFFSET).strftime("%Y%m%d_%I%M%S_%p")


def prune_empty_columns(df: DataFrame, keep: Sequence[str] = ("serial_no",)) -> DataFrame:
    """Drop columns empty throughout the result; blank the empty cells of the rest.

    One aggregate computes a filled flag per column; only that single row of
    flags comes to the driver.
    """
    candidates = [c for c in df.columns if c not in keep]

    def empty(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).cast("string").isin(*EMPTY_DISPLAY_TOKENS)

    flags = df.agg(*[F.bool_or(~empty(c)).alias(c) for c in candidates]).first()
    kept = [c for c in df.columns if c in keep or (flags is not None and flags[c])]
    return df.select(
        *[F.col(c) if c in keep else F.when(empty(c), F.lit("")).otherwise(F.col(c).cast("string")).alias(c) for c in kept]
    )


def _header(columns: Sequence[str]) -> list[str]:
    return [SERIAL_HEADER if c == "serial_no" else c for c in columns]


def append_trailer(table: DataFrame, note: str, order: str = "serial_no") -> DataFrame:
    """The table as text with a header record, then a blank row and a note row.

    Returns (_record, c0..cN): record 0 is the header, data rows keep their
    ``order`` value, and the two trailer rows sort after every data row.
    """
    spark = table.sparkSession
    cols = list(table.columns)
    width = len(cols)
    body = table.select(
        F.col(order).cast("bigint").alias("_record"),
        *[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)],
    )
    edges = spark.createDataFrame(
        [(0, *_header(cols)), (-1, *[""] * width), (-2, note, *[""] * (width - 1))],
        "_record bigint, " + ", ".join(f"c{i} string" for i in range(width)),
    )
    place = F.when(F.col("_record") >= 0, F.col("_record")).otherwise(F.lit(2**62) - F.col("_record"))
    return body.unionByName(edges).withColumn("_record", place)


def export_csv(table: DataFrame, out_dir: str, name: str, note: str) -> str:
    """Write ``table`` (numbered by serial_no) as one CSV file with header and trailer.

    One task sorts the rows by record number and writes them, as one file
    needs one writer.  Returns the path of the file.
    """
    rows = append_trailer(table, note).repartition(1).sortWithinPartitions("_record").drop("_record")
    path, parts = f"{out_dir}/{name}", f"{out_dir}/{name}.parts"
    # Spreadsheets read empty and missing cells alike; both stay bare.
    rows.write.mode("error").options(**CSV_WRITE_OPTIONS | {"emptyValue": ""}).csv(parts)
    jvm = table.sparkSession.sparkContext._jvm
    folder, target = (jvm.org.apache.hadoop.fs.Path(x) for x in (parts, path))
    fs = folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration())
    part = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    if not fs.rename(part, target):
        raise FileExistsError(path)
    fs.delete(folder, True)
    return path


def read_csv_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(record, cells) of a CSV file written by ``export_csv``, in file order."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    # A multi-line CSV file is read by one task in file order.
    return rows.select(
        F.monotonically_increasing_id().alias("record"),
        F.array(*[F.coalesce(F.col(f"c{i}"), F.lit("")) for i in range(width)]).alias("cells"),
    )


def _slug(value: str) -> str:
    digest = hashlib.sha1(value.encode("utf-8")).hexdigest()[:8]
    return (re.sub(r"[^A-Za-z0-9-]+", "_", value).strip("_")[:60] or "blank") + "_" + digest


def export_workbooks(table: DataFrame, out_dir: str, prefix: str, stamp: str, note: str, by: str = "line_no") -> DataFrame:
    """One typed workbook per value of ``by``, written on the executors.

    Rows keep their serial numbers; a group larger than one sheet continues in
    further workbooks, so no task holds more than one sheet of rows.  Returns
    a manifest: (by, workbooks, data_rows, first_serial, last_serial).
    """
    ship_package(table.sparkSession)
    cols = list(table.columns)
    header = _header(cols)
    # A column that is empty throughout may have been pruned; then all rows form one group.
    group = F.col(by).cast("string") if by in cols else F.lit(None).cast("string")
    typed = table.withColumn("_group", F.coalesce(group, F.lit("")))
    positioned = number_rows(typed, ["serial_no"], "_pos", by=["_group"])
    chunked = positioned.withColumn("_chunk", ((F.col("_pos") - 1) / F.lit(MAX_DATA_ROWS)).cast("bigint"))
    cells = chunked
    for c in cols:
        if c == "serial_no":
            continue
        staged = type_cells(cells.withColumnRenamed(c, "_v"), "_v")
        cells = staged.select(
            *[x for x in staged.columns if x not in ("kind", "int_value", "float_value", "text_value", "_v")],
            F.struct("kind", "int_value", "float_value", "text_value").alias(c),
        )
    cells = cells.select("_group", "_chunk", "serial_no", *[c for c in cols if c != "serial_no"])

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("serial_no")
        group, chunk = pdf["_group"].iloc[0], int(pdf["_chunk"].iloc[0])

        def value(cell, column):
            if column == "serial_no":
                return int(cell)
            if cell is None:
                return None
            if cell["kind"] == "int":
                return int(cell["int_value"])
            if cell["kind"] == "float":
                return float(cell["float_value"])
            return cell["text_value"] or None

        def rows():
            yield 1, header
            n = 1
            for rec in pdf[cols].itertuples(index=False):
                n += 1
                yield n, [value(v, c) for v, c in zip(rec, cols)]
            yield n + 2, [note]

        name = f"{prefix}_{stamp}_{_slug(group)}_{chunk + 1:03d}.xlsx"
        write_file(f"{out_dir}/{name}", workbook_bytes([(RESULT_SHEET, rows())]))
        return pd.DataFrame(
            {
                "_group": [group],
                "file": [name],
                "data_rows": [len(pdf)],
                "first_serial": [int(pdf["serial_no"].min())],
                "last_serial": [int(pdf["serial_no"].max())],
            }
        )

    files = cells.groupBy("_group", "_chunk").applyInPandas(
        write, "_group string, file string, data_rows bigint, first_serial bigint, last_serial bigint"
    )
    manifest = files.groupBy(F.col("_group").alias(by)).agg(
        F.count(F.lit(1)).cast("int").alias("workbooks"),
        F.sum("data_rows").cast("bigint").alias("data_rows"),
        F.min("first_serial").alias("first_serial"),
        F.max("last_serial").alias("last_serial"),
    )
    # Writing the manifest runs the export once; the result is read back.
    manifest.write.parquet(f"{out_dir}/_manifest")
    return table.sparkSession.read.parquet(f"{out_dir}/_manifest")
