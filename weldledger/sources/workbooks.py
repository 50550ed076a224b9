"""Reading many register workbooks in parallel into one all-text table.

The list of files is a DataFrame, spread over tasks; each task opens its
workbooks and emits their rows as Arrow batches (``mapInArrow``).  Only the
decoding of one workbook is per-task Python; everything after is Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from weldledger.schema import ROW_ID_SHIFT, TEXT_COLUMNS
from weldledger.session import ship_package
from weldledger.sources.xlsx import read_file, read_sheet

# Cell texts that a spreadsheet load reads as missing (exact, case-sensitive).
MISSING_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

# Rows handed to Spark per Arrow batch.
_BATCH_ROWS = 10_000


def _rows_of(data: bytes, sheet: str, width: int) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet row, cells) from row 2 to the last row holding a value; gaps as empty rows."""
    rows = read_sheet(data, sheet)
    if rows is None:
        return
    pending: list[int] = []
    last = 1
    for number, cells in rows:
        if number == 1:
            continue
        values: list[str | None] = [None] * width
        filled = False
        for i, v in cells.items():
            if i < width and v not in MISSING_TOKENS:
                values[i] = v
                filled = True
        if not filled:
            pending.append(number)
            continue
        for gap in range(last + 1, number):
            yield gap, [None] * width
        last = number
        pending.clear()
        yield number, values


def read_workbooks(
    files: DataFrame,
    sheet: str = "Master_Data",
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """All rows of ``sheet`` in every workbook of ``files`` (path, snapshot_id), as text.

    Columns are named by position after ``columns``; ``row_id`` is
    snapshot_id * 2^20 + sheet row.  Workbooks without the sheet give no rows.
    """
    cols = list(columns)
    schema = "row_id bigint, snapshot_id bigint, sheet_row int, " + ", ".join(f"`{c}` string" for c in cols)
    width = len(cols)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, sid in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for rows in batched(_rows_of(read_file(path), sheet, width), _BATCH_ROWS):
                    numbers = [number for number, _ in rows]
                    ids = [pa.array([(sid << ROW_ID_SHIFT) + n for n in numbers], pa.int64()), pa.array([sid] * len(rows), pa.int64())]
                    cells = [pa.array(c, pa.string()) for c in zip(*[values for _, values in rows])]
                    yield pa.RecordBatch.from_arrays([*ids, pa.array(numbers, pa.int32()), *cells], ["row_id", "snapshot_id", "sheet_row", *cols])

    ship_package(files.sparkSession)
    # One workbook per task where possible, at most a few tasks per core.
    n = files.count()
    tasks = max(1, min(n, files.sparkSession.sparkContext.defaultParallelism * 4))
    spread = files.select("path", "snapshot_id").repartition(tasks, "path")
    return spread.mapInArrow(decode, schema)
