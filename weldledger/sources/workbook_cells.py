"""Register workbooks with any columns: one row for each filled cell.

Sites order and name their columns as they like, so a workbook is read as
cells, each with the header above it.  Files come as bytes in a column, from a
table of uploads or from a folder, and tasks open them one at a time.  What
cannot be read is recorded with the reason and never stops a load.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.operators.clean import clean_register_text, normalize_weld_dates
from weldledger.schema import col
from weldledger.session import ship_package
from weldledger.sources.catalogue import REGISTER_SHEET
from weldledger.sources.workbooks import MISSING_TOKENS
from weldledger.sources.xlsx import read_sheet

#: What became of a file: its register was read, it has no such sheet, or it is no whole workbook.
OK, NO_REGISTER, UNREADABLE = "ok", "no_register", "unreadable"

#: A cell, or, where ``status`` is filled, what is known of a whole file.
_FIELDS = {
    "sheet_row": (pa.int32(), "int"),
    "column_no": (pa.int32(), "int"),
    "header": (pa.string(), "string"),
    "value": (pa.string(), "string"),
    "status": (pa.string(), "string"),
    "reason": (pa.string(), "string"),
    "headers": (pa.list_(pa.string()), "array<string>"),
    "last_row": (pa.int32(), "int"),
}
_CELL = ("sheet_row", "column_no", "header", "value")
_FILE = ("status", "reason", "headers", "last_row")
_DAMAGE = (BadZipFile, ParseError, zlib.error, EOFError, KeyError, IndexError, ValueError, OverflowError, NotImplementedError)
_CELLS_AT_ONCE = 100_000


@dataclass(frozen=True)
class WorkbookLoad:
    """The stored result of a load.

    ``cells``: the keys of the file, ``sheet_row``, ``column_no`` (0 for column
    A), ``header`` as typed and ``value``.  ``files``: one row for each file,
    with its keys, ``status``, the ``reason`` if it was rejected, ``headers``
    by column and ``last_row``, the last one that holds a value.
    """

    cells: DataFrame
    files: DataFrame


def _read(data: bytes, sheet: str) -> Iterator[list[tuple]]:
    """Cells in lists of bounded length, then one list with the facts about the file."""
    headers: dict[int, str] = {}
    found, last = [], 1
    try:
        rows = read_sheet(data, sheet)
        if rows is None:
            yield [(None,) * len(_CELL) + (NO_REGISTER, f"no sheet {sheet}", None, None)]
            return
        for number, cells in rows:
            if number == 1:
                headers = {i: text for i, text in cells.items() if text}
                continue
            filled = [(i, text) for i, text in cells.items() if text not in MISSING_TOKENS]
            last = max(last, number) if filled else last
            found += [(number, i, headers[i], text) + (None,) * len(_FILE) for i, text in filled if i in headers]
            if len(found) >= _CELLS_AT_ONCE:
                yield found
                found = []
    except _DAMAGE as problem:
        yield [(None,) * len(_CELL) + (UNREADABLE, f"{type(problem).__name__}: {problem}"[:500], None, None)]
        return
    yield found
    yield [(None,) * len(_CELL) + (OK, None, [headers.get(i) for i in range(max(headers, default=-1) + 1)], last)]


def load_workbooks(files: DataFrame, path: str, keys: Sequence[str] = ("file_id",), sheet: str = REGISTER_SHEET) -> WorkbookLoad:
    """Read, clean and store the register of every workbook in ``files`` (``keys``, content) below the new folder ``path``.

    A cell is filled unless its text is empty or reads as missing.  Its value
    is trimmed and in upper case; under a header that speaks of a date it is
    rewritten as day-month-year text.  Row 1 holds the headers; cells without
    one are left out, though they count for ``last_row``.  A file that breaks
    off in the middle leaves no cells at all.
    """
    ship_package(files.sparkSession)
    given = files.select(*[col(k) for k in keys], F.col("content"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for rows in _read(batch.column(len(keys))[i].as_py() or b"", sheet):
                    repeat = pa.array([i] * len(rows), pa.int32())
                    columns = list(zip(*rows)) or [()] * len(_FIELDS)
                    arrays = [pa.array(c, kind) for c, (kind, _) in zip(columns, _FIELDS.values())]
                    yield pa.RecordBatch.from_arrays([*(batch.column(k).take(repeat) for k in range(len(keys))), *arrays], [*keys, *_FIELDS])

    schema = [f"`{k}` {given.schema[k].dataType.simpleString()}" for k in keys] + [f"{n} {t}" for n, (_, t) in _FIELDS.items()]
    read = clean_register_text(given.mapInArrow(decode, ", ".join(schema)), ["value"])
    is_date = F.upper("header").contains("DATE")
    read = normalize_weld_dates(read.withColumn("__date", F.when(is_date, F.col("value"))), ["__date"])
    read = read.withColumn("value", F.when(is_date, F.col("__date")).otherwise(F.col("value"))).drop("__date")
    part = F.when(F.col("status").isNull(), "cells").otherwise("files").alias("part")
    read.select("*", part).write.partitionBy("part").parquet(path)

    stored = files.sparkSession.read.schema(", ".join([*schema, "part string"])).parquet(path)
    outcomes = stored.where("part = 'files'").select(*map(col, keys), *_FILE)
    broken = outcomes.where(F.col("status") == UNREADABLE).select(*map(col, keys))
    cells = stored.where("part = 'cells'").select(*map(col, keys), *_CELL)
    return WorkbookLoad(cells.join(broken, list(keys), "left_anti"), outcomes)
