"""Downloads: stamped names, record layout, typed workbook cells and trailers."""

from __future__ import annotations

import datetime as dt
import os

from weldledger.plans import exports
from weldledger.sources.exports import export_workbooks, file_stamp
from weldledger.sources.xlsx import read_file, read_sheet


def test_file_stamp():
    assert file_stamp(dt.datetime(2025, 1, 1, 19, 0)) == "20250102_123000_AM"
    assert file_stamp(dt.datetime(2024, 1, 1, 7, 0)) == "20240101_123000_PM"


def test_csv_records(spark, sf001):
    records = sorted(exports.search_export_csv(spark, sf001).collect(), key=lambda r: r.record)
    table = exports.search_result_table(spark, sf001)
    n = table.count()
    assert [r.record for r in records] == list(range(n + 3))
    assert records[0].cells[0] == "Sl. No." and records[0].cells[1:] == table.columns[1:]
    assert [r.cells[0] for r in records[1 : n + 1]] == [str(i) for i in range(1, n + 1)]
    assert set(records[n + 1].cells) == {""}
    assert records[n + 2].cells[0] == exports.EXPORT_NOTE and set(records[n + 2].cells[1:]) == {""}


def test_workbook_cells_and_trailer(spark, tmp_path):
    # Made-up search result with a zero-padded code, numbers and an empty cell.
    table = spark.createDataFrame(
        [(1, "L-1", "007", "2.0", ""), (2, "L-1", "12E3", "0.50", "x"), (3, "L-2", "1/2", "-007", "y")],
        "serial_no bigint, line_no string, joint_no string, inch_dia string, remarks string",
    )
    out = str(tmp_path / "wb")
    manifest = {r.line_no: r for r in export_workbooks(table, out, "Search_Result", "20250102_123000_AM", "note").collect()}
    assert manifest["L-1"].data_rows == 2 and manifest["L-1"].first_serial == 1 and manifest["L-1"].last_serial == 2
    name = next(f for f in os.listdir(out) if f.endswith(".xlsx") and "L-1" in f)
    rows = dict(read_sheet(read_file(os.path.join(out, name)), "Search_Result"))
    assert rows[1] == {0: "Sl. No.", 1: "line_no", 2: "joint_no", 3: "inch_dia", 4: "remarks"}
    assert rows[2] == {0: "1", 1: "L-1", 2: "007", 3: "2"}
    assert rows[3] == {0: "2", 1: "L-1", 2: "12000", 3: "0.5", 4: "x"}
    assert rows[5] == {0: "note"}
    assert 4 not in rows
