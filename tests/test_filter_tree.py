"""Logged chains and searched values on small rows, odd ones included."""

from __future__ import annotations

import re
from weldledger.operators.tracing import searched_values, trace_values
from weldledger.schema import TEXT_COLUMNS

EVENTS = "event_id long, snapshot_id long, filters array<struct<column string, value string>>"


def _rows(spark, *cells):
    """Cleaned rows of workbook 1 with the given cells; all others are null."""
    schema = "row_id long, snapshot_id long, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    return spark.createDataFrame([(i, 1, *(row.get(c) for c in TEXT_COLUMNS)) for i, row in enumerate(cells)], schema)


def test_searched_values_are_literal_and_of_any_length(spark):
    rows = _rows(spark, {"area": "50% (N", "remarks": "N"}, {"area": "50% (N"}, {"area": "5"}, {"area": "STRASSE", "remarks": ""})
    pairs = [("line_no", v) for v in (" (n", "% (", "5", "50%", "straße", ".", "nan", "", None, "50% (N)")]
    found = trace_values(searched_values(spark.createDataFrame([(1, 1, pairs)], EVENTS)), rows)
    assert {(r.value, r.column_name): (r.rows, r.first_row_id) for r in found.collect()} == {
        ("(N", "area"): (2, 0),
        ("% (", "area"): (2, 0),
        ("5", "area"): (3, 0),
        ("50%", "area"): (2, 0),
        ("STRASSE", "area"): (1, 3),
    }
