"""Jobs over all registers: what they shuffle, hold in a task and write grows no faster than their input."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

from weldledger.operators.facets import facet_value_counts
from weldledger.operators.quality import duplicate_joints, quality_profile
from weldledger.schema import REGISTER_SCHEMA, TEXT_COLUMNS
from weldledger.sources import xlsx

CATALOGUE = "snapshot_id bigint, site string, path string, modified_at timestamp_ntz"


def _joints(spark, *rows):
    """Register rows (snapshot_id, sheet_row, cells); all other cells are null."""
    schema = REGISTER_SCHEMA.removeprefix("site string, ")
    return spark.createDataFrame([((s << 20) + r, s, r, *(cells.get(c) for c in TEXT_COLUMNS)) for s, r, cells in rows], schema)


def _catalogue(spark, snapshots):
    return spark.createDataFrame([(s, "yard", f"{s}.xlsx", dt.datetime(2024, 1, s)) for s in snapshots], CATALOGUE)


@contextmanager
def _no_small_tables(spark):
    """Spark broadcasts nothing by itself, as with large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def test_workbook_writer_names_each_column_once(monkeypatch):
    named, letters = [], xlsx.column_letters
    monkeypatch.setattr(xlsx, "column_letters", lambda i: named.append(i) or letters(i))
    rows = [(n, ["a<&>\r\n", None, "tab\t\x01", 1.5, True, ""]) for n in range(1, 6)]
    data = xlsx.workbook_bytes([("S", iter(rows))])
    assert named == list(range(6))
    assert dict(xlsx.read_sheet(data, "S"))[5] == {0: "a<&>\r\n", 2: "tab\t\x01", 3: "1.5", 4: "TRUE"}
