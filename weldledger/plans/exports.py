"""The search page's downloads: a CSV file or typed workbooks per line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weldledger.sources.tables import job
from weldledger.operators.filters import Chain
from weldledger.plans.register import SEARCH_CHAIN, SEARCH_CONTAINS, SEARCH_EXACT, search
from weldledger.plans.reports import current
from weldledger.session import run_dir
from weldledger.sources.exports import (
    MAX_DATA_ROWS,
    export_csv,
    export_workbooks,
    file_stamp,
    prune_empty_columns,
    read_csv_records,
)
from weldledger.plans import sql_parts as _q
from weldledger.schema import TEXT_COLUMNS

# A typical download request.
EXPORT_NOTE = "Generated by the weld register search"
EXPORT_PREFIX = "Search_Result"
EXPORT_CLOCK = dt.datetime(2025, 1, 1, 19, 0)


@job
def search_result_table(spark: SparkSession, base_dir: str,
    chain: Chain = SEARCH_CHAIN,
    exact=SEARCH_EXACT,
    contains=SEARCH_CONTAINS,
) -> DataFrame:
    """The numbered search result over the current registers, bookkeeping dropped, pruned."""
    found = search(current(spark, base_dir).drop("site"), chain, exact, contains)
    return prune_empty_columns(found.drop("row_id", "snapshot_id", "sheet_row"))


@job
def search_export_csv(spark: SparkSession, base_dir: str, clock: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    """Write the search download as one time-stamped CSV file; return its records."""
    table = search_result_table(spark, base_dir)
    name = f"{EXPORT_PREFIX}_{file_stamp(clock)}.csv"
    path = export_csv(table, run_dir(spark, "export_csv"), name, EXPORT_NOTE)
    return read_csv_records(spark, path, len(table.columns))


@job
def search_export_workbooks(spark: SparkSession, base_dir: str, clock: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    """Write the search download as typed workbooks, one per line; return the manifest."""
    table = search_result_table(spark, base_dir)
    return export_workbooks(table, run_dir(spark, "export_xlsx"), EXPORT_PREFIX, file_stamp(clock), EXPORT_NOTE)


# ----------------------------------------------------------- reference SQL


SEARCH_EXPORT_WORKBOOKS_SQL = f"""WITH {_q.current_ctes()},
r AS (SELECT row_number() OVER (ORDER BY row_id) AS serial_no, line_no FROM cur
      WHERE area = 'PIPE RACK' AND r1_result = 'ACC' AND contains(upper(contractor), 'DELTA'))
SELECT coalesce(line_no, '') AS line_no, CAST(ceil(count(*) / {MAX_DATA_ROWS}) AS INT) AS workbooks,
  count(*) AS data_rows, min(serial_no) AS first_serial, max(serial_no) AS last_serial
FROM r GROUP BY ALL"""


def _export_csv_sql() -> str:
    cols = [c for c in TEXT_COLUMNS if c != "sl_no"]

    def empty(c: str) -> str:
        return f"({c} IS NULL OR {c} IN ('', 'None', 'none', 'NAN', 'nan'))"

    flags = ", ".join(f"coalesce(bool_or(NOT {empty(c)}), false) AS k_{c}" for c in cols)
    header = " || ".join(["['Sl. No.']"] + [f"(CASE WHEN k_{c} THEN ['{c}'] ELSE []::VARCHAR[] END)" for c in cols])
    cells = " || ".join(
        ["[CAST(serial_no AS VARCHAR)]"]
        + [f"(CASE WHEN k_{c} THEN [CASE WHEN {empty(c)} THEN '' ELSE {c} END] ELSE []::VARCHAR[] END)" for c in cols]
    )
    width = " + ".join(["1"] + [f"CAST(k_{c} AS INT)" for c in cols])
    return f"""WITH {_q.current_ctes()},
r AS (SELECT row_number() OVER (ORDER BY row_id) AS serial_no, {", ".join(cols)} FROM cur
      WHERE area = 'PIPE RACK' AND r1_result = 'ACC' AND contains(upper(contractor), 'DELTA')),
k AS (SELECT {flags}, count(*) AS n FROM r)
SELECT 0 AS record, {header} AS cells FROM k
UNION ALL SELECT serial_no, {cells} FROM r CROSS JOIN k
UNION ALL SELECT n + 1, list_transform(range({width}), lambda x: '') FROM k
UNION ALL SELECT n + 2, ['{EXPORT_NOTE}'] || list_transform(range({width} - 1), lambda x: '') FROM k"""


SEARCH_EXPORT_CSV_SQL = _export_csv_sql()
