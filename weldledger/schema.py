"""Column names of the register tables and helpers for awkward header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eighteen text columns of a register sheet, in sheet order.
TEXT_COLUMNS: tuple[str, ...] = (
    "sl_no",
    "area",
    "line_no",
    "spool_no",
    "joint_no",
    "contractor",
    "inch_dia",
    "material",
    "welder_no",
    "wps_no",
    "weld_date",
    "fw_report_no",
    "xr_no",
    "r1_report_no",
    "r1_result",
    "r2_result",
    "r3_result",
    "remarks",
)

# Bookkeeping columns that identify a sheet row.
KEY_COLUMNS: tuple[str, ...] = ("row_id", "snapshot_id", "sheet_row")

REGISTER_COLUMNS: tuple[str, ...] = KEY_COLUMNS + TEXT_COLUMNS

# The four radiography statuses in the order their shares are drawn.
RT_STATUSES: tuple[str, ...] = ("ACC", "PENDING", "REP", "OTHER")

# row_id is snapshot_id * 2^20 + sheet_row.
ROW_ID_SHIFT = 20


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and quotes survive."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any header text."""
    return F.col(quote(name))

# Stored register tables are read with it: the types of partition columns are never guessed from their values.
REGISTER_SCHEMA = "site string, " + ", ".join(
    f"{c} {'bigint' if c in ('row_id', 'snapshot_id') else 'int' if c == 'sheet_row' else 'string'}" for c in REGISTER_COLUMNS
)
