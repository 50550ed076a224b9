"""Building blocks of the reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL over the stored
tables (registered as views under their table names), so that a second
engine can check the Spark jobs.  These helpers spell out the shared rules
once: cleaning, date reading, weights, flags and the current register.
"""

from __future__ import annotations

from weldledger.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES
from weldledger.functions.text import WHITESPACE
from weldledger.schema import REGISTER_COLUMNS, TEXT_COLUMNS

# The white-space set as an SQL string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def clean(c: str) -> str:
    return f"CASE WHEN upper({strip(c)}) IN ('NAN', 'NAT') THEN '' ELSE upper({strip(c)}) END"


def present(c: str) -> str:
    return f"coalesce({c} NOT IN ('', 'NAN', 'NONE', 'N/A'), false)"


def weight(c: str = "inch_dia") -> str:
    v = f"CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DECIMAL(18,6)) END"
    return f"coalesce(CASE WHEN abs({v}) < 1000000000000 THEN {v} END, CAST(0 AS DECIMAL(18,6)))"


def in_scope(c: str = "xr_no") -> str:
    return f"coalesce({c} NOT IN ('', 'NAN', 'NONE', 'N/A') AND length({c}) >= 2, false)"


def rt_status() -> str:
    r = [f"coalesce({c}, '')" for c in ("r1_result", "r2_result", "r3_result")]
    return (
        f"CASE WHEN {r[0]} = 'ACC' OR {r[1]} = 'ACC' OR {r[2]} = 'ACC' THEN 'ACC' "
        f"WHEN contains({r[0]}, 'REP') OR contains({r[1]}, 'REP') OR contains({r[2]}, 'REP') THEN 'REP' "
        f"WHEN NOT {present('r1_report_no')} THEN 'PENDING' ELSE 'OTHER' END"
    )


def pct(part: str, whole: str) -> str:
    return f"CAST(CASE WHEN {whole} > 0 THEN trunc(CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * 100) ELSE 0 END AS BIGINT)"


def local(ts: str) -> str:
    return f"({ts} + INTERVAL '5 hours 30 minutes')"


def days_in_month(y: str, m: str) -> str:
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    return f"CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"


def valid_date(y: str, m: str, d: str) -> str:
    return (
        f"coalesce({y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= {days_in_month(y, m)}, false)"
    )


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def date_reading_ctes(source: str, column: str = "weld_date", prefix: str = "dr") -> tuple[str, str]:
    """CTEs adding _tok (token or null when empty) and _y, _m, _d; returns (ctes, last name)."""
    c = column
    p1, p2, p3 = (f"split_part(_t, '-', {i})" for i in (1, 2, 3))
    yy = f"CASE WHEN length({p3}) = 2 THEN 2000 + TRY_CAST({p3} AS INT) ELSE TRY_CAST({p3} AS INT) END"
    by_name = (
        f"coalesce(list_position({_list(MONTH_ABBREVIATIONS)}, {p2}),"
        f" list_position({_list(MONTH_NAMES)}, {p2}))"
    )
    a, b = f"TRY_CAST({p1} AS INT)", f"TRY_CAST({p2} AS INT)"
    ctes = f"""
{prefix}1 AS (SELECT *, CASE WHEN {c} IS NULL OR {c} IN ('', 'NAN', 'NAT', 'NONE') THEN NULL
                          ELSE split_part({c}, ' ', 1) END AS _tok FROM {source}),
{prefix}2 AS (SELECT *, replace(replace(_tok, '/', '-'), '.', '-') AS _t FROM {prefix}1),
{prefix}3 AS (SELECT *, CASE WHEN regexp_full_match(_t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN 1
                           WHEN regexp_full_match(_t, '[0-9]{{8}}') THEN 2
                           WHEN regexp_full_match(_t, '[0-9]{{1,2}}-[A-Z]+-([0-9]{{2}}|[0-9]{{4}})') THEN 3
                           WHEN regexp_full_match(_t, '[0-9]{{1,2}}-[0-9]{{1,2}}-([0-9]{{2}}|[0-9]{{4}})') THEN 4
                           ELSE 0 END AS _k FROM {prefix}2),
{prefix}4 AS (SELECT *,
    CASE _k WHEN 1 THEN {a} WHEN 2 THEN TRY_CAST(substr(_t, 1, 4) AS INT) WHEN 3 THEN {yy} WHEN 4 THEN {yy} END AS _y,
    CASE _k WHEN 1 THEN {b} WHEN 2 THEN TRY_CAST(substr(_t, 5, 2) AS INT) WHEN 3 THEN {by_name}
            WHEN 4 THEN CASE WHEN {a} > 12 THEN {b} ELSE {a} END END AS _m,
    CASE _k WHEN 1 THEN TRY_CAST({p3} AS INT) WHEN 2 THEN TRY_CAST(substr(_t, 7, 2) AS INT) WHEN 3 THEN {a}
            WHEN 4 THEN CASE WHEN {a} > 12 THEN {a} ELSE {b} END END AS _d
  FROM {prefix}3)"""
    return ctes, f"{prefix}4"


def normalized(column: str = "weld_date") -> str:
    """The normalized date from the _tok/_y/_m/_d columns of date_reading_ctes."""
    return (
        f"CASE WHEN _tok IS NULL THEN '' WHEN {valid_date('_y', '_m', '_d')} "
        f"THEN printf('%02d-%02d-%04d', _d, _m, _y) ELSE _tok END"
    )


def cleaned_text_select(table: str = "weld_joints", extra: str = "") -> str:
    cols = ", ".join(f"{clean(c)} AS {c}" for c in TEXT_COLUMNS)
    return f"SELECT row_id, snapshot_id, sheet_row, {cols}{extra} FROM {table}"


def cleaned_register_ctes(table: str = "weld_joints", name: str = "reg") -> str:
    """CTEs ending in ``name``: every row, text cleaned and weld dates normalized."""
    dates, last = date_reading_ctes("ct")
    keep = ", ".join(REGISTER_COLUMNS).replace("weld_date", f"{normalized()} AS weld_date")
    return f"""ct AS ({cleaned_text_select(table)}),{dates},
{name} AS (SELECT {keep} FROM {last})"""


def latest_ctes(name: str = "latest") -> str:
    return f"""{name} AS (SELECT site, snapshot_id, path, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY modified_at DESC, path ASC) AS _rn FROM snapshots)
  WHERE _rn = 1)"""


def current_ctes(name: str = "cur") -> str:
    """CTEs ending in ``name``: the cleaned rows of each site's newest workbook, with site."""
    return f"""{latest_ctes()},
{cleaned_register_ctes()},
{name} AS (SELECT l.site, r.* FROM reg r JOIN latest l USING (snapshot_id))"""


def weld_progress_select(by: str, source: str) -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    w = weight()
    done = present("fw_report_no")
    return f"""SELECT {sel}total_joints, done_joints, total_joints - done_joints AS pending_joints,
  CAST(t AS DOUBLE) AS total_dia, CAST(d AS DOUBLE) AS done_dia, CAST(t - d AS DOUBLE) AS pending_dia,
  {pct('d', 't')} AS progress_pct,
  CAST(trunc(CAST({pct('d', 't')} AS DOUBLE) / 100 * 360) AS BIGINT) AS progress_deg
FROM (SELECT {sel}count(*) AS total_joints, count(*) FILTER (WHERE {done}) AS done_joints,
        coalesce(sum({w}), 0) AS t, coalesce(sum(CASE WHEN {done} THEN {w} ELSE 0 END), 0) AS d
      FROM {source} {group})"""
