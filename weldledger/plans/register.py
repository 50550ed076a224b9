"""Row-level jobs over every register row: cleaning, flags, filters and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weldledger.functions.cells import type_cells
from weldledger.functions.dates import normalize_dates, reading_is_valid, with_date_reading
from weldledger.functions.text import clean_text, decimal_value
from weldledger.operators.clean import clean_register, clean_register_text as clean_text_columns
from weldledger.operators.facets import facet_values as facet_values_of
from weldledger.operators.filters import Chain, cascade_filter, match_contains, match_exact, search_condition
from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.operators.numbering import number_rows
from weldledger.schema import REGISTER_COLUMNS, TEXT_COLUMNS
from weldledger.session import run_dir
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q

# Typical requests, used when a job is run without its own.
HOT_LINE_CHAIN: Chain = (("line_no", '8"-PW-1001-A1A'), ("contractor", "nan"), ("area", "PIPE RACK"))
AREA_RESULT_CHAIN: Chain = (("area", "UNIT-100"), ("r1_result", "ACC"))
FACET_CHAIN: Chain = (("area", "PIPE RACK"), ("contractor", None), ("line_no", '8"-PW-1001-A1A'), ("joint_no", None))
EXACT_JOINT = ("joint_no", " 007")
EXACT_XR = ("xr_no", "xr-1234567")
CONTAINS_CONTRACTOR = ("contractor", "apex (n")
CONTAINS_REMARKS = ("remarks", "ncr,")
SEARCH_CHAIN: Chain = (("area", "PIPE RACK"),)
SEARCH_EXACT = (("r1_result", "acc"),)
SEARCH_CONTAINS = (("contractor", "delta"),)


@job
def cleaned_joints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every register row with text cleaned and weld dates normalized."""
    return clean_register(read_table(spark, base_dir, "weld_joints").select(*REGISTER_COLUMNS))


@job
def clean_register_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every register row with its 18 text cells trimmed, upper-cased and de-sentinelled."""
    return clean_text_columns(read_table(spark, base_dir, "weld_joints").select(*REGISTER_COLUMNS))


@job
def normalize_weld_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's weld date as dd-MM-yyyy text, unreadable tokens kept."""
    wj = read_table(spark, base_dir, "weld_joints")
    return normalize_dates(wj.select("row_id", clean_text(F.col("weld_date")).alias("weld_date")))


@job
def joint_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's diameter weight; anything unreadable weighs 0."""
    wj = read_table(spark, base_dir, "weld_joints").select("row_id", clean_text(F.col("inch_dia")).alias("inch_dia"))
    return wj.select("row_id", weight_expr().cast("double").alias("weight"))


@job
def welded_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's welded flag, from the presence of its weld report."""
    wj = read_table(spark, base_dir, "weld_joints")
    wj = wj.select("row_id", clean_text(F.col("fw_report_no")).alias("fw_report_no"))
    return wj.select("row_id", welded_expr().alias("welded"))


@job
def rt_scope_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in radiography scope, all 21 columns cleaned (dates as typed)."""
    rows = clean_text_columns(read_table(spark, base_dir, "weld_joints").select(*REGISTER_COLUMNS))
    return rows.filter(in_rt_scope_expr())


@job
def rt_status_per_joint(spark: SparkSession, base_dir: str) -> DataFrame:
    """ACC, REP, PENDING or OTHER for each row in radiography scope."""
    cols = ["xr_no", "r1_report_no", "r1_result", "r2_result", "r3_result"]
    wj = read_table(spark, base_dir, "weld_joints")
    rows = wj.select("row_id", *[clean_text(F.col(c)).alias(c) for c in cols])
    return rows.filter(in_rt_scope_expr()).select("row_id", rt_status_expr().alias("rt_status"))


def unreadable_cells(joints: DataFrame) -> DataFrame:
    """Filled diameter or date cells that cannot be read: (row_id, snapshot_id, problem, value)."""
    rows = joints.select(
        "row_id",
        "snapshot_id",
        clean_text(F.col("inch_dia")).alias("dia"),
        clean_text(F.col("weld_date")).alias("date"),
    )
    rows = with_date_reading(rows, "date", "_d")
    dia_bad = rows.dia.isNotNull() & (rows.dia != "") & decimal_value(rows.dia).isNull()
    date_bad = F.col("_d_token").isNotNull() & ~reading_is_valid(F.col("_d_ymd"))
    problems = F.array(
        F.when(dia_bad, F.struct(F.lit("inch_dia").alias("problem"), rows.dia.alias("value"))),
        F.when(date_bad, F.struct(F.lit("weld_date").alias("problem"), rows.date.alias("value"))),
    )
    return rows.select("row_id", "snapshot_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p")).select(
        "row_id", "snapshot_id", "p.problem", "p.value"
    )


@job
def quarantine_unreadable_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write unreadable diameter and date cells to a quarantine table and return it.

    The source rows are left untouched; the quarantine table lives under the
    shared folder so that whoever fixes the sheets can read it.
    """
    out = run_dir(spark, "quarantine")
    unreadable_cells(read_table(spark, base_dir, "weld_joints")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def register_cells(joints: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per (row_id, column_name, value) for the given text columns."""
    return joints.unpivot(["row_id"], list(columns), "column_name", "value")


@job
def type_export_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a workbook export types every filled cell: int, float or text."""
    cells = register_cells(cleaned_joints(spark, base_dir)).filter(F.col("value") != "")
    return type_cells(cells, "value").select("row_id", "column_name", "kind", "int_value", "float_value", "text_value")


@job
def cascade_filter_rows(spark: SparkSession, base_dir: str, chain: Chain = HOT_LINE_CHAIN) -> DataFrame:
    """Rows surviving an ordered chain of column = value choices."""
    return cascade_filter(cleaned_joints(spark, base_dir), chain)


@job
def facet_values(spark: SparkSession, base_dir: str, chain: Chain = FACET_CHAIN) -> DataFrame:
    """For each step of a chain, the values still on offer after the earlier steps."""
    return facet_values_of(cleaned_joints(spark, base_dir), chain)


@job
def match_exact_rows(spark: SparkSession, base_dir: str, pair: tuple[str, str] = EXACT_JOINT) -> DataFrame:
    """Rows whose cleaned column equals a typed value."""
    return match_exact(cleaned_joints(spark, base_dir), *pair)


@job
def match_contains_rows(spark: SparkSession, base_dir: str, pair: tuple[str, str] = CONTAINS_CONTRACTOR) -> DataFrame:
    """Rows whose cleaned column contains a typed fragment, ignoring case."""
    return match_contains(cleaned_joints(spark, base_dir), *pair)


def search(
    rows: DataFrame,
    chain: Chain = (),
    exact: Sequence[tuple[str, str]] = (),
    contains: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """The search box over cleaned rows: matches numbered 1..N by row_id, without sl_no."""
    hits = rows.filter(search_condition(chain, exact, contains)).drop("sl_no")
    numbered = number_rows(hits, ["row_id"], "serial_no")
    return numbered.select("serial_no", *[c for c in hits.columns])


@job
def search_rows(spark: SparkSession, base_dir: str,
    chain: Chain = SEARCH_CHAIN,
    exact: Sequence[tuple[str, str]] = SEARCH_EXACT,
    contains: Sequence[tuple[str, str]] = SEARCH_CONTAINS,
) -> DataFrame:
    """Search every register row and number the matches."""
    return search(cleaned_joints(spark, base_dir), chain, exact, contains)


@job
def number_result_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless serial numbers, in row_id order, for the RT-scope rows of all snapshots."""
    scope = rt_scope_rows(spark, base_dir).select("row_id")
    return number_rows(scope, ["row_id"], "serial_no").select("row_id", "serial_no")



# ----------------------------------------------------------- reference SQL


CLEAN_REGISTER_TEXT_SQL = _q.cleaned_text_select()

NORMALIZE_WELD_DATES_SQL = (
    "WITH " + _q.date_reading_ctes(f"(SELECT row_id, {_q.clean('weld_date')} AS weld_date FROM weld_joints)")[0]
    + f"\nSELECT row_id, {_q.normalized()} AS weld_date FROM dr4"
)

JOINT_WEIGHTS_SQL = (
    f"SELECT row_id, CAST({_q.weight('d')} AS DOUBLE) AS weight "
    f"FROM (SELECT row_id, {_q.clean('inch_dia')} AS d FROM weld_joints)"
)

WELDED_FLAGS_SQL = (
    f"SELECT row_id, {_q.present('f')} AS welded FROM (SELECT row_id, {_q.clean('fw_report_no')} AS f FROM weld_joints)"
)

RT_SCOPE_ROWS_SQL = f"SELECT * FROM ({_q.cleaned_text_select()}) WHERE {_q.in_scope()}"

RT_STATUS_PER_JOINT_SQL = f"SELECT row_id, {_q.rt_status()} AS rt_status FROM ({_q.cleaned_text_select()}) WHERE {_q.in_scope()}"

CASCADE_FILTER_ROWS_SQL = (
    f"WITH {_q.cleaned_register_ctes()} SELECT * FROM reg "
    """WHERE line_no = '8"-PW-1001-A1A' AND contractor IS NULL AND area = 'PIPE RACK'"""
)

MATCH_EXACT_ROWS_SQL = f"WITH {_q.cleaned_register_ctes()} SELECT * FROM reg WHERE joint_no = '007'"

MATCH_CONTAINS_ROWS_SQL = (
    f"WITH {_q.cleaned_register_ctes()} SELECT * FROM reg WHERE contains(upper(contractor), 'APEX (N')"
)

SEARCH_ROWS_SQL = f"""WITH {_q.cleaned_register_ctes()}
SELECT row_number() OVER (ORDER BY row_id) AS serial_no, * EXCLUDE (sl_no) FROM reg
WHERE area = 'PIPE RACK' AND r1_result = 'ACC' AND contains(upper(contractor), 'DELTA')"""

NUMBER_RESULT_ROWS_SQL = (
    f"SELECT row_id, row_number() OVER (ORDER BY row_id) AS serial_no FROM ({RT_SCOPE_ROWS_SQL})"
)

FACET_VALUES_SQL = f"""WITH {_q.cleaned_register_ctes()},
offers AS (
  SELECT 1 AS step, 'area' AS "column", coalesce({_q.strip('area')}, 'nan') AS value FROM reg
  UNION ALL SELECT 2, 'contractor', coalesce({_q.strip('contractor')}, 'nan') FROM reg WHERE area = 'PIPE RACK'
  UNION ALL SELECT 3, 'line_no', coalesce({_q.strip('line_no')}, 'nan') FROM reg WHERE area = 'PIPE RACK'
  UNION ALL SELECT 4, 'joint_no', coalesce({_q.strip('joint_no')}, 'nan') FROM reg
    WHERE area = 'PIPE RACK' AND line_no = '8"-PW-1001-A1A')
SELECT step, "column", value, CAST(row_number() OVER (PARTITION BY step ORDER BY value COLLATE "binary") AS INT) AS rank
FROM (SELECT DISTINCT step, "column", value FROM offers WHERE value <> '')"""

QUARANTINE_UNREADABLE_CELLS_SQL = f"""WITH {_q.date_reading_ctes(
    f"(SELECT row_id, snapshot_id, {_q.clean('inch_dia')} AS dia, {_q.clean('weld_date')} AS weld_date FROM weld_joints)"
)[0]}
SELECT row_id, snapshot_id, 'inch_dia' AS problem, dia AS value FROM dr4
  WHERE dia IS NOT NULL AND dia <> ''
    AND NOT coalesce(regexp_full_match(dia, '{_q.DECIMAL_RE}')
                     AND abs(TRY_CAST(dia AS DECIMAL(18,6))) < 1000000000000, false)
UNION ALL
SELECT row_id, snapshot_id, 'weld_date', weld_date FROM dr4
  WHERE _tok IS NOT NULL AND NOT {_q.valid_date('_y', '_m', '_d')}"""

TYPE_EXPORT_CELLS_SQL = f"""WITH {_q.cleaned_register_ctes()},
c AS ({" UNION ALL ".join(f"SELECT row_id, '{c}' AS column_name, {c} AS v FROM reg" for c in TEXT_COLUMNS)}),
s AS (SELECT row_id, column_name, v, {_q.strip('v')} AS s FROM c WHERE v IS NOT NULL AND v <> ''),
n AS (SELECT *, NOT (length(s) > 1 AND starts_with(s, '0') AND substr(s, 2, 1) <> '.')
        AND regexp_full_match(s, '{_q.DECIMAL_RE}')
        AND length(regexp_replace(regexp_replace(regexp_replace(s, '[eE].*$', ''), '[^0-9]', '', 'g'), '^0+|0+$', '', 'g')) <= 15
        AS numeric FROM s),
x AS (SELECT *, CASE WHEN numeric THEN TRY_CAST(s AS DOUBLE) END AS x FROM n),
k AS (SELECT *, CASE WHEN x IS NOT NULL AND isfinite(x) AND x = floor(x) AND abs(x) < 9223372036854775808.0 THEN 'int'
                     WHEN x IS NOT NULL AND isfinite(x) THEN 'float' ELSE 'text' END AS kind FROM x)
SELECT row_id, column_name, kind, CASE WHEN kind = 'int' THEN CAST(x AS BIGINT) END AS int_value,
  CASE WHEN kind = 'float' THEN x END AS float_value, CASE WHEN kind = 'text' THEN v END AS text_value FROM k"""
