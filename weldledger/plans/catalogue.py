"""Jobs over the workbook catalogue: current file, labels, roles, validation, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weldledger.operators.roles import has_role, resolve_column_roles as roles_of
from weldledger.schema import REGISTER_COLUMNS, REGISTER_SCHEMA, TEXT_COLUMNS
from weldledger.session import run_dir
from weldledger.sources.catalogue import (
    current_register,
    has_register_sheet,
    latest_snapshot,
    snapshot_label,
)
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q


@job
def latest_snapshot_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's most recently modified workbook."""
    return latest_snapshot(read_table(spark, base_dir, "snapshots"))


@job
def snapshot_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workbook's 'last updated' label."""
    return read_table(spark, base_dir, "snapshots").select("snapshot_id", snapshot_label().alias("label"))


@job
def last_updated_banner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, the label of the workbook it currently reports from."""
    latest = latest_snapshot(read_table(spark, base_dir, "snapshots"))
    return latest.select("site", "snapshot_id", "path", snapshot_label().alias("label"))


@job
def resolve_column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot, the columns that play each role, from the original headers."""
    return roles_of(read_table(spark, base_dir, "snapshots"))


def validation_report(catalogue: DataFrame, joints: DataFrame) -> DataFrame:
    """Per workbook: register sheet present, key roles recognised, rows and blank rows."""
    all_null = None
    for c in TEXT_COLUMNS:
        all_null = F.col(c).isNull() if all_null is None else all_null & F.col(c).isNull()
    counts = joints.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(all_null).alias("blank_rows")
    )
    checks = catalogue.select(
        "snapshot_id",
        "site",
        has_register_sheet().alias("has_register"),
        has_role(F.col("headers"), "diameter").alias("has_diameter"),
        has_role(F.col("headers"), "weld_report").alias("has_weld_report"),
        has_role(F.col("headers"), "xr_number").alias("has_xr_number"),
    )
    out = checks.join(counts, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        "site",
        "has_register",
        "has_diameter",
        "has_weld_report",
        "has_xr_number",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("blank_rows", F.lit(0)).cast("bigint").alias("blank_rows"),
    )


@job
def snapshot_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag workbooks that cannot be used, or can only partly be reported on."""
    return validation_report(read_table(spark, base_dir, "snapshots"), read_table(spark, base_dir, "weld_joints"))


def store_current_register(catalogue: DataFrame, joints: DataFrame, target: str) -> DataFrame:
    """Load each site's newest workbook, cleaned once, into a table at ``target``.

    Sites whose newest workbook has no register sheet are rejected: they load
    no rows and get a record in ``<target>/_rejected``.  The register table at
    ``<target>/register`` is replaced and partitioned by site, so later
    reports read only the sites they need.  Returns the stored rows.
    """
    spark = catalogue.sparkSession
    latest = latest_snapshot(catalogue).join(
        catalogue.select("snapshot_id", "sheet_names"), "snapshot_id"
    )
    usable = latest.filter(has_register_sheet())
    rejected = latest.filter(~has_register_sheet()).select(
        "site", "snapshot_id", "path", F.lit("no Master_Data sheet").alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{target}/_rejected")
    rows = current_register(usable.select("snapshot_id", "site", "path", "modified_at"), joints)
    rows.write.mode("overwrite").partitionBy("site").parquet(f"{target}/register")
    return spark.read.schema(REGISTER_SCHEMA).parquet(f"{target}/register").select("site", *REGISTER_COLUMNS)


@job
def load_latest_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load step: store each site's newest register, cleaned, as the current register."""
    return store_current_register(
        read_table(spark, base_dir, "snapshots"),
        read_table(spark, base_dir, "weld_joints"),
        run_dir(spark, "current_register"),
    )


# ----------------------------------------------------------- reference SQL


LATEST_SNAPSHOT_PER_SITE_SQL = f"WITH {_q.latest_ctes()} SELECT site, snapshot_id, path, modified_at FROM latest"

_LABEL = f"""CASE WHEN contains(regexp_extract(path, '[^/]*$'), '{"Merged_Master_Data_EXCEL_"}')
       AND len(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')) >= 7
  THEN substr(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[5], 1, 2) || '-'
    || substr(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[5], 3, 3) || '-'
    || substr(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[5], 6) || ' at '
    || substr(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[6], 1, 2) || ':'
    || substr(string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[6], 3, 2) || ' '
    || string_split(replace(regexp_extract(path, '[^/]*$'), '.xlsx', ''), '_')[7]
  ELSE strftime({_q.local('modified_at')}, '%d-%b-%Y at %I:%M %p') END"""

SNAPSHOT_LABELS_SQL = f"SELECT snapshot_id, {_LABEL} AS label FROM snapshots"

LAST_UPDATED_BANNER_SQL = f"WITH {_q.latest_ctes()} SELECT site, snapshot_id, path, {_LABEL} AS label FROM latest"

LOAD_LATEST_REGISTER_SQL = f"""WITH {_q.current_ctes()}
SELECT cur.* FROM cur JOIN snapshots s USING (snapshot_id) WHERE list_contains(s.sheet_names, 'Master_Data')"""

SNAPSHOT_VALIDATION_REPORT_SQL = f"""WITH h AS (
  SELECT snapshot_id, site, sheet_names, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS pos FROM snapshots),
r AS (SELECT snapshot_id,
        bool_or(contains(upper(header), 'DIA')) AS has_diameter,
        bool_or(contains(upper(header), 'F&W REPORT')) AS has_weld_report,
        bool_or(upper({_q.strip('header')}) IN ('RT NO', 'RT NO.') OR starts_with(upper({_q.strip('header')}), 'XR NO')) AS has_xr_number
      FROM h GROUP BY snapshot_id),
c AS (SELECT snapshot_id, count(*) AS rows,
        count(*) FILTER (WHERE {" AND ".join(f"{c} IS NULL" for c in TEXT_COLUMNS)}) AS blank_rows
      FROM weld_joints GROUP BY snapshot_id)
SELECT s.snapshot_id, s.site, list_contains(s.sheet_names, 'Master_Data') AS has_register,
  coalesce(r.has_diameter, false) AS has_diameter, coalesce(r.has_weld_report, false) AS has_weld_report,
  coalesce(r.has_xr_number, false) AS has_xr_number, coalesce(c.rows, 0) AS rows, coalesce(c.blank_rows, 0) AS blank_rows
FROM snapshots s LEFT JOIN r USING (snapshot_id) LEFT JOIN c USING (snapshot_id)"""

_ROLE_TESTS = [
    ("date", False, "contains(H, 'DATE')"),
    ("old_serial", False, "T IN ('SL. NO.', 'SL NO.', 'SL NO', 'SR NO', 'SR. NO.', 'SL.NO', 'SL. NO', 'SL.NO.')"),
    ("diameter", True, "contains(H, 'DIA')"),
    ("weld_report", True, "contains(H, 'F&W REPORT')"),
    ("xr_number", True, "(T IN ('RT NO', 'RT NO.') OR starts_with(T, 'XR NO'))"),
    ("r1_report", True, "(contains(H, 'R1') AND contains(H, 'REPORT'))"),
    ("r1_result", True, "(contains(H, 'R1') AND contains(H, 'RESULT'))"),
    ("r2_result", True, "(contains(H, 'R2') AND contains(H, 'RESULT'))"),
    ("r3_result", True, "(contains(H, 'R3') AND contains(H, 'RESULT'))"),
]

RESOLVE_COLUMN_ROLES_SQL = f"""WITH h AS (
  SELECT snapshot_id, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS position FROM snapshots),
t AS (SELECT *, upper(header) AS H, upper({_q.strip('header')}) AS T FROM h),
m AS ({" UNION ALL ".join(
    f"SELECT snapshot_id, '{role}' AS role, position, header FROM t WHERE {test}"
    + (f" QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY position) = 1" if first else "")
    for role, first, test in _ROLE_TESTS)}),
roles AS (SELECT snapshot_id, role FROM snapshots CROSS JOIN (VALUES {", ".join(f"('{r}')" for r, _, _ in _ROLE_TESTS)}) AS v(role))
SELECT r.snapshot_id, r.role, CAST(m.position AS INT) AS position, m.header,
  CASE WHEN m.position < {len(TEXT_COLUMNS)} THEN {[c for c in TEXT_COLUMNS]}[m.position + 1] END AS "column"
FROM roles r LEFT JOIN m ON m.snapshot_id = r.snapshot_id AND m.role = r.role"""
