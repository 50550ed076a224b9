"""Progress figures of registers whose columns are known by their headers only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.operators.progress import truncated_pct
from weldledger.operators.roles import role_matches

#: The register column that stands for each role a report needs.
REPORT_ROLES = {
    "diameter": "inch_dia",
    "weld_report": "fw_report_no",
    "xr_number": "xr_no",
    "r1_report": "r1_report_no",
    "r1_result": "r1_result",
    "r2_result": "r2_result",
    "r3_result": "r3_result",
}


def joints_by_role(cells: DataFrame, files: DataFrame, key: str = "file_id") -> DataFrame:
    """One row for each sheet row with a cell that a report needs, under the names of register columns.

    ``cells`` are those of a workbook load, and ``files`` has the ``roles`` of
    each file's columns.  A role without a column, like an empty cell, gives null.
    """
    roles = files.select(key, F.explode("roles").alias("r"))
    roles = roles.select(key, "r.role", F.col("r.position").alias("column_no")).where(F.col("role").isin(*REPORT_ROLES))
    found = cells.select(key, "sheet_row", "column_no", "value").join(roles, [key, "column_no"])
    columns = [F.max(F.when(F.col("role") == role, F.col("value"))).alias(c) for role, c in REPORT_ROLES.items()]
    return found.groupBy(key, "sheet_row").agg(*columns)


def progress_by_file(cells: DataFrame, files: DataFrame, key: str = "file_id") -> DataFrame:
    """Welding and radiography figures of every file of a workbook load, with its status.

    Every row from the second to the last with a value is a joint, blank or
    not.  Without a diameter column all weights are 0, without a weld report
    nothing is welded, and without an XR number the radiography figures are
    null.  All figures are null for a file that was rejected.
    """
    files = files.withColumn("roles", role_matches(F.col("headers")))
    weight, welded, scope = weight_expr(), welded_expr(), in_rt_scope_expr()

    def dia(condition: Column) -> Column:
        return F.sum(F.when(condition, weight))

    sums = joints_by_role(cells, files, key).groupBy(key).agg(
        F.count_if(welded).alias("done"),
        F.sum(weight).alias("total"),
        dia(welded).alias("welded"),
        F.count_if(scope).alias("scope"),
        dia(scope).alias("scoped"),
        dia(scope & (rt_status_expr() == "ACC")).alias("accepted"),
    )
    read = F.col("status") == "ok"
    inspected = F.exists("roles", lambda r: (r["role"] == "xr_number") & r["position"].isNotNull())

    def filled(name: str, kind: str = "decimal(38,6)") -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind)

    figures = {
        "total_joints": (read, (F.col("last_row") - 1).cast("bigint")),
        "done_joints": (read, filled("done", "bigint")),
        "total_dia": (read, filled("total").cast("double")),
        "done_dia": (read, filled("welded").cast("double")),
        "progress_pct": (read, truncated_pct(filled("welded"), filled("total"))),
        "scope_joints": (read & inspected, filled("scope", "bigint")),
        "scope_dia": (read & inspected, filled("scoped").cast("double")),
        "acc_pct": (read & inspected, truncated_pct(filled("accepted"), filled("scoped"))),
    }
    return files.join(sums, key, "left").select(key, "status", *[F.when(known, x).alias(name) for name, (known, x) in figures.items()])
