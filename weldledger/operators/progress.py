"""Welding and radiography progress, weighted by pipe diameter.

Every measure is one hash aggregate with map-side partial aggregation, so a
hot line or contractor is combined in parallel before the shuffle.  Diameter
sums are exact decimals (independent of partitioning) and are returned as
doubles.  Percentages divide in double precision and truncate toward zero;
29 of 100 gives 28.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.schema import RT_STATUSES


def _zero() -> Column:
    """Exact decimal zero, the weight of nothing."""
    return F.lit(0).cast("decimal(18,6)")


def truncated_pct(part: Column, whole: Column) -> Column:
    """(part / whole) x 100 in double, truncated toward zero; 0 unless whole > 0."""
    ratio = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(whole > 0, ratio.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def progress_degrees(pct: Column) -> Column:
    """(pct / 100) x 360 on the truncated percentage, truncated again."""
    return ((pct.cast("double") / F.lit(100.0)) * F.lit(360.0)).cast("bigint")


def _dsum(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero())


def weld_aggregates() -> list[Column]:
    """Joints and decimal diameter of cleaned rows, in all and welded."""
    w = weight_expr()
    welded = welded_expr()
    return [
        F.count(F.lit(1)).alias("total_joints"),
        F.count_if(welded).alias("done_joints"),
        _dsum(w).alias("_total"),
        _dsum(F.when(welded, w).otherwise(_zero())).alias("_done"),
    ]


def weld_progress(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total, welded and pending joints and diameter per group of cleaned rows."""
    return finish_weld_progress(df.groupBy(*by).agg(*weld_aggregates()), by)


def finish_weld_progress(agg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derived columns from total_joints, done_joints and decimal _total/_done."""
    pct = truncated_pct(F.col("_done"), F.col("_total"))
    return agg.select(
        *by,
        F.col("total_joints").cast("bigint").alias("total_joints"),
        F.col("done_joints").cast("bigint").alias("done_joints"),
        (F.col("total_joints") - F.col("done_joints")).cast("bigint").alias("pending_joints"),
        F.col("_total").cast("double").alias("total_dia"),
        F.col("_done").cast("double").alias("done_dia"),
        (F.col("_total") - F.col("_done")).cast("double").alias("pending_dia"),
        pct.alias("progress_pct"),
        progress_degrees(pct).alias("progress_deg"),
    )


WELD_PROGRESS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("total_joints", "bigint"),
    ("done_joints", "bigint"),
    ("pending_joints", "bigint"),
    ("total_dia", "double"),
    ("done_dia", "double"),
    ("pending_dia", "double"),
    ("progress_pct", "bigint"),
    ("progress_deg", "bigint"),
)


def zero_filled(columns: Sequence[tuple[str, str]]) -> list[Column]:
    """Each measure with null (a group without rows) read as zero."""
    return [F.coalesce(F.col(n), F.lit(0).cast(t)).alias(n) for n, t in columns]


def rt_aggregates() -> list[Column]:
    """Joints and decimal diameter in RT scope per status: ``j_<status>`` and ``d_<status>``."""
    w = weight_expr()
    scope = in_rt_scope_expr()
    status = rt_status_expr()
    aggs = []
    for s in RT_STATUSES:
        hit = scope & (status == F.lit(s))
        aggs.append(F.count_if(hit).alias(f"j_{s}"))
        aggs.append(_dsum(F.when(hit, w).otherwise(_zero())).alias(f"d_{s}"))
    return aggs


def rt_measures(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Wide per-group RT measures: count and decimal diameter per status.

    Rows outside the RT scope contribute nothing, so groups without scope rows
    get zeros.
    """
    return df.groupBy(*by).agg(*rt_aggregates())


def scope_totals() -> list[Column]:
    """Scope size and decimal scope diameter from the wide status measures."""
    joints = sum((F.col(f"j_{s}") for s in RT_STATUSES), F.lit(0))
    dia = sum((F.col(f"d_{s}") for s in RT_STATUSES), _zero())
    return [joints.cast("bigint").alias("scope_joints"), dia.alias("_scope_dia")]


def rt_progress(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Size of the RT scope and its truncated acceptance percentage."""
    wide = rt_measures(df, by).select("*", *scope_totals())
    return wide.select(
        *by,
        "scope_joints",
        F.col("_scope_dia").cast("double").alias("scope_dia"),
        F.col("d_ACC").cast("double").alias("acc_dia"),
        truncated_pct(F.col("d_ACC"), F.col("_scope_dia")).alias("acc_pct"),
    )


def _shares(scope_dia: Column) -> list[tuple[str, Column, Column, Column]]:
    """(status, deg, start_deg, end_deg) in the order ACC, PENDING, REP, OTHER."""
    out = []
    start: Column = F.lit(0.0)
    for i, s in enumerate(RT_STATUSES):
        deg = F.when(scope_dia > 0, F.col(f"d_{s}").cast("double") / scope_dia.cast("double") * F.lit(360.0)).otherwise(
            F.lit(0.0)
        )
        end = F.lit(360.0) if i == len(RT_STATUSES) - 1 else start + deg
        out.append((s, deg, start, end))
        start = start + deg
    return out


def rt_breakdown(df: DataFrame, by: Sequence[str] = (), shares: bool = False, pct: bool = False) -> DataFrame:
    """Four rows per group, ACC, PENDING, REP and OTHER, zeros included.

    ``shares`` adds each status's part of the 360-degree circle with running
    bounds; ``pct`` adds the group's acceptance percentage.  The wide aggregate
    is turned into rows with one ``explode`` of four structs, no window.
    """
    return status_rows(rt_measures(df, by), by, shares, pct)


def zero_filled_measures(wide: DataFrame, by: Sequence[str]) -> DataFrame:
    """Wide RT measures with null (a group without rows) read as zero."""
    cols = []
    for s in RT_STATUSES:
        cols.append(F.coalesce(F.col(f"j_{s}"), F.lit(0).cast("bigint")).alias(f"j_{s}"))
        cols.append(F.coalesce(F.col(f"d_{s}"), _zero()).alias(f"d_{s}"))
    return wide.select(*by, *cols)


def status_rows(wide: DataFrame, by: Sequence[str] = (), shares: bool = False, pct: bool = False) -> DataFrame:
    """Four status rows per group from the wide measures of ``rt_measures``."""
    wide = wide.select("*", *scope_totals())
    scope_dia = F.col("_scope_dia")
    rows = []
    for s, deg, start, end in _shares(scope_dia):
        fields = [
            F.lit(s).alias("rt_status"),
            F.col(f"j_{s}").cast("bigint").alias("joints"),
            F.col(f"d_{s}").cast("double").alias("dia"),
        ]
        if shares:
            fields += [deg.alias("deg"), start.alias("start_deg"), end.alias("end_deg")]
        rows.append(F.struct(*fields))
    extra = [truncated_pct(F.col("d_ACC"), scope_dia).alias("acc_pct")] if pct else []
    out = wide.select(
        *by,
        "scope_joints",
        scope_dia.cast("double").alias("scope_dia"),
        *extra,
        F.explode(F.array(*rows)).alias("_r"),
    )
    return out.select(*by, "_r.*", "scope_joints", "scope_dia", *(["acc_pct"] if pct else []))
