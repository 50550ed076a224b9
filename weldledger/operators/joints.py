"""Per-joint facts derived from cleaned cells: weight, welded, RT scope, RT status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.functions.text import ABSENT_TOKENS, is_present, weight_of
from weldledger.schema import col


def weight_expr(inch_dia: str = "inch_dia") -> Column:
    """decimal(18,6) diameter weight of a cleaned diameter column."""
    return weight_of(col(inch_dia))


def welded_expr(report: str = "fw_report_no") -> Column:
    """A joint is welded when its fit-up and weld report is present."""
    return is_present(col(report))


def in_rt_scope_expr(xr: str = "xr_no") -> Column:
    """A real XR number: present and at least two characters long."""
    c = col(xr)
    return F.coalesce(~c.isin(*ABSENT_TOKENS) & (F.char_length(c) >= 2), F.lit(False))


def rt_status_expr(
    report: str = "r1_report_no",
    results: tuple[str, str, str] = ("r1_result", "r2_result", "r3_result"),
) -> Column:
    """ACC, REP, PENDING or OTHER; the first matching rule wins."""
    rs = [F.coalesce(col(r), F.lit("")) for r in results]
    acc = rs[0].eqNullSafe("ACC") | rs[1].eqNullSafe("ACC") | rs[2].eqNullSafe("ACC")
    rep = rs[0].contains("REP") | rs[1].contains("REP") | rs[2].contains("REP")
    return (
        F.when(acc, F.lit("ACC"))
        .when(rep, F.lit("REP"))
        .when(~is_present(col(report)), F.lit("PENDING"))
        .otherwise(F.lit("OTHER"))
    )


def with_weight(df: DataFrame, inch_dia: str = "inch_dia", output: str = "weight") -> DataFrame:
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    return df.withColumn(output, weight_expr(inch_dia))


def with_welded(df: DataFrame, report: str = "fw_report_no", output: str = "welded") -> DataFrame:
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    return df.withColumn(output, welded_expr(report))


def rt_scope(df: DataFrame, xr: str = "xr_no") -> DataFrame:
    """Rows in radiography scope; scope does not depend on welding or results."""
    return df.filter(in_rt_scope_expr(xr))


def with_rt_status(df: DataFrame, output: str = "rt_status") -> DataFrame:
    if output in df.columns:
        raise ValueError(f"column {output!r} already exists")
    return df.withColumn(output, rt_status_expr())
