"""Laws the jobs must obey on the stored tables, whatever the data."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from weldledger.operators.facets import facet_values
from weldledger.plans import profile, reports

CHAIN = [("area", "PIPE RACK"), ("r1_result", "ACC"), ("contractor", "nan")]


def _ids(df):
    return sorted(r.row_id for r in df.select("row_id").collect())


def test_progress_adds_up(spark, sf0001):
    for r in reports.weld_progress_by_area(spark, sf0001).collect():
        assert r.done_joints + r.pending_joints == r.total_joints
        assert abs(r.done_dia + r.pending_dia - r.total_dia) < 1e-6
    lines = reports.progress_rollup_area_line(spark, sf0001)
    by_level = lines.groupBy("site", "level").agg(F.sum("total_joints").alias("j"), F.sum("total_dia").alias("d"))
    got = {(r.site, r.level): (r.j, round(r.d, 6)) for r in by_level.collect()}
    for site in {s for s, _ in got}:
        assert got[(site, "line")] == got[(site, "area")] == got[(site, "site")]


def test_statuses_add_up_to_scope(spark, sf0001):
    b = reports.rt_breakdown_by_snapshot(spark, sf0001).groupBy("snapshot_id").agg(F.sum("joints").alias("j"))
    p = reports.rt_progress_by_snapshot(spark, sf0001).select("snapshot_id", "scope_joints")
    for r in b.join(p, "snapshot_id").collect():
        assert r.j == r.scope_joints


def test_monthly_output_adds_up_to_done_joints(spark, sf0001):
    months = reports.monthly_weld_output(spark, sf0001).groupBy("site").agg(F.sum("joints").alias("j"))
    areas = reports.weld_progress_by_area(spark, sf0001).groupBy("site").agg(F.sum("done_joints").alias("d"))
    weeks = reports.weekly_weld_output(spark, sf0001).groupBy("site").agg(F.sum("joints").alias("w"))
    for r in months.join(areas, "site").join(weeks, "site").collect():
        assert r.j == r.d == r.w


def test_profile_counts_every_cell(spark, sf0001):
    prof = profile.register_quality_profile(spark, sf0001)
    assert prof.filter("nulls + blanks > rows OR distinct_values > rows").count() == 0
