"""Progress and radiography reports over the current registers of all sites.

Each report is a single aggregation pass (with map-side partial aggregation)
over the cleaned rows of every site's newest workbook.  Ranked lists use a
window over already-aggregated rows, never over register rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weldledger.functions.dates import dmy_to_date, month_of_dmy
from weldledger.functions.text import strip_ws
from weldledger.functions.times import to_local
from weldledger.operators.filters import Chain, cascade_filter
from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.operators.progress import (
    WELD_PROGRESS_COLUMNS,
    finish_weld_progress,
    rt_breakdown,
    rt_measures,
    rt_progress,
    status_rows,
    weld_progress,
    zero_filled,
    zero_filled_measures,
)
from weldledger.plans.register import cleaned_joints
from weldledger.sources.catalogue import current_register, current_sites
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q

# The typical progress-page request: one area and one contractor.
PROGRESS_CHAIN: Chain = (("area", "UNIT-100"), ("contractor", "DELTA FAB"))

# Quantiles of joint diameter reported per area.
WEIGHT_QUANTILES = (0.5, 0.9, 0.99)

# Relative rank accuracy of percentile_approx is 1 / this.
QUANTILE_ACCURACY = 10_000

# Length of the ranked lists.
TOP_PENDING_LINES = 20



def _zero() -> Column:
    """Exact decimal zero, the weight of nothing."""
    return F.lit(0).cast("decimal(18,6)")


@job
def current(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of every site's newest workbook, with site."""
    return current_register(
        read_table(spark, base_dir, "snapshots"), read_table(spark, base_dir, "weld_joints"), extra=extra
    )


def _sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_sites(read_table(spark, base_dir, "snapshots"))


@job
def welding_progress_report(spark: SparkSession, base_dir: str, chain: Chain = PROGRESS_CHAIN) -> DataFrame:
    """The progress page: narrow by a filter chain, then welded share by diameter, per site.

    Every site with a workbook gets a row, with zeros when nothing survives.
    """
    prog = weld_progress(cascade_filter(current(spark, base_dir), chain), ["site"])
    return _sites(spark, base_dir).join(prog, "site", "left").select("site", *zero_filled(WELD_PROGRESS_COLUMNS))


@job
def radiography_report(spark: SparkSession, base_dir: str, chain: Chain = PROGRESS_CHAIN) -> DataFrame:
    """The radiography page: RT scope by status with acceptance and circle shares, per site.

    Every site with a workbook gets its four rows, with zeros when nothing
    survives the chain: the per-site measures are left-joined to the site list.
    """
    wide = rt_measures(cascade_filter(current(spark, base_dir), chain), ["site"])
    per_site = zero_filled_measures(_sites(spark, base_dir).join(wide, "site", "left"), ["site"])
    out = status_rows(per_site, ["site"], shares=True, pct=True)
    return out.select(
        "site", "rt_status", "joints", "dia", "scope_joints", "scope_dia", "acc_pct", "deg", "start_deg", "end_deg"
    )


@job
def weld_progress_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress of every workbook, from all of its rows."""
    return weld_progress(cleaned_joints(spark, base_dir), ["snapshot_id"])


def _progress_by(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    return weld_progress(current(spark, base_dir), ["site", column])


@job
def weld_progress_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress of the current registers for every area of every site."""
    return _progress_by(spark, base_dir, "area")


@job
def weld_progress_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress of the current registers for every piping line of every site."""
    return _progress_by(spark, base_dir, "line_no")


@job
def weld_progress_by_contractor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress of the current registers for every contractor of every site."""
    return _progress_by(spark, base_dir, "contractor")


@job
def rt_breakdown_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and diameter of RT-scope joints in each status, for every workbook."""
    return rt_breakdown(cleaned_joints(spark, base_dir), ["snapshot_id"]).select(
        "snapshot_id", "rt_status", "joints", "dia"
    )


@job
def rt_progress_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """RT scope size and acceptance percentage of every workbook."""
    return rt_progress(cleaned_joints(spark, base_dir), ["snapshot_id"])


@job
def rt_status_shares_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status's share of the circle with running bounds, for every workbook."""
    return rt_breakdown(cleaned_joints(spark, base_dir), ["snapshot_id"], shares=True).select(
        "snapshot_id", "rt_status", "deg", "start_deg", "end_deg"
    )


@job
def rt_breakdown_by_contractor(spark: SparkSession, base_dir: str) -> DataFrame:
    """RT status counts and diameters per contractor of every site, for contractors with scope rows."""
    out = rt_breakdown(current(spark, base_dir), ["site", "contractor"], pct=True)
    return out.filter(F.col("scope_joints") > 0).select("site", "contractor", "rt_status", "joints", "dia", "acc_pct")


@job
def rt_progress_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """RT scope and acceptance percentage per area of every site."""
    return rt_progress(current(spark, base_dir), ["site", "area"])


@job
def progress_rollup_area_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress per line within area, per area and per site, in one job.

    Register rows are aggregated once to (site, area, line); the coarser levels
    are rolled up from that small table.
    """
    w = weight_expr()
    welded = welded_expr()
    lines = current(spark, base_dir).groupBy("site", "area", "line_no").agg(
        F.count(F.lit(1)).alias("total_joints"),
        F.count_if(welded).alias("done_joints"),
        F.coalesce(F.sum(w), _zero()).alias("_total"),
        F.coalesce(F.sum(F.when(welded, w).otherwise(_zero())), _zero()).alias("_done"),
    )
    rolled = lines.rollup("site", "area", "line_no").agg(
        F.sum("total_joints").alias("total_joints"),
        F.sum("done_joints").alias("done_joints"),
        F.sum("_total").alias("_total"),
        F.sum("_done").alias("_done"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "line").when(F.col("_gid") == 1, "area").when(F.col("_gid") == 3, "site")
    out = rolled.withColumn("level", level).filter(F.col("level").isNotNull())
    prog = finish_weld_progress(out, ["site", "level", "area", "line_no"])
    return prog.select("site", "level", "area", "line_no", "total_joints", "done_joints", "total_dia", "done_dia", "progress_pct")


@job
def top_pending_lines(spark: SparkSession, base_dir: str, k: int = TOP_PENDING_LINES) -> DataFrame:
    """Per site, the lines with the most unwelded diameter, ties by line number."""
    w = weight_expr()
    pending = ~welded_expr()
    lines = (
        current(spark, base_dir)
        .filter(F.col("line_no").isNotNull() & (F.col("line_no") != ""))
        .groupBy("site", "line_no")
        .agg(
            F.coalesce(F.sum(F.when(pending, w).otherwise(_zero())), _zero()).alias("_pending"),
            F.count_if(pending).alias("pending_joints"),
        )
    )
    order = Window.partitionBy("site").orderBy(F.col("_pending").desc(), F.col("line_no").asc())
    ranked = lines.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "site",
        F.col("rank").cast("int").alias("rank"),
        "line_no",
        F.col("_pending").cast("double").alias("pending_dia"),
        F.col("pending_joints").cast("bigint").alias("pending_joints"),
    )


@job
def contractor_acceptance_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contractors of all sites together, ranked by RT acceptance percentage.

    Ties share a rank and the next rank skips.  The rank is derived from a
    count per distinct percentage (a few hundred values at most), so no window
    has to see every contractor in one task.
    """
    rows = current(spark, base_dir).filter(F.col("contractor").isNotNull() & (F.col("contractor") != ""))
    prog = rt_progress(rows, ["contractor"]).filter(F.col("scope_joints") > 0)
    by_pct = prog.groupBy("acc_pct").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("acc_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_pct.select("acc_pct", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return prog.join(ranks, "acc_pct").select(
        "contractor", "scope_joints", "scope_dia", "acc_dia", "acc_pct", "rank"
    )


def welders_of(welder_no: Column) -> Column:
    """Distinct welder stamps of a cell such as 'W-123/245', trimmed, blanks dropped."""
    parts = F.transform(F.split(welder_no, "/"), lambda p: strip_ws(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


@job
def repair_rate_by_welder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each welder's radiographed joints that needed a repair."""
    rows = current(spark, base_dir).filter(in_rt_scope_expr())
    tested = F.col("r1_result").isNotNull() & (F.col("r1_result") != "")
    repaired = F.coalesce(
        F.col("r1_result").contains("REP") | F.col("r2_result").contains("REP") | F.col("r3_result").contains("REP"),
        F.lit(False),
    )
    flagged = rows.filter(tested).select(
        "site", F.explode(welders_of(F.col("welder_no"))).alias("welder"), repaired.alias("_rep")
    )
    agg = flagged.groupBy("site", "welder").agg(
        F.count(F.lit(1)).alias("tested_joints"), F.count_if("_rep").alias("repaired_joints")
    )
    pct = (F.col("repaired_joints").cast("double") * F.lit(100.0) / F.col("tested_joints").cast("double")).cast("bigint")
    return agg.select(
        "site",
        "welder",
        F.col("tested_joints").cast("bigint").alias("tested_joints"),
        F.col("repaired_joints").cast("bigint").alias("repaired_joints"),
        pct.alias("repair_pct"),
    )


@job
def monthly_weld_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints and diameter welded per calendar month of the weld date, per site."""
    rows = current(spark, base_dir).filter(welded_expr())
    return (
        rows.groupBy("site", month_of_dmy(F.col("weld_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("joints"), F.coalesce(F.sum(weight_expr()), _zero()).alias("_dia"))
        .select("site", "month", F.col("joints").cast("bigint"), F.col("_dia").cast("double").alias("dia"))
    )


@job
def weekly_weld_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints and diameter welded per week of the weld date, per site.

    Weeks start on Monday (``week_start``); rows whose weld date is empty or
    unreadable fall in a null week, so every welded joint is counted once.
    """
    rows = current(spark, base_dir).filter(welded_expr())
    d = dmy_to_date(F.col("weld_date"))
    monday = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return (
        rows.groupBy("site", monday.alias("week_start"))
        .agg(F.count(F.lit(1)).alias("joints"), F.coalesce(F.sum(weight_expr()), _zero()).alias("_dia"))
        .select("site", "week_start", F.col("joints").cast("bigint"), F.col("_dia").cast("double").alias("dia"))
    )


@job
def welder_monthly_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints and diameter each welder completed per month, per site."""
    rows = current(spark, base_dir).filter(welded_expr())
    per_welder = rows.select(
        "site",
        F.explode(welders_of(F.col("welder_no"))).alias("welder"),
        month_of_dmy(F.col("weld_date")).alias("month"),
        weight_expr().alias("_w"),
    )
    return (
        per_welder.groupBy("site", "welder", "month")
        .agg(F.count(F.lit(1)).alias("joints"), F.sum("_w").alias("_dia"))
        .select("site", "welder", "month", F.col("joints").cast("bigint"), F.col("_dia").cast("double").alias("dia"))
    )


@job
def rt_backlog_joints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welded joints in RT scope still waiting for a first report, with days waited."""
    rows = current(spark, base_dir, extra=("modified_at",))
    pending = rows.filter(welded_expr() & in_rt_scope_expr() & (rt_status_expr() == "PENDING"))
    waited = F.datediff(F.to_date(to_local(F.col("modified_at"))), dmy_to_date(F.col("weld_date")))
    return pending.select(
        "row_id", "site", "line_no", "joint_no", "xr_no", "weld_date", waited.cast("int").alias("waiting_days")
    )


@job
def approx_weight_quantiles_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile diameter per site and area.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    estimate is combined map-side like any other aggregate.
    """
    rows = current(spark, base_dir).select("site", "area", weight_expr().cast("double").alias("w")).filter(F.col("w") > 0)
    q = F.percentile_approx("w", list(WEIGHT_QUANTILES), QUANTILE_ACCURACY)
    agg = rows.groupBy("site", "area").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "site",
        "area",
        F.col("rows").cast("bigint"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )




# ----------------------------------------------------------- reference SQL


_PROGRESS_FILTER = "area = 'UNIT-100' AND contractor = 'DELTA FAB'"

WELDING_PROGRESS_REPORT_SQL = f"""WITH {_q.current_ctes()},
p AS ({_q.weld_progress_select('site', f"(SELECT * FROM cur WHERE {_PROGRESS_FILTER})")})
SELECT s.site, coalesce(total_joints, 0) AS total_joints, coalesce(done_joints, 0) AS done_joints,
  coalesce(pending_joints, 0) AS pending_joints, coalesce(total_dia, 0) AS total_dia,
  coalesce(done_dia, 0) AS done_dia, coalesce(pending_dia, 0) AS pending_dia,
  coalesce(progress_pct, 0) AS progress_pct, coalesce(progress_deg, 0) AS progress_deg
FROM (SELECT DISTINCT site FROM latest) s LEFT JOIN p USING (site)"""

WELD_PROGRESS_BY_SNAPSHOT_SQL = f"WITH {_q.cleaned_register_ctes()} {_q.weld_progress_select('snapshot_id', 'reg')}"
WELD_PROGRESS_BY_AREA_SQL = f"WITH {_q.current_ctes()} {_q.weld_progress_select('site, area', 'cur')}"
WELD_PROGRESS_BY_LINE_SQL = f"WITH {_q.current_ctes()} {_q.weld_progress_select('site, line_no', 'cur')}"
WELD_PROGRESS_BY_CONTRACTOR_SQL = f"WITH {_q.current_ctes()} {_q.weld_progress_select('site, contractor', 'cur')}"


def _rt_rows_sql(source: str, by: str) -> str:
    """Four status rows per group of ``source`` (groups with any row), zeros included."""
    w = _q.weight()
    on = " AND ".join(f"grid.{c.strip()} IS NOT DISTINCT FROM c.{c.strip()}" for c in by.split(","))
    return f"""scoped AS (SELECT {by}, {_q.in_scope()} AS _in, {_q.rt_status()} AS _st, {w} AS _w FROM {source}),
groups AS (SELECT DISTINCT {by} FROM scoped),
statuses AS (SELECT * FROM (VALUES ('ACC', 1), ('PENDING', 2), ('REP', 3), ('OTHER', 4)) AS v(rt_status, _ord)),
counts AS (SELECT {by}, _st AS rt_status, count(*) AS joints, sum(_w) AS dia FROM scoped WHERE _in GROUP BY {by}, _st),
grid AS (SELECT g.*, s.rt_status, s._ord FROM groups g CROSS JOIN statuses s),
rows4 AS (SELECT grid.*, coalesce(c.joints, 0) AS joints, coalesce(c.dia, 0) AS dia
          FROM grid LEFT JOIN counts c ON grid.rt_status = c.rt_status AND {on})"""


RT_BREAKDOWN_BY_SNAPSHOT_SQL = f"""WITH {_q.cleaned_register_ctes()}, {_rt_rows_sql('reg', 'snapshot_id')}
SELECT snapshot_id, rt_status, joints, CAST(dia AS DOUBLE) AS dia FROM rows4"""

RT_PROGRESS_BY_SNAPSHOT_SQL = f"""WITH {_q.cleaned_register_ctes()}, {_rt_rows_sql('reg', 'snapshot_id')}
SELECT snapshot_id, sum(joints) AS scope_joints, CAST(sum(dia) AS DOUBLE) AS scope_dia,
  CAST(sum(dia) FILTER (WHERE rt_status = 'ACC') AS DOUBLE) AS acc_dia,
  {_q.pct("sum(dia) FILTER (WHERE rt_status = 'ACC')", 'sum(dia)')} AS acc_pct
FROM rows4 GROUP BY snapshot_id"""

RT_STATUS_SHARES_BY_SNAPSHOT_SQL = f"""WITH {_q.cleaned_register_ctes()}, {_rt_rows_sql('reg', 'snapshot_id')},
t AS (SELECT *, sum(dia) OVER (PARTITION BY snapshot_id) AS _scope FROM rows4),
d AS (SELECT *, CASE WHEN _scope > 0 THEN CAST(dia AS DOUBLE) / CAST(_scope AS DOUBLE) * 360 ELSE 0 END AS deg FROM t)
SELECT snapshot_id, rt_status, deg,
  coalesce(sum(deg) OVER (PARTITION BY snapshot_id ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_deg,
  CASE WHEN rt_status = 'OTHER' THEN 360.0
       ELSE sum(deg) OVER (PARTITION BY snapshot_id ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS end_deg
FROM d"""

RT_PROGRESS_BY_AREA_SQL = f"""WITH {_q.current_ctes()}, {_rt_rows_sql('cur', 'site, area')}
SELECT site, area, sum(joints) AS scope_joints, CAST(sum(dia) AS DOUBLE) AS scope_dia,
  CAST(sum(dia) FILTER (WHERE rt_status = 'ACC') AS DOUBLE) AS acc_dia,
  {_q.pct("sum(dia) FILTER (WHERE rt_status = 'ACC')", 'sum(dia)')} AS acc_pct
FROM rows4 GROUP BY site, area"""

RT_BREAKDOWN_BY_CONTRACTOR_SQL = f"""WITH {_q.current_ctes()}, {_rt_rows_sql('cur', 'site, contractor')},
t AS (SELECT *, sum(joints) OVER (PARTITION BY site, contractor) AS _sj,
        sum(dia) OVER (PARTITION BY site, contractor) AS _sd,
        sum(CASE WHEN rt_status = 'ACC' THEN dia END) OVER (PARTITION BY site, contractor) AS _ad FROM rows4)
SELECT site, contractor, rt_status, joints, CAST(dia AS DOUBLE) AS dia, {_q.pct('_ad', '_sd')} AS acc_pct
FROM t WHERE _sj > 0"""

MONTHLY_WELD_OUTPUT_SQL = f"""WITH {_q.current_ctes()}
SELECT site, CASE WHEN regexp_full_match(weld_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
   AND {_q.valid_date('CAST(substr(weld_date, 7, 4) AS INT)', 'CAST(substr(weld_date, 4, 2) AS INT)', 'CAST(substr(weld_date, 1, 2) AS INT)')}
   THEN substr(weld_date, 7, 4) || '-' || substr(weld_date, 4, 2) END AS month,
  count(*) AS joints, CAST(sum({_q.weight()}) AS DOUBLE) AS dia
FROM cur WHERE {_q.present('fw_report_no')} GROUP BY ALL"""

TOP_PENDING_LINES_SQL = f"""WITH {_q.current_ctes()},
l AS (SELECT site, line_no, coalesce(sum(CASE WHEN NOT {_q.present('fw_report_no')} THEN {_q.weight()} END), 0) AS p,
        count(*) FILTER (WHERE NOT {_q.present('fw_report_no')}) AS pending_joints
      FROM cur WHERE line_no IS NOT NULL AND line_no <> '' GROUP BY site, line_no),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY p DESC, line_no COLLATE "binary") AS rank FROM l)
SELECT site, CAST(rank AS INT) AS rank, line_no, CAST(p AS DOUBLE) AS pending_dia, pending_joints FROM r WHERE rank <= 20"""

CONTRACTOR_ACCEPTANCE_RANKING_SQL = f"""WITH {_q.current_ctes()},
s AS (SELECT contractor, count(*) AS scope_joints, sum({_q.weight()}) AS sd,
        coalesce(sum(CASE WHEN {_q.rt_status()} = 'ACC' THEN {_q.weight()} END), 0) AS ad
      FROM cur WHERE contractor IS NOT NULL AND contractor <> '' AND {_q.in_scope()} GROUP BY contractor),
p AS (SELECT contractor, scope_joints, CAST(sd AS DOUBLE) AS scope_dia, CAST(ad AS DOUBLE) AS acc_dia,
        {_q.pct('ad', 'sd')} AS acc_pct FROM s)
SELECT *, CAST(rank() OVER (ORDER BY acc_pct DESC) AS INT) AS rank FROM p"""

REPAIR_RATE_BY_WELDER_SQL = f"""WITH {_q.current_ctes()},
w AS (SELECT site, unnest(list_distinct(list_filter(list_transform(string_split(welder_no, '/'), lambda p: {_q.strip('p')}),
              lambda p: p <> ''))) AS welder,
        coalesce(contains(r1_result, 'REP') OR contains(r2_result, 'REP') OR contains(r3_result, 'REP'), false) AS rep
      FROM cur WHERE {_q.in_scope()} AND r1_result IS NOT NULL AND r1_result <> '')
SELECT site, welder, count(*) AS tested_joints, count(*) FILTER (WHERE rep) AS repaired_joints,
  CAST(trunc(CAST(count(*) FILTER (WHERE rep) AS DOUBLE) * 100 / count(*)) AS BIGINT) AS repair_pct
FROM w GROUP BY site, welder"""

RADIOGRAPHY_REPORT_SQL = f"""WITH {_q.current_ctes()},
f AS (SELECT * FROM cur WHERE {_PROGRESS_FILTER}),
sites AS (SELECT DISTINCT site FROM latest),
scoped AS (SELECT site, {_q.rt_status()} AS _st, {_q.weight()} AS _w FROM f WHERE {_q.in_scope()}),
statuses AS (SELECT * FROM (VALUES ('ACC', 1), ('PENDING', 2), ('REP', 3), ('OTHER', 4)) AS v(rt_status, _ord)),
g AS (SELECT s.site, t.rt_status, t._ord, count(sc._w) AS joints, coalesce(sum(sc._w), 0) AS dia
      FROM sites s CROSS JOIN statuses t LEFT JOIN scoped sc ON sc.site = s.site AND sc._st = t.rt_status
      GROUP BY s.site, t.rt_status, t._ord),
t AS (SELECT *, sum(joints) OVER (PARTITION BY site) AS scope_joints, sum(dia) OVER (PARTITION BY site) AS _sd,
        sum(CASE WHEN rt_status = 'ACC' THEN dia END) OVER (PARTITION BY site) AS _ad FROM g),
d AS (SELECT *, CASE WHEN _sd > 0 THEN CAST(dia AS DOUBLE) / CAST(_sd AS DOUBLE) * 360 ELSE 0 END AS deg FROM t)
SELECT site, rt_status, joints, CAST(dia AS DOUBLE) AS dia, scope_joints, CAST(_sd AS DOUBLE) AS scope_dia,
  {_q.pct('_ad', '_sd')} AS acc_pct, deg,
  coalesce(sum(deg) OVER (PARTITION BY site ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_deg,
  CASE WHEN rt_status = 'OTHER' THEN 360.0
       ELSE sum(deg) OVER (PARTITION BY site ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS end_deg
FROM d"""

PROGRESS_ROLLUP_AREA_LINE_SQL = f"""WITH {_q.current_ctes()},
l AS ({_q.weld_progress_select('site, area, line_no', 'cur')}),
a AS ({_q.weld_progress_select('site, area', 'cur')}),
s AS ({_q.weld_progress_select('site', 'cur')})
SELECT site, 'line' AS level, area, line_no, total_joints, done_joints, total_dia, done_dia, progress_pct FROM l
UNION ALL SELECT site, 'area', area, NULL, total_joints, done_joints, total_dia, done_dia, progress_pct FROM a
UNION ALL SELECT site, 'site', NULL, NULL, total_joints, done_joints, total_dia, done_dia, progress_pct FROM s"""

WELDER_MONTHLY_OUTPUT_SQL = f"""WITH {_q.current_ctes()},
w AS (SELECT site, unnest(list_distinct(list_filter(list_transform(string_split(welder_no, '/'), lambda p: {_q.strip('p')}),
              lambda p: p <> ''))) AS welder,
        CASE WHEN regexp_full_match(weld_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
          AND {_q.valid_date('CAST(substr(weld_date, 7, 4) AS INT)', 'CAST(substr(weld_date, 4, 2) AS INT)', 'CAST(substr(weld_date, 1, 2) AS INT)')}
          THEN substr(weld_date, 7, 4) || '-' || substr(weld_date, 4, 2) END AS month, {_q.weight()} AS w
      FROM cur WHERE {_q.present('fw_report_no')})
SELECT site, welder, month, count(*) AS joints, CAST(sum(w) AS DOUBLE) AS dia FROM w GROUP BY ALL"""

RT_BACKLOG_JOINTS_SQL = f"""WITH {_q.current_ctes()}
SELECT row_id, site, line_no, joint_no, xr_no, weld_date,
  CAST(CASE WHEN regexp_full_match(weld_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
    AND {_q.valid_date('CAST(substr(weld_date, 7, 4) AS INT)', 'CAST(substr(weld_date, 4, 2) AS INT)', 'CAST(substr(weld_date, 1, 2) AS INT)')}
    THEN date_diff('day', make_date(CAST(substr(weld_date, 7, 4) AS INT), CAST(substr(weld_date, 4, 2) AS INT),
                                    CAST(substr(weld_date, 1, 2) AS INT)),
                   CAST({_q.local('modified_at')} AS DATE)) END AS INT) AS waiting_days
FROM cur JOIN (SELECT snapshot_id, modified_at FROM snapshots) USING (snapshot_id)
WHERE {_q.present('fw_report_no')} AND {_q.in_scope()} AND {_q.rt_status()} = 'PENDING'"""

WEEKLY_WELD_OUTPUT_SQL = f"""WITH {_q.current_ctes()},
w AS (SELECT site, CASE WHEN regexp_full_match(weld_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
   AND {_q.valid_date('CAST(substr(weld_date, 7, 4) AS INT)', 'CAST(substr(weld_date, 4, 2) AS INT)', 'CAST(substr(weld_date, 1, 2) AS INT)')}
   THEN CAST(date_trunc('week', make_date(CAST(substr(weld_date, 7, 4) AS INT), CAST(substr(weld_date, 4, 2) AS INT),
                                          CAST(substr(weld_date, 1, 2) AS INT))) AS DATE) END AS week_start,
   {_q.weight()} AS w FROM cur WHERE {_q.present('fw_report_no')})
SELECT site, week_start, count(*) AS joints, CAST(sum(w) AS DOUBLE) AS dia FROM w GROUP BY ALL"""
