"""Jobs that follow joints from one workbook of a site to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weldledger.operators.history import (
    COMPARED_COLUMNS,
    change_counts,
    consecutive,
    joint_states,
    joint_versions,
    keyed_rows,
)
from weldledger.operators.progress import rt_progress, weld_progress
from weldledger.plans.register import cleaned_joints
from weldledger.sources.catalogue import latest_snapshot, snapshot_order
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q
from weldledger.schema import TEXT_COLUMNS


def _states(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    rows = keyed_rows(read_table(spark, base_dir, "snapshots"), read_table(spark, base_dir, "weld_joints"))
    return joint_states(rows, **kw)


@job
def joint_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per workbook and joint it lists, with weight, welded flag and RT status."""
    st = _states(spark, base_dir)
    return st.select("site", "snapshot_id", "modified_at", "line_no", "joint_no", "weight", "welded", "rt_status")



@job
def newly_welded_between_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints welded in a workbook but not welded (or not listed) in the site's previous one."""
    pairs = consecutive(_states(spark, base_dir, facts=("weight", "welded")), "left").filter(F.col("seq") > 1)
    new = pairs.filter(F.col("welded") & ~F.coalesce(F.col("prev_welded"), F.lit(False)))
    return new.select("site", "snapshot_id", "previous_snapshot_id", "line_no", "joint_no", "weight")


@job
def welded_status_reversals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints welded in one workbook but shown not welded in the site's next one."""
    pairs = consecutive(_states(spark, base_dir, columns=("fw_report_no",), facts=("welded",)), "inner")
    rev = pairs.filter(F.col("prev_welded") & ~F.col("welded"))
    return rev.select("site", "snapshot_id", "previous_snapshot_id", "line_no", "joint_no", "fw_report_no")


@job
def rt_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many joints moved between each pair of RT statuses from one workbook to the next."""
    pairs = consecutive(_states(spark, base_dir, facts=("rt_status",)), "inner")
    return pairs.groupBy(
        "site",
        "snapshot_id",
        "previous_snapshot_id",
        F.col("prev_rt_status").alias("from_status"),
        F.col("rt_status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("joints"))


@job
def register_changes_between_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joints added, removed, edited and unchanged from each workbook to the site's next one."""
    catalogue = read_table(spark, base_dir, "snapshots")
    states = _states(spark, base_dir, columns=COMPARED_COLUMNS, facts=()).select(
        "site", "seq", "line_no", "joint_no", F.struct(*COMPARED_COLUMNS).alias("v")
    )
    counts = change_counts(states)
    order = snapshot_order(catalogue).filter(F.col("seq") > 1)
    out = order.join(counts, ["site", "seq"], "left")
    return out.select(
        "site",
        "snapshot_id",
        "previous_snapshot_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


@job
def first_welded_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every joint ever welded, the oldest workbook showing it welded."""
    states = _states(spark, base_dir, facts=())
    key = ["site", "line_no", "joint_no"]
    first = (
        states.filter("any_welded")
        .groupBy(*key)
        .agg(F.min(F.struct("seq", "snapshot_id", "modified_at")).alias("_f"))
        .select(*key, F.col("_f.seq").alias("_first_seq"), "_f.snapshot_id", "_f.modified_at")
    )
    listed = states.select(*key, "seq").join(first.select(*key, "_first_seq"), key)
    before = listed.groupBy(*key).agg(F.count_if(F.col("seq") < F.col("_first_seq")).alias("listed_before"))
    return first.join(before, key).select(
        *key, "snapshot_id", "modified_at", F.col("listed_before").cast("int").alias("listed_before")
    )


@job
def progress_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding progress of every site over time, with the gain since the previous workbook."""
    per_snapshot = weld_progress(cleaned_joints(spark, base_dir), ["snapshot_id"])
    order = snapshot_order(read_table(spark, base_dir, "snapshots")).select("snapshot_id", "site", "path", "modified_at")
    joined = per_snapshot.join(order, "snapshot_id")
    w = Window.partitionBy("site").orderBy(F.col("modified_at").asc(), F.col("path").desc())
    return joined.select(
        "site",
        "snapshot_id",
        "modified_at",
        F.row_number().over(w).cast("int").alias("seq"),
        "total_dia",
        "done_dia",
        "progress_pct",
        (F.col("done_dia") - F.lag("done_dia").over(w)).alias("done_dia_gain"),
    )


@job
def rt_progress_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radiography acceptance of every site over time, with the accepted diameter gained per workbook."""
    per_snapshot = rt_progress(cleaned_joints(spark, base_dir), ["snapshot_id"])
    order = snapshot_order(read_table(spark, base_dir, "snapshots")).select("snapshot_id", "site", "path", "modified_at")
    joined = per_snapshot.join(order, "snapshot_id")
    w = Window.partitionBy("site").orderBy(F.col("modified_at").asc(), F.col("path").desc())
    return joined.select(
        "site",
        "snapshot_id",
        "modified_at",
        F.row_number().over(w).cast("int").alias("seq"),
        "scope_joints",
        "scope_dia",
        "acc_dia",
        "acc_pct",
        (F.col("acc_dia") - F.lag("acc_dia").over(w)).alias("acc_dia_gain"),
    )


@job
def current_joint_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One up-to-date row per joint, merged workbook by workbook into a joint table."""
    from weldledger.session import run_dir
    from weldledger.sources.joint_table import merge_joint_table

    return merge_joint_table(
        read_table(spark, base_dir, "snapshots"),
        read_table(spark, base_dir, "weld_joints"),
        run_dir(spark, "joint_table"),
    )


@job
def joint_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every joint's register history, one row per unchanged stretch of workbooks.

    Stored, it takes the place of all past registers: ``restore_registers``
    gives any of them back.
    """
    versions = joint_versions(_states(spark, base_dir, columns=COMPARED_COLUMNS, facts=()))
    newest = latest_snapshot(read_table(spark, base_dir, "snapshots")).select("site", F.col("snapshot_id").alias("newest"))
    current = (F.col("to_snapshot_id") == F.col("newest")).alias("is_current")
    columns = ["site", "line_no", "joint_no", "from_snapshot_id", "to_snapshot_id", "snapshots"]
    return versions.join(newest, "site").select(*columns, current, *COMPARED_COLUMNS)


# ----------------------------------------------------------- reference SQL


_STATES = f"""ord AS (SELECT snapshot_id, site, modified_at,
    row_number() OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS seq,
    lag(snapshot_id) OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS previous_snapshot_id FROM snapshots),
ct AS ({_q.cleaned_text_select()}),
k AS (SELECT o.site, o.modified_at, o.seq, o.previous_snapshot_id, ct.* FROM ct JOIN ord o USING (snapshot_id)
      WHERE line_no IS NOT NULL AND line_no <> '' AND joint_no IS NOT NULL AND joint_no <> ''),
st AS (SELECT *, CAST({_q.weight()} AS DOUBLE) AS weight, {_q.present('fw_report_no')} AS welded,
         CASE WHEN {_q.in_scope()} THEN {_q.rt_status()} ELSE 'OUT' END AS rt_status,
         bool_or({_q.present('fw_report_no')}) OVER (PARTITION BY snapshot_id, line_no, joint_no) AS any_welded
       FROM k QUALIFY row_number() OVER (PARTITION BY snapshot_id, line_no, joint_no ORDER BY sheet_row) = 1),
pairs AS (SELECT n.*, p.welded AS prev_welded, p.rt_status AS prev_rt_status, p.seq AS prev_seq
          FROM st n LEFT JOIN st p ON p.site = n.site AND p.line_no = n.line_no AND p.joint_no = n.joint_no
            AND p.seq = n.seq - 1)"""

JOINT_STATUS_TIMELINE_SQL = f"""WITH {_STATES}
SELECT site, snapshot_id, modified_at, line_no, joint_no, weight, welded, rt_status FROM st"""

NEWLY_WELDED_BETWEEN_SNAPSHOTS_SQL = f"""WITH {_STATES}
SELECT site, snapshot_id, previous_snapshot_id, line_no, joint_no, weight FROM pairs
WHERE seq > 1 AND welded AND NOT coalesce(prev_welded, false)"""

WELDED_STATUS_REVERSALS_SQL = f"""WITH {_STATES}
SELECT site, snapshot_id, previous_snapshot_id, line_no, joint_no, fw_report_no FROM pairs
WHERE prev_seq IS NOT NULL AND prev_welded AND NOT welded"""

RT_STATUS_TRANSITIONS_SQL = f"""WITH {_STATES}
SELECT site, snapshot_id, previous_snapshot_id, prev_rt_status AS from_status, rt_status AS to_status, count(*) AS joints
FROM pairs WHERE prev_seq IS NOT NULL GROUP BY ALL"""

_COMPARED = [c for c in TEXT_COLUMNS if c not in ("sl_no", "line_no", "joint_no")]

REGISTER_CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""WITH {_STATES},
v AS (SELECT site, seq, line_no, joint_no, ({", ".join(_COMPARED)}) AS v FROM st),
j AS (SELECT coalesce(n.site, p.site) AS site, coalesce(n.seq, p.seq + 1) AS pair_seq, n.v AS nv, p.v AS pv,
        n.seq IS NOT NULL AS in_new, p.seq IS NOT NULL AS in_old
      FROM v n FULL JOIN v p ON p.site = n.site AND p.line_no = n.line_no AND p.joint_no = n.joint_no AND p.seq = n.seq - 1),
c AS (SELECT site, pair_seq, count(*) FILTER (WHERE in_new AND NOT in_old) AS added,
        count(*) FILTER (WHERE in_old AND NOT in_new) AS removed,
        count(*) FILTER (WHERE in_new AND in_old AND nv IS DISTINCT FROM pv) AS changed,
        count(*) FILTER (WHERE in_new AND in_old AND nv IS NOT DISTINCT FROM pv) AS unchanged FROM j GROUP BY ALL)
SELECT o.site, o.snapshot_id, o.previous_snapshot_id, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
  coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged
FROM ord o LEFT JOIN c ON c.site = o.site AND c.pair_seq = o.seq WHERE o.seq > 1"""

FIRST_WELDED_SNAPSHOT_SQL = f"""WITH {_STATES},
f AS (SELECT site, line_no, joint_no, min(seq) AS fs FROM st WHERE any_welded GROUP BY ALL)
SELECT f.site, f.line_no, f.joint_no, s.snapshot_id, s.modified_at,
  CAST((SELECT count(*) FROM st x WHERE x.site = f.site AND x.line_no = f.line_no AND x.joint_no = f.joint_no
        AND x.seq < f.fs) AS INT) AS listed_before
FROM f JOIN st s ON s.site = f.site AND s.line_no = f.line_no AND s.joint_no = f.joint_no AND s.seq = f.fs"""

PROGRESS_TREND_BY_SITE_SQL = f"""WITH {_q.cleaned_register_ctes()},
p AS ({_q.weld_progress_select('snapshot_id', 'reg')}),
j AS (SELECT s.site, p.snapshot_id, s.modified_at, s.path, p.total_dia, p.done_dia, p.progress_pct
      FROM p JOIN snapshots s USING (snapshot_id))
SELECT site, snapshot_id, modified_at,
  CAST(row_number() OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS INT) AS seq,
  total_dia, done_dia, progress_pct,
  done_dia - lag(done_dia) OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS done_dia_gain
FROM j"""

CURRENT_JOINT_STATE_MERGE_SQL = f"""WITH {_STATES},
s2 AS (SELECT st.*, sn.path FROM st JOIN snapshots sn USING (snapshot_id)),
newest AS (SELECT * FROM s2 QUALIFY row_number() OVER (PARTITION BY site, line_no, joint_no
             ORDER BY modified_at DESC, path) = 1),
oldest AS (SELECT site, line_no, joint_no, snapshot_id AS first_snapshot_id FROM s2
           QUALIFY row_number() OVER (PARTITION BY site, line_no, joint_no ORDER BY modified_at, path DESC) = 1)
SELECT n.site, n.line_no, n.joint_no, {", ".join("n." + c for c in TEXT_COLUMNS if c not in ("line_no", "joint_no"))},
  n.snapshot_id, o.first_snapshot_id
FROM newest n JOIN oldest o USING (site, line_no, joint_no)"""

RT_PROGRESS_TREND_BY_SITE_SQL = f"""WITH {_q.cleaned_register_ctes()},
p AS (SELECT snapshot_id, count(*) FILTER (WHERE {_q.in_scope()}) AS scope_joints,
        CAST(coalesce(sum(CASE WHEN {_q.in_scope()} THEN {_q.weight()} END), 0) AS DOUBLE) AS scope_dia,
        CAST(coalesce(sum(CASE WHEN {_q.in_scope()} AND {_q.rt_status()} = 'ACC' THEN {_q.weight()} END), 0) AS DOUBLE) AS acc_dia
      FROM reg GROUP BY snapshot_id),
j AS (SELECT s.site, p.*, s.modified_at, s.path, {_q.pct('p.acc_dia', 'p.scope_dia')} AS acc_pct
      FROM p JOIN snapshots s USING (snapshot_id))
SELECT site, snapshot_id, modified_at,
  CAST(row_number() OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS INT) AS seq,
  scope_joints, scope_dia, acc_dia, acc_pct,
  acc_dia - lag(acc_dia) OVER (PARTITION BY site ORDER BY modified_at, path DESC) AS acc_dia_gain
FROM j"""

JOINT_VERSION_HISTORY_SQL = f"""WITH {_STATES},
v AS (SELECT *, ({", ".join(_COMPARED)}) AS v FROM st),
m AS (SELECT *, lag(seq) OVER w IS DISTINCT FROM seq - 1 OR lag(v) OVER w IS DISTINCT FROM v AS starts
      FROM v WINDOW w AS (PARTITION BY site, line_no, joint_no ORDER BY seq)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY site, line_no, joint_no ORDER BY seq) AS version FROM m),
newest AS (SELECT site, max(seq) AS seq FROM ord GROUP BY site)
SELECT n.site, line_no, joint_no, min_by(snapshot_id, n.seq) AS from_snapshot_id, max_by(snapshot_id, n.seq) AS to_snapshot_id,
  count(*) AS snapshots, max(n.seq) = any_value(newest.seq) AS is_current, {", ".join(_COMPARED)}
FROM n JOIN newest USING (site) GROUP BY n.site, line_no, joint_no, version, {", ".join(_COMPARED)}"""
