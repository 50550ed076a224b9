"""Joint history across the successive workbooks of each site.

A joint is identified by site, cleaned line number and cleaned joint number.
When a workbook lists a joint on several rows, the row with the smallest
sheet row speaks for it.  That choice is an aggregate (``min`` of a struct
led by ``sheet_row``) with map-side partial aggregation, so a joint number
repeated on a third of all rows is still reduced in parallel.  After that
reduction each key has at most one row per workbook, and consecutive
workbooks are compared with ``lag`` / ``lead`` over a window per joint key,
whose groups hold at most the site's number of workbooks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weldledger.operators.clean import clean_register_text
from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.schema import REGISTER_COLUMNS, TEXT_COLUMNS
from weldledger.sources.catalogue import snapshot_order

JOINT_KEY: tuple[str, ...] = ("site", "line_no", "joint_no")

# Status of a listed joint that is not in radiography scope.
OUT_OF_SCOPE = "OUT"

# Text columns compared when deciding whether a joint was edited.
COMPARED_COLUMNS: tuple[str, ...] = tuple(c for c in TEXT_COLUMNS if c not in ("sl_no", "line_no", "joint_no"))


def _key_present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def keyed_rows(catalogue: DataFrame, joints: DataFrame) -> DataFrame:
    """Text-cleaned rows with a usable joint key, tagged with their snapshot's place in history.

    The order has one row per workbook and goes to every task.
    """
    order = snapshot_order(catalogue).select("snapshot_id", "site", "modified_at", "seq", "previous_snapshot_id")
    rows = clean_register_text(joints.select(*REGISTER_COLUMNS))
    rows = rows.filter(_key_present("line_no") & _key_present("joint_no"))
    return rows.join(F.broadcast(order), "snapshot_id")


FACTS = ("weight", "welded", "rt_status")


def _fact(name: str) -> Column:
    if name == "weight":
        return weight_expr().cast("double").alias("weight")
    if name == "welded":
        return welded_expr().alias("welded")
    return F.when(in_rt_scope_expr(), rt_status_expr()).otherwise(F.lit(OUT_OF_SCOPE)).alias("rt_status")


def joint_states(rows: DataFrame, columns: Sequence[str] = (), facts: Sequence[str] = FACTS) -> DataFrame:
    """One row per (snapshot, joint key): the given columns and facts of its speaking row.

    Facts are ``weight`` (double), ``welded`` and ``rt_status`` (or OUT).
    ``any_welded`` tells whether any row of the key is welded.  Only the
    requested values travel through the aggregate.
    """
    carried = [c for c in columns if c not in ("line_no", "joint_no")]
    speaking = F.min(F.struct(F.col("sheet_row"), *[F.col(c) for c in carried], *[_fact(f) for f in facts])).alias("_s")
    keys = ["site", "snapshot_id", "modified_at", "seq", "previous_snapshot_id", "line_no", "joint_no"]
    agg = rows.groupBy(*keys).agg(speaking, F.bool_or(welded_expr()).alias("any_welded"))
    return agg.select(*keys, "_s.*", "any_welded")


def _key_window():
    return Window.partitionBy("site", "line_no", "joint_no").orderBy("seq")


def consecutive(states: DataFrame, how: str = "inner") -> DataFrame:
    """Each snapshot's state of a key next to its state in the site's previous snapshot.

    Columns of the older side are prefixed ``prev_``.  ``how`` is ``inner``
    (keys listed in both) or ``left`` (every key of the newer snapshot, with
    null ``prev_`` columns when the previous snapshot does not list it).

    A ``lag`` over a window per joint key does this with one shuffle: after the
    per-snapshot reduction a key has at most one row per snapshot, so a window
    group holds at most the site's number of snapshots.
    """
    w = _key_window()
    prev_seq = F.lag("seq").over(w)
    listed_before = F.coalesce(prev_seq == F.col("seq") - 1, F.lit(False))
    carried = [c for c in states.columns if c not in ("site", "line_no", "joint_no")]
    paired = states.select(
        "*",
        listed_before.alias("_paired"),
        *[F.lag(c).over(w).alias("prev_" + c) for c in carried],
    )
    if how == "inner":
        paired = paired.filter("_paired")
    elif how != "left":
        raise ValueError(f"unsupported pairing {how!r}")
    older = [F.when(F.col("_paired"), F.col("prev_" + c)).alias("prev_" + c) for c in carried]
    return paired.select(*states.columns, *older)


def change_counts(states: DataFrame, compared: str = "v") -> DataFrame:
    """(site, seq, added, removed, changed, unchanged) for every snapshot position.

    A key's row at position s is added there when position s-1 does not list
    it, changed or unchanged otherwise; a key listed at s but not at s+1 is
    removed at s+1.  One window per joint key, then one aggregate.
    """
    w = _key_window()
    prev_seq, next_seq = F.lag("seq").over(w), F.lead("seq").over(w)
    paired = F.coalesce(prev_seq == F.col("seq") - 1, F.lit(False))
    same = F.lag(compared).over(w) == F.col(compared)
    events = states.select(
        "site",
        "seq",
        paired.alias("_paired"),
        F.coalesce(same, F.lit(False)).alias("_same"),
        (~F.coalesce(next_seq == F.col("seq") + 1, F.lit(False))).alias("_gone_next"),
    )
    here = events.groupBy("site", "seq").agg(
        F.count_if(~F.col("_paired")).alias("added"),
        F.count_if(F.col("_paired") & ~F.col("_same")).alias("changed"),
        F.count_if(F.col("_paired") & F.col("_same")).alias("unchanged"),
    )
    gone = events.filter("_gone_next").groupBy("site", (F.col("seq") + 1).alias("seq")).agg(
        F.count(F.lit(1)).alias("removed")
    )
    return here.join(gone, ["site", "seq"], "full")


def joint_versions(states: DataFrame, compared: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Fold every joint's equal states in consecutive snapshots into one row.

    ``states`` has one row per snapshot and joint key.  A version ends with a
    changed value or a snapshot that does not list the joint.  Adds to the key
    and ``compared``: ``from_seq`` and ``to_seq``, ``from_snapshot_id`` and
    ``to_snapshot_id``, and ``snapshots``, how many it spans.  The rows of a
    key are few, one per snapshot; versions form where the window left them.
    """
    w = _key_window()
    values = F.struct(*compared)
    same = (F.lag("seq").over(w) == F.col("seq") - 1) & (F.lag(values).over(w) == values)
    marked = states.select(*JOINT_KEY, "seq", "snapshot_id", values.alias("_v"), (~F.coalesce(same, F.lit(False))).cast("int").alias("_new"))
    numbered = marked.withColumn("_version", F.sum("_new").over(w))
    ends = F.struct("seq", "snapshot_id")
    runs = numbered.groupBy(*JOINT_KEY, "_version").agg(
        F.min(ends).alias("_from"), F.max(ends).alias("_to"), F.count("*").alias("snapshots"), F.any_value("_v").alias("_v")
    )
    return runs.select(
        *JOINT_KEY,
        F.col("_from.seq").alias("from_seq"),
        F.col("_to.seq").alias("to_seq"),
        F.col("_from.snapshot_id").alias("from_snapshot_id"),
        F.col("_to.snapshot_id").alias("to_snapshot_id"),
        "snapshots",
        "_v.*",
    )


def restore_registers(versions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The joints of every snapshot in ``catalogue``, from the versions alone: ``snapshot_id``, key and values.

    ``versions`` needs the snapshot ids of ``joint_versions``, not the places;
    filter the result by snapshot to see one past register.
    """
    order = snapshot_order(catalogue).select("site", "snapshot_id", F.col("seq").alias("_seq"))
    first = order.select("site", F.col("snapshot_id").alias("from_snapshot_id"), F.col("_seq").alias("_first"))
    left_out = {*JOINT_KEY, "from_seq", "to_seq", "from_snapshot_id", "to_snapshot_id", "snapshots", "is_current"}
    values = [c for c in versions.columns if c not in left_out]
    # A version spans as many places as snapshots, from its first one on.
    spans = F.sequence(F.col("_first"), (F.col("_first") + F.col("snapshots") - 1).cast("int"))
    spread = versions.join(first, ["site", "from_snapshot_id"]).withColumn("_seq", F.explode(spans))
    return spread.join(order, ["site", "_seq"]).select("snapshot_id", *JOINT_KEY, *values)
