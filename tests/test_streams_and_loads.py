"""Stream rules and load rejections on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from weldledger.plans.catalogue import store_current_register
from weldledger.schema import TEXT_COLUMNS
from weldledger.streaming.hourly import read_hourly_counts, start_hourly_counts
from weldledger.streaming.ingest import load_snapshots, read_register_table

EVENTS = (
    "event_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, user_name string, session_id string, "
    "snapshot_id bigint, page string, question string, filters array<struct<column:string,value:string>>"
)


def test_hourly_counts_drop_late_events_and_copies(spark, tmp_path):
    h = dt.datetime(2024, 3, 1, 10, 0)
    rows = [
        (1, h + dt.timedelta(minutes=5), h + dt.timedelta(minutes=6), "QC Desk", "s", 1, "search", None, []),
        (1, h + dt.timedelta(minutes=5), h + dt.timedelta(minutes=6), "QC Desk", "s", 1, "search", None, []),
        (2, h + dt.timedelta(minutes=50), h + dt.timedelta(hours=71), " qc desk", "s", 1, "search", None, []),
        (3, h + dt.timedelta(minutes=55), h + dt.timedelta(hours=73), "Ann", "s", 1, "search", None, []),
        (4, h + dt.timedelta(minutes=59), h + dt.timedelta(hours=1), "Ann", "s", 1, "progress", None, []),
    ]
    src = str(tmp_path / "events")
    spark.createDataFrame(rows, EVENTS).write.parquet(src)
    stream = spark.readStream.schema(EVENTS).parquet(src)
    start_hourly_counts(stream, str(tmp_path / "counts"), str(tmp_path / "ck")).awaitTermination()
    got = {(r.window_start, r.page): (r.requests, r.users) for r in read_hourly_counts(spark, str(tmp_path / "counts")).collect()}
    assert got == {(h, "search"): (2, 1), (h, "progress"): (1, 1)}


def _catalogue(spark):
    return spark.createDataFrame(
        [
            (1, "A", "/r/a/old.xlsx", dt.datetime(2024, 1, 1), 1, ["Master_Data"], []),
            (2, "A", "/r/a/new.xlsx", dt.datetime(2024, 2, 1), 1, ["Cover"], []),
            (3, "B", "/r/b/only.xlsx", dt.datetime(2024, 2, 1), 1, ["Master_Data"], []),
        ],
        "snapshot_id bigint, site string, path string, modified_at timestamp_ntz, size_bytes bigint, "
        "sheet_names array<string>, headers array<string>",
    )


def _joints(spark):
    cols = ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    rows = [((s << 20) + 2, s, 2, *(["x"] * len(TEXT_COLUMNS))) for s in (1, 2, 3)]
    return spark.createDataFrame(rows, f"row_id bigint, snapshot_id bigint, sheet_row int, {cols}")


def test_newest_workbook_without_register_sheet_rejects_site(spark, tmp_path):
    rows = store_current_register(_catalogue(spark), _joints(spark), str(tmp_path))
    assert [r.site for r in rows.select("site").distinct().collect()] == ["B"]
    rejected = spark.read.parquet(f"{tmp_path}/_rejected").collect()
    assert [(r.site, r.snapshot_id) for r in rejected] == [("A", 2)]


def test_ingest_skips_rejected_and_loaded_snapshots(spark, tmp_path):
    cat, joints = _catalogue(spark), _joints(spark)
    load_snapshots(cat, joints, str(tmp_path), "b1")
    load_snapshots(cat, joints, str(tmp_path), "b2")
    got = sorted(r.snapshot_id for r in read_register_table(spark, str(tmp_path)).collect())
    assert got == [1, 3]
    rejected = spark.read.parquet(f"{tmp_path}/_rejected").select("snapshot_id").distinct().collect()
    assert [r.snapshot_id for r in rejected] == [2]
