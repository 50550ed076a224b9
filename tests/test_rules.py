"""Hand-computed cases for the cleaning, date, weight, flag and status rules.

All register values below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from weldledger.functions.cells import type_cells
from weldledger.functions.dates import normalize_date, normalize_dates
from weldledger.operators.clean import clean_register, clean_register_text
from weldledger.operators.facets import facet_values
from weldledger.operators.joints import in_rt_scope_expr, rt_status_expr, weight_expr, welded_expr
from weldledger.operators.progress import rt_breakdown, rt_progress, weld_progress
from weldledger.schema import REGISTER_COLUMNS, TEXT_COLUMNS
from weldledger.sources.exports import prune_empty_columns


def register(spark, rows: list[dict]):
    """A register table from dicts; missing cells are null."""
    data = []
    for i, r in enumerate(rows, start=1):
        data.append((r.get("row_id", i), r.get("snapshot_id", 1), r.get("sheet_row", i + 1), *[r.get(c) for c in TEXT_COLUMNS]))
    schema = "row_id bigint, snapshot_id bigint, sheet_row int, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_dates(spark):
    cases = {
        "2024-04-03 00:00:00": "03-04-2024",
        "03-04-2024": "04-03-2024",
        "25/04/2024": "25-04-2024",
        "5-JAN-2024": "05-01-2024",
        "5-JANUARY-2024": "05-01-2024",
        "31-02-2024": "31-02-2024",
        "ON HOLD": "ON",
        "2024.04.03": "03-04-2024",
        "20240403": "03-04-2024",
        "04/03/24": "03-04-2024",
        "29-02-2023": "29-02-2023",
        "29-02-2024": "29-02-2024",
        "NONE": "",
        "NAT": "",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    staged = {r["k"]: r["d"] for r in normalize_dates(df.withColumn("k", F.col("d")), ("d",)).collect()}
    single = {r["k"]: r["v"] for r in df.select(F.col("d").alias("k"), normalize_date(F.col("d")).alias("v")).collect()}
    for raw, want in cases.items():
        assert staged[raw] == want, raw
        assert single[raw] == want, raw
    assert staged[None] == ""


def test_clean_text(spark):
    # Made-up cells exercising tabs, no-break spaces and case mapping.
    df = register(spark, [{"area": " \tpipe rack "}, {"area": "nan"}, {"area": "NaT"}, {"area": "none"}, {"area": "straße"}, {}])
    got = [r["area"] for r in clean_register_text(df).orderBy("row_id").collect()]
    assert got == ["PIPE RACK", "", "", "NONE", "STRASSE", None]


HAND_REGISTER = [
    dict(inch_dia="2", fw_report_no="fw-1", xr_no="xr-1", r1_report_no="rt-1", r1_result="acc"),
    dict(inch_dia="4", fw_report_no="fw-2", xr_no="xr-2", r1_report_no="rt-2", r1_result="Repair", r2_result="REP", r3_result="ACC"),
    dict(inch_dia="6", fw_report_no="fw-3", xr_no="xr-3", r1_report_no="rt-3", r1_result="ACC", r2_result="REP"),
    dict(inch_dia="8", fw_report_no="fw-4", xr_no="xr-4", r1_report_no="rt-4", r1_result="REP", r2_result="REP"),
    dict(inch_dia="0.75", fw_report_no="fw-5", xr_no="xr-5", r1_result="report awaited"),
    dict(inch_dia="10", fw_report_no="none", xr_no="xr-6"),
    dict(inch_dia="1.5", fw_report_no="fw-7", xr_no="xr-7", r1_report_no="rt-7", r1_result="ACCEPTED"),
    dict(inch_dia="1/2", fw_report_no="-", xr_no="--", r1_result="ACCEPTED"),
    dict(inch_dia="3", fw_report_no="Nat", xr_no="7", r1_report_no="rt-9", r1_result="ACC"),
    dict(),
]


def test_hand_register_flags(spark):
    df = clean_register(register(spark, HAND_REGISTER))
    rows = df.select(
        "row_id",
        weight_expr().cast("double").alias("w"),
        welded_expr().alias("welded"),
        F.when(in_rt_scope_expr(), rt_status_expr()).alias("status"),
    ).orderBy("row_id").collect()
    assert [r["w"] for r in rows] == [2, 4, 6, 8, 0.75, 10, 1.5, 0, 3, 0]
    assert [r["welded"] for r in rows] == [True, True, True, True, True, False, True, True, False, False]
    assert [r["status"] for r in rows] == ["ACC", "ACC", "ACC", "REP", "REP", "PENDING", "OTHER", "PENDING", None, None]


def test_hand_register_reports(spark):
    df = clean_register(register(spark, HAND_REGISTER))
    p = weld_progress(df).first()
    assert (p.total_joints, p.done_joints, p.pending_joints) == (10, 7, 3)
    assert (p.total_dia, p.done_dia, p.pending_dia) == (35.25, 22.25, 13.0)
    assert (p.progress_pct, p.progress_deg) == (63, 226)
    b = {r.rt_status: (r.joints, r.dia) for r in rt_breakdown(df).collect()}
    assert b == {"ACC": (3, 12.0), "PENDING": (2, 10.0), "REP": (2, 8.75), "OTHER": (1, 1.5)}
    a = rt_progress(df).first()
    assert (a.scope_joints, a.scope_dia, a.acc_pct) == (8, 32.25, 37)


def test_truncated_percentage(spark):
    rows = [dict(inch_dia="1", fw_report_no="fw" if i < 29 else None) for i in range(100)]
    assert weld_progress(clean_register(register(spark, rows))).first().progress_pct == 28


def test_empty_register_reports_nothing_but_zero_scope_shares(spark):
    df = clean_register(register(spark, [dict(inch_dia="2")]))
    shares = {r.rt_status: (r.deg, r.start_deg, r.end_deg) for r in rt_breakdown(df, shares=True).collect()}
    assert shares["OTHER"] == (0.0, 0.0, 360.0)
    assert shares["ACC"] == (0.0, 0.0, 0.0)


def test_weights(spark):
    cases = {"4": 4, "12.0": 12, "-4": -4, ".5": 0.5, "1E3": 1000, "1/2": 0, '2"': 0, "2D": 0, "1,5": 0,
             "INF": 0, "NAN": 0, "1E12": 0, "999999999999": 999999999999, "0.1234567": 0.123457}
    df = spark.createDataFrame([(k,) for k in cases], "inch_dia string")
    got = {r["inch_dia"]: r["w"] for r in df.select("inch_dia", weight_expr().cast("double").alias("w")).collect()}
    assert got == cases


def test_cell_types(spark):
    cases = {
        "007": ("text", None, None), "1/2": ("text", None, None), "2D": ("text", None, None),
        "0": ("int", 0, None), "2.0": ("int", 2, None), "-007": ("int", -7, None), "12E3": ("int", 12000, None),
        "0.50": ("float", None, 0.5), "00": ("text", None, None), "1_000": ("text", None, None),
        "INF": ("text", None, None), "1234567890123456": ("text", None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: (r["kind"], r["int_value"], r["float_value"]) for r in type_cells(df, "v").collect()}
    assert got == cases


def test_facet_menu(spark):
    df = clean_register(register(spark, [{"area": a} for a in ["2", "10", "B", "B", "", None]]))
    got = [(r.value, r.rank) for r in facet_values(df, [("area", None)]).orderBy("rank").collect()]
    assert got == [("10", 1), ("2", 2), ("B", 3), ("nan", 4)]


def test_prune_empty_columns(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, "", "NONE"), (3, "nan", None)], "serial_no bigint, gone string, kept string"
    )
    out = prune_empty_columns(df)
    assert out.columns == ["serial_no", "kept"]
    assert [r.kept for r in out.orderBy("serial_no").collect()] == ["", "NONE", ""]


def test_register_columns_are_kept_in_order(spark):
    df = clean_register(register(spark, HAND_REGISTER))
    assert tuple(df.columns) == REGISTER_COLUMNS


def test_stamps_keep_times_that_the_session_time_zone_skips(spark):
    from weldledger.functions.times import LABEL_FORMAT, local_stamp

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2024-03-09 21:00:07', TIMESTAMP_NTZ'2024-01-01 18:30:00', NULL)) AS ts")
        got = [tuple(r) for r in times.select(local_stamp(times.ts), local_stamp(times.ts, LABEL_FORMAT)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [
        ("2024-03-10 02:30:07 AM", "10-Mar-2024 at 02:30 AM"),
        ("2024-01-02 12:00:00 AM", "02-Jan-2024 at 12:00 AM"),
        (None, None),
    ]


def test_search_log_keeps_blank_and_missing_names_apart(spark, tmp_path):
    from weldledger.sources.logs import append_search_log, read_search_log

    # Made-up log records.
    rows = [(1, "2024-01-01 12:00:00 AM", "", "a"), (2, "2024-01-01 12:00:00 AM", None, ' b, "c"\n'), (3, "2024-01-01 12:00:00 AM", " ", "")]
    records = spark.createDataFrame(rows, "event_id long, date_time string, user_name string, search_query string")
    append_search_log(records, str(tmp_path / "log"))
    assert {tuple(r) for r in read_search_log(spark, str(tmp_path / "log")).collect()} == {r[1:] for r in rows}


def test_drop_serial_columns(spark):
    from weldledger.operators.clean import drop_serial_columns

    df = spark.createDataFrame([(1, 2, 3, 4)], "`SL. NO.` int, ` sr no ` int, sl_no int, area int")
    assert drop_serial_columns(df).columns == ["area"]


def test_catalogue_from_files(spark, tmp_path):
    import os

    from weldledger.sources.catalogue import catalogue_from_files, latest_snapshot

    for site, names in {"p1": ["a.xlsx", "b.xlsx"], "p2": ["c.xlsx", "notes.txt"]}.items():
        os.makedirs(tmp_path / site)
        for i, n in enumerate(names):
            (tmp_path / site / n).write_bytes(b"x" * (i + 1))
            os.utime(tmp_path / site / n, (1_700_000_000 + i, 1_700_000_000 + i))
    cat = catalogue_from_files(spark, str(tmp_path)).withColumn("snapshot_id", F.lit(1))
    got = {r.site: r.path.rsplit("/", 1)[-1] for r in latest_snapshot(cat).collect()}
    assert got == {"p1": "b.xlsx", "p2": "c.xlsx"}


def test_stored_register_matches_direct_path(spark, sf0001, tmp_path):
    from weldledger.sources.catalogue import current_register, stored_current_register
    from weldledger.streaming.ingest import load_snapshots

    cat = spark.read.parquet(f"{sf0001}/snapshots.parquet")
    wj = spark.read.parquet(f"{sf0001}/weld_joints.parquet")
    load_snapshots(cat, wj, str(tmp_path), "b1")
    stored = stored_current_register(cat, spark.read.parquet(f"{tmp_path}/register")).select(*REGISTER_COLUMNS)
    direct = current_register(cat, wj).select(*REGISTER_COLUMNS)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_empty_search_is_refused(spark):
    import pytest

    from weldledger.plans.register import search

    df = clean_register(register(spark, [dict(area="PIPE RACK")]))
    with pytest.raises(ValueError):
        search(df, chain=[("area", None)])
    assert search(df, chain=[("area", "NOWHERE")]).count() == 0


def test_snapshot_labels(spark):
    import datetime as dt

    from weldledger.sources.catalogue import snapshot_label

    rows = [
        ("/r/Merged_Master_Data_EXCEL_05Jan2026_0930_PM.xlsx", dt.datetime(2024, 1, 1, 0, 0)),
        ("/r/Merged_Master_Data_EXCEL_05Jan2026.xlsx", dt.datetime(2024, 1, 1, 6, 0)),
        ("/r/site.xlsx", dt.datetime(2024, 1, 1, 19, 0)),
        ("/r/Copy of Merged_Master_Data_EXCEL_13Jul2024_0541_PM (3).xlsx", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz")
    got = [r.l for r in df.select(snapshot_label().alias("l")).collect()]
    assert got == ["05-Jan-2026 at 09:30 PM", "01-Jan-2024 at 11:30 AM", "02-Jan-2024 at 12:30 AM", "13-Jul-2024 at 05:41 PM (3)"]
