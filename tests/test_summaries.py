"""The stored progress summary equals a full run, however its rows arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.reference import assert_same_rows
from weldledger.operators.clean import clean_register_text
from weldledger.operators.progress import weld_progress
from weldledger.plans import logs
from weldledger.streaming import summary


def test_summary_equals_a_full_run_after_stops_and_folds(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(summary, "FOLD", 2)
    rows = spark.read.parquet(f"{odd}/weld_joints.parquet")
    landing, table = str(tmp_path / "landing"), str(tmp_path / "summary")
    assert summary.read_progress_summary(spark, table).count() == 0
    piece = F.pmod(F.xxhash64("row_id"), F.lit(3))
    for i in range(3):
        rows.where(piece == i).write.mode("append").parquet(landing)
        summary.start_progress_summary(spark.readStream.schema(rows.schema).parquet(landing), table).awaitTermination()
    found = summary.read_progress_summary(spark, table)
    assert [f.split("/")[-2] for f in found.inputFiles() if "/folded/" in f]
    assert_same_rows(found, logs.PROGRESS_SUMMARY_SQL, odd)

    # A table whose write never finished, as after a stop, is not read; the batch that runs again replaces it.
    summary.line_sums(rows).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/added/{3:012d}")
    assert_same_rows(summary.read_progress_summary(spark, table), logs.PROGRESS_SUMMARY_SQL, odd)

    whole = weld_progress(clean_register_text(rows), ["snapshot_id"])
    stored = summary.welding_progress_from_summary(spark, table)
    assert whole.exceptAll(stored).count() == 0 and stored.exceptAll(whole).count() == 0
