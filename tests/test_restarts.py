"""Appends and merges can be stopped and re-run without loss or duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weldledger.plans.logs import append_feedback_events, append_search_events
from weldledger.sources import logs


def test_search_log_append_is_idempotent(spark, sf0001, tmp_path):
    log = str(tmp_path / "search")
    first = append_search_events(spark, sf0001, log).count()
    second = append_search_events(spark, sf0001, log).count()
    assert first == second > 0
    assert logs.read_search_log(spark, log).count() == first


def test_feedback_log_append_is_idempotent(spark, sf0001, tmp_path):
    log = str(tmp_path / "feedback")
    first = append_feedback_events(spark, sf0001, log)
    append_feedback_events(spark, sf0001, log)
    assert logs.feedback_log_index(spark, log).count() == first.count()
    lines = logs.read_feedback_log(spark, log)
    expected = first.select(F.explode(F.split("value", "\n")).alias("value"))
    assert lines.exceptAll(expected).count() == 0 and expected.exceptAll(lines).count() == 0


def test_uncommitted_batch_is_invisible(spark, tmp_path):
    log = str(tmp_path / "partial")
    logs.ensure_search_log(spark, log)
    records = spark.createDataFrame([(1, "d", "u", "q")], "event_id bigint, date_time string, user_name string, search_query string")
    # A batch whose records were written but whose index never was, as after a stop.
    records.select("date_time", "user_name", "search_query").write.options(**logs.CSV_WRITE_OPTIONS).csv(
        f"{log}/batches/batch=b0"
    )
    assert logs.read_search_log(spark, log).count() == 0
    logs.append_search_log(records, log)
    assert logs.read_search_log(spark, log).count() == 1


def test_two_streams_share_a_log(spark, tmp_path):
    import datetime as dt

    from weldledger.streaming.logs import start_feedback_log_stream

    schema = "feedback_id bigint, ts timestamp_ntz, user_name string, text string"
    log = str(tmp_path / "log")
    for n, first_id in enumerate((1, 100)):
        # Made-up submissions, one folder per stream.
        rows = [(first_id + i, dt.datetime(2024, 1, 1, 10, i), "ann", f"idea {first_id + i}") for i in range(3)]
        src = str(tmp_path / f"in{n}")
        spark.createDataFrame(rows, schema).write.parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        start_feedback_log_stream(stream, log, str(tmp_path / f"ck{n}")).awaitTermination()
    ids = sorted(r.feedback_id for r in logs.feedback_log_index(spark, log).collect())
    assert ids == [1, 2, 3, 100, 101, 102]
