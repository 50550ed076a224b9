"""Keeping the search log and the suggestions log up to date from event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from weldledger.functions.times import ntz_to_instant
from weldledger.operators.activity import log_records
from weldledger.sources import logs

# Events arrive at most two days after they happen; keep de-duplication state
# a day longer than that.
DEDUPE_HORIZON = "3 days"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_search_log_stream(
    events: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each request's search-log record exactly once.

    Repeated deliveries are dropped with ``dropDuplicatesWithinWatermark`` on
    event_id, whose state is kept for the event-time horizon only.
    """
    spark = events.sparkSession
    logs.ensure_search_log(spark, log_dir)
    timed = events.withColumn("_event_time", ntz_to_instant(F.col("ts")))
    unique = timed.withWatermark("_event_time", DEDUPE_HORIZON).dropDuplicatesWithinWatermark(["event_id"])
    records = log_records(unique)

    def write(batch: DataFrame, epoch: int) -> None:
        # Two writes read the batch; without this, its stateful steps would run twice.
        batch.persist()
        try:
            logs.write_search_batch(batch, log_dir, logs.epoch_batch_id(epoch, checkpoint))
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_feedback_log_stream(
    feedback: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each non-blank feedback submission's record exactly once."""
    records = logs.feedback_records(feedback)

    def write(batch: DataFrame, epoch: int) -> None:
        logs.write_feedback_batch(batch, log_dir, logs.epoch_batch_id(epoch, checkpoint))

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
