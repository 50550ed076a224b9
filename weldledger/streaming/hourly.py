"""Requests per hour and page from the event stream, with bounded lateness.

Events that arrive more than ``LATENESS_HOURS`` after they happened are not
counted.  Two steps keep state: the first drops repeated deliveries, with one
row for each event, and the second counts, with one number for each hour, page
and user.  No state row grows with the number of events, and the watermark
evicts both once no accepted event can reach them any more.  The query runs in
update mode and each epoch writes the counts it changed; reading takes the
latest of each and adds up the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from weldledger.functions.text import normalize_user
from weldledger.functions.times import epoch_micros, instant_to_ntz, ntz_to_instant

LATENESS_HOURS = 72
WINDOW = "1 hour"


def hourly_counts(events: DataFrame) -> DataFrame:
    """Streaming (window_start, page, user, requests): requests of each user per hour and page."""
    late = (epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("ts"))) > LATENESS_HOURS * 3_600_000_000
    accepted = events.filter(~F.coalesce(late, F.lit(False)))
    keyed = accepted.select(
        ntz_to_instant(F.col("ts")).alias("t"), "page", "event_id", normalize_user(F.col("user_name")).alias("user")
    ).withWatermark("t", f"{LATENESS_HOURS + 1} hours")
    once = keyed.dropDuplicatesWithinWatermark(["event_id"])
    agg = once.groupBy(F.window("t", WINDOW).alias("w"), "page", "user").agg(F.count("event_id").alias("requests"))
    return agg.select(instant_to_ntz(F.col("w.start")).alias("window_start"), "page", "user", "requests")


def start_hourly_counts(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = hourly_counts(events)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch:012d}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every (hour, page) window written so far."""
    try:
        versions = spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], "window_start timestamp_ntz, page string, requests bigint, users bigint")
    latest = versions.groupBy("window_start", "page", "user").agg(F.max_by("requests", "epoch").alias("requests"))
    return latest.groupBy("window_start", "page").agg(F.sum("requests").alias("requests"), F.count("user").alias("users"))
