"""The search log (CSV) and the suggestions log (plain text).

Both logs are folders that only ever grow, written by batch jobs or streams:

* ``header/`` -- the CSV header line, written once when the search log is created;
* ``batches/batch=<id>/`` -- the records appended by one batch, in file parts;
* ``_index/batch=<id>/`` -- the ids of the records of that batch (event_id or
  feedback_id) with the records themselves.  Writing the index is the commit of
  a batch: readers only read batches that have an index, and appends skip ids
  already indexed, so every id is logged at most once even when a job stops
  between the two writes and is run again.

A stream uses its epoch number as the batch id and overwrites that batch's
folders when an epoch is replayed after a restart, so replays add nothing.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weldledger.functions.text import strip_ws
from weldledger.functions.times import local_stamp

# The search log's header and the matching column names.
SEARCH_LOG_HEADER = ("Date & Time", "User Name", "Search Query")
SEARCH_LOG_COLUMNS = ("date_time", "user_name", "search_query")
SEARCH_LOG_SCHEMA = "date_time string, user_name string, search_query string"

# Options that keep CSV cells exactly as written: quote only fields holding a
# comma, quote or line break, double inner quotes, trim nothing.  An empty cell
# is written as "" to tell it from a missing one.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def new_batch_id() -> str:
    """A batch id that sorts by creation time and never repeats."""
    return time.strftime("b%Y%m%d%H%M%S", time.gmtime()) + uuid.uuid4().hex[:10]


def epoch_batch_id(epoch: int, stream: str = "") -> str:
    """Batch id of a stream epoch: stable when the stream restarts from its
    checkpoint, distinct between streams writing to the same log."""
    token = hashlib.sha1(stream.encode("utf-8")).hexdigest()[:10] if stream else "0"
    return f"s{token}e{epoch:012d}"


def _read_index(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{log_dir}/_index")
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch string")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


# ---------------------------------------------------------------- search log


def ensure_search_log(spark: SparkSession, log_dir: str) -> None:
    """Create the search log with its header when it does not exist yet."""
    if not _exists(spark, f"{log_dir}/header"):
        header = spark.createDataFrame([SEARCH_LOG_HEADER], SEARCH_LOG_SCHEMA).coalesce(1)
        header.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{log_dir}/header")


def write_search_batch(records: DataFrame, log_dir: str, batch: str) -> None:
    """Write one batch of (event_id, date_time, user_name, search_query) records and commit it."""
    records.select(*SEARCH_LOG_COLUMNS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{log_dir}/batches/batch={batch}"
    )
    records.select("event_id", *SEARCH_LOG_COLUMNS).write.mode("overwrite").parquet(f"{log_dir}/_index/batch={batch}")


def append_search_log(records: DataFrame, log_dir: str) -> str:
    """Append the records whose event_id is not logged yet; returns the batch id."""
    spark = records.sparkSession
    ensure_search_log(spark, log_dir)
    index = _read_index(spark, log_dir, "event_id bigint, date_time string, user_name string, search_query string")
    new = records.join(index.select("event_id"), "event_id", "left_anti")
    batch = new_batch_id()
    write_search_batch(new, log_dir, batch)
    return batch


def search_log_index(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every committed record with the event_id it came from."""
    index = _read_index(spark, log_dir, "event_id bigint, date_time string, user_name string, search_query string")
    return index.select("event_id", *SEARCH_LOG_COLUMNS)


def read_search_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The whole search log as written; a missing log is an empty result."""
    committed = _read_index(spark, log_dir, "event_id bigint").select("batch").distinct()
    try:
        rows = (
            spark.read.schema(SEARCH_LOG_SCHEMA)
            .options(**CSV_READ_OPTIONS)
            .option("basePath", f"{log_dir}/batches")
            .csv(f"{log_dir}/batches")
        )
    except AnalysisException:
        return spark.createDataFrame([], SEARCH_LOG_SCHEMA)
    return rows.join(committed, "batch", "left_semi").select(*SEARCH_LOG_COLUMNS)


# ------------------------------------------------------------- feedback log


def feedback_records(feedback: DataFrame) -> DataFrame:
    """(feedback_id, value): '[local time] user: text' for every non-blank submission."""
    text = strip_ws(F.col("text"))
    kept = feedback.filter(F.coalesce(text != "", F.lit(False)))
    value = F.concat(
        F.lit("["), local_stamp(F.col("ts")), F.lit("] "), strip_ws(F.col("user_name")), F.lit(": "), text
    )
    return kept.select("feedback_id", value.alias("value"))


def write_feedback_batch(records: DataFrame, log_dir: str, batch: str) -> None:
    records.select("value").write.mode("overwrite").option("lineSep", "\n").text(f"{log_dir}/batches/batch={batch}")
    records.select("feedback_id", "value").write.mode("overwrite").parquet(f"{log_dir}/_index/batch={batch}")


def append_feedback_log(records: DataFrame, log_dir: str) -> str:
    """Append the records whose feedback_id is not logged yet; returns the batch id."""
    spark = records.sparkSession
    index = _read_index(spark, log_dir, "feedback_id bigint, value string")
    new = records.join(index.select("feedback_id"), "feedback_id", "left_anti")
    batch = new_batch_id()
    write_feedback_batch(new, log_dir, batch)
    return batch


def feedback_log_index(spark: SparkSession, log_dir: str) -> DataFrame:
    return _read_index(spark, log_dir, "feedback_id bigint, value string").select("feedback_id", "value")


def read_feedback_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every line of the suggestions log, unparsed; a missing log is an empty result."""
    committed = _read_index(spark, log_dir, "feedback_id bigint").select("batch").distinct()
    try:
        lines = spark.read.option("lineSep", "\n").option("basePath", f"{log_dir}/batches").text(f"{log_dir}/batches")
    except AnalysisException:
        return spark.createDataFrame([], "value string")
    return lines.join(committed, "batch", "left_semi").select("value")
