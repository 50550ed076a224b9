"""Jobs that append to and read back the search log and the suggestions log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weldledger.operators.activity import search_log_records
from weldledger.session import run_dir
from weldledger.sources import logs
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q
from weldledger.plans.activity import SEARCH_LOG_RECORDS_SQL
from weldledger.schema import RT_STATUSES


@job
def append_search_events(spark: SparkSession, base_dir: str, log_dir: str) -> DataFrame:
    """Append the records of every request not yet in the search log at ``log_dir``."""
    logs.append_search_log(search_log_records(read_table(spark, base_dir, "search_events")), log_dir)
    return logs.search_log_index(spark, log_dir)


@job
def search_log_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append a batch of requests to a new search log and return its records with event ids."""
    return append_search_events(spark, base_dir, run_dir(spark, "search_log"))


@job
def append_feedback_events(spark: SparkSession, base_dir: str, log_dir: str) -> DataFrame:
    """Append every non-blank feedback submission not yet in the suggestions log at ``log_dir``."""
    logs.append_feedback_log(logs.feedback_records(read_table(spark, base_dir, "feedback_events")), log_dir)
    return logs.feedback_log_index(spark, log_dir)


@job
def feedback_log_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append feedback submissions to a new suggestions log and return its records."""
    return append_feedback_events(spark, base_dir, run_dir(spark, "feedback_log"))


# ----------------------------------------------------------- reference SQL


# The log holds exactly one record per logged request.
SEARCH_LOG_BATCH_SQL = SEARCH_LOG_RECORDS_SQL

# Read back, the log's rows are the records without their event ids.
SEARCH_LOG_READ_SQL = f"SELECT date_time, user_name, search_query FROM ({SEARCH_LOG_RECORDS_SQL})"

FEEDBACK_LOG_BATCH_SQL = f"""SELECT feedback_id,
  '[' || strftime({_q.local('ts')}, '%Y-%m-%d %I:%M:%S %p') || '] ' || {_q.strip('user_name')} || ': ' || {_q.strip('text')} AS value
FROM feedback_events WHERE {_q.strip('text')} <> ''"""

# Read back as lines, each record splits at its inner newlines.
FEEDBACK_LOG_READ_SQL = f"SELECT unnest(string_split(value, chr(10))) AS value FROM ({FEEDBACK_LOG_BATCH_SQL})"

SEARCH_EVENTS_HOURLY_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_id) * FROM search_events
  WHERE date_diff('microsecond', ts, arrived_at) <= 72 * 3600000000)
SELECT date_trunc('hour', ts) AS window_start, page, count(*) AS requests,
  count(DISTINCT upper({_q.strip('user_name')})) AS users FROM e GROUP BY ALL"""

INGEST_REGISTER_SNAPSHOTS_SQL = f"""WITH {_q.cleaned_register_ctes()}
SELECT s.site, reg.* FROM reg JOIN snapshots s USING (snapshot_id) WHERE list_contains(s.sheet_names, 'Master_Data')"""

PROGRESS_SUMMARY_SQL = f"""WITH reg AS ({_q.cleaned_text_select()}),
r AS (SELECT snapshot_id, line_no, {_q.weight()} AS w, {_q.present('fw_report_no')} AS welded,
        CASE WHEN {_q.in_scope()} THEN {_q.rt_status()} ELSE '' END AS status FROM reg)
SELECT snapshot_id, line_no, count(*) AS total_joints, count(*) FILTER (WHERE welded) AS done_joints,
  CAST(sum(w) AS DOUBLE) AS total_dia, CAST(coalesce(sum(w) FILTER (WHERE welded), 0) AS DOUBLE) AS done_dia,
  {", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {s.lower()}_joints, CAST(coalesce(sum(w) FILTER (WHERE status = '{s}'), 0) AS DOUBLE) AS {s.lower()}_dia" for s in RT_STATUSES)}
FROM r GROUP BY snapshot_id, line_no"""
