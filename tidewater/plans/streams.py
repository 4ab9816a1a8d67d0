"""Streaming jobs run over a data set's tables until their input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.backup import BACKUP_ALERTS_SQL, PATRON_MERGE_JOB_SQL
from tidewater.plans.security import CHECK_ACCESS_SQL, _effective
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming import jobs
from tidewater.sources.versions import read_latest


def _run_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def backup_alert_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Warnings for failed backup runs, appended as the run log streams in."""
    sink, ck = _run_dirs(spark, "backup_alert_stream")
    jobs.backup_alert_stream(spark, table_path(dataset, "backup_runs"), sink, ck)
    return spark.read.parquet(sink)


BACKUP_ALERT_STREAM_SQL = BACKUP_ALERTS_SQL


def denied_access_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Each denied statement of the streamed access log, once."""
    sink, ck = _run_dirs(spark, "denied_access_stream")
    effective = _effective(spark, read_table(spark, dataset, "staff"))
    jobs.denied_access_stream(spark, table_path(dataset, "access_log"), effective, sink, ck)
    return spark.read.parquet(sink)


DENIED_ACCESS_STREAM_SQL = f"""
SELECT event_id, username, table_name, action FROM ({CHECK_ACCESS_SQL}) c WHERE NOT allowed
"""


def access_hotspot_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Running per-table statement and scan counts of the streamed access log."""
    result, ck = _run_dirs(spark, "access_hotspot_stream")
    jobs.access_hotspot_stream(spark, table_path(dataset, "access_log"), result, ck)
    return read_latest(spark, result).select("table_name", "events", "full_scans", "keyed_scans")


ACCESS_HOTSPOT_STREAM_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM access_log)
SELECT lower(table_name) AS table_name, COUNT(*) AS events, COUNT(*) FILTER (WHERE full_scan) AS full_scans,
       COUNT(*) FILTER (WHERE NOT full_scan) AS keyed_scans
FROM e GROUP BY 1
"""


def hourly_access_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Distinct statements per table and UTC hour of the streamed access log; hours past
    the lateness bound are also appended, once each, to a sink of final hours."""
    result, ck = _run_dirs(spark, "hourly_access_stream")
    jobs.hourly_access_stream(spark, table_path(dataset, "access_log"), result, ck, closed_sink=f"{result}_closed")
    return read_latest(spark, result).select("table_name", "hour", "events")


HOURLY_ACCESS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM access_log)
SELECT lower(table_name) AS table_name, timezone('UTC', date_trunc('hour', timezone('UTC', logged_at))) AS hour,
       COUNT(*) AS events
FROM e GROUP BY 1, 2
"""


def patron_merge_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """The current patrons table kept up to date from the streamed change feed."""
    result, ck = _run_dirs(spark, "patron_merge_stream")
    jobs.patron_merge_stream(spark, table_path(dataset, "patron_changes"), read_table(spark, dataset, "patrons"),
                             result, ck)
    return jobs.current_patrons(spark, result)


PATRON_MERGE_STREAM_SQL = PATRON_MERGE_JOB_SQL


def run_audit_stream(spark: SparkSession, dataset: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming audit of the patron change feed of ``dataset`` into ``sink``;
    rerunning with the same checkpoint resumes where the last run stopped."""
    jobs.audit_stream(spark, table_path(dataset, "patron_changes"), read_table(spark, dataset, "patrons"),
                      sink, checkpoint, max_files_per_trigger)
    return spark.read.parquet(sink)


def audit_stream_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The streaming audit log of the patron change feed, in a new sink."""
    sink, ck = _run_dirs(spark, "audit_stream")
    return run_audit_stream(spark, dataset, sink, ck)


_IMAGE = "json_object('customer_id', customer_id, 'store_id', store_id, 'first_name', first_name, " \
         "'last_name', last_name, 'email', email, 'active', active)"

AUDIT_STREAM_JOB_SQL = f"""
WITH v AS (SELECT DISTINCT ON (change_id) * FROM patron_changes),
s AS (SELECT *, max(seq) OVER (PARTITION BY customer_id ORDER BY ingested_at, change_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM v),
h AS (
    SELECT customer_id, NULL::BIGINT AS change_id, 0 AS src, NULL::TIMESTAMPTZ AS ingested_at, false AS deleted,
           NULL AS actor, NULL::TIMESTAMPTZ AS changed_at, {_IMAGE} AS img FROM patrons
    UNION ALL
    SELECT customer_id, change_id, 1, ingested_at, deleted, actor, changed_at, {_IMAGE} FROM s
    WHERE prior_max IS NULL OR seq >= prior_max),
p AS (
    SELECT *, lag(img) OVER w AS prev_img, lag(deleted) OVER w AS prev_deleted, lag(src) OVER w AS prev_src FROM h
    WINDOW w AS (PARTITION BY customer_id ORDER BY src, ingested_at, change_id))
SELECT change_id AS id, 'patrons' AS table_name,
       CASE WHEN NOT deleted AND prev_src IS NOT NULL AND NOT prev_deleted THEN 'UPDATE'
            WHEN NOT deleted THEN 'INSERT' ELSE 'DELETE' END AS operation,
       actor,
       CASE WHEN prev_src IS NOT NULL AND NOT prev_deleted THEN prev_img END::VARCHAR AS old_value,
       CASE WHEN NOT deleted THEN img END::VARCHAR AS new_value,
       changed_at
FROM p WHERE src = 1 AND NOT (deleted AND (prev_src IS NULL OR prev_deleted))
UNION ALL
SELECT change_id, 'patrons', 'STALE', actor, NULL, {_IMAGE}::VARCHAR, changed_at FROM s WHERE seq < prior_max
"""


def run_patron_merge(spark: SparkSession, dataset: str, out: str) -> DataFrame:
    """Keep ``out``/patrons current from the change feed of ``dataset``; rerunning with
    the same ``out`` resumes from its checkpoint. Returns the live patrons."""
    result, ck = f"{out.rstrip('/')}/patrons", f"{out.rstrip('/')}/checkpoint"
    jobs.patron_merge_stream(spark, table_path(dataset, "patron_changes"), read_table(spark, dataset, "patrons"),
                             result, ck)
    return jobs.current_patrons(spark, result)


def access_burst_alerts_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Hours in which a user ran far more statements than usual, alerted once each hour
    is final; the usual volume comes from the access log history."""
    sink, ck = _run_dirs(spark, "access_burst_stream")
    usual = jobs.usual_hourly_volume(read_table(spark, dataset, "access_log"))
    jobs.access_burst_stream(spark, table_path(dataset, "access_log"), usual, sink, ck)
    return spark.read.parquet(sink)
