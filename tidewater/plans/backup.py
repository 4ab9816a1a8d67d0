"""Backup run: copies of patrons, the run log, status, alerts and the closing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import backup as ops
from tidewater.operators import ids, inventory
from tidewater.operators.changes import insert_rows, reset_table
from tidewater.operators.integrity import same_rows
from tidewater.operators.reports import metric_report, metric_rows
from tidewater.session import fresh_dir
from tidewater.sources.store import data_files, materialize, run_folder, store_and_reload
from tidewater.sources.tables import TABLES, read_table, table_path
from tidewater.sources.versions import commit_version, latest_version, read_latest

# Ends (exclusive, UTC) of the feed windows that make the two later patron states.
CUTOFFS = ("2024-07-01 00:00:00", "2025-01-01 00:00:00")
LOG_START = 1000


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


def backup_log(spark: SparkSession, dataset: str) -> DataFrame:
    """Backup runs as log rows, stored and read back."""
    return store_and_reload(ops.backup_log(_t(spark, dataset, "backup_runs")), fresh_dir(spark, "backup_log"))


BACKUP_LOG_SQL = """
SELECT run_id AS id, kind, status, CAST(ROUND(CAST(size_bytes AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS size_mb,
       started_at, finished_at, kind || ' backup ' || status AS description
FROM backup_runs
"""


LOG_SCHEMA = ("id long, kind string, status string, size_mb decimal(18,2), started_at timestamp, finished_at timestamp, "
              "description string")
# Runs of unknown start are taken to have lasted so long.
ASSUMED_MINUTES = 5


def refill_backup_log(spark: SparkSession, runs: DataFrame, root: str, assumed_minutes: int = ASSUMED_MINUTES) -> DataFrame:
    """Empty the backup log stored at ``root`` and fill it from runs that report only their end.

    Rows are numbered from 1 in order of their end, running ones last. Whatever the log held,
    the result is the same."""
    last = latest_version(spark, root)
    version = 0 if last is None else last + 1
    empty = reset_table(spark, root, LOG_SCHEMA, version)
    ends = runs.withColumns({"started_at": F.lit(None).cast("timestamp"), "_running": F.col("finished_at").isNull()})
    numbered = ids.assign_ids(ends, ["_running", "finished_at", "run_id", "kind", "status", "size_bytes"])
    rows = ops.backup_log(numbered.withColumn("run_id", F.col("id")), assumed_minutes)
    commit_version(insert_rows(empty, rows), root, version + 1)
    return read_latest(spark, root, LOG_SCHEMA)


def rebuild_backup_log(spark: SparkSession, dataset: str) -> DataFrame:
    """The backup log, reset and filled again from the ends of all runs."""
    return refill_backup_log(spark, _t(spark, dataset, "backup_runs"), fresh_dir(spark, "backup_log"))


REBUILD_BACKUP_LOG_SQL = """
SELECT row_number() OVER (ORDER BY finished_at ASC NULLS LAST, run_id NULLS FIRST, kind NULLS FIRST, status NULLS FIRST,
                                   size_bytes NULLS FIRST) AS id, kind, status,
       CAST(ROUND(CAST(size_bytes AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS size_mb,
       finished_at - INTERVAL 5 MINUTE AS started_at, finished_at, kind || ' backup ' || status AS description
FROM backup_runs
"""


def backup_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Backup log listing, newest first."""
    return ops.backup_history(ops.backup_log(_t(spark, dataset, "backup_runs")))


BACKUP_HISTORY_SQL = f"""
SELECT id, kind, status, size_mb, finished_at FROM ({BACKUP_LOG_SQL}) l ORDER BY finished_at DESC NULLS FIRST, id DESC
"""


def backup_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Runs, successes and failures per kind, stored and read back."""
    return store_and_reload(ops.backup_status(_t(spark, dataset, "backup_runs")), fresh_dir(spark, "backup_status"))


BACKUP_STATUS_SQL = """
SELECT kind, COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed
FROM backup_runs GROUP BY kind
"""


def backup_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """A warning per failed backup run."""
    return ops.backup_alerts(_t(spark, dataset, "backup_runs"))


BACKUP_ALERTS_SQL = """
SELECT run_id, 'WARNING: ' || kind || ' backup failed!' AS alert, finished_at AS at FROM backup_runs WHERE status = 'FAILED'
"""


def backup_size_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Daily successful backups and bytes per database and kind."""
    return ops.backup_size_trend(_t(spark, dataset, "backup_runs"))


BACKUP_SIZE_TREND_SQL = """
SELECT database_name, upper(trim(kind)) AS kind, CAST(timezone('UTC', started_at) AS DATE) AS day,
       COUNT(*) AS runs, CAST(SUM(size_bytes) AS BIGINT) AS bytes
FROM backup_runs WHERE status = 'SUCCESS' AND kind IS NOT NULL GROUP BY 1, 2, 3
"""


def assign_log_ids(spark: SparkSession, dataset: str, start: int = LOG_START) -> DataFrame:
    """Gapless log ids after ``start`` for backup runs in start-time order."""
    runs = _t(spark, dataset, "backup_runs").select("run_id", "started_at")
    return ids.assign_ids(runs, ["started_at", "run_id"], start, "log_id").select("run_id", "log_id")


ASSIGN_LOG_IDS_SQL = f"""
SELECT run_id, {LOG_START} + row_number() OVER (ORDER BY started_at, run_id) AS log_id FROM backup_runs
"""


# --- patron states and copies ----------------------------------------------------------

def patron_state(patrons: DataFrame, feed: DataFrame, before: str | None = None) -> DataFrame:
    """Patrons after the feed versions changed before ``before`` (UTC), or all of them."""
    if before is not None:
        feed = feed.filter(F.col("changed_at") < F.lit(f"{before}+00:00").cast("timestamp"))
    return ops.merge_latest(patrons, feed)


def patron_merge_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The current patrons table after the whole change feed, written as a new version."""
    merged = patron_state(_t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"))
    return store_and_reload(merged, fresh_dir(spark, "patrons_current"))


def _merge_sql(cutoff: str | None) -> str:
    window = f"WHERE changed_at < TIMESTAMPTZ '{cutoff}+00'" if cutoff else ""
    return f"""
SELECT COALESCE(p.customer_id, w.customer_id) AS customer_id,
       CASE WHEN w.customer_id IS NULL THEN p.store_id ELSE w.store_id END AS store_id,
       CASE WHEN w.customer_id IS NULL THEN p.first_name ELSE w.first_name END AS first_name,
       CASE WHEN w.customer_id IS NULL THEN p.last_name ELSE w.last_name END AS last_name,
       CASE WHEN w.customer_id IS NULL THEN p.email ELSE w.email END AS email,
       p.address_id, p.activebool, p.create_date,
       CASE WHEN w.customer_id IS NULL THEN p.active ELSE w.active END AS active,
       CASE WHEN w.customer_id IS NULL THEN p.last_update ELSE timezone('UTC', w.changed_at) END AS last_update
FROM patrons p
FULL JOIN (SELECT * FROM (SELECT DISTINCT ON (change_id) * FROM patron_changes) v {window}
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1) w
  ON p.customer_id = w.customer_id
WHERE NOT COALESCE(w.deleted, false)
"""


PATRON_MERGE_JOB_SQL = _merge_sql(None)


def write_copies(spark: SparkSession, patrons: DataFrame, feed: DataFrame, out: str) -> dict[str, str]:
    """Write the full copy of the first state, the two incremental copies and the
    differential copy; returns their locations by name."""
    out = out.rstrip("/")
    s0 = store_and_reload(patrons, f"{out}/states/s0")
    s1 = store_and_reload(patron_state(patrons, feed, CUTOFFS[0]), f"{out}/states/s1")
    s2 = store_and_reload(patron_state(patrons, feed, CUTOFFS[1]), f"{out}/states/s2")
    paths = {"full": f"{out}/full", "incremental_1": f"{out}/incremental_1", "incremental_2": f"{out}/incremental_2",
             "differential": f"{out}/differential"}
    materialize(s0, paths["full"])
    materialize(ops.backup_copy(s0, s1, "customer_id"), paths["incremental_1"])
    materialize(ops.backup_copy(s1, s2, "customer_id"), paths["incremental_2"])
    materialize(ops.backup_copy(s0, s2, "customer_id"), paths["differential"])
    return paths


COPY_KINDS = {"full": "FULL", "incremental_1": "INCREMENTAL", "incremental_2": "INCREMENTAL",
              "differential": "DIFFERENTIAL"}


def copy_runs(spark: SparkSession, paths: dict[str, str], start_id: int = 0) -> DataFrame:
    """Backup runs of the written copies with their real stored sizes, ready for the log."""
    out = None
    for i, (name, path) in enumerate(paths.items()):
        sized = data_files(spark, path).agg(F.sum("length").cast("bigint").alias("size_bytes")).select(
            F.lit(start_id + i + 1).cast("bigint").alias("run_id"), F.lit("patrons").alias("database_name"),
            F.lit(COPY_KINDS[name]).alias("kind"), F.lit("SUCCESS").alias("status"), "size_bytes",
            F.current_timestamp().alias("started_at"), F.current_timestamp().alias("finished_at"),
            F.lit("local").alias("host"), F.lit(None).cast("string").alias("message"))
        out = sized if out is None else out.unionByName(sized)
    return out


def table_backup(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the patrons backup copies and their run log; return the differential copy."""
    out = fresh_dir(spark, "patrons_backup")
    paths = write_copies(spark, _t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"), out)
    materialize(ops.backup_log(copy_runs(spark, paths)), f"{out}/backup_log")
    return spark.read.parquet(paths["differential"])


def _copy_sql(before: str, after: str) -> str:
    cols = "store_id, first_name, last_name, email, address_id, activebool, create_date, active, last_update"
    a_cols = ", ".join(f"a.{c}" for c in cols.split(", "))
    null_cols = ", ".join(f"NULL AS {c}" for c in cols.split(", "))
    return f"""
SELECT a.customer_id, 'UPSERT' AS change, {a_cols} FROM ({after}) a LEFT JOIN ({before}) b USING (customer_id)
WHERE b.customer_id IS NULL OR (a.{cols.replace(', ', ', a.')}) IS DISTINCT FROM (b.{cols.replace(', ', ', b.')})
UNION ALL
SELECT b.customer_id, 'DELETE', {null_cols} FROM ({before}) b ANTI JOIN ({after}) a USING (customer_id)
"""


TABLE_BACKUP_SQL = _copy_sql("SELECT * FROM patrons", _merge_sql(CUTOFFS[1]))


def backup_restore(spark: SparkSession, dataset: str) -> DataFrame:
    """Patrons rebuilt from the full copy and the incremental copies after it."""
    out = fresh_dir(spark, "patrons_backup")
    paths = write_copies(spark, _t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"), out)
    return restore(spark, paths)


def restore(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    table = spark.read.parquet(paths["full"])
    for name in ("incremental_1", "incremental_2"):
        table = ops.apply_copy(table, spark.read.parquet(paths[name]), "customer_id")
    return table


BACKUP_RESTORE_SQL = _merge_sql(CUTOFFS[1])


def _storage(spark: SparkSession, dataset: str) -> DataFrame:
    return inventory.storage_total(spark, [table_path(dataset, n) for n in TABLES])


def _inventory(spark: SparkSession, dataset: str) -> DataFrame:
    return inventory.table_inventory(spark, {n: (_t(spark, dataset, n), table_path(dataset, n)) for n in TABLES})


def backup_report_of(runs: DataFrame, storage: DataFrame) -> DataFrame:
    return metric_report([
        metric_rows(runs, [
            ("Total backups", F.count(F.lit(1))),
            ("Successful backups", F.count_if(F.col("status") == ops.SUCCESS)),
            ("Failed backups", F.count_if(F.col("status") == ops.FAILED)),
        ]),
        metric_rows(storage, [("Database size", F.first("total_size"))], order_base=3),
    ])


def backup_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Total, successful and failed runs and the stored size of the data set."""
    return backup_report_of(_t(spark, dataset, "backup_runs"), _storage(spark, dataset))


def run_backup_job(spark: SparkSession, dataset: str, out: str, run_id: str | None = None) -> DataFrame:
    """The whole backup run on ``dataset``, writing under ``out``; returns its report.

    Sizes the data set, writes the full, incremental and differential patrons copies,
    checks that restoring the full copy plus the incrementals (and the full copy plus
    the differential) gives the last state, logs the copy runs with their real sizes,
    and stores the run log, status per kind and failure alerts of ``backup_runs``.
    Each run writes to its own folder; a stopped run continues under its ``run_id``."""
    out = run_folder(out, run_id)
    store_and_reload(_inventory(spark, dataset), f"{out}/table_inventory")
    storage = store_and_reload(_storage(spark, dataset), f"{out}/storage_total")
    patrons, feed = _t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes")
    paths = write_copies(spark, patrons, feed, f"{out}/copies")
    last_state = spark.read.parquet(f"{out}/copies/states/s2")
    via_diff = ops.apply_copy(spark.read.parquet(paths["full"]), spark.read.parquet(paths["differential"]),
                              "customer_id")
    if not (same_rows(restore(spark, paths), last_state) and same_rows(via_diff, last_state)):
        raise AssertionError("restoring the written copies does not give back the last patrons state")
    runs = _t(spark, dataset, "backup_runs")
    log = ops.backup_log(runs)
    materialize(log, f"{out}/backup_log")
    materialize(ops.backup_log(copy_runs(spark, paths)), f"{out}/copy_log")
    materialize(ops.backup_history(log), f"{out}/backup_history")
    materialize(ops.backup_status(runs), f"{out}/backup_status")
    materialize(ops.backup_alerts(runs), f"{out}/backup_alerts")
    return backup_report_of(runs, storage)


def backup_report_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The whole backup run into a new output folder."""
    return run_backup_job(spark, dataset, fresh_dir(spark, "backup_run"))


def copy_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per written copy: kind, rows, upserts, deletes, stored bytes and size text."""
    from tidewater.functions.text import pretty_size

    out = None
    for name, path in paths.items():
        copy = spark.read.parquet(path)
        has_change = "change" in copy.columns
        counts = copy.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_if(F.col("change") == "UPSERT") if has_change else F.count(F.lit(1))).alias("upserts"),
            (F.count_if(F.col("change") == "DELETE") if has_change else F.lit(0).cast("bigint")).alias("deletes"))
        # One number per copy: the summed file lengths from the listing.
        stored = data_files(spark, path).agg(F.sum("length")).collect()[0][0] or 0
        row = counts.select(F.lit(name).alias("copy"), F.lit(COPY_KINDS[name]).alias("kind"), "rows", "upserts",
                            "deletes", F.lit(int(stored)).cast("bigint").alias("bytes"),
                            pretty_size(F.lit(int(stored)).cast("bigint")).alias("size"))
        out = row if out is None else out.unionByName(row)
    return out


def backup_chain_sizes(spark: SparkSession, dataset: str) -> DataFrame:
    """Rows, changes and stored size of each patrons backup copy."""
    out = fresh_dir(spark, "patrons_backup")
    paths = write_copies(spark, _t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"), out)
    return copy_sizes(spark, paths)


POINT_IN_TIME = "2025-07-01 00:00:00"


def restore_point_in_time(spark: SparkSession, dataset: str, as_of: str = POINT_IN_TIME) -> DataFrame:
    """Patrons as they stood at ``as_of`` (UTC): the snapshot with every feed version
    changed before that instant merged in."""
    return patron_state(_t(spark, dataset, "patrons"), _t(spark, dataset, "patron_changes"), as_of)


RESTORE_POINT_IN_TIME_SQL = _merge_sql(POINT_IN_TIME)


def backup_gap_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Per database and kind: successful runs and the longest stretch without one."""
    return ops.backup_gaps(_t(spark, dataset, "backup_runs"))


BACKUP_GAP_REPORT_SQL = """
WITH s AS (SELECT database_name, upper(trim(kind)) AS kind, finished_at, run_id FROM backup_runs
           WHERE status = 'SUCCESS' AND kind IS NOT NULL AND finished_at IS NOT NULL),
g AS (SELECT *, lag(finished_at) OVER (PARTITION BY database_name, kind ORDER BY finished_at, run_id % 1024) AS prev
      FROM s),
m AS (SELECT *, epoch(finished_at) - epoch(prev) AS gap_s,
             row_number() OVER (PARTITION BY database_name, kind
                                ORDER BY epoch(finished_at) - epoch(prev) DESC NULLS LAST, finished_at DESC) AS rk FROM g)
SELECT m.database_name, m.kind, c.n AS successful_runs, round(m.gap_s / 3600, 3) AS longest_gap_hours,
       m.prev AS gap_start, CASE WHEN m.prev IS NULL THEN NULL ELSE m.finished_at END AS gap_end
FROM m JOIN (SELECT database_name, kind, COUNT(*) AS n FROM s GROUP BY 1, 2) c USING (database_name, kind)
WHERE m.rk = 1
"""


def restore_plan(spark: SparkSession, dataset: str, until: str = POINT_IN_TIME) -> DataFrame:
    """The backup runs to restore, in order, to get each database back to ``until`` (UTC), stored with
    the list of databases that can't be."""
    runs, out = _t(spark, dataset, "backup_runs"), fresh_dir(spark, "restore_plan")
    plan = store_and_reload(ops.restore_plan(runs, F.lit(f"{until}+00:00").cast("timestamp")), f"{out}/plan")
    materialize(ops.not_restorable(runs, plan), f"{out}/not_restorable")
    return plan


RESTORE_PLAN_SQL = f"""
WITH r AS (SELECT *, upper(kind) AS k FROM backup_runs WHERE status = 'SUCCESS' AND finished_at <= TIMESTAMPTZ '{POINT_IN_TIME}+00'),
later AS (SELECT a.*, (SELECT COUNT(*) FROM r b WHERE b.database_name = a.database_name AND b.k = 'FULL'
                       AND (b.finished_at, b.run_id) > (a.finished_at, a.run_id)) AS fulls,
                 (SELECT COUNT(*) FROM r b WHERE b.database_name = a.database_name AND b.k IN ('FULL', 'DIFFERENTIAL')
                       AND (b.finished_at, b.run_id) > (a.finished_at, a.run_id)) AS bases FROM r a),
plan AS (SELECT * FROM later WHERE fulls = 0 AND (k = 'FULL' OR (k IN ('DIFFERENTIAL', 'INCREMENTAL') AND bases = 0)))
SELECT database_name, CAST(row_number() OVER (PARTITION BY database_name ORDER BY finished_at, run_id) AS INTEGER) AS step,
       run_id, k AS kind, finished_at, size_bytes
FROM plan WHERE database_name IN (SELECT database_name FROM r WHERE k = 'FULL')
"""
