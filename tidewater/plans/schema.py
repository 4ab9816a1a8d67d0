"""Schema-versioning run: column catalog, object census, change log, snapshot, report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import second_field
from tidewater.operators import catalog, ids
from tidewater.operators.changes import upgrade_columns
from tidewater.operators.reports import metric_report, metric_rows
from tidewater.session import fresh_dir
from tidewater.sources.inline import inline_frame
from tidewater.sources.store import append_once, data_files, materialize, path_exists, read_log
from tidewater.sources.tables import TABLES, read_table, table_path
from tidewater.sources.versions import commit_version, latest_version, read_latest

RUN_CLOCK = dt.datetime(2026, 1, 1, 0, 0, 0)
RUN_ACTOR = "tidewater"
TEST_COLUMN = ("products", "test_note", "string")
NEW_TABLE = "patrons_protected"
TWELVE = ", ".join(f"'{n}'" for n in TABLES)


def _paths(dataset: str) -> dict[str, str]:
    return {n: table_path(dataset, n) for n in TABLES}


def column_catalog(spark: SparkSession, dataset: str) -> DataFrame:
    """Every column of the twelve tables as stored: table, column, position, type."""
    return catalog.column_catalog(spark, _paths(dataset))


# DuckDB names its types differently; this maps them to Spark's simple type names.
COLUMN_CATALOG_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ({TWELVE})
ORDER BY table_name, ordinal
"""


def stored_objects(spark: SparkSession, dataset: str) -> DataFrame:
    """One 'table' entry per table that has data files in the data set."""
    out = None
    for name, path in _paths(dataset).items():
        listed = data_files(spark, path).select(F.lit("table").alias("kind"), F.lit(name).alias("name")).distinct()
        out = listed if out is None else out.unionByName(listed)
    return out


def object_census(spark: SparkSession, dataset: str) -> DataFrame:
    """Tables, views, routines and indexes in the data set, zeros included."""
    return catalog.object_census(stored_objects(spark, dataset))


OBJECT_CENSUS_SQL = f"""
SELECT 'tables' AS kind, COUNT(DISTINCT table_name) AS objects FROM information_schema.tables
WHERE table_name IN ({TWELVE})
UNION ALL SELECT 'views', 0 UNION ALL SELECT 'routines', 0 UNION ALL SELECT 'indexes', 0
"""


def alteration_steps(spark: SparkSession, dataset: str, start: dt.datetime = RUN_CLOCK) -> list[tuple[DataFrame, dt.datetime]]:
    """The catalog, then with a text column added to products, then with it dropped,
    then with the encrypted patrons copy added: four (catalog, time) steps a minute apart."""
    frames = {n: read_table(spark, dataset, n) for n in TABLES}
    table, column, dtype = TEST_COLUMN
    base = catalog.column_catalog(spark, _paths(dataset))
    added = dict(frames, **{table: frames[table].withColumn(column, F.lit(None).cast(dtype))})
    dropped = dict(added, **{table: added[table].drop(column)})
    protected = dict(dropped, **{NEW_TABLE: frames["patrons"].withColumn("email_encrypted", F.lit(None).cast("binary"))})
    minute = dt.timedelta(minutes=1)
    return [(base, start)] + [(catalog.catalog_of_frames(spark, f), start + minute * (i + 1))
                              for i, f in enumerate((added, dropped, protected))]


def change_log(steps, actor: str, start_id: int = 0) -> DataFrame:
    changes = catalog.schema_changes(steps, actor)
    with_ids = ids.assign_ids(changes, ["step", "object_name", "command"], start_id)
    return with_ids.select("id", "command", "object_type", "object_name", "actor", "changed_at")


def schema_changes(spark: SparkSession, dataset: str, actor: str = RUN_ACTOR) -> DataFrame:
    """Schema changes of the alteration steps appended to a new change log, newest first."""
    out = fresh_dir(spark, "schema_log")
    append_once(change_log(alteration_steps(spark, dataset), actor), out, "alterations")
    return read_log(spark, out).select("id", "command", "object_type", "object_name", "actor", "changed_at").coalesce(
        1).orderBy(F.col("changed_at").desc(), F.col("id").desc())


SCHEMA_CHANGES_SQL = """
SELECT * FROM (VALUES
    (1::BIGINT, 'ALTER TABLE', 'table', 'products', 'tidewater', TIMESTAMPTZ '2026-01-01 00:01:00+00'),
    (2::BIGINT, 'ALTER TABLE', 'table', 'products', 'tidewater', TIMESTAMPTZ '2026-01-01 00:02:00+00'),
    (3::BIGINT, 'CREATE TABLE', 'table', 'patrons_protected', 'tidewater', TIMESTAMPTZ '2026-01-01 00:03:00+00')
) AS t(id, command, object_type, object_name, actor, changed_at)
ORDER BY changed_at DESC, id DESC
"""


def snapshot_rows(cat: DataFrame, at, start_id: int = 0) -> DataFrame:
    snap = catalog.schema_snapshot(cat, at)
    return ids.assign_ids(snap, ["table_name"], start_id).select("id", "table_name", "column_count", "recorded_at")


def schema_snapshot(spark: SparkSession, dataset: str, at: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Column count per table appended to a new snapshot log, listed by table."""
    out = fresh_dir(spark, "schema_snapshot")
    append_once(snapshot_rows(catalog.column_catalog(spark, _paths(dataset)), at), out, "snapshot")
    return read_log(spark, out).coalesce(1).orderBy("table_name")  # one row per table


SCHEMA_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY table_name) AS id, table_name, CAST(COUNT(*) AS INTEGER) AS column_count,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS recorded_at
FROM information_schema.columns WHERE table_name IN ({TWELVE}) GROUP BY table_name ORDER BY table_name
"""


def schema_report_of(spark: SparkSession, log_rows: DataFrame, snapshot: DataFrame, version: str) -> DataFrame:
    version_row = inline_frame(spark, [(version,)], "v string").select(
        F.lit(2).alias("_pos"), F.lit("Engine version").alias("label"), second_field("v").alias("value"))
    return metric_report([
        metric_rows(log_rows, [("DDL log rows", F.count(F.lit(1)))]),
        metric_rows(snapshot, [("Snapshot rows", F.count(F.lit(1)))], order_base=1),
        version_row,
    ])


def engine_version(spark: SparkSession) -> str:
    return f"Spark {spark.version}"


def schema_report(spark: SparkSession, dataset: str, version: str | None = None) -> DataFrame:
    """Change-log rows of the alteration steps, snapshot rows and the engine version."""
    log = change_log(alteration_steps(spark, dataset), RUN_ACTOR)
    snap = snapshot_rows(catalog.column_catalog(spark, _paths(dataset)), RUN_CLOCK)
    return schema_report_of(spark, log, snap, version or engine_version(spark))


SCHEMA_REPORT_SQL = f"""
SELECT 'DDL log rows' AS label, '3' AS value
UNION ALL SELECT 'Snapshot rows', CAST(COUNT(DISTINCT table_name) AS VARCHAR) FROM information_schema.columns
WHERE table_name IN ({TWELVE})
UNION ALL SELECT 'Engine version', '4.1.2'
"""


def run_schema_job(spark: SparkSession, dataset: str, out: str, run_id: str, at: dt.datetime = RUN_CLOCK,
                   actor: str = RUN_ACTOR, version: str | None = None) -> DataFrame:
    """The whole schema-versioning run on ``dataset``, writing under ``out``.

    Reads every table's schema from its files, counts objects, compares the catalog with
    the one stored by the previous run (the same catalog when there is none), appends
    the differences to the change log and a column-count snapshot to the snapshot log
    (earlier rows are kept; a repeated ``run_id`` appends nothing), stores this run's
    catalog for the next one, and returns the report of this run."""
    out = out.rstrip("/")
    current = catalog.column_catalog(spark, _paths(dataset))
    catalogs = f"{out}/catalogs"
    previous = read_log(spark, catalogs) if path_exists(spark, catalogs) else None
    number = 0
    if previous is not None:
        number = previous.agg(F.max("run")).first()[0]
        previous = previous.filter(F.col("run") == number).drop("run")
    else:
        previous = current
    census = catalog.object_census(stored_objects(spark, dataset))
    materialize(census, f"{out}/object_census")
    log_root, snap_root = f"{out}/schema_log", f"{out}/schema_snapshot"
    start = ids.max_id(read_log(spark, log_root)) if path_exists(spark, log_root) else 0
    changes = change_log([(previous, at), (current, at)], actor, start)
    append_once(changes, log_root, run_id)
    snap_start = ids.max_id(read_log(spark, snap_root)) if path_exists(spark, snap_root) else 0
    append_once(snapshot_rows(current, at, snap_start), snap_root, run_id)
    append_once(current.withColumn("run", F.lit(number + 1)), catalogs, run_id)
    this_run = spark.read.parquet(f"{log_root}/batch={run_id}")
    this_snap = spark.read.parquet(f"{snap_root}/batch={run_id}")
    return schema_report_of(spark, this_run, this_snap, version or engine_version(spark))


def schema_version_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The whole schema run into a new output folder (no previous catalog: no changes)."""
    return run_schema_job(spark, dataset, fresh_dir(spark, "schema_run"), "first")


SCHEMA_VERSION_JOB_SQL = f"""
SELECT 'DDL log rows' AS label, '0' AS value
UNION ALL SELECT 'Snapshot rows', CAST(COUNT(DISTINCT table_name) AS VARCHAR) FROM information_schema.columns
WHERE table_name IN ({TWELVE})
UNION ALL SELECT 'Engine version', '4.1.2'
"""


# The upgrade of patrons: a note column, an e-mail column started afresh, and a flag that goes.
PATRON_UPGRADE = (("add", "test_note", "string"), ("add", "test_note", "string"), ("drop", "email"), ("add", "email", "string"),
                  ("drop", "activebool"), ("drop", "activebool"))


def run_schema_upgrade(spark: SparkSession, table: DataFrame, name: str, out: str, commands=PATRON_UPGRADE,
                       actor: str = RUN_ACTOR, at: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Add and drop columns of the table stored under ``out``; returns the upgraded table.

    ``table`` is stored there first if nothing is. Each upgrade records the column count before
    it, logs every command that changed the table and commits a new version; one that changes
    nothing leaves no trace. ``versions.restore_version`` on ``out``/versions goes back."""
    root, log_root = f"{out.rstrip('/')}/versions", f"{out.rstrip('/')}/schema_log"
    if latest_version(spark, root) is None:
        commit_version(table, root, 0)
    stored, version = read_latest(spark, root), latest_version(spark, root) + 1
    upgraded, changed = upgrade_columns(stored, commands)
    if not changed:
        return stored
    columns = inline_frame(spark, [(name, len(stored.columns))], "table_name string, column_count int")
    append_once(columns.withColumn("recorded_at", F.lit(at).cast("timestamp")), f"{out.rstrip('/')}/column_counts", str(version))
    start = ids.max_id(read_log(spark, log_root)) if path_exists(spark, log_root) else 0
    rows = [(start + i, "ALTER TABLE", "table", name, actor) for i in range(1, len(changed) + 1)]
    log = inline_frame(spark, rows, "id long, command string, object_type string, object_name string, actor string")
    append_once(log.withColumn("changed_at", F.lit(at).cast("timestamp")), log_root, str(version))
    commit_version(upgraded, root, version)
    return read_latest(spark, root)


def schema_upgrade_job(spark: SparkSession, dataset: str) -> DataFrame:
    """A new stored copy of patrons after its columns were upgraded."""
    return run_schema_upgrade(spark, read_table(spark, dataset, "patrons"), "patrons", fresh_dir(spark, "patrons_upgrade"))


SCHEMA_UPGRADE_JOB_SQL = """
SELECT customer_id, store_id, first_name, last_name, address_id, create_date, active, last_update,
       CAST(NULL AS VARCHAR) AS test_note, CAST(NULL AS VARCHAR) AS email FROM patrons
"""
