"""Streaming jobs over the backup-run log, the access log and the patron change feed.

Every job takes the source location, the sink (or result) location and a checkpoint
folder. ``trigger`` defaults to draining what is there (``availableNow``); pass
``{"processingTime": "1 minute"}`` to keep a job running. Restarting with the same
checkpoint resumes after the last committed batch: file sinks record which batches they
hold, and per-batch result versions are skipped when already committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.functions.text import row_image
from tidewater.functions.times import utc_wall_time
from tidewater.operators import backup as backup_ops
from tidewater.operators.audit import PATRON_IMAGE
from tidewater.sources.store import append_files_once, append_once
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming.source import disk_state, run_available, stream_table
from tidewater.sources.versions import commit_version, read_latest

# Events may arrive up to three days after they happened; a day more of slack.
ACCESS_LATENESS = "4 days"
LATENESS = dt.timedelta(days=4)


def _start(writer, trigger: dict | None):
    trig = trigger or {"availableNow": True}
    q = writer.trigger(**trig).start()
    if "availableNow" in trig:
        run_available(q)
    return q


# --- stateless and deduplicating appends --------------------------------------------------

def backup_alert_stream(spark: SparkSession, runs_path: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Append a warning for each failed backup run as runs arrive."""
    runs = stream_table(spark, runs_path, SCHEMAS["backup_runs"], max_files_per_trigger)
    writer = (backup_ops.backup_alerts(runs).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


def distinct_access_events(events: DataFrame) -> DataFrame:
    """Each event once: copies share event_id and logged_at, and the dedupe state of an
    event is dropped once the watermark on logged_at passes it."""
    return events.withWatermark("logged_at", ACCESS_LATENESS).dropDuplicates(["event_id", "logged_at"])


def denied_access_stream(spark: SparkSession, access_path: str, effective: DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Append every denied statement once (lower-cased table, upper-cased action)."""
    events = distinct_access_events(stream_table(spark, access_path, SCHEMAS["access_log"], max_files_per_trigger))
    normal = events.select("event_id", "username", F.lower("table_name").alias("table_name"),
                           F.upper("action").alias("action"))
    grants = effective.select(F.col("principal").alias("username"), "table_name",
                              F.col("privilege").alias("action"), F.lit(True).alias("_ok")).distinct()
    denied = normal.join(grants, ["username", "table_name", "action"], "left").filter(F.col("_ok").isNull()).select(
        "event_id", "username", "table_name", "action")
    writer = (denied.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


# --- running aggregates kept as versions --------------------------------------------------

def access_hotspot_stream(spark: SparkSession, access_path: str, result: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Running per-table counts of events, full scans and keyed scans, kept as streaming
    state; every batch commits the whole (small) per-table result as a new version."""
    events = distinct_access_events(stream_table(spark, access_path, SCHEMAS["access_log"], max_files_per_trigger))
    counts = events.groupBy(F.lower("table_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("full_scan")).alias("full_scans"),
        F.count_if(~F.col("full_scan")).alias("keyed_scans"),
    )
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: commit_version(df, result, batch_id)))
    return _start(writer, trigger)


def hourly_access_stream(spark: SparkSession, access_path: str, result: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None,
                         closed_sink: str | None = None):
    """Distinct events per (table, UTC hour of logged_at), late events included.

    Hours still within the lateness bound are updated as events arrive; once the
    watermark passes an hour its state is dropped and its count is final. Each batch
    upserts the hours it changed into the next committed version of the result, and,
    with ``closed_sink``, appends every hour that has just become final there, once.
    The closing line is the latest hour seen minus the lateness bound, which never runs
    ahead of Spark's own watermark (latest event time minus the same bound)."""
    events = distinct_access_events(stream_table(spark, access_path, SCHEMAS["access_log"], max_files_per_trigger))
    hourly = events.groupBy(F.lower("table_name").alias("table_name"), F.window("logged_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("events")).select("table_name", F.col("window.start").alias("hour"), "events")

    def closing_line(df: DataFrame | None):
        if df is None:
            return None
        latest = df.agg(F.max("hour")).collect()[0][0]
        return None if latest is None else latest - LATENESS

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, result, before=batch_id)
        merged = batch if current is None else current.join(
            batch.select("table_name", "hour"), ["table_name", "hour"], "left_anti").unionByName(batch)
        commit_version(merged, result, batch_id)
        if closed_sink is not None:
            stored = read_latest(spark, result)
            before, now = closing_line(current), closing_line(stored)
            if now is not None:
                ends = F.col("hour") + F.expr("INTERVAL 1 HOUR")
                closed = stored.filter(ends <= F.lit(now))
                if before is not None:
                    closed = closed.filter(ends > F.lit(before))
                append_once(closed, closed_sink, str(batch_id))

    writer = hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _start(writer, trigger)


# --- patron merge ---------------------------------------------------------------------------

MERGE_STATE_EXTRA = ("_seq", "_deleted")


def patron_merge_stream(spark: SparkSession, changes_path: str, snapshot: DataFrame, result: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Keep the current patrons table up to date from the change feed.

    The result holds every key with the sequence number of the version it shows and a
    tombstone flag, so a late version never overwrites one with a higher sequence
    number and a deleted patron is not brought back by an older version. Each batch
    picks its winning version per key, merges it into the previous version of the
    result and commits the next one. Read the table with :func:`current_patrons`."""
    feed = stream_table(spark, changes_path, SCHEMAS["patron_changes"], max_files_per_trigger)
    cols = [f.name for f in snapshot.schema.fields]
    start = snapshot.select(*cols, F.lit(None).cast("long").alias("_seq"), F.lit(False).alias("_deleted"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, result, before=batch_id)
        current = start if current is None else current
        payload = F.struct(F.col("seq"), F.col("deleted"), "store_id", "first_name", "last_name", "email", "active",
                           "changed_at")
        winners = batch.groupBy("customer_id").agg(
            F.max_by(payload, F.col("seq")).alias("_w"))
        joined = current.join(winners, "customer_id", "full")
        newer = F.col("_w").isNotNull() & (F.col("_seq").isNull() | (F.col("_w.seq") > F.col("_seq")))
        take = {c: F.col(f"_w.{c}") for c in ("store_id", "first_name", "last_name", "email", "active")}
        out = []
        for f in snapshot.schema.fields:
            c = f.name
            if c in take:
                out.append(F.when(newer, take[c]).otherwise(F.col(c)).cast(f.dataType).alias(c))
            elif c == "last_update":
                out.append(F.when(newer, utc_wall_time("_w.changed_at")).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        out.append(F.when(newer, F.col("_w.seq")).otherwise(F.col("_seq")).alias("_seq"))
        out.append(F.when(newer, F.col("_w.deleted")).otherwise(F.coalesce(F.col("_deleted"), F.lit(False)))
                   .alias("_deleted"))
        commit_version(joined.select(*out), result, batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)


def current_patrons(spark: SparkSession, result: str) -> DataFrame:
    """The live patrons of the latest committed merge result."""
    df = read_latest(spark, result)
    return df.filter(~F.col("_deleted")).drop(*MERGE_STATE_EXTRA)


# --- stateful audit log ---------------------------------------------------------------------

#: A patron's versions as they go through the keyed state, and the state that is kept of a patron.
VERSION_ROWS = ("patron string, change_id long, seq long, deleted boolean, image string, actor string, changed long, "
                "arrived long, start_seq long, start_image string")
PATRON_STATE = "max_seq long, image string"


class PatronStates(StatefulProcessor):
    """Gives each version the state of its patron before the batch, and keeps the state after it.

    The state is the highest seq seen and the live image, null if there is none. A batch only touches
    the states of its own patrons. A patron's versions pass through one by one and in any order: the
    one that counts afterwards has the highest seq, the latest to arrive if several have it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("patron", PATRON_STATE)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.kept.update((None, initialState.image))

    def handleInputRows(self, key, rows, timerValues):
        max_seq, image = self.kept.get() or (None, None)
        last = None
        for row in rows:
            order = (row.seq, row.arrived, row.change_id)
            if last is None or order > last[0]:
                last = order, None if row.deleted else row.image
            yield Row(**row.asDict(), start_seq=max_seq, start_image=image)
        if last and (max_seq is None or last[0][0] >= max_seq):
            self.kept.update((last[0][0], last[1]))


def audit_versions(versions: DataFrame) -> DataFrame:
    """The audit rows of a batch of patron versions, each with its patron's state before the batch.

    Versions are taken in arrival order. A version whose seq is below the highest seq
    already seen is STALE: logged with its image, not applied. The others are applied in
    turn: a tombstone on a live state is a DELETE, a tombstone on no live state logs
    nothing, and a version on a live state is an UPDATE, otherwise an INSERT.

    The version applied last is the one with the highest seq so far, the latest to arrive if
    several have it, so a running maximum finds it. A patron's versions are cut by the hour
    of arrival, so that many of them are spread over many tasks; each hour starts from the
    maximum of the hours before."""
    rows = versions.select(
        F.struct("patron", F.expr("arrived div 3600000000").alias("hour")).alias("part"), "actor", "changed", "start_seq",
        "start_image", F.struct("seq", "arrived", "change_id", "deleted", "image").alias("version"))
    earlier = (Window.unboundedPreceding, -1)
    by_hour = Window.partitionBy("part.patron").orderBy("part.hour").rowsBetween(*earlier)
    carried = rows.groupBy("part").agg(F.max("version").alias("top")).select("part", F.max("top").over(by_hour).alias("carried"))
    arrival = Window.partitionBy("part").orderBy("version.arrived", "version.change_id").rowsBetween(*earlier)
    history = rows.withColumn("before", F.max("version").over(arrival)).join(carried, "part").withColumn(
        "last", F.greatest("before", "carried"))
    newer = F.col("last").isNotNull() & (F.col("start_seq").isNull() | (F.col("last.seq") >= F.col("start_seq")))
    history = history.select(
        "version.*", "actor", "changed", F.when(newer, F.col("last.seq")).otherwise(F.col("start_seq")).alias("max_seq"),
        F.when(newer, F.when(~F.col("last.deleted"), F.col("last.image"))).otherwise(F.col("start_image")).alias("old"))
    stale, live = F.coalesce(F.col("seq") < F.col("max_seq"), F.lit(False)), F.col("old").isNotNull()
    operation = (F.when(stale, "STALE").when(~F.col("deleted") & live, "UPDATE").when(~F.col("deleted"), "INSERT")
                 .when(live, "DELETE"))
    return history.select(
        F.col("change_id").alias("id"), F.lit("patrons").alias("table_name"), operation.alias("operation"), "actor",
        F.when(~stale, F.col("old")).alias("old_value"), F.when(stale | ~F.col("deleted"), F.col("image")).alias("new_value"),
        F.timestamp_micros("changed").alias("changed_at")).where("operation is not null")


def audit_stream(spark: SparkSession, changes_path: str, snapshot: DataFrame, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Append an audit entry per arriving patron version (see :func:`audit_versions`).

    Copies are dropped by change_id, however late they come, and nothing else is. By default a
    run takes all waiting files together, so that their order doesn't matter; a limit on files
    is for feeds whose files are in arrival order. The patrons' states start from ``snapshot`` and
    are kept in the checkpoint's state store, so a batch costs what its own patrons cost."""
    feed = stream_table(spark, changes_path, SCHEMAS["patron_changes"], max_files_per_trigger)
    patron = F.coalesce(F.col("customer_id").cast("string"), F.lit("")).alias("patron")  # a state's key can't be null
    versions = feed.dropDuplicates(["change_id"]).select(
        patron, "change_id", "seq", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        row_image(PATRON_IMAGE).alias("image"), "actor", F.unix_micros("changed_at").alias("changed"),
        F.coalesce(F.unix_micros("ingested_at"), F.lit(0)).alias("arrived"))
    start = snapshot.select(patron, row_image(PATRON_IMAGE).alias("image")).groupBy("patron")
    known = versions.groupBy("patron").transformWithState(PatronStates(), VERSION_ROWS, "Append", "None", start)

    def audit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice, but the states are looked up once
        append_files_once(audit_versions(batch), sink, f"{checkpoint.rstrip('/')}/audit/log", str(batch_id))
        batch.unpersist()

    with disk_state(spark):
        return _start(known.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit), trigger)


# --- burst alerts -----------------------------------------------------------------------------

BURST_FACTOR = 3.0
BURST_FLOOR = 3


def usual_hourly_volume(access_log: DataFrame) -> DataFrame:
    """Per username: the median number of statements in the hours it was active
    (approximate median over per-hour counts; one row per user)."""
    events = access_log.select("event_id", "username", "logged_at").dropDuplicates()
    hourly = events.groupBy("username", F.date_trunc("hour", "logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    return hourly.groupBy("username").agg(F.percentile_approx("n", 0.5, 1000).alias("usual"))


def access_burst_stream(spark: SparkSession, access_path: str, usual: DataFrame, sink: str, checkpoint: str,
                        factor: float = BURST_FACTOR, floor: int = BURST_FLOOR,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Append an alert for each (user, hour) whose statements exceed ``factor`` times the
    user's usual hourly volume (and at least ``floor``), once the hour can no longer
    change: hourly windows are emitted in append mode when the watermark passes them.
    Users without a usual volume are compared with ``floor`` alone."""
    events = distinct_access_events(stream_table(spark, access_path, SCHEMAS["access_log"], max_files_per_trigger))
    hourly = events.groupBy("username", F.window("logged_at", "1 hour")).agg(F.count(F.lit(1)).alias("events"))
    joined = hourly.join(usual, "username", "left")
    limit = F.greatest(F.lit(float(floor)), F.coalesce(F.col("usual"), F.lit(0)) * F.lit(float(factor)))
    alerts = joined.filter(F.col("events") > limit).select(
        "username", F.col("window.start").alias("hour"), "events", F.col("usual").cast("bigint").alias("usual"))
    writer = (alerts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)
