"""Backups of a keyed table and the backup run log.

A backup copy from state A to state B holds one row per key that changed: 'UPSERT' with
B's row, or 'DELETE' with the other columns NULL. A full copy is the state itself.
Restoring applies copies in order. Copies are computed with one full outer join on the
key, comparing whole rows with NULL-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.money import cents
from tidewater.functions.times import utc_wall_time

MIB = 1048576


def merge_latest(snapshot: DataFrame, feed: DataFrame, key: str = "customer_id", seq: str = "seq",
                 deleted: str = "deleted", from_feed: Sequence[str] = ("store_id", "first_name", "last_name", "email", "active"),
                 from_snapshot: Sequence[str] = ("address_id", "activebool", "create_date"),
                 stamp: str = "changed_at", stamp_output: str = "last_update") -> DataFrame:
    """Upsert a change feed into a snapshot: per key the version with the highest ``seq``
    wins; a winning tombstone removes the key. Copies (same change_id) count once.

    The winner is picked by an aggregation (max by seq), which combines map-side, so a
    key with very many versions does not gather them in one task. Arrival order and
    late arrivals do not matter, and merging again with the same feed changes nothing."""
    payload = F.struct(F.col(seq), F.col(deleted).alias("_deleted"),
                       *[F.col(c) for c in from_feed], F.col(stamp).alias("_stamp"))
    # Copies of a version are identical, so they cannot change which version wins and
    # need no separate de-duplication pass.
    winners = feed.groupBy(key).agg(F.max_by(payload, F.col(seq)).alias("_w"))
    joined = snapshot.join(winners, key, "full")
    has_version = F.col("_w").isNotNull()
    cols = []
    for f in snapshot.schema.fields:
        c = f.name
        if c == key:
            cols.append(F.col(key))
        elif c in from_feed:
            cols.append(F.when(has_version, F.col(f"_w.{c}")).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == stamp_output:
            cols.append(F.when(has_version, utc_wall_time("_w._stamp")).otherwise(F.col(c))
                        .cast(f.dataType).alias(c))
        else:
            cols.append(F.col(c))
    live = ~F.coalesce(F.col("_w._deleted"), F.lit(False))
    return joined.filter(live).select(*cols)


def backup_copy(before: DataFrame, after: DataFrame, key: str, change: str = "change") -> DataFrame:
    """Rows of ``after`` whose key is new or whose row differs from ``before`` (NULL-safe),
    as 'UPSERT'; keys only in ``before`` as 'DELETE' with the other columns NULL."""
    cols = [c for c in after.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    joined = b.join(a, key, "full")
    changed = F.col("_a").isNotNull() & (F.col("_b").isNull() | ~F.col("_a").eqNullSafe(F.col("_b")))
    gone = F.col("_a").isNull()
    kept = joined.filter(changed | gone)
    return kept.select(
        key, F.when(gone, "DELETE").otherwise("UPSERT").alias(change),
        *[F.when(gone, F.lit(None)).otherwise(F.col(f"_a.{c}")).cast(after.schema[c].dataType).alias(c) for c in cols],
    )


def apply_copy(base: DataFrame, copy: DataFrame, key: str, change: str = "change") -> DataFrame:
    """Apply a backup copy to a table: UPSERT replaces or adds the key's row, DELETE removes it."""
    untouched = base.join(copy.select(key), key, "left_anti")
    upserts = copy.filter(F.col(change) == "UPSERT").drop(change).select(*base.columns)
    return untouched.unionByName(upserts)


def backup_log(runs: DataFrame, assumed_minutes: int | None = None) -> DataFrame:
    """Backup runs as log rows: id, kind and status as stored, size in MiB rounded half
    away from zero to two places, times, and '<kind> backup <status>'.

    With ``assumed_minutes``, a run without a start time is taken to have started that
    many minutes before it finished."""
    size_mb = cents(F.col("size_bytes").cast("decimal(20,0)") / F.lit(MIB).cast("decimal(20,0)")).cast("decimal(18,2)")
    started = F.col("started_at")
    if assumed_minutes is not None:
        started = F.coalesce(started, F.col("finished_at") - F.make_dt_interval(mins=F.lit(int(assumed_minutes))))
    return runs.select(
        F.col("run_id").alias("id"), "kind", "status", size_mb.alias("size_mb"), started.alias("started_at"),
        "finished_at",
        F.concat(F.col("kind"), F.lit(" backup "), F.col("status")).alias("description"),
    )


def backup_history(log: DataFrame) -> DataFrame:
    """Log listing, newest first; still-running runs (no end time) lead."""
    return log.select("id", "kind", "status", "size_mb", "finished_at").orderBy(
        F.col("finished_at").desc_nulls_first(), F.col("id").desc())


SUCCESS, FAILED = "SUCCESS", "FAILED"


def backup_status(runs: DataFrame) -> DataFrame:
    """Per kind as stored: all runs, runs with status exactly SUCCESS and exactly FAILED."""
    return runs.groupBy("kind").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
    )


def backup_alerts(runs: DataFrame) -> DataFrame:
    """A warning and end time for every failed run. Stateless, so it runs on a stream too."""
    return runs.filter(F.col("status") == FAILED).select(
        "run_id", F.concat(F.lit("WARNING: "), F.col("kind"), F.lit(" backup failed!")).alias("alert"),
        F.col("finished_at").alias("at"))


def backup_size_trend(runs: DataFrame) -> DataFrame:
    """Daily successful runs and bytes per database and normalised kind (UTC days)."""
    ok = runs.filter((F.col("status") == SUCCESS) & F.col("kind").isNotNull())
    return ok.groupBy(
        "database_name", F.upper(F.trim("kind")).alias("kind"), F.to_date(utc_wall_time("started_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("runs"), F.sum("size_bytes").cast("bigint").alias("bytes"))


DAY_MICROS = 86_400_000_000


def backup_gaps(runs: DataFrame) -> DataFrame:
    """Per database and normalised kind: successful runs and the longest stretch between
    the end of one successful run and the end of the next (hours), with its bounds.

    The previous success of each run comes from a keyed window split into one-day runs
    (``audit.previous_in_order``), so a database with most of the runs is still spread
    over many tasks; the longest gap per group is then an ordinary aggregation."""
    from tidewater.operators.audit import previous_in_order

    ok = runs.filter((F.col("status") == SUCCESS) & F.col("kind").isNotNull() & F.col("finished_at").isNotNull())
    keyed = ok.select(F.concat_ws("\u0001", "database_name", F.upper(F.trim("kind"))).alias("_group"),
                      "database_name", F.upper(F.trim("kind")).alias("kind"), "finished_at",
                      F.unix_micros("finished_at").alias("_t"), "run_id")
    # Order by end time, then run id, as one integer: ties at the same microsecond stay distinct.
    ordered = keyed.withColumn("_o", F.col("_t") * F.lit(1024) + F.pmod(F.col("run_id"), F.lit(1024)))
    with_prev = previous_in_order(ordered, "_group", "_o", F.col("finished_at"), "_prev", span=DAY_MICROS * 1024)
    gaps = with_prev.withColumn(
        "_gap_s", F.unix_micros("finished_at").cast("double") / 1e6 - F.unix_micros("_prev").cast("double") / 1e6)
    return gaps.groupBy("database_name", "kind").agg(
        F.count(F.lit(1)).alias("successful_runs"),
        F.max_by(F.struct("_gap_s", "_prev", "finished_at"), F.col("_gap_s")).alias("_g"),
    ).select(
        "database_name", "kind", "successful_runs",
        F.round(F.col("_g._gap_s") / 3600, 3).alias("longest_gap_hours"),
        F.col("_g._prev").alias("gap_start"), F.col("_g.finished_at").alias("gap_end"))


def restore_plan(runs: DataFrame, until: Column) -> DataFrame:
    """The runs to restore, in order, to get each database back to ``until`` (database_name, step, run_id, kind,
    finished_at, size_bytes).

    A plan is the last successful full run, the last differential run after it if there is one, and each
    incremental run after these. Databases without a successful full run have none."""
    done = runs.where((F.col("status") == SUCCESS) & (F.col("finished_at") <= until)).select(
        "database_name", F.upper("kind").alias("kind"), F.struct("finished_at", "run_id").alias("at"), "size_bytes")
    last = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col("at"))).alias(name)
    bases = done.groupBy(F.col("database_name").alias("_base")).agg(last("FULL", "full"), last("DIFFERENTIAL", "differential")).where(
        "full IS NOT NULL").withColumn("start", F.greatest("full", "differential"))
    needed = ((F.col("kind") == "FULL") & (F.col("at") == F.col("full"))) | (
        (F.col("kind") == "DIFFERENTIAL") & (F.col("at") == F.col("start"))) | (
        (F.col("kind") == "INCREMENTAL") & (F.col("at") > F.col("start")))
    # Only the runs since the last full one are numbered.
    plan = done.join(bases, F.col("database_name").eqNullSafe(F.col("_base"))).where(needed)
    step = F.row_number().over(Window.partitionBy("database_name").orderBy("at"))
    return plan.select("database_name", step.alias("step"), "at.run_id", "kind", "at.finished_at", "size_bytes")


def not_restorable(runs: DataFrame, plan: DataFrame) -> DataFrame:
    """Databases in ``runs`` for which ``plan`` has no run to start from."""
    return runs.select("database_name").distinct().join(plan, "database_name", "left_anti")
