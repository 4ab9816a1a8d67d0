"""Streaming jobs give the batch result whatever the batch boundaries, across a stop and
restart: the source table is split into files in arrival order, half of them are
streamed, the job stops, the rest arrive and the job resumes from its checkpoint."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tidewater.plans import backup as backup_plan
from tidewater.plans import security, streams
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs
from tidewater.sources.versions import read_latest
from tests.compare import assert_same_rows

PIECES = 6


def _split(src: str, dst: str, arrival: str, first: int):
    """Write the rows of ``src`` sorted by ``arrival`` as PIECES files; the first
    ``first`` go to ``dst`` now, the rest are returned to be written later."""
    table = pq.read_table(src).sort_by([(arrival, "ascending")])
    n = table.num_rows
    bounds = [round(i * n / PIECES) for i in range(PIECES + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(PIECES)]
    os.makedirs(dst, exist_ok=True)

    def write(i):
        pq.write_table(chunks[i], os.path.join(dst, f"part-{i:04d}.parquet"))

    for i in range(first):
        write(i)
    return lambda: [write(i) for i in range(first, PIECES)]


@pytest.fixture
def ds(data_root):
    return os.path.join(data_root, "sf0.01")


def _run_twice(start, rest):
    start()
    rest()
    start()


def test_backup_alerts_stream_restart(spark, ds, scratch):
    src = f"{scratch}/runs"
    rest = _split(f"{ds}/backup_runs.parquet", src, "started_at", 3)
    _run_twice(lambda: jobs.backup_alert_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", 1), rest)
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), ds, backup_plan.BACKUP_ALERTS_SQL)


def test_denied_access_stream_restart(spark, ds, scratch):
    src = f"{scratch}/access"
    rest = _split(f"{ds}/access_log.parquet", src, "received_at", 2)
    eff = security._effective(spark, read_table(spark, ds, "staff"))
    _run_twice(lambda: jobs.denied_access_stream(spark, src, eff, f"{scratch}/out", f"{scratch}/ck", 1), rest)
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), ds, streams.DENIED_ACCESS_STREAM_SQL)


def test_hotspot_stream_restart(spark, ds, scratch):
    src = f"{scratch}/access"
    rest = _split(f"{ds}/access_log.parquet", src, "received_at", 3)
    _run_twice(lambda: jobs.access_hotspot_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", 2), rest)
    got = read_latest(spark, f"{scratch}/out").select("table_name", "events", "full_scans", "keyed_scans")
    assert_same_rows(got, ds, streams.ACCESS_HOTSPOT_STREAM_SQL)


def test_hourly_stream_counts_late_events_across_restart(spark, ds, scratch):
    src = f"{scratch}/access"
    rest = _split(f"{ds}/access_log.parquet", src, "received_at", 4)
    _run_twice(lambda: jobs.hourly_access_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", 1), rest)
    got = read_latest(spark, f"{scratch}/out").select("table_name", "hour", "events")
    assert_same_rows(got, ds, streams.HOURLY_ACCESS_STREAM_SQL)


def test_patron_merge_stream_restart(spark, ds, scratch):
    src = f"{scratch}/feed"
    rest = _split(f"{ds}/patron_changes.parquet", src, "ingested_at", 2)
    snapshot = read_table(spark, ds, "patrons")
    _run_twice(lambda: jobs.patron_merge_stream(spark, src, snapshot, f"{scratch}/out", f"{scratch}/ck", 1), rest)
    assert_same_rows(jobs.current_patrons(spark, f"{scratch}/out"), ds, backup_plan.PATRON_MERGE_JOB_SQL)


def test_audit_stream_restart(spark, ds, scratch):
    src = f"{scratch}/feed"
    rest = _split(f"{ds}/patron_changes.parquet", src, "ingested_at", 3)
    snapshot = read_table(spark, ds, "patrons")
    _run_twice(lambda: jobs.audit_stream(spark, src, snapshot, f"{scratch}/out", f"{scratch}/ck", 1), rest)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("id").distinct().count()
    assert_same_rows(got, ds, streams.AUDIT_STREAM_JOB_SQL)


def test_audit_stream_equals_batch_log_on_ordered_input(spark, ds, scratch):
    """When versions arrive in seq order (arrival time set to event time here), nothing
    is stale and the streaming log equals the batch log built from the same feed."""
    from pyspark.sql import functions as F

    from tidewater.operators import audit

    feed = read_table(spark, ds, "patron_changes").withColumn("ingested_at", F.col("changed_at"))
    feed.write.parquet(f"{scratch}/ordered_feed")
    snapshot = read_table(spark, ds, "patrons")
    jobs.audit_stream(spark, f"{scratch}/ordered_feed", snapshot, f"{scratch}/out", f"{scratch}/ck")
    streamed = spark.read.parquet(f"{scratch}/out")
    batch = audit.audit_feed(snapshot, spark.read.parquet(f"{scratch}/ordered_feed")).select(*audit.LOG_COLUMNS)
    assert streamed.filter(F.col("operation") == "STALE").count() == 0
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_hourly_stream_emits_each_closed_hour_once(spark, ds, scratch):
    from pyspark.sql import functions as F

    from tidewater.sources.store import read_log

    src = f"{scratch}/access"
    rest = _split(f"{ds}/access_log.parquet", src, "received_at", 3)
    run = lambda: jobs.hourly_access_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", 1,
                                            closed_sink=f"{scratch}/closed")
    _run_twice(run, rest)
    final = read_latest(spark, f"{scratch}/out")
    closed = read_log(spark, f"{scratch}/closed")
    assert closed.count() == closed.select("table_name", "hour").distinct().count()
    assert closed.count() > 0 and closed.join(final, ["table_name", "hour", "events"], "left_anti").count() == 0
    latest = final.agg(F.max("hour")).first()[0]
    assert closed.agg(F.max("hour")).first()[0] <= latest - jobs.LATENESS


def test_burst_alerts_match_a_brute_force(spark, ds, scratch):
    """Alerts equal the hours that a plain count flags, among the hours already final."""
    import collections

    from pyspark.sql import functions as F

    src = f"{scratch}/access"
    rest = _split(f"{ds}/access_log.parquet", src, "received_at", 3)
    usual = jobs.usual_hourly_volume(read_table(spark, ds, "access_log"))
    _run_twice(lambda: jobs.access_burst_stream(spark, src, usual, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1,
                                                factor=2.0, floor=2), rest)
    got = {(r.username, r.hour): r.events for r in spark.read.parquet(f"{scratch}/out").collect()}
    rows = read_table(spark, ds, "access_log").select(
        "event_id", "username", F.date_trunc("hour", "logged_at").alias("hour")).distinct().collect()
    counts = collections.Counter((r.username, r.hour) for r in rows)
    base = {r.username: r.usual for r in usual.collect()}
    latest = max(r.hour for r in rows)
    watermark = latest - jobs.LATENESS
    want = {k: v for k, v in counts.items()
            if v > max(2, 2.0 * (base.get(k[0]) or 0)) and k[1] + dt.timedelta(hours=1) <= watermark}
    assert {k: v for k, v in got.items() if k[1] + dt.timedelta(hours=1) <= watermark} == want
    assert len(got) == len(set(got))


def test_audit_stream_keeps_every_row_of_many_files(spark, ds, scratch):
    """A feed in many files, in no order, gives the same log as the feed in one file."""
    feed = read_table(spark, ds, "patron_changes")
    feed.repartition(260).write.parquet(f"{scratch}/many")
    feed.coalesce(1).write.parquet(f"{scratch}/one")
    snapshot = read_table(spark, ds, "patrons")
    logs = []
    for name in ("many", "one"):
        jobs.audit_stream(spark, f"{scratch}/{name}", snapshot, f"{scratch}/{name}-log", f"{scratch}/{name}-state")
        logs.append(sorted(map(str, spark.read.parquet(f"{scratch}/{name}-log").collect())))
    assert logs[0] == logs[1]


def test_batches_of_one_busy_patron_match_a_plain_loop(spark, scratch):
    """Made-up versions in three batches, most of them of one patron, with a restart after each batch."""
    import random

    from tidewater.sources.tables import SCHEMAS

    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    snapshot = spark.createDataFrame([(1, "old"), (2, "old")], "customer_id long, first_name string").selectExpr(
        "customer_id", "1 AS store_id", "first_name", "'x' AS last_name", "'e' AS email", "1 AS active")
    known, top, want = {1: "old", 2: "old"}, {}, set()
    for batch in range(3):
        rows = []
        for i in range(300):
            patron = rng.choice([1] * 8 + [2, 3, None])
            arrived = start + dt.timedelta(minutes=rng.randrange(600))
            rows.append((1000 * batch + i, patron, 250 * batch + rng.randrange(300), rng.random() < 0.3, 1, f"n{batch}-{i}", "x", "e", 1,
                         start if i % 7 else None, arrived, "a"))
        for r in sorted(rows, key=lambda r: (r[10], r[0])):
            name, old = r[5], known.get(r[1])
            if r[2] < top.get(r[1], -1):
                want.add((r[0], "STALE", None, name, r[9]))
                continue
            top[r[1]], known[r[1]] = r[2], None if r[3] else name
            if old or not r[3]:
                want.add((r[0], "DELETE" if r[3] else "UPDATE" if old else "INSERT", old, known[r[1]], r[9]))
        again = rows[:5]  # delivered twice
        spark.createDataFrame(rows + again, SCHEMAS["patron_changes"]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        jobs.audit_stream(spark, f"{scratch}/feed", snapshot, f"{scratch}/log", f"{scratch}/checkpoint")
        got = spark.read.parquet(f"{scratch}/log").selectExpr(
            "id", "operation", "get_json_object(old_value, '$.first_name')", "get_json_object(new_value, '$.first_name')",
            "changed_at").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_batch_writes_only_the_states_of_its_own_patrons(spark, ds, scratch):
    """After the first batch has loaded all patrons, one more version updates one state."""
    from tests.frames import frame

    feed = read_table(spark, ds, "patron_changes")
    feed.coalesce(1).write.parquet(f"{scratch}/feed")
    run = lambda: jobs.audit_stream(spark, f"{scratch}/feed", read_table(spark, ds, "patrons"), f"{scratch}/log", f"{scratch}/checkpoint")
    run()
    late = dict(change_id=-5, customer_id=-5, seq=1, deleted=False, changed_at=dt.datetime(2026, 1, 1), ingested_at=dt.datetime(2026, 1, 1))
    frame(spark, "patron_changes", [late]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    query = run()
    states = [op for op in query.lastProgress.stateOperators if op.operatorName.startswith("transformWithState")]
    assert states[0].numRowsUpdated <= 1 and states[0].numRowsTotal > 100
