"""Backup copies and restore, the backup run log, and schema change tracking."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidewater.operators import backup, catalog
from tidewater.plans import backup as backup_plan
from tests.frames import frame


def test_backup_log_status_and_alerts(spark):
    at = dt.datetime(2024, 1, 1, 2, 0)
    runs = frame(spark, "backup_runs", [
        dict(run_id=1, kind="FULL", status="SUCCESS", size_bytes=15728645, started_at=at, finished_at=at),
        dict(run_id=2, kind="INCREMENTAL", status="SUCCESS", size_bytes=1572864, started_at=at, finished_at=at),
        dict(run_id=3, kind="DIFFERENTIAL", status="SUCCESS", size_bytes=3145729, started_at=at, finished_at=at),
        dict(run_id=4, kind="FULL", status="FAILED", size_bytes=0, started_at=at, finished_at=at),
        dict(run_id=5, kind="full", status="success", size_bytes=None, started_at=at, finished_at=None),
        dict(run_id=6, kind=None, status="FAILED", size_bytes=None, started_at=at, finished_at=at),
    ])
    log = {r.id: (r.size_mb, r.description) for r in backup.backup_log(runs).collect()}
    assert log[1] == (D("15.00"), "FULL backup SUCCESS") and log[2][0] == D("1.50") and log[3][0] == D("3.00")
    assert log[4] == (D("0.00"), "FULL backup FAILED") and log[5][0] is None and log[6][1] is None
    status = {r.kind: (r.total, r.succeeded, r.failed) for r in backup.backup_status(runs).collect()}
    assert status == {"FULL": (2, 1, 1), "INCREMENTAL": (1, 1, 0), "DIFFERENTIAL": (1, 1, 0), "full": (1, 0, 0),
                      None: (1, 0, 1)}
    alerts = {r.run_id: r.alert for r in backup.backup_alerts(runs).collect()}
    assert alerts == {4: "WARNING: FULL backup failed!", 6: None}
    history = [r.id for r in backup.backup_history(backup.backup_log(runs)).collect()]
    assert history[0] == 5


def _patrons(spark, rows):
    base = dict(store_id=1, first_name="F", last_name="L", email=None, address_id=1, activebool=True,
                create_date=dt.date(2020, 1, 1), active=1, last_update=dt.datetime(2024, 1, 1))
    return frame(spark, "patrons", [dict(base, **r) for r in rows])


def test_copies_restore_the_later_state(spark):
    s0 = _patrons(spark, [dict(customer_id=1), dict(customer_id=2), dict(customer_id=3, email="x@example.test")])
    s1 = _patrons(spark, [dict(customer_id=1), dict(customer_id=3, email=None), dict(customer_id=4)])
    s2 = _patrons(spark, [dict(customer_id=1, first_name="G"), dict(customer_id=4), dict(customer_id=5)])
    inc1, inc2, diff = (backup.backup_copy(s0, s1, "customer_id"), backup.backup_copy(s1, s2, "customer_id"),
                        backup.backup_copy(s0, s2, "customer_id"))
    assert {r.customer_id: r.change for r in inc1.collect()} == {2: "DELETE", 3: "UPSERT", 4: "UPSERT"}
    rebuilt = backup.apply_copy(backup.apply_copy(s0, inc1, "customer_id"), inc2, "customer_id")
    assert sorted(rebuilt.collect()) == sorted(s2.collect())
    assert sorted(backup.apply_copy(s0, diff, "customer_id").collect()) == sorted(s2.collect())
    deleted = [r for r in diff.collect() if r.change == "DELETE"]
    assert all(r.store_id is None and r.first_name is None for r in deleted)


def test_merge_latest_ignores_arrival_order_and_is_idempotent(spark):
    snapshot = _patrons(spark, [dict(customer_id=1, address_id=77), dict(customer_id=2)])
    base = dict(store_id=3, first_name="N", last_name="M", email="n@example.test", active=0, actor="app",
                ingested_at=dt.datetime(2024, 1, 1))
    feed = frame(spark, "patron_changes", [
        dict(base, change_id=2, customer_id=1, seq=9, deleted=False, changed_at=dt.datetime(2024, 3, 1)),
        dict(base, change_id=1, customer_id=1, seq=4, deleted=True, changed_at=dt.datetime(2024, 2, 1)),
        dict(base, change_id=3, customer_id=2, seq=2, deleted=True, changed_at=dt.datetime(2024, 2, 1)),
        dict(base, change_id=4, customer_id=9, seq=1, deleted=False, changed_at=dt.datetime(2024, 2, 1)),
        dict(base, change_id=4, customer_id=9, seq=1, deleted=False, changed_at=dt.datetime(2024, 2, 1)),
    ])
    once = backup.merge_latest(snapshot, feed)
    got = {r.customer_id: r for r in once.collect()}
    assert set(got) == {1, 9}
    assert got[1].address_id == 77 and got[1].store_id == 3 and got[1].last_update == dt.datetime(2024, 3, 1)
    assert got[9].address_id is None
    assert sorted(backup.merge_latest(once, feed).collect()) == sorted(once.collect())


def test_patron_backup_chain_on_the_data_set(spark, data_root, scratch):
    ds = f"{data_root}/sf0.01"
    paths = backup_plan.write_copies(spark, spark.read.parquet(f"{ds}/patrons.parquet"),
                                     spark.read.parquet(f"{ds}/patron_changes.parquet"), scratch)
    last = spark.read.parquet(f"{scratch}/states/s2")
    assert sorted(backup_plan.restore(spark, paths).collect()) == sorted(last.collect())
    sizes = {r.kind: r.size_bytes for r in backup_plan.copy_runs(spark, paths).collect()}
    assert all(v > 0 for v in sizes.values())


def test_table_inventory_bytes_are_file_lengths(spark, data_root):
    import os

    from tidewater.plans import monitoring

    ds = f"{data_root}/sf0.01"
    inv = {r.table_name: (r.rows, r.bytes, r.size) for r in monitoring.table_inventory(spark, ds).collect()}
    assert inv["order_details"][1] == os.path.getsize(f"{ds}/order_details.parquet")
    assert inv["categories"][0] == 12
    total = monitoring.storage_total(spark, ds).first()
    assert total.total_bytes == sum(v[1] for v in inv.values())


def test_schema_diff_steps(spark):
    products = frame(spark, "products", [])
    base = catalog.catalog_of_frames(spark, {"products": products})
    added = catalog.catalog_of_frames(spark, {"products": products.withColumn("test_note", F.lit(None).cast("string"))})
    retyped = catalog.catalog_of_frames(spark, {"products": products.withColumn("unit_price", F.col("unit_price").cast("double"))})
    new = catalog.catalog_of_frames(spark, {"products": products, "patrons_protected": products})
    t = dt.datetime(2026, 1, 1)
    steps = [(base, t), (added, t), (base, t), (retyped, t), (new, t), (base, t)]
    got = [(r.step, r.command, r.object_name) for r in catalog.schema_changes(steps, "me").orderBy("step", "object_name").collect()]
    assert got == [(1, "ALTER TABLE", "products"), (2, "ALTER TABLE", "products"), (3, "ALTER TABLE", "products"),
                   (4, "CREATE TABLE", "patrons_protected"), (4, "ALTER TABLE", "products"),
                   (5, "DROP TABLE", "patrons_protected")]
    snap = {r.table_name: r.column_count for r in catalog.schema_snapshot(new, t).collect()}
    assert snap == {"products": 8, "patrons_protected": 8}


def test_object_census_has_zero_rows(spark):
    objects = catalog.table_objects(spark, ["a", "b", "b"])
    got = [(r.kind, r.objects) for r in catalog.object_census(objects).collect()]
    assert got == [("tables", 2), ("views", 0), ("routines", 0), ("indexes", 0)]


def test_copy_sizes_match_the_copies(spark, data_root, scratch):
    import os

    ds = f"{data_root}/sf0.01"
    paths = backup_plan.write_copies(spark, spark.read.parquet(f"{ds}/patrons.parquet"),
                                     spark.read.parquet(f"{ds}/patron_changes.parquet"), scratch)
    sizes = {r.copy: r for r in backup_plan.copy_sizes(spark, paths).collect()}
    for name, path in paths.items():
        stored = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
        assert sizes[name].bytes == stored
        assert sizes[name].rows == spark.read.parquet(path).count()
        assert sizes[name].upserts + sizes[name].deletes == sizes[name].rows


def test_backup_log_assumes_a_duration_when_asked(spark):
    end = dt.datetime(2024, 1, 1, 2, 0)
    runs = frame(spark, "backup_runs", [dict(run_id=1, kind="FULL", status="SUCCESS", size_bytes=1, started_at=None,
                                             finished_at=end)])
    assert backup.backup_log(runs).first().started_at is None
    assert backup.backup_log(runs, assumed_minutes=5).first().started_at == end - dt.timedelta(minutes=5)


def test_guarded_writes_never_replace_a_stored_table(spark, scratch):
    from tidewater.sources.store import materialize, store_and_reload

    first = spark.range(3)
    assert materialize(first, f"{scratch}/t") is True
    assert materialize(spark.range(10), f"{scratch}/t") is False
    assert store_and_reload(spark.range(10), f"{scratch}/t").count() == 3
    import pytest

    with pytest.raises(FileExistsError):
        materialize(spark.range(1), f"{scratch}/t", "error")
    import os

    assert not [n for n in os.listdir(scratch) if n.startswith("_staging")]
