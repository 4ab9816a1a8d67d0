"""Encryption round trips, grant expansion, access decisions and audited changes."""

import contextlib
import datetime as dt
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import access, audit, crypto
from tests.frames import frame


def _patrons(spark, rows):
    base = dict(store_id=1, first_name="F", last_name="L", address_id=1, activebool=True,
                create_date=dt.date(2020, 1, 1), active=1, last_update=dt.datetime(2024, 1, 1, 0, 0, 0, 123456))
    return frame(spark, "patrons", [dict(base, **r) for r in rows])


def test_encrypt_round_trip_is_randomised(spark):
    # Made-up addresses for the test.
    emails = ["a@example.test", "a@example.test", "çiğdem.öz@örnek.test ", "UPPER@EXAMPLE.TEST", None]
    df = _patrons(spark, [dict(customer_id=i, email=e) for i, e in enumerate(emails)])
    key = crypto.new_key()
    enc = crypto.encrypt_column(df, "email", key, "email_encrypted").cache()
    rows = {r.customer_id: r for r in enc.collect()}
    assert rows[0].email_encrypted != rows[1].email_encrypted
    assert rows[4].email_encrypted is None
    assert enc.filter(F.col("email_encrypted").isNotNull()).count() == 4
    back = {r.customer_id: r.p for r in crypto.decrypt_column(enc, "email_encrypted", key, "p").collect()}
    assert back == dict(enumerate(emails))
    wrong = crypto.decrypt_column(enc, "email_encrypted", crypto.new_key(), "p", strict=False)
    assert wrong.filter(F.col("p").isNotNull()).count() == 0
    with pytest.raises(Exception):
        crypto.decrypt_column(enc, "email_encrypted", crypto.new_key(), "p").collect()


def test_altered_ciphertext_never_decrypts(spark):
    df = _patrons(spark, [dict(customer_id=1, email="x@example.test")])
    key = crypto.new_key()
    enc = crypto.encrypt_column(df, "email", key, "c")
    # Deliberately corrupted ciphertext, made up for the test: one byte replaced.
    flipped = enc.withColumn("c", F.concat(F.substring("c", 1, 20), F.unhex(F.lit("00")), F.expr("substring(c, 22)")))
    assert crypto.decrypt_column(flipped, "c", key, "p", strict=False).first().p is None


def test_key_stays_out_of_plans(spark):
    df = _patrons(spark, [dict(customer_id=1, email="x@example.test")])
    key = crypto.new_key()
    enc = crypto.encrypt_column(df, "email", key, "c")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        enc.explain(True)
    plan = buf.getvalue()
    assert key.hex() not in plan.lower() 


def test_derived_key_is_stable_and_salted():
    assert crypto.derive_key("pass", b"salt-1") == crypto.derive_key("pass", b"salt-1")
    assert crypto.derive_key("pass", b"salt-1") != crypto.derive_key("pass", b"salt-2")
    assert len(crypto.derive_key("pass", b"salt-1")) == 32


def test_role_grants_expand_to_the_listed_tables(spark):
    tables = ("customer", "rental", "payment", "film", "inventory", "film_actor", "film_category")
    grants = access.expand_grants(access.grants_frame(spark), tables)
    counts = {r.grantee: r["count"] for r in grants.groupBy("grantee").count().collect()}
    assert counts == {"readonly_role": 7, "staff_role": 13, "manager_role": 19}


def test_effective_grants_and_access_decisions(spark):
    staff = frame(spark, "staff", [
        dict(staff_id=1, username="analyst", db_role="readonly_role", can_login=True),
        dict(staff_id=2, username="clerk", db_role="staff_role", can_login=True),
        dict(staff_id=3, username="ghost", db_role=None, can_login=True),
    ])
    eff = access.effective_grants(staff, access.expand_grants(access.grants_frame(spark)))
    assert eff.filter(F.col("principal").isin("readonly_role", "staff_role", "manager_role")).count() == 48
    log = frame(spark, "access_log", [
        dict(event_id=1, username="analyst", table_name="Customer", action="select"),
        dict(event_id=1, username="analyst", table_name="Customer", action="select"),  # a repeated delivery
        dict(event_id=2, username="analyst", table_name="film", action="INSERT"),
        dict(event_id=3, username="clerk", table_name="PAYMENT", action="UPDATE"),
        dict(event_id=4, username="clerk", table_name="payment", action="TRUNCATE"),
        dict(event_id=5, username="ghost", table_name="film", action="SELECT"),
        dict(event_id=6, username="svc_made_up", table_name="film", action="SELECT"),
        dict(event_id=7, username="clerk", table_name="no_such_table", action="SELECT"),
    ])
    got = {r.event_id: (r.table_name, r.action, r.allowed) for r in access.check_access(log, eff).collect()}
    assert got == {1: ("customer", "SELECT", True), 2: ("film", "INSERT", False), 3: ("payment", "UPDATE", True),
                   4: ("payment", "TRUNCATE", False), 5: ("film", "SELECT", False), 6: ("film", "SELECT", False),
                   7: ("no_such_table", "SELECT", False)}


def test_principals_drop_system_accounts(spark):
    staff = frame(spark, "staff", [
        dict(staff_id=1, username="pg_monitor", db_role=None, can_login=True),
        dict(staff_id=2, username="pgx", db_role=None, can_login=True),
        dict(staff_id=3, username="postgres", db_role=None, can_login=True),
        dict(staff_id=4, username="pg", db_role="staff_role", can_login=False),
        dict(staff_id=5, username="pg", db_role=None, can_login=True),
    ])
    got = {r.name: r.can_login for r in access.principals(staff).collect()}
    assert got == {"pg": True, "staff_role": False}


def test_audited_update_logs_matched_rows_even_unchanged(spark):
    df = _patrons(spark, [dict(customer_id=1, email=None, activebool=False, active=1),
                          dict(customer_id=2, email="b@example.test", activebool=False, active=0),
                          dict(customer_id=3, email="c@example.test", activebool=None, active=1),
                          dict(customer_id=4, email="d@example.test", activebool=True, active=1)])
    updated, log = audit.audited_update(df, F.col("activebool") == F.lit(False), {"active": F.lit(0)}, "patrons",
                                        "tester", "2026-01-01 00:00:00", "customer_id")
    assert {r.customer_id: r.active for r in updated.collect()} == {1: 0, 2: 0, 3: 1, 4: 1}
    rows = {r.customer_id: r for r in log.collect()}
    assert set(rows) == {1, 2}
    old, new = json.loads(rows[1].old_value), json.loads(rows[1].new_value)
    assert old["email"] is None and old["active"] == 1 and new["active"] == 0
    assert old["last_update"] == "2024-01-01T00:00:00.123456" and old["create_date"] == "2020-01-01"
    assert rows[2].old_value == rows[2].new_value


def test_audited_delete_keeps_null_condition_rows(spark):
    df = _patrons(spark, [dict(customer_id=1, activebool=False), dict(customer_id=2, activebool=None),
                          dict(customer_id=3, activebool=True)])
    kept, log = audit.audited_delete(df, F.col("activebool") == F.lit(False), "patrons", "tester",
                                     "2026-01-01 00:00:00", "customer_id")
    assert sorted(r.customer_id for r in kept.collect()) == [2, 3]
    (row,) = log.collect()
    assert row.operation == "DELETE" and row.new_value is None and json.loads(row.old_value)["customer_id"] == 1


def _feed(spark, rows):
    base = dict(store_id=1, first_name="F", last_name="L", email="e@example.test", active=1, actor="app",
                changed_at=dt.datetime(2024, 1, 1), ingested_at=dt.datetime(2024, 1, 1))
    return frame(spark, "patron_changes", [dict(base, **r) for r in rows])


def test_audit_feed_classifies_versions(spark):
    snapshot = _patrons(spark, [dict(customer_id=1, email="old@example.test")])
    feed = _feed(spark, [
        dict(change_id=10, customer_id=1, seq=5, deleted=False, email="new@example.test"),
        dict(change_id=11, customer_id=1, seq=7, deleted=True),
        dict(change_id=11, customer_id=1, seq=7, deleted=True),  # a repeated delivery
        dict(change_id=12, customer_id=1, seq=9, deleted=True),
        dict(change_id=13, customer_id=1, seq=12, deleted=False),
        dict(change_id=20, customer_id=2, seq=1, deleted=True),
        dict(change_id=21, customer_id=2, seq=3, deleted=False),
    ])
    got = {r.id: (r.operation, r.old_value is not None, r.new_value is not None)
           for r in audit.audit_feed(snapshot, feed).collect()}
    assert got == {10: ("UPDATE", True, True), 11: ("DELETE", True, False), 13: ("INSERT", False, True),
                   21: ("INSERT", False, True)}


def test_previous_in_order_spans_runs(spark):
    rows = [(1, s) for s in range(0, 400, 3)] + [(2, 5), (2, 900)]
    df = spark.createDataFrame(rows, "k long, s long")
    got = audit.previous_in_order(df, "k", "s", F.col("s"), "p", span=16).collect()
    want = {}
    for k in (1, 2):
        seqs = sorted(s for kk, s in rows if kk == k)
        want.update({(k, s): (seqs[i - 1] if i else None) for i, s in enumerate(seqs)})
    assert {(r.k, r.s): r.p for r in got} == want


def test_replaying_the_audit_log_rebuilds_the_table(spark, data_root):
    from tidewater.plans import backup, security

    ds = f"{data_root}/sf0.01"
    log = security._feed_log(spark, ds)
    snap = spark.read.parquet(f"{ds}/patrons.parquet").select(
        "customer_id", audit.row_image(audit.PATRON_IMAGE).alias("img")).collect()
    images = {r.customer_id: json.loads(r.img) for r in snap}
    ordered = log.join(spark.read.parquet(f"{ds}/patron_changes.parquet").select(
        F.col("change_id").alias("id"), "seq").dropDuplicates(["id"]), "id").orderBy("customer_id", "seq").collect()
    for r in ordered:
        if r.operation == "DELETE":
            images.pop(r.customer_id)
        else:
            images[r.customer_id] = json.loads(r.new_value)
    merged = backup.patron_merge_job(spark, ds).select(
        "customer_id", audit.row_image(audit.PATRON_IMAGE).alias("img")).collect()
    assert images == {r.customer_id: json.loads(r.img) for r in merged}


def test_replay_check_finds_a_missing_log_row(spark, data_root):
    from tidewater.plans import security

    ds = f"{data_root}/sf0.01"
    snapshot = spark.read.parquet(f"{ds}/patrons.parquet")
    feed = spark.read.parquet(f"{ds}/patron_changes.parquet")
    log = security._feed_log(spark, ds)
    assert security.replay_mismatches(snapshot, feed, log).count() == 0
    victim = log.filter(F.col("operation") == "UPDATE").orderBy("id").first()
    # The victim's last logged version is dropped, so its replayed image falls behind,
    # unless a later version of the same patron makes it up; compare with a brute force.
    broken = log.filter(F.col("id") != victim.id)
    got = {r.customer_id for r in security.replay_mismatches(snapshot, feed, broken).collect()}
    later = log.filter((F.col("customer_id") == victim.customer_id)).join(
        feed.select(F.col("change_id").alias("id"), "seq").dropDuplicates(), "id")
    victim_seq = later.filter(F.col("id") == victim.id).first().seq
    has_later = later.filter(F.col("seq") > victim_seq).count() > 0
    assert got == (set() if has_later else {victim.customer_id})


def test_grant_drift_counts_denials_by_role(spark):
    from tidewater.plans import security

    staff = frame(spark, "staff", [dict(staff_id=1, username="clerk", db_role="staff_role", can_login=True)])
    decisions = spark.createDataFrame(
        [(1, "clerk", "film", "DELETE", False), (2, "clerk", "film", "DELETE", False),
         (3, "clerk", "rental", "SELECT", True), (4, "svc_made_up", "film", "SELECT", False)],
        "event_id long, username string, table_name string, action string, allowed boolean")
    got = {(r.db_role, r.table_name, r.action): (r.denied_events, r.users)
           for r in security.denied_by_role(decisions, staff).collect()}
    assert got == {("staff_role", "film", "DELETE"): (2, 1), ("unknown user", "film", "SELECT"): (1, 1)}


def test_audit_defaults_to_session_user_and_clock(spark):
    df = _patrons(spark, [dict(customer_id=1, activebool=False)])
    _, log = audit.audited_delete(df, F.col("activebool") == F.lit(False), "patrons", None, None, "customer_id")
    row = log.first()
    assert row.actor == spark.sql("SELECT current_user()").first()[0] and row.changed_at is not None


def test_principals_by_name(spark):
    staff = frame(spark, "staff", [dict(staff_id=1, username="a", db_role="staff_role", can_login=True),
                                   dict(staff_id=2, username="b", db_role=None, can_login=False)])
    got = {r.name: r.can_login for r in access.principals(staff, names=["b", "staff_role"]).collect()}
    assert got == {"b": False, "staff_role": False}


_KEY = crypto.new_key()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(min_size=0, max_size=40)), min_size=1, max_size=12))
def test_decrypt_undoes_encrypt_for_any_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "customer_id long, email string")
    enc = crypto.encrypt_column(df, "email", _KEY, "c")
    back = {r.customer_id: r.p for r in crypto.decrypt_column(enc, "c", _KEY, "p").collect()}
    assert back == dict(enumerate(texts))
