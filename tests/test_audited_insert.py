"""Patrons that only the change feed knows are inserted once, with defaults, and logged."""

import datetime as dt
import json

import pytest

from tests.frames import frame
from tidewater.plans import security


def test_first_versions_of_unknown_patrons(spark):
    patrons = frame(spark, "patrons", [{"customer_id": 1}])
    version = lambda key, seq, deleted, name: {"customer_id": key, "seq": seq, "deleted": deleted, "first_name": name}
    feed = frame(spark, "patron_changes", [
        version(1, 1, False, "known"), version(2, 5, True, "later"), version(2, 3, False, "first"), version(2, 3, False, "first"),
        version(3, 1, True, None), version(3, 2, False, "back"), version(4, 1, False, None)])
    assert {(r.customer_id, r.first_name) for r in security.new_patrons(patrons, feed).collect()} == {(2, "first"), (4, None)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_of_inserted_rows(spark, sf001, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = security.audited_insert(spark, sf001).selectExpr("*", "unix_seconds(changed_at) AS at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    known = {r.customer_id for r in spark.read.parquet(f"{sf001}/patrons.parquet").select("customer_id").collect()}
    assert log and len({r.customer_id for r in log}) == len({r.id for r in log}) == len(log)
    for r in log:
        image = json.loads(r.new_value)
        assert r.customer_id not in known and r.old_value is None and r.operation == "INSERT"
        assert r["at"] == dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()
        assert len(image) == 10 and image["customer_id"] == r.customer_id and image["address_id"] is None
        assert image["activebool"] is True and image["create_date"] == "2026-01-01"
        assert image["last_update"].startswith("2026-01-01T00:00:00.000000")
