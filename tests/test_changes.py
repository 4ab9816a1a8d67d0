"""Table changes as transforms, and the audited insert, update and delete scenario."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import audit, changes
from tidewater.sources.tables import SCHEMAS
from tests.frames import frame


@pytest.fixture
def patrons(spark):
    return frame(spark, "patrons", [
        dict(customer_id=1, store_id=1, first_name="Ana", last_name="Kaya", email="ana@example.test", address_id=5,
             activebool=True, create_date=dt.date(2020, 1, 1), active=1, last_update=dt.datetime(2024, 1, 1)),
        dict(customer_id=2, store_id=2, first_name="Ben", last_name="Ode", email=None, address_id=6,
             activebool=None, create_date=dt.date(2021, 1, 1), active=1, last_update=dt.datetime(2024, 1, 1)),
    ])


def test_insert_rows_fills_defaults_and_nulls(spark, patrons):
    new = changes.rows_of(spark, [dict(customer_id=3, store_id=1, first_name="Test", last_name="User")],
                          SCHEMAS["patrons"]).select("customer_id", "store_id", "first_name", "last_name")
    out = changes.insert_rows(patrons, new, {"activebool": F.lit(True), "active": F.lit(1)})
    row = out.filter("customer_id = 3").first()
    assert row.activebool is True and row.active == 1 and row.email is None and out.count() == 3
    with pytest.raises(ValueError):
        changes.insert_rows(patrons, new.withColumn("nope", F.lit(1)))


def test_update_sees_old_values_and_null_condition_keeps_rows(patrons):
    out = changes.update_where(patrons, {"store_id": F.col("address_id"), "address_id": F.col("store_id")},
                               F.col("activebool"))
    got = {r.customer_id: (r.store_id, r.address_id) for r in out.collect()}
    assert got == {1: (5, 1), 2: (2, 6)}
    assert {r.active for r in changes.update_where(patrons, {"active": F.lit(0)}).collect()} == {0}


def test_delete_add_drop(patrons):
    assert [r.customer_id for r in changes.delete_where(patrons, F.col("activebool")).collect()] == [2]
    added = changes.add_column(patrons, "note", "string")
    assert added.columns[-1] == "note" and changes.add_column(added, "note", "int").schema["note"].dataType.simpleString() == "string"
    assert changes.drop_column(changes.drop_column(added, "note"), "note").columns == patrons.columns


def test_reset_table_keeps_earlier_versions(spark, scratch, patrons):
    from tidewater.sources.versions import commit_version

    commit_version(patrons, f"{scratch}/t", 0)
    empty = changes.reset_table(spark, f"{scratch}/t", SCHEMAS["patrons"], 1)
    assert empty.count() == 0 and empty.schema == SCHEMAS["patrons"]
    assert spark.read.parquet(f"{scratch}/t/v=0").count() == patrons.count()


def test_run_query_binds_values(spark, patrons):
    sql = "SELECT customer_id FROM {t} WHERE first_name = :name"
    assert changes.run_query(spark, sql, {"t": patrons}, name="Ana").count() == 1
    assert changes.run_query(spark, sql, {"t": patrons}, name="Ana' OR '1'='1").count() == 0


def test_insert_update_delete_scenario_is_logged(spark, patrons):
    """Insert a patron without e-mail, rename them, delete them: the table ends as it
    began and the log holds INSERT (new image), UPDATE (both) and DELETE (old image)."""
    clock = "2026-01-01 00:00:00"
    new = changes.rows_of(spark, [dict(customer_id=9, store_id=1, first_name="Test", last_name="User", address_id=5,
                                       activebool=True, create_date=dt.date(2026, 1, 1), active=1)],
                          SCHEMAS["patrons"])
    t1, log1 = audit.audited_insert(patrons, new, "patrons", "tester", clock, "customer_id")
    t2, log2 = audit.audited_update(t1, F.col("last_name") == "User", {"first_name": F.lit("Renamed")}, "patrons",
                                    "tester", clock, "customer_id")
    t3, log3 = audit.audited_delete(t2, F.col("last_name") == "User", "patrons", "tester", clock, "customer_id")
    assert sorted(t3.collect()) == sorted(patrons.collect())
    log = log1.unionByName(log2).unionByName(log3).collect()
    ops = {r.operation: r for r in log}
    assert set(ops) == {"INSERT", "UPDATE", "DELETE"}
    assert ops["INSERT"].old_value is None and json.loads(ops["INSERT"].new_value)["email"] is None
    assert json.loads(ops["UPDATE"].old_value)["first_name"] == "Test"
    assert json.loads(ops["UPDATE"].new_value)["first_name"] == "Renamed"
    assert ops["DELETE"].new_value is None and json.loads(ops["DELETE"].old_value)["first_name"] == "Renamed"
