"""Lookups, rankings, key layout, management chains and gapless ids."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tidewater.operators import hierarchy, ids, layout
from tests.frames import frame


@pytest.fixture(scope="module")
def rental_side(spark):
    patrons = frame(spark, "patrons", [
        dict(customer_id=i, store_id=i % 2, first_name="Ana" if i < 3 else f"P{i}", last_name="Lee",
             email=f"p{i}@example.test", address_id=i, activebool=True, create_date=dt.date(2020, 1, 1), active=1,
             last_update=dt.datetime(2024, 1, 1))
        for i in range(1, 13)])
    rentals, payments = [], []
    rid = 0
    for cust in range(1, 14):  # patron 13 is unknown to the patrons table
        for _ in range(cust % 5 + 1):
            rid += 1
            rentals.append(dict(rental_id=rid, rental_date=dt.datetime(2024, 1 + rid % 12, 1, 10), inventory_id=rid,
                                customer_id=cust, return_date=None if rid % 4 == 0 else dt.datetime(2024, 12, 31),
                                staff_id=1, last_update=dt.datetime(2024, 12, 31)))
            payments.append(dict(payment_id=rid, customer_id=cust, staff_id=1, rental_id=rid,
                                 amount=D("2.99") if rid % 3 else D("-1.00"), payment_date=dt.datetime(2024, 1, 1)))
    return (patrons, frame(spark, "rentals", rentals), frame(spark, "payments", payments))


def test_layout_reads_one_bucket_and_keeps_rows(spark, scratch, rental_side):
    rentals = rental_side[1]
    target = f"{scratch}/laid"
    layout.cluster_by_key(rentals, "customer_id", target, buckets=4, tie_break="rental_id")
    back = layout.read_clustered(spark, target, rentals.schema)
    assert back.schema == rentals.schema
    assert sorted(back.collect()) == sorted(rentals.collect())
    found = layout.clustered_lookup(spark, target, "customer_id", 4, ["rental_id"], buckets=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan
    assert sorted(r.rental_id for r in found.collect()) == sorted(
        r.rental_id for r in rentals.filter(F.col("customer_id") == 4).collect())


def _chain_brute_force(parents):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, node, 0
        while True:
            p = parents[cur]
            if p is None or p not in parents:
                out[node] = (cur, depth)
                break
            if p in seen:
                out[node] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_reporting_chain_matches_brute_force_with_cycles(spark):
    rnd = random.Random(5)
    parents = {}
    for i in range(1, 120):
        parents[i] = None if i < 4 else rnd.randint(1, i - 1)
    parents.update({200: 201, 201: 202, 202: 200, 203: 202, 204: 204, 205: 999})  # cycles and a dangling manager
    staff = frame(spark, "staff", [dict(staff_id=k, reports_to=v) for k, v in parents.items()])
    got = {r.staff_id: (r.top_id, r.depth) for r in hierarchy.reporting_chain(staff).collect()}
    assert got == _chain_brute_force(parents)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_assign_ids_gapless_whatever_partitioning(spark, parts):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "run_id long, started_at timestamp").repartition(parts)
    got = ids.assign_ids(df, ["started_at", "run_id"], 1000, "log_id").collect()
    want = {rid: 1000 + pos for pos, (_, rid) in enumerate(sorted((t, r) for r, t in rows), start=1)}
    assert {r.run_id: r.log_id for r in got} == want
