"""One key holding a third of all rows: results stay exact and the keyed window is split."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidewater.operators import audit, backup, etl
from tests.frames import frame

HOT = 7


def _feed_rows(n=6000, seed=3):
    rnd = random.Random(seed)
    rows, seqs = [], {}
    for i in range(n):
        cust = HOT if i % 3 == 0 else rnd.randint(100, 400)
        seqs[cust] = seqs.get(cust, 0) + rnd.randint(1, 3)
        rows.append(dict(change_id=i, customer_id=cust, seq=seqs[cust], deleted=rnd.random() < 0.1,
                         store_id=rnd.randint(1, 3), first_name=f"F{i % 7}", last_name="L", email=None,
                         active=rnd.randint(0, 1), changed_at=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i),
                         ingested_at=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), actor="app"))
    return rows


def test_previous_in_order_splits_a_hot_key(spark):
    rows = _feed_rows()
    df = frame(spark, "patron_changes", rows)
    out = audit.previous_in_order(df, "customer_id", "seq", F.col("change_id"), "prev", span=64)
    got = {r.change_id: r.prev for r in out.collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["seq"])):
        by_key.setdefault(r["customer_id"], []).append(r["change_id"])
    want = {}
    for ids in by_key.values():
        want.update({c: (ids[i - 1] if i else None) for i, c in enumerate(ids)})
    assert got == want
    runs = df.filter(F.col("customer_id") == HOT).select(F.expr("seq div 64").alias("r")).distinct().count()
    assert runs > 10  # the hot key's rows are spread over many window partitions


def test_merge_and_audit_with_a_hot_key(spark):
    rows = _feed_rows()
    feed = frame(spark, "patron_changes", rows + rows[:50])  # with some repeated deliveries
    snapshot = frame(spark, "patrons", [dict(customer_id=HOT, store_id=9, first_name="S", last_name="L",
                                             address_id=1, activebool=True, create_date=dt.date(2020, 1, 1),
                                             active=1, last_update=dt.datetime(2023, 1, 1))])
    merged = {r.customer_id for r in backup.merge_latest(snapshot, feed).collect()}
    last = {}
    for r in rows:
        if r["customer_id"] not in last or r["seq"] > last[r["customer_id"]]["seq"]:
            last[r["customer_id"]] = r
    assert merged == {k for k, r in last.items() if not r["deleted"]}
    log = audit.audit_feed(snapshot, feed)
    assert log.count() == log.select("id").distinct().count()
    hot_ops = [r.operation for r in log.filter(F.col("customer_id") == HOT).orderBy("id").collect()]
    live, expected = True, []
    for r in sorted((r for r in rows if r["customer_id"] == HOT), key=lambda r: r["seq"]):
        if r["deleted"]:
            if live:
                expected.append("DELETE")
            live = False
        else:
            expected.append("UPDATE" if live else "INSERT")
            live = True
    assert hot_ops == expected


def test_segments_with_a_hot_customer(spark):
    rnd = random.Random(9)
    customers = frame(spark, "trade_customers", [dict(customer_id=f"C{i}", company_name="x") for i in range(50)])
    orders, lines = [], []
    for o in range(3000):
        cust = "C0" if o % 3 == 0 else f"C{rnd.randint(1, 49)}"
        orders.append(dict(order_id=o, customer_id=cust, order_date=dt.datetime(2024, 1, 1)))
        for _ in range(rnd.randint(0, 3)):
            lines.append(dict(order_id=o, product_id=1, unit_price=D("1.50"), quantity=2, discount=D("0.10")))
    seg = {r.customer_id: r for r in etl.customer_segments(
        customers, frame(spark, "trade_orders", orders), frame(spark, "order_details", lines)).collect()}
    hot_orders = [o["order_id"] for o in orders if o["customer_id"] == "C0"]
    hot_lines = [ln for ln in lines if ln["order_id"] in set(hot_orders)]
    with_lines = {ln["order_id"] for ln in hot_lines}
    assert seg["C0"].order_count == len(hot_orders)
    assert seg["C0"].order_rows == len(hot_lines) + sum(1 for o in hot_orders if o not in with_lines)
    assert seg["C0"].net_spend == (D("2.70") * len(hot_lines)).quantize(D("0.01"))
