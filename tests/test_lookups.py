"""Stored copies for lookups: the answers of a full read, from a small part of the data."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import history, layout, names
from tidewater.plans import lookups
from tidewater.sources.tables import SCHEMAS, read_table
from tests.frames import frame


def test_both_keys_skip_most_files_of_one_copy(spark, sf01, scratch):
    rentals = read_table(spark, sf01, "rentals")
    layout.cluster_by_keys(rentals, lookups.RENTAL_KEYS, f"{scratch}/copy")
    files = len(glob.glob(f"{scratch}/copy/rows/part-*"))
    assert files >= 60
    stored = spark.read.parquet(f"{scratch}/copy/rows")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rentals.collect()), key=str)
    for key in lookups.RENTAL_KEYS:
        rare = [r[0] for r in rentals.groupBy(key).count().where("count < 5").orderBy(key).limit(40).collect()]
        read = [len(layout.files_with(spark, f"{scratch}/copy", key, [v])) for v in rare[::8]]
        assert max(read) <= files / 3, (key, read)
    assert layout.files_with(spark, f"{scratch}/copy", "customer_id", [-1]) == []


def test_name_search_reads_few_blocks_and_finds_all(spark, scratch):
    rng = random.Random(3)
    rows = [("s", str(i), "".join(rng.choice("abcdé %_") for _ in range(rng.randint(0, 12)))) for i in range(600)]
    rows += [("s", "600", "a rare wörd"), ("t", "600", "a wörd"), ("s", "601", None), ("s", "602", "ab"), ("s", "602", "ab")]
    names.build_name_index(spark.createDataFrame(rows, "source string, id string, name string"), scratch + "/index", blocks=50)
    texts = ["ab", "a", "", "%", "_", "é d", "wörd", "aba", "abab", "zzz", "b%_"]
    got = [tuple(r) for r in names.search_names(spark, scratch + "/index", texts).collect()]
    assert sorted(got) == sorted((t, *r) for t in texts for r in rows if r[2] is not None and t in r[2])
    assert names.candidates(spark, scratch + "/index", ["wörd"]).select("block").distinct().count() <= 2


def test_emails_are_found_by_token_under_their_own_key_only(spark, scratch):
    rows = [dict(customer_id=i, email=e) for i, e in enumerate(["a@x", "A@x", "a@x ", "é@x", "a@x", None])]  # made-up addresses
    key = bytes(range(32))
    stored = lookups.store_searchable_patrons(frame(spark, "patrons", rows), key, f"{scratch}/patrons")
    assert "email" not in stored.columns
    asked = spark.createDataFrame([("a@x",), ("é@x",), ("a@x",), ("b@x",), (None,)], "email string")
    assert sorted(map(tuple, lookups.find_emails(stored, asked, key).collect())) == [("a@x", 0), ("a@x", 4), ("é@x", 3)]
    assert lookups.find_emails(stored, asked, bytes(32)).count() == 0
    plan = lookups.find_emails(stored, asked, key)._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower()


@pytest.mark.parametrize("seed", [1, 2])
def test_states_of_a_busy_patron_at_any_time(spark, seed):
    """Made-up versions, out of order and with equal times, most of them of one patron."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    time = lambda: start + dt.timedelta(days=rng.randrange(700))
    versions = [dict(change_id=i, customer_id=rng.choice([1] * 8 + [2, 3]), seq=i * 40_000, deleted=rng.random() < 0.3, store_id=i, changed_at=time())
                for i in range(60)]
    patrons = [dict(customer_id=c, store_id=-c) for c in (1, 2, 4)]
    payments = [dict(payment_id=i, customer_id=rng.choice([1, 1, 2, 3, 4, 5]), payment_date=time()) for i in range(200)]
    payments += [dict(payment_id=200 + i, customer_id=v["customer_id"], payment_date=v["changed_at"]) for i, v in enumerate(versions)]
    periods = history.validity_periods(frame(spark, "patrons", patrons), frame(spark, "patron_changes", versions + versions[:9]), ["store_id"])
    assert history.overlaps(periods).isEmpty()
    found = history.as_of(frame(spark, "payments", payments), "payment_date", periods, ["store_id"])
    got = {r.payment_id: (r.known, r.store_id) for r in found.collect()}
    assert found.count() == len(payments)
    for p in payments:
        seen = [v for v in versions if v["customer_id"] == p["customer_id"] and v["changed_at"] <= p["payment_date"]]
        state = max(seen, key=lambda v: v["seq"]) if seen else next((s for s in patrons if s["customer_id"] == p["customer_id"]), None)
        live = state is not None and not state.get("deleted")
        assert got[p["payment_id"]] == (live, state["store_id"] if live else None)
