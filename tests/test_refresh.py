"""Summaries kept current, matches between sources, and daily sketches, against full runs and plain Python."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators import access, etl, matching, sketches
from tidewater.plans import approx, sales
from tidewater.sources.tables import read_table
from tests.frames import frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refreshed_summaries_equal_a_full_run(spark, sf001, scratch):
    lines, orders = read_table(spark, sf001, "order_details"), read_table(spark, sf001, "trade_orders")
    known = lines.join(orders, "order_id", "left_semi")
    first, second, gone = (known.where(F.pmod(F.hash("order_id"), F.lit(3)) == i) for i in range(3))
    sales.refresh_summaries(spark, sf001, scratch, [("a", first, 1), ("gone", gone, 1)])
    now = sales.refresh_summaries(spark, sf001, scratch, [("b", second, 1), ("a", first, 1), ("undo", gone, -1)])  # a is sent again
    left = first.unionByName(second)
    customers = read_table(spark, sf001, "trade_customers")
    assert rows(now.select("customer_id", "net_spend", "segment")) == rows(
        etl.customer_segments(customers, orders, left).select("customer_id", "net_spend", "segment"))
    before = etl.customer_segments(customers, orders, first.unionByName(gone))
    assert rows(now.select("customer_id", "segment_before")) == rows(before.select("customer_id", "segment"))
    products = etl.product_status(read_table(spark, sf001, "products"))
    assert rows(spark.read.parquet(f"{scratch}/product_sales/v=2")) == rows(
        etl.product_sales(products, read_table(spark, sf001, "categories"), left))


def test_lines_set_aside_add_up_after_single_days(spark, sf001, scratch):
    lines = read_table(spark, sf001, "order_details")
    days = [r[0] for r in sales.daily_sales_job(spark, sf001).select("order_day").distinct().orderBy("order_day").limit(3).collect()]
    sales.load_daily_sales(spark, sf001, scratch)
    for day in days:
        sales.load_daily_sales(spark, sf001, scratch, [day])
    stored = sales.stored_daily_sales(spark, scratch).agg(F.sum("lines")).first()[0]
    assert stored + sales.lines_set_aside(spark, scratch).count() == lines.count()


def test_misspelt_rows_are_matched(spark):
    """Made-up companies, each misspelt by one letter left out, added or replaced in both names."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvé") for _ in range(rng.randint(4, 8)))
    ours = [(f"C{i}", f"{word()} {word()}", f"{word()} {word()}", rng.choice(["x", "y", None])) for i in range(300)]
    ours += [("D1", *ours[0][1:]), ("D2", None, "solo name", "x")]  # a namesake with a larger id, and a missing name

    def misspelt(text):
        at = rng.randrange(len(text))
        return rng.choice([text[:at] + text[at + 1:], text[:at] + "w" + text[at:], text[:at] + "w" + text[at + 1:]])

    theirs = [(f"E{r[0]}", r[1] and misspelt(r[1]), misspelt(r[2]), r[3]) for r in ours] + [("new", "nobody knows it", "none at all", "x")]
    schema = "{} string, company_name string, contact_name string, city string"
    found = matching.match_rows(spark.createDataFrame(ours, schema.format("id")), spark.createDataFrame(theirs, schema.format("ext")),
                                "id", "ext", ("company_name", "contact_name"), "city")
    got = dict(map(tuple, found.collect()))
    right = sum(got["E" + r[0]] == {"D1": "C0"}.get(r[0], r[0]) for r in ours)
    assert len(got) == len(theirs) and got["new"] is None and right >= 0.98 * len(ours)


def test_matching_sends_no_blocks_of_names_through_the_driver(spark, capsys):
    rows = spark.range(1000).selectExpr("id", "concat('shop ', id) company_name", "concat('owner ', id) contact_name", "'x' city")
    found = matching.match_rows(rows, rows.withColumnRenamed("id", "ext"), "id", "ext", ("company_name", "contact_name"), "city")
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.where("id = ext").count() == 1000


def test_periods_from_daily_summaries(spark, sf01, scratch):
    log = read_table(spark, sf01, "access_log")
    approx.load_daily_reads(spark, sf01, scratch)
    reload = [dt.date(2024, 5, 5), dt.date(2024, 5, 6)]
    daily = approx.load_daily_reads(spark, sf01, scratch, reload)
    assert daily.groupBy("day", "table_name").count().where("count > 1").isEmpty()
    span = (dt.date(2024, 2, 10), dt.date(2025, 6, 20))
    periods = spark.createDataFrame([span], "first_date date, last_date date")
    events = {r.event_id: r for r in log.where("upper(action) = 'SELECT'").collect()}
    seen = collections.defaultdict(list)
    for r in events.values():
        if span[0] <= r.logged_at.date() <= span[1]:
            seen[r.table_name.lower()].append(r)
    got = {r.table_name: r for r in sketches.reads_in_periods(daily, periods).collect()}
    assert got.keys() == seen.keys()
    for name, reads in seen.items():
        users, volumes = {r.username for r in reads}, [r.rows_read for r in reads if r.rows_read is not None]
        assert got[name].statements == len(reads) and abs(got[name].readers - len(users)) <= 0.05 * len(users) * (len(users) > 100)
        p95 = got[name].rows_p95
        assert sum(v < p95 for v in volumes) <= 0.96 * len(volumes) and sum(v <= p95 for v in volumes) >= 0.94 * len(volumes)


def test_all_privileges_are_expanded_and_allowed(spark):
    staff = frame(spark, "staff", [dict(username="ann", db_role="admins"), dict(username="bob", db_role="readers")])
    grants = access.expand_grants(access.grants_frame(spark, [("admins", "*", "*"), ("readers", "film", "SELECT")]))
    effective = access.effective_grants(staff, grants)
    assert effective.where("principal = 'ann'").count() == len(access.GRANT_TABLES) * len(access.PRIVILEGES)
    log = frame(spark, "access_log", [dict(event_id=i, username=u, table_name="Film", action=a)
                                      for i, (u, a) in enumerate([("ann", "truncate"), ("bob", "TRUNCATE"), ("bob", "select")])])
    assert {r.event_id: r.allowed for r in access.check_access(log, effective).collect()} == {0: True, 1: False, 2: True}
    assert access.changed_decisions(log, effective, effective).isEmpty()
