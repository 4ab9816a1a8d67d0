"""Jobs that keep tables from run to run: reloads, upgrades and their way back, resets, merges, erasure."""

import datetime as dt
import json
from collections import Counter

import duckdb
from pyspark.sql import functions as F
from tidewater.operators import catalog, models
from tidewater.plans import backup, monitoring, sales, schema, security
from tidewater.sources.store import read_log
from tidewater.sources.tables import read_table
from tidewater.sources.versions import restore_version


def rows(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_days_load_alone_and_again(spark, sf001, sf01, scratch):
    whole = rows(sales.daily_sales_job(spark, sf001))
    days = sorted({r.order_day for r in spark.read.parquet(f"{sf001}/trade_orders.parquet").select(F.to_date("order_date").alias("order_day")).collect()})
    half = len(days) // 2
    sales.load_daily_sales(spark, sf001, scratch, days[half:])
    assert rows(sales.load_daily_sales(spark, sf001, scratch, days[:half])) == whole
    other = rows(sales.load_daily_sales(spark, sf01, scratch, days[:1]))
    day = list(sorted(sales.stored_daily_sales(spark, scratch).columns)).index("order_day")
    of_day = lambda counted, same: Counter({r: n for r, n in counted.items() if (r[day] == days[0]) == same})
    assert of_day(other, False) == of_day(whole, False)
    assert of_day(other, True) == of_day(rows(sales.daily_sales_job(spark, sf01)), True)


def test_upgraded_columns_are_logged_and_can_go_back(spark, sf001, scratch):
    patrons = read_table(spark, sf001, "patrons")
    once = schema.run_schema_upgrade(spark, patrons, "patrons", scratch)
    log = read_log(spark, f"{scratch}/schema_log")
    assert log.count() == 4 and {r.id for r in log.collect()} == {1, 2, 3, 4}
    assert read_log(spark, f"{scratch}/column_counts").first().column_count == len(patrons.columns)
    assert rows(schema.run_schema_upgrade(spark, patrons, "patrons", scratch)) == rows(once)
    back = restore_version(spark, f"{scratch}/versions", 0)
    assert back.columns == patrons.columns and rows(back) == rows(patrons)


def test_refilled_log_forgets_what_it_held(spark, sf001, sf01, scratch):
    backup.refill_backup_log(spark, read_table(spark, sf01, "backup_runs"), scratch)
    again = backup.refill_backup_log(spark, read_table(spark, sf001, "backup_runs"), scratch)
    assert rows(again) == rows(backup.rebuild_backup_log(spark, sf001))


def test_merged_customers_merge_no_further(spark, sf001, scratch):
    first, folder = sales.run_customer_merge(spark, sf001, scratch)
    second, _ = sales.run_customer_merge(spark, folder, scratch)
    assert second.where("customer_id <> kept_id").isEmpty()
    assert second.count() == first.where("customer_id = kept_id").count()


def test_erasure_keeps_rows_and_other_images(spark, sf001, scratch):
    log, folder = security.run_erasure_job(spark, sf001, scratch)
    before = {r.id: r for r in security.audit_feed(spark, sf001).collect()}
    gone = {r.customer_id for r in spark.read.parquet(f"{folder}/erased_patrons").collect()}
    after = log.collect()
    assert gone and len(after) == len(before)
    for r in after:
        was = before[r.id]
        assert (r.operation, r.actor, r.changed_at) == (was.operation, was.actor, was.changed_at)
        for new, old in ((r.old_value, was.old_value), (r.new_value, was.new_value)):
            want = old and json.loads(old)
            if want and want["customer_id"] in gone:
                want |= {"first_name": None, "last_name": None, "email": None}
            assert (new and json.loads(new)) == want
    for name in ("patrons", "patron_changes"):
        assert read_table(spark, folder, name).count() == read_table(spark, sf001, name).count()
    again, _ = security.run_erasure_job(spark, folder, scratch)
    assert rows(again) == rows(log)


def test_days_out_against_single_days(spark, sf001):
    got = monitoring.inventory_turnover(spark, sf001).groupBy("inventory_id", "month").agg(F.max("rentals"), F.max("days_out")).collect()
    sql = f"""
    WITH r AS (SELECT *, CAST(rental_date AS DATE) AS a FROM '{sf001}/rentals.parquet'),
    s AS (SELECT inventory_id, a, COALESCE(CAST(return_date AS DATE), (SELECT MIN(n.a) FROM r n WHERE n.inventory_id = r.inventory_id
          AND n.rental_date > r.rental_date), DATE '2025-12-31') AS b FROM r),
    d AS (SELECT DISTINCT inventory_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s WHERE b >= a)
    SELECT inventory_id, CAST(date_trunc('month', day) AS DATE), COUNT(*) FROM d WHERE day BETWEEN '2024-01-01' AND '2025-12-31' GROUP BY ALL"""
    want = {(i, m): n for i, m, n in duckdb.sql(sql).fetchall()}
    assert len(got) == 24 * len({r[0] for r in got})
    assert {(r[0], r[1]): r[3] for r in got if r[3]} == {k: n for k, n in want.items() if k[0] in {r[0] for r in got}}


def test_growth_between_recorded_days(spark, sf001, sf01, scratch):
    monitoring.record_inventory(spark, sf001, scratch, dt.date(2024, 1, 1))
    grown = monitoring.table_growth_trend(spark, sf01, scratch).where("table_name = 'rentals' AND rows_added IS NOT NULL").first()
    assert grown.rows_added == read_table(spark, sf01, "rentals").count() - read_table(spark, sf001, "rentals").count()


def test_columns_of_all_files_are_listed(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/v=1")
    spark.range(3).selectExpr("id", "'x' AS added").write.parquet(f"{scratch}/t/v=2")
    assert "added" in {r.column_name for r in catalog.column_catalog(spark, {"t": f"{scratch}/t"}).collect()}


def test_an_unchanged_catalog_after_changes_logs_nothing(spark, sf001, scratch):
    logged = lambda run: dict(schema.run_schema_job(spark, sf001, scratch, run).collect())["DDL log rows"]
    assert [logged(run) for run in ("b", "a")] == ["0", "0"]


def test_last_known_value_across_stretches(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, None), ("a", 2, 20), ("a", 35, None), ("b", 3, 5)], "k string, at long, v int")
    found = models.last_known(df, ["k"], "at", F.col("v"), "last", span=10)
    assert {(r.k, r.at, r.v): r["last"] for r in found.collect()} == {
        ("a", 1, 10): None, ("a", 2, None): 10, ("a", 2, 20): 10, ("a", 35, None): 20, ("b", 3, 5): None}
