"""Approximate summaries against exact answers, and the learned models on held-out data."""

import os

from pyspark.sql import functions as F

from tidewater.operators import models
from tidewater.plans import approx
from tidewater.plans import models as model_plans
from tests.compare import rows_of_sql


def _exact(ds, sql):
    return {r[0][1] if isinstance(r[0], tuple) else r[0]: r[1][1] for r in rows_of_sql(ds, sql)}


def _check_distinct(est, exact):
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v]
    assert all(est[k] == v for k, v in exact.items() if v <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_buyers_within_bounds(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        ds = os.path.join(data_root, sf)
        est = {r.product_id: r.buyers for r in approx.approx_distinct_buyers(spark, ds).collect()}
        _check_distinct(est, _exact(ds, approx.EXACT_DISTINCT_BUYERS_SQL))


def test_table_readers_within_bounds(spark, data_root):
    ds = os.path.join(data_root, "sf0.1")
    est = {r.table_name: r.readers for r in approx.approx_table_readers(spark, ds).collect()}
    _check_distinct(est, _exact(ds, approx.EXACT_TABLE_READERS_SQL))


def test_spend_quantiles_rank_error(spark, data_root):
    ds = os.path.join(data_root, "sf0.1")
    spends = sorted(float(r.gross) for r in approx.customer_gross(spark, ds).collect())
    n = len(spends)
    for row in approx.approx_spend_quantiles(spark, ds).collect():
        below = sum(s < row.spend for s in spends)
        at_or_below = sum(s <= row.spend for s in spends)
        target = row.q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_top_products_cover_the_heavy_hitters(spark, data_root):
    ds = os.path.join(data_root, "sf0.1")
    lines = spark.read.parquet(f"{ds}/order_details.parquet")
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    total = sum(exact.values())
    got = {r.product_id: r.lines for r in approx.approx_top_products(spark, ds).collect()}
    assert len(got) == 20
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(p in got for p, c in exact.items() if c > twentieth + 0.001 * total)


def test_failure_model_finds_the_failing_host_before_the_run_ends(spark):
    # Made up for the test: runs of one host fail nine times in ten, those of others never.
    runs = spark.range(3000).selectExpr(
        "id AS run_id", "'crm' AS database_name", "'FULL' AS kind", "concat('host-', id % 5) AS host",
        "IF(id % 5 = 0 AND id % 50 > 0, 'FAILED', 'SUCCESS') AS status", "timestamp_seconds(1.7e9 + id * 3600) AS started_at")
    ends = [runs.withColumn("size_bytes", F.when(F.col("status") == "SUCCESS", 1000).otherwise(failed).cast("long")) for failed in (0, 10 ** 9)]
    feats = [models.backup_features(df) for df in ends]
    assert feats[0].exceptAll(feats[1]).isEmpty()  # a failed run's own size can't be known before it ends
    scored, auc = models.fit_risk_model(feats[0], "run_id", "failed", ["database_name", "kind", "host"],
                                        ["start_hour", "log_last_size", "no_last_size"])
    assert auc > 0.95
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_churn_model_finds_patrons_who_stopped(spark):
    # Made up for the test: patrons who left have not rented for a year.
    patrons = spark.range(2000).selectExpr("id AS customer_id", "1 AS store_id", "DATE '2023-01-01' AS create_date", "int(id % 3 > 0) AS active")
    rentals = patrons.selectExpr("customer_id", "1 AS staff_id", "timestamp_ntz '2025-06-01 00:00:00' AS return_date",
                                 "IF(active = 1, timestamp_ntz '2025-12-01 00:00:00', timestamp_ntz '2024-12-01 00:00:00') AS rental_date")
    payments = patrons.selectExpr("customer_id", "2.5BD AS amount")
    feats = models.patron_features(patrons, rentals, payments)
    _, auc = models.fit_risk_model(feats, "customer_id", "churned", ["store"], ["rentals", "payments", "paid", "days_since_rental", "tenure_days"])
    assert auc > 0.95


def test_churn_model_scores_every_patron(spark, data_root):
    ds = os.path.join(data_root, "sf0.01")
    out = model_plans.patron_churn_model(spark, ds)
    assert out.count() == spark.read.parquet(f"{ds}/patrons.parquet").count()
    assert out.filter(F.col("p_churn").isNull()).count() == 0


def test_clusters_are_ordered_by_spend(spark, data_root):
    ds = os.path.join(data_root, "sf0.01")
    out = model_plans.customer_clusters(spark, ds)
    assert out.count() == spark.read.parquet(f"{ds}/trade_customers.parquet").count()
    means = [r.m for r in out.filter(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.avg("gross_spend").alias("m")).orderBy("cluster").collect()]
    assert means == sorted(means)


def test_anomaly_score_finds_an_injected_burst(spark, data_root, scratch):
    ds = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{ds}/access_log.parquet")
    user = log.groupBy("username").count().orderBy(F.desc("count")).first().username
    # A made-up burst for the test: one day with 300 full scans at 03:00 by a busy user.
    burst = log.filter(F.col("username") == user).limit(1).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(299))))
    burst = burst.withColumns({
        "event_id": F.col("_i") + F.lit(10 ** 12), "full_scan": F.lit(True),
        "logged_at": F.lit("2025-06-01 03:00:00").cast("timestamp")}).drop("_i")
    staff = spark.read.parquet(f"{ds}/staff.parquet")
    days = models.user_days(log.unionByName(burst), staff)
    top = models.anomaly_scores(days).orderBy(F.desc("score")).first()
    assert top.username == user and str(top.day) == "2025-06-01"
