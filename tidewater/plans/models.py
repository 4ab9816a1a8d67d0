"""Learned summaries over the data set: spend clusters, failure risk, churn, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import line_gross
from tidewater.operators import models
from tidewater.session import fresh_dir
from tidewater.sources.store import store_and_reload
from tidewater.sources.tables import read_table


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


def _stored(features: DataFrame) -> DataFrame:
    """Features written once, as every fitting step reads them again."""
    return store_and_reload(features, fresh_dir(features.sparkSession, "features"))


def customer_spend(spark: SparkSession, dataset: str) -> DataFrame:
    """Per customer: company, orders and unrounded gross spend (NULL without lines)."""
    per_order = _t(spark, dataset, "order_details").groupBy("order_id").agg(F.sum(line_gross()).alias("gross"))
    orders = _t(spark, dataset, "trade_orders").select("order_id", "customer_id")
    per_customer = orders.join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("gross").alias("gross"))
    customers = _t(spark, dataset, "trade_customers").select("customer_id", "company_name")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "company_name", F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"), "gross")


def customer_clusters(spark: SparkSession, dataset: str, k: int = 3) -> DataFrame:
    """Customers grouped into ``k`` spend clusters learned from order count and spend
    (cluster 0 spends least; -1 holds customers without orders)."""
    spend = _stored(customer_spend(spark, dataset))
    clusters = models.spend_clusters(spend, k)
    return spend.select("customer_id", "company_name").join(clusters, "customer_id", "inner").select(
        "customer_id", "company_name", F.col("order_count").cast("bigint").alias("order_count"),
        F.col("gross").cast("decimal(38,2)").alias("gross_spend"), "cluster")


def backup_failure_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Chance of failure per finished backup run from database, kind, host, start hour and
    the size of the last successful run, learned on runs outside a hash hold-out (``holdout`` marks the others)."""
    feats = _stored(models.backup_features(_t(spark, dataset, "backup_runs")))
    scored, _ = models.fit_risk_model(feats, "run_id", "failed", ["database_name", "kind", "host"],
                                      ["start_hour", "log_last_size", "no_last_size"])
    return scored.select("run_id", "database_name", "kind", "host", "start_hour", "failed",
                         F.round("probability", 6).alias("p_fail"), "holdout")


def patron_churn_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Chance that each patron has stopped renting (active = 0) from rental and payment
    history, learned on patrons outside a hash hold-out."""
    feats = _stored(models.patron_features(
        _t(spark, dataset, "patrons"), _t(spark, dataset, "rentals"), _t(spark, dataset, "payments")))
    scored, _ = models.fit_risk_model(
        feats, "customer_id", "churned", ["store"],
        ["rentals", "payments", "paid", "unreturned", "zero_or_refund", "days_since_rental", "tenure_days"])
    return scored.select("customer_id", "rentals", "payments", "days_since_rental", "churned",
                         F.round("probability", 6).alias("p_churn"), "holdout")


def access_anomaly_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Unusualness score per user and day of table access, with the feature behind it."""
    days = models.user_days(_t(spark, dataset, "access_log"), _t(spark, dataset, "staff"))
    return models.anomaly_scores(days)
