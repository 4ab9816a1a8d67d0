"""Approximate summaries: distinct buyers and readers, spend quantiles, top products."""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import line_gross
from tidewater.functions.times import utc_wall_time
from tidewater.operators import sketches
from tidewater.session import fresh_dir
from tidewater.sources.days import finish_load, read_days, store_days
from tidewater.sources.inline import inline_frame
from tidewater.sources.tables import read_table

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


def approx_distinct_buyers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimated distinct customers per product, exact for small counts."""
    lines = _t(spark, dataset, "order_details").select("order_id", "product_id")
    orders = _t(spark, dataset, "trade_orders").select("order_id", "customer_id")
    bought = lines.join(orders, "order_id", "inner")
    return sketches.approx_distinct(bought, ["product_id"], "customer_id", "buyers")


EXACT_DISTINCT_BUYERS_SQL = """
SELECT od.product_id, COUNT(DISTINCT o.customer_id) AS buyers
FROM order_details od JOIN trade_orders o ON o.order_id = od.order_id GROUP BY od.product_id
"""


def customer_gross(spark: SparkSession, dataset: str) -> DataFrame:
    """Unrounded gross spend per known customer with at least one line."""
    per_order = _t(spark, dataset, "order_details").groupBy("order_id").agg(F.sum(line_gross()).alias("gross"))
    orders = _t(spark, dataset, "trade_orders").select("order_id", "customer_id")
    customers = _t(spark, dataset, "trade_customers").select("customer_id")
    per_customer = orders.join(per_order, "order_id", "inner").groupBy("customer_id").agg(F.sum("gross").alias("gross"))
    return per_customer.join(customers, "customer_id", "left_semi")


def approx_spend_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimated quantiles of gross spend per customer."""
    return sketches.approx_quantiles(customer_gross(spark, dataset), "gross", QUANTILES, output="spend")


def approx_top_products(spark: SparkSession, dataset: str, k: int = 20) -> DataFrame:
    """The products on the most order lines with their line counts."""
    return sketches.top_counts(_t(spark, dataset, "order_details"), "product_id", k, "lines")


def approx_table_readers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimated distinct users reading each table, exact for small counts."""
    reads = _t(spark, dataset, "access_log").filter(F.upper("action") == "SELECT")
    return sketches.approx_distinct(reads, [F.lower("table_name").alias("table_name")], "username", "readers")


EXACT_TABLE_READERS_SQL = """
SELECT lower(table_name) AS table_name, COUNT(DISTINCT username) AS readers
FROM access_log WHERE upper(action) = 'SELECT' GROUP BY 1
"""


PERIODS = (*((dt.date(y, m, 1), dt.date(y, m, monthrange(y, m)[1])) for y in (2024, 2025) for m in range(1, 13)),
           (dt.date(2024, 2, 10), dt.date(2025, 6, 20)), (dt.date(2024, 1, 1), dt.date(2025, 12, 31)))


def load_daily_reads(spark: SparkSession, dataset: str, out: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Summarise the reads of ``days``, or of all days, under ``out``; a day that is loaded again replaces itself.
    Returns the stored summaries."""
    log = _t(spark, dataset, "access_log")
    if days is not None:
        log = log.where(F.to_date(utc_wall_time("logged_at")).isin(list(days)))
    finish_load(spark, out, store_days(spark, out, {"reads": sketches.daily_reads(log)}), days)
    return read_days(spark, out, "reads", "day")


def period_readers(spark: SparkSession, dataset: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Approximate readers and read volume per table for any ranges of dates, from daily summaries alone."""
    daily = load_daily_reads(spark, dataset, fresh_dir(spark, "daily_reads"))
    return sketches.reads_in_periods(daily, inline_frame(spark, periods, "first_date date, last_date date"))
