"""Sales jobs over the order tables: the daily summary, product pairs and merged customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import etl, matching, refresh
from tidewater.operators import sales as ops
from tidewater.operators.integrity import same_rows
from tidewater.session import fresh_dir
from tidewater.sources.days import finish_load, read_days, store_days
from tidewater.sources.store import run_folder, store_and_reload
from tidewater.sources.tables import read_table, table_path
from tidewater.sources.versions import commit_version, latest_version, read_latest


def load_daily_sales(spark: SparkSession, dataset: str, out: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Load the sales of ``days``, or of all days, into the summary under ``out``; returns the summary.

    Loading a day again replaces that day alone (see :mod:`tidewater.sources.days`). Lines of unknown
    orders or products go to ``set_aside`` with the reason. A load fails if stored lines, lines
    set aside and lines of other days don't add up to all lines."""
    out = out.rstrip("/")
    lines = read_table(spark, dataset, "order_details")
    dated = ops.dated_lines(lines, read_table(spark, dataset, "trade_orders"), read_table(spark, dataset, "products"))
    asked = F.lit(True) if days is None else F.coalesce(F.col("order_day").isin(list(days)), F.col("order_day").isNull())
    load = store_days(spark, out, {"summary": ops.daily_sales(dated.where(asked)), "set_aside": dated.where(asked & F.col("reason").isNotNull())})
    stored = spark.read.parquet(f"{out}/summary/v={load}").agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    aside = spark.read.parquet(f"{out}/set_aside/v={load}").count()
    others = 0 if days is None else dated.where(~asked).count()
    if stored + aside + others != lines.count():
        raise AssertionError("stored lines and lines set aside do not add up to the order lines")
    finish_load(spark, out, load, days)
    return stored_daily_sales(spark, out)


def stored_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """The summary that :func:`load_daily_sales` keeps under ``out``."""
    return read_days(spark, out.rstrip("/"), "summary", "order_day")


def lines_set_aside(spark: SparkSession, out: str) -> DataFrame:
    """The order lines, each once, that :func:`load_daily_sales` set aside under ``out``, with the reason."""
    return read_days(spark, out.rstrip("/"), "set_aside", "order_day")


def daily_sales_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Sales per order day and product, all days loaded into a new summary."""
    return load_daily_sales(spark, dataset, fresh_dir(spark, "daily_sales"))


DAILY_SALES_JOB_SQL = """
WITH days AS (SELECT order_id, MIN(CAST(order_date AS DATE)) AS order_day FROM trade_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_day, product_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(unit_price * quantity), 2) AS DECIMAL(38,2)) AS gross,
       CAST(ROUND(SUM(unit_price * quantity * (1 - discount)), 2) AS DECIMAL(38,2)) AS net
FROM order_details JOIN days USING (order_id)
WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY order_day, product_id
"""


def product_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Products ordered together, and how much more often than by chance."""
    return ops.product_pairs(read_table(spark, dataset, "order_details"))


PRODUCT_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_details) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""


def run_customer_merge(spark: SparkSession, dataset: str, out: str, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Merge customers entered more than once; returns (customer_id, kept_id, orders) for every
    customer row, and the folder of the run.

    That folder is a data set of its own: the customers that are kept, and all orders with the
    kept customer's id. ``merged_customers`` lists the ids that are gone. The run fails if an
    order was lost, repeated or changed in any other column."""
    folder = run_folder(out, run_id)
    customers, orders = (read_table(spark, dataset, t) for t in ("trade_customers", "trade_orders"))
    found = store_and_reload(ops.kept_customers(customers), f"{folder}/matched_customers")
    kept = F.col("customer_id").eqNullSafe(F.col("kept_id"))
    store_and_reload(found.where(kept).select(*customers.columns), table_path(folder, "trade_customers"))
    store_and_reload(found.where(~kept).select("customer_id", "kept_id"), f"{folder}/merged_customers")
    renamed = store_and_reload(ops.with_kept_ids(orders, found), table_path(folder, "trade_orders"))
    if not same_rows(orders.drop("customer_id"), renamed.drop("customer_id")):
        raise AssertionError("merging customers changed the orders")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return found.select("customer_id", "kept_id").join(counts, "customer_id", "left").select(
        "customer_id", "kept_id", F.coalesce("orders", F.lit(0)).alias("orders")), folder


def customer_dedup_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Every customer with the one that is kept of the same company, merged in a new folder."""
    return run_customer_merge(spark, dataset, fresh_dir(spark, "customer_merge"))[0]


CUSTOMER_DEDUP_JOB_SQL = r"""
WITH named AS (SELECT customer_id, lower(trim(regexp_replace(company_name, ' +', ' ', 'g'))) AS company,
                      lower(trim(regexp_replace(country, ' +', ' ', 'g'))) AS country FROM trade_customers),
spelled AS (SELECT customer_id, company, CASE WHEN country IN ('us', 'united states') THEN 'usa'
                   WHEN country IN ('gb', 'united kingdom') THEN 'uk' ELSE country END AS country FROM named),
lowest AS (SELECT company, country, MIN(customer_id) AS kept FROM spelled GROUP BY company, country)
SELECT s.customer_id, COALESCE(l.kept, s.customer_id) AS kept_id,
       (SELECT COUNT(*) FROM trade_orders o WHERE o.customer_id = s.customer_id) AS orders
FROM spelled s LEFT JOIN lowest l ON l.company = s.company AND l.country = s.country
"""


# --- wide table ---------------------------------------------------------------------------------

def write_sales_facts(spark: SparkSession, dataset: str, out: str, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Write all order lines with the values of their order, customer and product beside them.

    Returns the wide table and the folder of the run, where ``unknown`` counts the lines without a known order,
    customer, product or category. The run fails if a line was lost, repeated or changed."""
    folder = run_folder(out, run_id)
    t = {n: read_table(spark, dataset, n) for n in ("order_details", "trade_orders", "trade_customers", "products", "categories")}
    facts = store_and_reload(ops.sales_facts(t["order_details"], t["trade_orders"], t["trade_customers"], t["products"], t["categories"]),
                             f"{folder}/sales_facts")
    if not same_rows(t["order_details"], facts.select(*t["order_details"].columns)):
        raise AssertionError("the wide table does not hold the order lines")
    missing = {"order": "order_date", "customer": "company_name", "product": "product_name", "category": "category_name"}
    store_and_reload(facts.agg(*(F.count_if(F.col(c).isNull()).alias(f"no_{n}") for n, c in missing.items())), f"{folder}/unknown")
    return facts, folder


def sales_fact_job(spark: SparkSession, dataset: str) -> DataFrame:
    """One wide table of all order lines, written to a new folder."""
    return write_sales_facts(spark, dataset, fresh_dir(spark, "sales_facts"))[0]


SALES_FACT_JOB_SQL = """
WITH spend AS (SELECT o.customer_id, SUM(d.unit_price * d.quantity) AS gross
               FROM trade_orders o JOIN order_details d USING (order_id) GROUP BY 1)
SELECT d.order_id, d.product_id, d.quantity, d.unit_price, d.discount, d.unit_price * d.quantity AS gross,
       d.unit_price * d.quantity * (1 - d.discount) AS net, o.customer_id, o.order_date,
       CASE WHEN o.order_id IS NOT NULL THEN ifnull(o.ship_region, 'Unknown') END AS ship_region,
       CASE WHEN o.order_id IS NOT NULL THEN if(o.shipped_date IS NULL, 'Pending', 'Delivered') END AS delivery_status,
       c.company_name, CASE c.country WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' ELSE c.country END AS country,
       CASE WHEN c.customer_id IS NOT NULL THEN if(s.gross >= 10000, 'VIP', if(s.gross >= 5000, 'Standard', 'Low')) END AS segment,
       p.product_name, CASE WHEN p.product_id IS NOT NULL THEN if(p.discontinued = 1, 'Discontinued', 'Active') END AS product_status,
       g.category_name
FROM order_details d LEFT JOIN trade_orders o USING (order_id) LEFT JOIN trade_customers c ON c.customer_id = o.customer_id
LEFT JOIN spend s ON s.customer_id = c.customer_id LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
"""


# --- summaries kept current ------------------------------------------------------------------------

def refresh_summaries(spark: SparkSession, dataset: str, out: str, batches: Sequence[tuple[str, DataFrame, int]]) -> DataFrame:
    """Take batches of order lines into the stored customer segments and product sales under ``out``.

    A batch is (name, lines, 1 to add or -1 to remove them). Only its own lines are read; a batch whose
    name is stored counts once. Writes both summaries as new versions, and returns the segments, with each
    customer's segment before this call (``segment_before``) if there was one."""
    out = out.rstrip("/")
    t = {n: read_table(spark, dataset, n) for n in ("trade_orders", "trade_customers", "products", "categories")}
    before = read_latest(spark, f"{out}/customer_segments")
    for name, lines, sign in batches:
        refresh.apply_batch(lines, t["trade_orders"], out, name, sign)
    version = (latest_version(spark, f"{out}/customer_segments") or 0) + 1
    commit_version(refresh.product_sales(spark, out, t["products"], t["categories"]), f"{out}/product_sales", version)
    commit_version(refresh.customer_segments(spark, out, t["trade_customers"]), f"{out}/customer_segments", version)
    now = read_latest(spark, f"{out}/customer_segments")
    if before is None:
        return now.withColumn("segment_before", F.lit(None).cast("string"))
    return now.join(before.select("customer_id", F.col("segment").alias("segment_before")), "customer_id", "left")


# --- companies of a second source -------------------------------------------------------------------

def match_companies(spark: SparkSession, dataset: str, theirs: DataFrame, out: str) -> DataFrame:
    """Write (ext_id, customer_id) for each row of ``theirs`` (ext_id, company_name, contact_name, city).

    Rows without a match are also written to ``unmatched``, for review."""
    found = matching.match_rows(read_table(spark, dataset, "trade_customers"), theirs, "customer_id", "ext_id",
                                ("company_name", "contact_name"), "city")
    matches = store_and_reload(found, f"{out.rstrip('/')}/matches")
    store_and_reload(theirs.hint("merge").join(matches.where("customer_id IS NULL"), "ext_id", "left_semi"), f"{out.rstrip('/')}/unmatched")
    return matches
