"""Order-side cleaning run and its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import etl as ops
from tidewater.session import fresh_dir
from tidewater.sources.store import materialize, run_folder, store_and_reload
from tidewater.sources.tables import read_table


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


def quality_checks(spark: SparkSession, dataset: str) -> DataFrame:
    """Five data-quality counts on the raw order-side tables."""
    return ops.quality_checks(_t(spark, dataset, "trade_orders"), _t(spark, dataset, "trade_customers"),
                              _t(spark, dataset, "products"), _t(spark, dataset, "staff"))


QUALITY_CHECKS_SQL = """
SELECT 'Unshipped order' AS issue, COUNT(*) FILTER (WHERE shipped_date IS NULL) AS problems FROM trade_orders
UNION ALL SELECT 'Customer without region', COUNT(*) FILTER (WHERE region IS NULL) FROM trade_customers
UNION ALL SELECT 'Order without ship region', COUNT(*) FILTER (WHERE ship_region IS NULL) FROM trade_orders
UNION ALL SELECT 'Discontinued product', COUNT(*) FILTER (WHERE discontinued = 1) FROM products
UNION ALL SELECT 'Employee without manager', COUNT(*) FILTER (WHERE reports_to IS NULL) FROM staff
"""


def clean_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Customers with missing regions filled, stored and read back."""
    out = ops.clean_customers(_t(spark, dataset, "trade_customers"))
    return store_and_reload(out, fresh_dir(spark, "customers_clean"))


CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, company_name, contact_name, country, COALESCE(region, 'Unknown') AS region,
       city, postal_code, phone
FROM trade_customers
"""


def clean_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Orders with missing ship regions filled and a delivery status, stored and read back."""
    out = ops.clean_orders(_t(spark, dataset, "trade_orders"))
    return store_and_reload(out, fresh_dir(spark, "orders_clean"))


CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via, freight,
       ship_city, COALESCE(ship_region, 'Unknown') AS ship_region, ship_country,
       CASE WHEN shipped_date IS NULL THEN 'Pending' ELSE 'Delivered' END AS delivery_status
FROM trade_orders
"""


def product_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Products flagged Discontinued or Active, stored and read back."""
    out = ops.product_status(_t(spark, dataset, "products"))
    return store_and_reload(out, fresh_dir(spark, "products_flagged"))


PRODUCT_STATUS_SQL = """
SELECT *, CASE WHEN discontinued = 1 THEN 'Discontinued' ELSE 'Active' END AS status FROM products
"""


def _segments(spark: SparkSession, dataset: str) -> DataFrame:
    return ops.customer_segments(ops.clean_customers(_t(spark, dataset, "trade_customers")),
                                 _t(spark, dataset, "trade_orders"), _t(spark, dataset, "order_details"))


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Per-customer order lines, orders, net spend and spend segment, stored and read back."""
    return store_and_reload(_segments(spark, dataset), fresh_dir(spark, "customer_segments"))


def status_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Rows per delivery status, product status and customer segment."""
    return ops.status_counts(ops.clean_orders(_t(spark, dataset, "trade_orders")),
                             ops.product_status(_t(spark, dataset, "products")), _segments(spark, dataset))


def external_country_codes(spark: SparkSession, dataset: str) -> DataFrame:
    """The second-source customer table with country codes, stored and read back."""
    out = ops.external_country_codes(ops.clean_customers(_t(spark, dataset, "trade_customers")))
    return store_and_reload(out, fresh_dir(spark, "external_customers"))


def _standardized(spark: SparkSession, dataset: str) -> DataFrame:
    clean = ops.clean_customers(_t(spark, dataset, "trade_customers"))
    return ops.standardize_countries(clean, ops.external_country_codes(clean))


def standardize_countries(spark: SparkSession, dataset: str) -> DataFrame:
    """Both sources' countries as full names per customer, stored and read back."""
    return store_and_reload(_standardized(spark, dataset), fresh_dir(spark, "standardized_customers"))


def country_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Customers per pair of standardised primary and external countries."""
    return ops.country_reconciliation(_standardized(spark, dataset))


def _sales(spark: SparkSession, dataset: str) -> DataFrame:
    return ops.product_sales(ops.product_status(_t(spark, dataset, "products")),
                             _t(spark, dataset, "categories"), _t(spark, dataset, "order_details"))


def product_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Per-product sales summary, highest revenue first with unsold products leading."""
    return _sales(spark, dataset)


def load_summary(sales: DataFrame, target: str, if_exists: str = "ignore") -> DataFrame:
    """Store the product summary in ``if_exists`` mode, then count the stored target.

    The count reads the stored files, so an existing target kept by 'ignore' is what
    gets counted."""
    from pyspark.sql import functions as F

    materialize(sales, target, if_exists)
    return sales.sparkSession.read.parquet(target).agg(F.count(F.lit(1)).alias("loaded_rows"))


def load_product_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Store the product summary in a new target and count the stored rows."""
    return load_summary(_sales(spark, dataset), fresh_dir(spark, "product_sales"))


def segment_by_country(spark: SparkSession, dataset: str) -> DataFrame:
    """Customers and net spend per standardised country and segment."""
    return ops.segment_by_country(_segments(spark, dataset), _standardized(spark, dataset))


def category_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Units sold and revenue per category, highest revenue first."""
    return ops.category_revenue(_sales(spark, dataset))


def pending_orders_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Pending and delivered orders per ship region after filling."""
    return ops.pending_orders_by_region(ops.clean_orders(_t(spark, dataset, "trade_orders")))


PENDING_ORDERS_BY_REGION_SQL = """
SELECT COALESCE(ship_region, 'Unknown') AS ship_region,
       COUNT(*) FILTER (WHERE shipped_date IS NULL) AS pending,
       COUNT(*) FILTER (WHERE shipped_date IS NOT NULL) AS delivered
FROM trade_orders GROUP BY 1
"""


def etl_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Six closing counts of the cleaning run."""
    customers = ops.clean_customers(_t(spark, dataset, "trade_customers"))
    return ops.etl_report(customers, ops.clean_orders(_t(spark, dataset, "trade_orders")),
                          ops.product_status(_t(spark, dataset, "products")),
                          _segments(spark, dataset), _sales(spark, dataset))


def run_cleaning_job(spark: SparkSession, dataset: str, out: str, summary_mode: str = "ignore",
                     run_id: str | None = None) -> DataFrame:
    """The whole order-side run on ``dataset``, writing under ``out``.

    Order of steps: profile the raw tables (stored first, so profiling strictly precedes
    filling), clean customers and orders, flag products, segment customers, build the
    external and standardised customer tables, store the product summary unless it is
    already there, count the stored summary, and return the six-count report on the
    stored, cleaned outputs. Each run writes to its own folder (see
    :func:`~tidewater.sources.store.run_folder`); only the product summary is shared by
    all runs into ``out``.
    """
    summary = f"{out.rstrip('/')}/product_sales"
    out = run_folder(out, run_id)
    raw = {n: _t(spark, dataset, n) for n in
           ("trade_customers", "trade_orders", "order_details", "products", "categories", "staff")}
    materialize(ops.quality_checks(raw["trade_orders"], raw["trade_customers"], raw["products"], raw["staff"]),
                f"{out}/quality_checks")
    customers = store_and_reload(ops.clean_customers(raw["trade_customers"]), f"{out}/customers_clean")
    orders = store_and_reload(ops.clean_orders(raw["trade_orders"]), f"{out}/orders_clean")
    products = store_and_reload(ops.product_status(raw["products"]), f"{out}/products_flagged")
    segments = store_and_reload(ops.customer_segments(customers, orders, raw["order_details"]),
                                f"{out}/customer_segments")
    materialize(ops.status_counts(orders, products, segments), f"{out}/status_counts")
    external = store_and_reload(ops.external_country_codes(customers), f"{out}/external_customers")
    standardized = store_and_reload(ops.standardize_countries(customers, external), f"{out}/standardized_customers")
    materialize(ops.country_reconciliation(standardized), f"{out}/country_reconciliation")
    sales = ops.product_sales(products, raw["categories"], raw["order_details"])
    loaded = load_summary(sales, summary, summary_mode)
    materialize(loaded, f"{out}/load_count")
    stored_sales = spark.read.parquet(summary)
    return ops.etl_report(customers, orders, products, segments, stored_sales)


def cleaning_etl_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The whole cleaning run into a new output folder; returns its closing report."""
    return run_cleaning_job(spark, dataset, fresh_dir(spark, "cleaning_run"))
