"""Rental-side monitoring run: inventory, hotspots, key layout, lookups and rankings."""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import analytics as ops
from tidewater.operators import hierarchy, inventory, layout
from tidewater.operators.integrity import same_rows
from tidewater.operators.reports import constant_rows, metric_report, metric_rows
from tidewater.session import checkpoint_root, fresh_dir
from tidewater.sources.store import append_once, read_log, run_folder, store_and_reload
from tidewater.sources.tables import TABLES, read_table, table_path

LOOKUP_CUSTOMER = 1
AS_OF = "2026-01-01 00:00:00"
NAMES = ("first_name", "last_name")


def _t(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return read_table(spark, dataset, name)


def rental_lookup(spark: SparkSession, dataset: str, customer_id: int = LOOKUP_CUSTOMER) -> DataFrame:
    """Rental id and date of one patron's rentals."""
    return ops.lookup(_t(spark, dataset, "rentals"), "customer_id", customer_id, ["rental_id", "rental_date"])


RENTAL_LOOKUP_SQL = f"SELECT rental_id, rental_date FROM rentals WHERE customer_id = {LOOKUP_CUSTOMER}"


def bound_patron_lookup(spark: SparkSession, dataset: str, p: str = str(LOOKUP_CUSTOMER)) -> DataFrame:
    """One patron by an id passed as bound text."""
    return ops.bound_lookup(_t(spark, dataset, "patrons"), "customer_id", p,
                            ["customer_id", "first_name", "last_name"])


BOUND_PATRON_LOOKUP_SQL = f"""
SELECT customer_id, first_name, last_name FROM patrons WHERE customer_id = {LOOKUP_CUSTOMER}
ORDER BY first_name, last_name LIMIT 1
"""


def top_renters_by_count(spark: SparkSession, dataset: str) -> DataFrame:
    """The ten patrons with the most rentals."""
    return ops.top_by_count(_t(spark, dataset, "patrons"), _t(spark, dataset, "rentals"), "customer_id", NAMES)


TOP_RENTERS_BY_COUNT_SQL = """
SELECT p.customer_id, p.first_name, p.last_name, r.rental_count
FROM (SELECT customer_id, COUNT(*) AS rental_count FROM rentals GROUP BY customer_id) r
JOIN patrons p ON p.customer_id = r.customer_id
ORDER BY r.rental_count DESC, p.customer_id LIMIT 10
"""


def top_payers_by_sum(spark: SparkSession, dataset: str) -> DataFrame:
    """The ten patrons with the highest payment totals."""
    return ops.top_by_sum(_t(spark, dataset, "patrons"), _t(spark, dataset, "payments"), "customer_id",
                          "amount", NAMES)


TOP_PAYERS_BY_SUM_SQL = """
SELECT p.customer_id, p.first_name, p.last_name, s.total_paid
FROM (SELECT customer_id, CAST(ROUND(SUM(amount), 2) AS DECIMAL(38,2)) AS total_paid FROM payments GROUP BY customer_id) s
JOIN patrons p ON p.customer_id = s.customer_id
ORDER BY s.total_paid DESC, p.customer_id LIMIT 10
"""


def monthly_rentals(spark: SparkSession, dataset: str) -> DataFrame:
    """Rentals, renting patrons and unreturned rentals per month."""
    return ops.monthly_rentals(_t(spark, dataset, "rentals"))


MONTHLY_RENTALS_SQL = """
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, COUNT(*) AS rentals,
       COUNT(DISTINCT customer_id) AS patrons, COUNT(*) FILTER (WHERE return_date IS NULL) AS unreturned
FROM rentals GROUP BY 1
"""


def rental_payment_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Payments beside the rentals they name: unpaid rentals, other payers, unknown rentals."""
    return ops.rental_payments(_t(spark, dataset, "rentals"), _t(spark, dataset, "payments"))


RENTAL_PAYMENT_RECONCILIATION_SQL = """
WITH r AS (SELECT rental_id, MIN(customer_id) AS customer_id FROM rentals GROUP BY 1),
named AS (SELECT rental_id FROM rentals UNION SELECT rental_id FROM payments)
SELECT n.rental_id, ANY_VALUE(r.customer_id) AS customer_id, COUNT(p.payment_id) AS payments,
       CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(38,2)) AS paid,
       COUNT(*) FILTER (WHERE p.customer_id <> r.customer_id) AS other_payer
FROM named n LEFT JOIN r ON r.rental_id = n.rental_id
LEFT JOIN payments p ON p.rental_id IS NOT DISTINCT FROM n.rental_id
GROUP BY n.rental_id
"""


def patron_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """How many patrons still rent in each month after the month of their first rental."""
    return ops.patron_retention(_t(spark, dataset, "rentals"))


PATRON_RETENTION_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', MIN(rental_date)) AS cohort FROM rentals GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', rental_date)) AS INTEGER) AS months_since,
       COUNT(DISTINCT r.customer_id) AS patrons, ANY_VALUE(cohort_size) AS cohort_size
FROM rentals r JOIN f ON r.customer_id IS NOT DISTINCT FROM f.customer_id JOIN s USING (cohort) GROUP BY 1, 2
"""


def unreturned_rentals(spark: SparkSession, dataset: str, as_of: str = AS_OF) -> DataFrame:
    """Open rentals as of a time with patron contact data and days outstanding."""
    return ops.unreturned_rentals(_t(spark, dataset, "rentals"), _t(spark, dataset, "patrons"), as_of)


UNRETURNED_RENTALS_SQL = f"""
SELECT r.rental_id, r.customer_id, p.first_name, p.last_name, p.email,
       CAST(floor(epoch(TIMESTAMP '{AS_OF}' - r.rental_date) / 86400) AS BIGINT) AS days_out
FROM rentals r LEFT JOIN patrons p ON p.customer_id = r.customer_id
WHERE r.return_date IS NULL AND r.rental_date < TIMESTAMP '{AS_OF}'
"""


def store_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Payments, paying patrons and totals per store."""
    return ops.store_revenue(_t(spark, dataset, "payments"), _t(spark, dataset, "patrons"))


STORE_REVENUE_SQL = """
SELECT p.store_id, COUNT(*) AS payments, COUNT(DISTINCT y.customer_id) AS patrons,
       CAST(SUM(y.amount) AS DECIMAL(38,2)) AS total
FROM payments y JOIN patrons p ON p.customer_id = y.customer_id GROUP BY p.store_id
"""


def employee_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Orders and net sales per employee with the manager."""
    return ops.employee_sales(_t(spark, dataset, "staff"), _t(spark, dataset, "trade_orders"),
                              _t(spark, dataset, "order_details"))


EMPLOYEE_SALES_SQL = """
SELECT s.staff_id, s.first_name, s.last_name, s.reports_to,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(ROUND(SUM(od.unit_price * od.quantity * (1 - od.discount)), 2) AS DECIMAL(38,2)) AS net_sales
FROM staff s
LEFT JOIN trade_orders o ON o.employee_id = s.staff_id
LEFT JOIN order_details od ON od.order_id = o.order_id
GROUP BY s.staff_id, s.first_name, s.last_name, s.reports_to
"""


def reporting_chain(spark: SparkSession, dataset: str) -> DataFrame:
    """Top of each employee's management chain and the depth below it."""
    return hierarchy.reporting_chain(_t(spark, dataset, "staff"))


REPORTING_CHAIN_SQL = """
WITH RECURSIVE nodes AS (
    SELECT s.staff_id, CASE WHEN p.staff_id IS NULL THEN NULL ELSE s.reports_to END AS parent
    FROM staff s LEFT JOIN (SELECT DISTINCT staff_id FROM staff) p ON s.reports_to = p.staff_id
),
walk(start, cur, depth) AS (
    SELECT staff_id, staff_id, 0 FROM nodes
    UNION ALL
    SELECT w.start, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.staff_id = w.cur
    WHERE n.parent IS NOT NULL AND w.depth < (SELECT COUNT(*) FROM nodes)
),
tops AS (SELECT w.start, w.cur, w.depth FROM walk w JOIN nodes n ON n.staff_id = w.cur WHERE n.parent IS NULL)
SELECT n.staff_id, t.cur AS top_id, t.depth FROM nodes n LEFT JOIN tops t ON t.start = n.staff_id
"""


def staff_workload(spark: SparkSession, dataset: str) -> DataFrame:
    """Rentals handled and payments taken per staff member and month."""
    staff = _t(spark, dataset, "staff")
    return ops.staff_workload(staff, hierarchy.reporting_chain(staff), _t(spark, dataset, "rentals"), _t(spark, dataset, "payments"))


STAFF_WORKLOAD_SQL = f"""
WITH chain AS (SELECT DISTINCT * FROM ({REPORTING_CHAIN_SQL}) c),
r AS (SELECT staff_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, COUNT(*) AS rentals
      FROM rentals WHERE rental_date IS NOT NULL GROUP BY ALL),
p AS (SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(*) AS payments, SUM(amount) AS total
      FROM payments WHERE payment_date IS NOT NULL GROUP BY ALL),
m AS (SELECT staff_id, month, COALESCE(rentals, 0) AS rentals, COALESCE(payments, 0) AS payments, COALESCE(total, 0) AS total
      FROM r FULL JOIN p USING (staff_id, month))
SELECT s.staff_id, m.month, s.first_name, s.last_name, s.reports_to, c.top_id, c.depth, m.rentals, m.payments, m.total
FROM staff s LEFT JOIN chain c ON c.staff_id = s.staff_id JOIN m ON m.staff_id = s.staff_id
"""

TURNOVER_MONTHS = ("2024-01-01", "2025-12-01")


def inventory_turnover(spark: SparkSession, dataset: str, first_month: str = TURNOVER_MONTHS[0],
                       last_month: str = TURNOVER_MONTHS[1]) -> DataFrame:
    """Rentals and days out on rent per inventory item and month, idle months included."""
    inventory_schema = "inventory_id long, film_id long, store_id int, last_update timestamp_ntz"
    items = spark.read.schema(inventory_schema).parquet(table_path(dataset, "inventory"))
    return ops.inventory_turnover(items, _t(spark, dataset, "rentals"), first_month, last_month)


# --- inventory and hotspots ---------------------------------------------------------

def _inventory(spark: SparkSession, dataset: str) -> DataFrame:
    return inventory.table_inventory(
        spark, {n: (_t(spark, dataset, n), table_path(dataset, n)) for n in TABLES})


def table_inventory(spark: SparkSession, dataset: str) -> DataFrame:
    """Exact rows and stored bytes of the twelve tables, largest first."""
    return _inventory(spark, dataset)


def storage_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Total stored bytes of the data set and the size text."""
    return inventory.storage_total(spark, [table_path(dataset, n) for n in TABLES])


def scan_hotspots(spark: SparkSession, dataset: str) -> DataFrame:
    """The five tables with the most full scans in the access log."""
    return inventory.scan_hotspots(_t(spark, dataset, "access_log"))


SCAN_HOTSPOTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM access_log)
SELECT lower(table_name) AS table_name, COUNT(*) FILTER (WHERE full_scan) AS full_scans,
       COUNT(*) FILTER (WHERE NOT full_scan) AS keyed_scans, COUNT(*) AS events,
       CAST(SUM(rows_read) AS BIGINT) AS rows_read
FROM e GROUP BY 1 ORDER BY full_scans DESC, table_name LIMIT 5
"""


def role_count(staff: DataFrame) -> F.Column:
    """Distinct database roles plus logins holding a role (one principal per login)."""
    return F.count_distinct("db_role") + F.count_if(F.col("can_login") & F.col("db_role").isNotNull())


def monitoring_report_of(spark: SparkSession, rentals: DataFrame, payments: DataFrame, staff: DataFrame,
                         new_indexes: str = "4", removed_indexes: str = "1") -> DataFrame:
    """Closing monitoring report: two layout figures given as arguments, then counts."""
    return metric_report([
        constant_rows(spark, [("New index count", new_indexes), ("Removed unused index", removed_indexes)]),
        metric_rows(rentals, [("Rental rows", F.count(F.lit(1)))], order_base=2),
        metric_rows(payments, [("Payment rows", F.count(F.lit(1)))], order_base=3),
        metric_rows(staff, [("Role count", role_count(staff))], order_base=4),
    ])


def monitoring_report(spark: SparkSession, dataset: str) -> DataFrame:
    """The closing monitoring report with its default layout figures."""
    return monitoring_report_of(spark, _t(spark, dataset, "rentals"), _t(spark, dataset, "payments"),
                                _t(spark, dataset, "staff"))


MONITORING_REPORT_SQL = """
SELECT 'New index count' AS label, '4' AS value
UNION ALL SELECT 'Removed unused index', '1'
UNION ALL SELECT 'Rental rows', CAST(COUNT(*) AS VARCHAR) FROM rentals
UNION ALL SELECT 'Payment rows', CAST(COUNT(*) AS VARCHAR) FROM payments
UNION ALL SELECT 'Role count', CAST(COUNT(DISTINCT db_role) + COUNT(*) FILTER (WHERE can_login AND db_role IS NOT NULL) AS VARCHAR) FROM staff
"""


def cluster_rentals_by_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """A copy of rentals laid out by customer_id, read back with the original columns."""
    rentals = _t(spark, dataset, "rentals")
    target = fresh_dir(spark, "rentals_by_customer")
    layout.cluster_by_key(rentals, "customer_id", target, tie_break="rental_id")
    return layout.read_clustered(spark, target, rentals.schema)


CLUSTER_RENTALS_BY_CUSTOMER_SQL = "SELECT * FROM rentals"


def run_monitoring_job(spark: SparkSession, dataset: str, out: str, customer_id: int = LOOKUP_CUSTOMER,
                       buckets: int = 16, run_id: str | None = None) -> DataFrame:
    """The whole monitoring run on ``dataset``, writing under ``out``.

    Stores the table inventory and the scan hotspots, runs the key lookup and both
    top-10 rankings, lays out rentals and payments by customer_id, repeats the lookup
    and rankings on the laid-out copies and checks that nothing changed, then returns
    the closing report. Each run writes to its own folder; a stopped run continues under
    its ``run_id``."""
    out = run_folder(out, run_id)
    rentals, payments = _t(spark, dataset, "rentals"), _t(spark, dataset, "payments")
    patrons, staff = _t(spark, dataset, "patrons"), _t(spark, dataset, "staff")
    store_and_reload(_inventory(spark, dataset), f"{out}/table_inventory")
    store_and_reload(inventory.scan_hotspots(_t(spark, dataset, "access_log")), f"{out}/scan_hotspots")

    def lookup(r: DataFrame) -> DataFrame:
        return ops.lookup(r, "customer_id", customer_id, ["rental_id", "rental_date"])

    def rankings(r: DataFrame, p: DataFrame) -> list:
        # Ten rows each, so collecting them is bounded.
        return [ops.top_by_count(patrons, r, "customer_id", NAMES).collect(),
                ops.top_by_sum(patrons, p, "customer_id", "amount", NAMES).collect()]

    before = rankings(rentals, payments)
    layout.cluster_by_key(rentals, "customer_id", f"{out}/rentals_by_customer", buckets, tie_break="rental_id",
                          if_exists="ignore")
    layout.cluster_by_key(payments, "customer_id", f"{out}/payments_by_customer", buckets, tie_break="payment_id",
                          if_exists="ignore")
    r2 = layout.read_clustered(spark, f"{out}/rentals_by_customer", rentals.schema)
    p2 = layout.read_clustered(spark, f"{out}/payments_by_customer", payments.schema)
    fast = layout.clustered_lookup(spark, f"{out}/rentals_by_customer", "customer_id", customer_id,
                                   ["rental_id", "rental_date"], buckets)
    if rankings(r2, p2) != before:
        raise AssertionError("the laid-out copies changed a ranking")
    if not (same_rows(lookup(rentals), lookup(r2)) and same_rows(lookup(rentals), fast)):
        raise AssertionError("the laid-out copy changed the key lookup")
    for orig, copy, name in ((rentals, r2, "rentals"), (payments, p2, "payments")):
        if not same_rows(orig, copy):
            raise AssertionError(f"the laid-out {name} copy does not hold the same rows")
    return monitoring_report_of(spark, rentals, payments, staff)


def tuning_monitor_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The whole monitoring run into a new output folder; returns its closing report."""
    return run_monitoring_job(spark, dataset, fresh_dir(spark, "monitoring_run"))


TUNING_MONITOR_JOB_SQL = MONITORING_REPORT_SQL


def user_session_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Access sessions per user (a 30-minute pause ends one) with statements, tables and
    full scans."""
    return inventory.user_sessions(_t(spark, dataset, "access_log"))


USER_SESSION_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, username, lower(table_name) AS t, full_scan, logged_at FROM access_log),
g AS (SELECT *, CASE WHEN lag(logged_at) OVER w IS NULL
                      OR logged_at - lag(logged_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY username ORDER BY logged_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY username ORDER BY logged_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT username, min(logged_at) AS session_start, max(logged_at) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS statements, COUNT(DISTINCT t) AS tables, COUNT(*) FILTER (WHERE full_scan) AS full_scans
FROM s GROUP BY username, sid
"""


def record_inventory(spark: SparkSession, dataset: str, log_root: str, day) -> DataFrame:
    """Append the data set's table inventory for ``day`` to the log at ``log_root``, once
    per day, and return the whole log."""
    stamp = F.lit(day).cast("date")
    append_once(_inventory(spark, dataset).withColumn("day", stamp), log_root, str(day))
    return read_log(spark, log_root)


def table_growth_trend(spark: SparkSession, dataset: str, log_root: str | None = None) -> DataFrame:
    """Rows and stored bytes per table per recorded day, with growth since the previous
    recorded day. Each day's first call adds that day to the data set's inventory log, which
    stays in the session's shared folder unless ``log_root`` names another place."""
    kept = log_root or f"{checkpoint_root(spark).rstrip('/')}/inventory-log-{crc32(dataset.rstrip('/').encode()):08x}"
    return inventory.table_growth(record_inventory(spark, dataset, kept, dt.date.today()))
