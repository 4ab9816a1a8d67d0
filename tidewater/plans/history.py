"""The history of patrons as periods of validity, and payments beside the patron of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import history as ops
from tidewater.session import fresh_dir
from tidewater.sources.store import store_and_reload
from tidewater.sources.tables import read_table

PATRON_COLUMNS = ("store_id", "first_name", "last_name", "email", "active")


def write_patron_history(spark: SparkSession, dataset: str, out: str) -> DataFrame:
    """Write every state of every patron with the time it was in force, and return it.

    Fails if two periods of a patron overlap. An existing history under ``out`` is kept."""
    periods = ops.validity_periods(read_table(spark, dataset, "patrons"), read_table(spark, dataset, "patron_changes"), PATRON_COLUMNS)
    stored = store_and_reload(periods, f"{out.rstrip('/')}/patron_history")
    if not ops.overlaps(stored).isEmpty():
        raise AssertionError("periods of a patron overlap")
    return stored


def patron_history_job(spark: SparkSession, dataset: str) -> DataFrame:
    """The full history of patrons, written to a new folder."""
    return write_patron_history(spark, dataset, fresh_dir(spark, "patron_history"))


PATRON_HISTORY_JOB_SQL = """
WITH v AS (SELECT DISTINCT ON (change_id) * FROM patron_changes),
p AS (SELECT v.*, (SELECT MIN(w.changed_at) FROM v w WHERE w.customer_id = v.customer_id AND w.seq > v.seq) AS valid_to FROM v)
SELECT customer_id, NULL AS change_id, store_id, first_name, last_name, email, active, NULL AS valid_from,
       (SELECT MIN(changed_at) FROM v WHERE v.customer_id = s.customer_id) AS valid_to FROM patrons s
UNION ALL
SELECT customer_id, change_id, store_id, first_name, last_name, email, active, changed_at, valid_to
FROM p WHERE (valid_to IS NULL OR valid_to > changed_at) AND NOT deleted
"""


def payments_as_of(spark: SparkSession, dataset: str) -> DataFrame:
    """Each payment with the store and status that its patron had at that moment."""
    payments = read_table(spark, dataset, "payments").select("payment_id", "customer_id", "amount", "payment_date")
    periods = ops.validity_periods(read_table(spark, dataset, "patrons"), read_table(spark, dataset, "patron_changes"), PATRON_COLUMNS)
    return ops.as_of(payments, "payment_date", periods, ("change_id", "store_id", "active"))


PAYMENTS_AS_OF_SQL = f"""
SELECT y.payment_id, y.customer_id, y.amount, y.payment_date, h.customer_id IS NOT NULL AS known, h.change_id, h.store_id, h.active
FROM payments y LEFT JOIN ({PATRON_HISTORY_JOB_SQL}) h ON h.customer_id = y.customer_id
 AND (h.valid_from IS NULL OR timezone('UTC', h.valid_from) <= y.payment_date)
 AND (h.valid_to IS NULL OR timezone('UTC', h.valid_to) > y.payment_date)
"""
