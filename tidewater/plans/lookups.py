"""Lookups served by stored copies: rentals by two keys, parts of names, encrypted e-mails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import crypto, layout, names
from tidewater.session import fresh_dir
from tidewater.sources.store import store_and_reload
from tidewater.sources.tables import SCHEMAS, read_table

RENTAL_KEYS = ("customer_id", "inventory_id")
RENTAL_REQUESTS = (("customer_id", 1), ("customer_id", 2), ("customer_id", -1),
                   ("inventory_id", 1), ("inventory_id", 2), ("inventory_id", 4599))
SEARCH_TEXTS = ("Harbor", "harbor", "afé", "ill L", "Mi", "%", "_", "no such name")


def rental_key_lookup(spark: SparkSession, dataset: str, requests: Sequence[tuple[str, int]] = RENTAL_REQUESTS) -> DataFrame:
    """Rentals by patron or by rented copy, from one stored copy that serves both keys."""
    target = fresh_dir(spark, "rentals_by_keys")
    layout.cluster_by_keys(read_table(spark, dataset, "rentals"), RENTAL_KEYS, target)
    return layout.lookup_by_keys(spark, target, requests, SCHEMAS["rentals"]).select(
        "key_column", "key_value", "rental_id", "rental_date")


RENTAL_KEY_LOOKUP_SQL = f"""
SELECT key_column, key_value, rental_id, rental_date
FROM (VALUES {', '.join(f"('{k}', {v})" for k, v in RENTAL_REQUESTS)}) q(key_column, key_value)
JOIN rentals r ON key_value = CASE key_column WHEN 'customer_id' THEN r.customer_id ELSE r.inventory_id END
"""


def searchable_names(spark: SparkSession, dataset: str) -> DataFrame:
    """Companies and products as (source, id, name)."""
    companies = read_table(spark, dataset, "trade_customers").select(
        F.lit("trade_customers").alias("source"), F.col("customer_id").alias("id"), F.col("company_name").alias("name"))
    products = read_table(spark, dataset, "products").select(
        F.lit("products").alias("source"), F.col("product_id").cast("string").alias("id"), F.col("product_name").alias("name"))
    return companies.unionByName(products)


def name_search(spark: SparkSession, dataset: str, texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """Companies and products whose name contains one of ``texts``, found through a stored index."""
    target = fresh_dir(spark, "name_index")
    names.build_name_index(searchable_names(spark, dataset), target)
    return names.search_names(spark, target, texts)


NAME_SEARCH_SQL = f"""
WITH n AS (SELECT 'trade_customers' AS source, customer_id AS id, company_name AS name FROM trade_customers
           UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), product_name FROM products)
SELECT search_text, source, id, name FROM (VALUES {', '.join(f"('{t}')" for t in SEARCH_TEXTS)}) q(search_text)
JOIN n ON contains(name, search_text)
"""


def store_searchable_patrons(patrons: DataFrame, key: bytes, target: str) -> DataFrame:
    """Patrons stored with an encrypted e-mail and a search token in place of the plain e-mail."""
    token = crypto.search_token(patrons.sparkSession, F.col("email"), key)
    return store_and_reload(crypto.encrypt_column(patrons.withColumn("email_token", token), "email", key, "email_encrypted",
                                                  keep_plain=False), target)


def find_emails(stored: DataFrame, emails: DataFrame, key: bytes) -> DataFrame:
    """(email, customer_id) for each different row of ``emails`` and each patron with exactly that e-mail."""
    asked = emails.where("email IS NOT NULL").distinct()
    token = crypto.search_token(stored.sparkSession, F.col("email"), key)
    return stored.select("customer_id", "email_token").join(asked.withColumn("email_token", token), "email_token").select(
        "email", "customer_id")
