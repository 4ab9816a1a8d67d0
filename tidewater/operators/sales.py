"""Daily sales summaries, products bought together, and customers entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import TOTAL, cents, line_gross, line_net
from tidewater.operators import etl

UNKNOWN_ORDER, UNKNOWN_PRODUCT = "unknown order", "unknown product"
# Other spellings of a country, in lower case, and the one they stand for.
COUNTRY_SPELLINGS = {"us": "usa", "united states": "usa", "gb": "uk", "united kingdom": "uk"}


def dated_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with the ``order_day`` of its order and, for a line whose order
    or product isn't known, the ``reason`` to set it aside."""
    days = orders.groupBy("order_id").agg(F.min(F.to_date("order_date")).alias("order_day"), F.lit(True).alias("_order"))
    known = products.select("product_id", F.lit(True).alias("_product")).distinct()
    reason = F.when(F.col("_order").isNull(), UNKNOWN_ORDER).when(F.col("_product").isNull(), UNKNOWN_PRODUCT)
    return lines.join(days, "order_id", "left").join(known, "product_id", "left").select(
        *lines.columns, "order_day", reason.alias("reason"))


def daily_sales(dated: DataFrame) -> DataFrame:
    """Lines, units, gross and net sales per order day and product; net leaves out lines
    without a discount value. Sums are exact and rounded once."""
    return dated.where("reason IS NULL").groupBy("order_day", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        cents(F.sum(line_gross())).alias("gross"), cents(F.sum(line_net())).alias("net"))


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order: distinct orders with both and with each one, and
    how much more often they meet than independent products would (``lift``).

    An order holds each product once before it is joined with itself, so repeated lines and
    very long orders cost no more than the number of different products."""
    held = lines.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    other = held.withColumnRenamed("product_id", "product_b")
    both = held.join(other, "order_id").where("product_id < product_b").groupBy(
        F.col("product_id").alias("product_a"), "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (single.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    orders = lines.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_both") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def _plain(text: str) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, " +", " ")))


def kept_customers(customers: DataFrame) -> DataFrame:
    """``customers`` with ``kept_id``, the lowest id of the same company.

    Rows are one company if name and country agree but for letter case, blanks and the
    spelling of the country; a row without either stays alone."""
    country = _plain("country")
    for spelling, usual in COUNTRY_SPELLINGS.items():
        country = F.when(_plain("country") == spelling, usual).otherwise(country)
    named = customers.withColumns({"_company": _plain("company_name"), "_country": country})
    lowest = named.where("_company IS NOT NULL AND _country IS NOT NULL").groupBy("_company", "_country").agg(
        F.min("customer_id").alias("_lowest"))
    return named.join(lowest, ["_company", "_country"], "left").select(
        *customers.columns, F.coalesce("_lowest", "customer_id").alias("kept_id"))


def with_kept_ids(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """``orders`` that name the kept customer instead of a merged one (customer_id, kept_id)."""
    kept = merged.groupBy("customer_id").agg(F.min("kept_id").alias("_kept"))
    return orders.join(kept, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("_kept", "customer_id")).select(*orders.columns)


def sales_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every order line, repeats included, with exact amounts and the cleaned values of its order,
    customer and product. What isn't known stays NULL, and the line stays.

    The order's values and its customer's are joined first, so the lines cross one large join."""
    segments = etl.customer_segments(customers, orders, lines).select("customer_id", "segment")
    known = etl.standardize_countries(customers, etl.external_country_codes(customers)).select(
        "customer_id", "company_name", F.col("country_standardized").alias("country"))
    sold = etl.clean_orders(orders).select("order_id", "customer_id", "order_date", "ship_region", "delivery_status").join(
        known.join(segments, "customer_id"), "customer_id", "left")
    goods = etl.product_status(products).select("product_id", "product_name", F.col("status").alias("product_status"), "category_id").join(
        categories.select("category_id", "category_name"), "category_id", "left")
    return lines.join(sold, "order_id", "left").join(goods, "product_id", "left").select(
        "order_id", "product_id", "quantity", "unit_price", "discount", line_gross().cast(TOTAL).alias("gross"),
        line_net().cast("decimal(38,4)").alias("net"), "customer_id", "order_date", "ship_region", "delivery_status", "company_name",
        "country", "segment", "product_name", "product_status", "category_name")
