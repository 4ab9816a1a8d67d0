"""Summaries of order lines that are kept current from partial sums.

Each batch of added or removed lines leaves its sums per customer and per product, a few rows
whatever the batch's size. A summary is the total of all batches, so no line is read twice, and the
order of the batches doesn't matter. Sums are exact, so removing a batch undoes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import cents, line_gross, line_net
from tidewater.operators import etl
from tidewater.sources.store import append_once, read_log


def apply_batch(lines: DataFrame, orders: DataFrame, out: str, name: str, sign: int) -> None:
    """Add (``sign`` 1) or remove (-1) the sums of ``lines`` under ``out``, once for each ``name``.

    Lines of unknown orders are left out. Lines to remove must have been added before."""
    known = lines.join(orders.select("order_id", "customer_id"), "order_id")
    gross, net = line_gross() * F.lit(sign), line_net() * F.lit(sign)
    count = lambda c: (F.count(c) * sign).alias("net_lines" if c == "discount" else "lines")
    append_once(known.groupBy("customer_id").agg(F.sum(gross).alias("gross"), F.sum(net).alias("net"), count("discount")),
                f"{out}/customer_sums", name)
    append_once(known.groupBy("product_id").agg(F.sum(F.col("quantity") * sign).alias("units"), F.sum(gross).alias("gross"), count("order_id")),
                f"{out}/product_sums", name)


def customer_segments(spark: SparkSession, out: str, customers: DataFrame) -> DataFrame:
    """(customer_id, net_spend, segment) for the lines that are left."""
    sums = read_log(spark, f"{out}/customer_sums").groupBy("customer_id").agg(
        F.sum("gross").alias("gross"), F.sum("net").alias("net"), F.sum("net_lines").alias("net_lines"))
    return customers.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id", F.when(F.col("net_lines") > 0, cents("net")).alias("net_spend"), etl.segment_label(F.col("gross")).alias("segment"))


def product_sales(spark: SparkSession, out: str, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product sales summary for the lines that are left."""
    sums = read_log(spark, f"{out}/product_sums").groupBy("product_id").agg(
        F.sum("units").alias("units_sold"), F.sum("gross").alias("gross"), F.sum("lines").alias("lines")).where("lines > 0")
    return etl.priced_totals(etl.product_status(products), categories, sums)
