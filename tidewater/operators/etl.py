"""Order-side cleaning and ETL: profile, fill, flag, segment, standardise, summarise.

The jobs in :mod:`tidewater.plans.etl` chain these in the order a cleaning run needs:
profiling strictly before filling, and summaries on the flagged outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import cents, line_gross, line_net
from tidewater.operators.reports import metric_report, metric_rows

UNKNOWN = "Unknown"
PENDING, DELIVERED = "Pending", "Delivered"
DISCONTINUED, ACTIVE = "Discontinued", "Active"
# Spend tiers on gross spend, highest first: (label, lower bound inclusive); below all: Low.
SPEND_TIERS = (("VIP", 10000), ("Standard", 5000))
LOWEST_TIER = "Low"
# Country spellings the second source writes as codes.
CODE_OF_COUNTRY = {"USA": "US", "UK": "GB"}
# Full names each source maps its own spelling to.
PRIMARY_FULL_NAMES = {"USA": "United States", "UK": "United Kingdom"}
EXTERNAL_FULL_NAMES = {"US": "United States", "GB": "United Kingdom"}


def quality_checks(orders: DataFrame, customers: DataFrame, products: DataFrame,
                   staff: DataFrame) -> DataFrame:
    """Five data-quality counts (issue, problems) on the raw tables.

    Unshipped orders, customers without region, orders without ship region,
    discontinued products and employees without manager. Each table is scanned once;
    an empty table yields 0, never a missing row.
    """
    parts = [
        metric_rows(orders, [("Unshipped order", F.count_if(F.col("shipped_date").isNull())),
                             ("Order without ship region", F.count_if(F.col("ship_region").isNull()))],
                    "issue", "problems", positions=[0, 2]),
        metric_rows(customers, [("Customer without region", F.count_if(F.col("region").isNull()))], "issue", "problems", 1),
        metric_rows(products, [("Discontinued product", F.count_if(F.col("discontinued") == 1))], "issue", "problems", 3),
        metric_rows(staff, [("Employee without manager", F.count_if(F.col("reports_to").isNull()))], "issue", "problems", 4),
    ]
    out = metric_report(parts, "issue", "problems")
    return out.select("issue", F.col("problems").cast("bigint").alias("problems"))


def fill_missing(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Replace NULLs in the named columns; empty strings and other values stay as they are.

    Column order and types are kept, and filling twice equals filling once."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def clean_customers(customers: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Customers with a NULL region replaced by ``fill``."""
    return fill_missing(customers, {"region": fill})


def delivery_status(orders: DataFrame, shipped: str = "shipped_date", output: str = "delivery_status",
                    pending: str = PENDING, delivered: str = DELIVERED) -> DataFrame:
    """Adds ``pending`` when the ship date is NULL, else ``delivered``."""
    return orders.withColumn(output, F.when(F.col(shipped).isNull(), pending).otherwise(delivered))


def clean_orders(orders: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Orders with NULL ship regions filled and a delivery status added."""
    return delivery_status(fill_missing(orders, {"ship_region": fill}))


def product_status(products: DataFrame, flag: str = "discontinued", output: str = "status",
                   discontinued: str = DISCONTINUED, active: str = ACTIVE) -> DataFrame:
    """Adds ``discontinued`` when the flag is 1, else ``active`` (NULL and 0 are active)."""
    return products.withColumn(output, F.when(F.col(flag) == 1, discontinued).otherwise(active))


def value_counts(df: DataFrame, column: str, dimension: str) -> DataFrame:
    """Rows per value of ``column`` as (dimension, status, rows)."""
    return df.groupBy(F.col(column).alias("status")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dimension).alias("dimension"), "status", "rows"
    )


def status_counts(orders_clean: DataFrame, products_flagged: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows per delivery status, product status and customer segment."""
    return (
        value_counts(orders_clean, "delivery_status", "delivery")
        .unionByName(value_counts(products_flagged, "status", "product"))
        .unionByName(value_counts(segments, "segment", "segment"))
    )


def segment_label(gross: Column, tiers: Sequence[tuple[str, float]] = SPEND_TIERS,
                  lowest: str = LOWEST_TIER) -> Column:
    """First tier whose lower bound ``gross`` reaches; NULL gross gets the lowest tier."""
    expr = None
    for name, bound in tiers:
        cond = gross >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(lowest) if expr is not None else F.lit(lowest)


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: line rows, gross and net amounts (one shuffle on order_id, with
    map-side partial aggregation so an order with very many lines is combined early)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(line_gross()).alias("gross"),
        F.sum(line_net()).alias("net"),
    )


def customer_segments(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                      tiers: Sequence[tuple[str, float]] = SPEND_TIERS,
                      lowest: str = LOWEST_TIER) -> DataFrame:
    """One row per customer: order lines, orders, net spend and a spend segment.

    ``order_rows`` counts line rows, plus one for each order without lines;
    ``order_count`` counts orders. Net spend drops lines with a NULL discount, is
    rounded half away from zero and is NULL when no line has a net amount. The segment
    uses unrounded gross spend; customers without lines fall in the lowest tier.

    Lines are summed per order before the join, so the join sees one row per order and
    the per-customer step one row per order; both aggregations combine map-side, which
    keeps a customer with a large share of all orders from overloading one task.
    """
    per_order = orders.select("order_id", "customer_id").join(order_line_totals(lines), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("line_rows"), F.lit(1))).alias("order_rows"),
        F.count("order_id").alias("order_count"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
    )
    joined = customers.select("customer_id", "company_name", "country").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "company_name", "country",
        F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        cents("net").alias("net_spend"),
        segment_label(F.col("gross"), tiers, lowest).alias("segment"),
    )


def recode(column: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map exact values through ``mapping``; other values (and NULL) pass through."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, dst) if expr is None else expr.when(c == src, dst)
    return expr.otherwise(c) if expr is not None else c


def recode_with_table(df: DataFrame, column: str, mapping: DataFrame, source: str, target: str,
                      output: str) -> DataFrame:
    """Map ``column`` through a mapping table (``source`` -> ``target``, unique sources);
    values without an entry, and NULL, pass through. A left join: Spark broadcasts the
    mapping when its size check allows, else it shuffles both sides."""
    m = mapping.select(F.col(source).alias("_src"), F.col(target).alias("_dst"))
    joined = df.join(m, F.col(column) == F.col("_src"), "left")
    return joined.withColumn(output, F.when(F.col("_src").isNotNull(), F.col("_dst")).otherwise(F.col(column))).drop(
        "_src", "_dst")


def external_country_codes(customers: DataFrame, mapping: Mapping[str, str] = CODE_OF_COUNTRY) -> DataFrame:
    """The second-source customer table, writing some countries as codes."""
    return customers.select(
        "customer_id", "company_name", recode("country", mapping).alias("country_code"), "region"
    )


def standardize_countries(primary: DataFrame, external: DataFrame,
                          primary_map: Mapping[str, str] = PRIMARY_FULL_NAMES,
                          external_map: Mapping[str, str] = EXTERNAL_FULL_NAMES,
                          key: str = "customer_id") -> DataFrame:
    """Both sources' countries side by side as full names, each with its own mapping.

    A left join on the key keeps every primary row; a key repeated in the external
    source repeats the customer, as it would in the source systems."""
    ext = external.select(key, recode("country_code", external_map).alias("external_country_standardized"))
    return primary.select(
        key, "company_name", recode("country", primary_map).alias("country_standardized"), "region"
    ).join(ext, key, "left").select(
        key, "company_name", "country_standardized", "external_country_standardized", "region"
    )


def country_reconciliation(standardized: DataFrame) -> DataFrame:
    """Customers per (primary, external) standardised pair; NULL is a value of its own."""
    return standardized.groupBy("country_standardized", "external_country_standardized").agg(
        F.count(F.lit(1)).alias("customers")
    )


def product_line_totals(lines: DataFrame) -> DataFrame:
    """Per product_id: units sold and gross revenue of every line, repeats included."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(line_gross()).alias("gross"),
    )


def product_sales(products_flagged: DataFrame, categories: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product with a known category: status, category, list price, units sold and
    gross revenue (discount ignored), highest revenue first with unsold products leading.

    Lines are summed per product before the join (a best seller on a tenth of all lines
    is combined map-side), so the join sees one row per product.
    """
    return priced_totals(products_flagged, categories, product_line_totals(lines))


def priced_totals(products_flagged: DataFrame, categories: DataFrame, totals: DataFrame) -> DataFrame:
    """:func:`product_sales` from the totals of :func:`product_line_totals`."""
    known = products_flagged.select("product_id", "product_name", "status", "category_id", "unit_price").join(
        categories.select("category_id", "category_name"), "category_id", "inner"
    )
    out = known.join(totals, "product_id", "left").select(
        "product_id", "product_name", "status", "category_name", "unit_price",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        cents("gross").alias("revenue"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc())


def category_revenue(sales: DataFrame) -> DataFrame:
    """Per category: products, units sold and revenue, highest revenue first (NULL first)."""
    return sales.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    ).coalesce(1).orderBy(F.col("revenue").desc_nulls_first(), F.col("category_name").asc())  # one row per category


def segment_by_country(segments: DataFrame, standardized: DataFrame) -> DataFrame:
    """Customers and net spend per standardised country and segment."""
    joined = segments.select("customer_id", "segment", "net_spend").join(
        standardized.select("customer_id", "country_standardized"), "customer_id", "inner"
    )
    return joined.groupBy("country_standardized", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("net_spend").cast("decimal(38,2)").alias("net_spend"),
    )


def pending_orders_by_region(orders_clean: DataFrame) -> DataFrame:
    """Pending and delivered orders per ship region as stored after filling."""
    return orders_clean.groupBy("ship_region").agg(
        F.count_if(F.col("delivery_status") == PENDING).alias("pending"),
        F.count_if(F.col("delivery_status") == DELIVERED).alias("delivered"),
    )


def etl_report(customers_clean: DataFrame, orders_clean: DataFrame, products_flagged: DataFrame,
               segments: DataFrame, sales: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Six closing counts of a cleaning run as (label, value) text rows."""
    return metric_report([
        metric_rows(customers_clean, [
            ("Total customers", F.count(F.lit(1))),
            ("Regions filled", F.count_if(F.col("region") == fill)),
        ], order_base=0),
        metric_rows(orders_clean, [("Pending orders", F.count_if(F.col("delivery_status") == PENDING))], order_base=2),
        metric_rows(products_flagged, [("Discontinued products", F.count_if(F.col("status") == DISCONTINUED))], order_base=3),
        metric_rows(segments, [("Segment rows", F.count(F.lit(1)))], order_base=4),
        metric_rows(sales, [("Summary rows", F.count(F.lit(1)))], order_base=5),
    ])
