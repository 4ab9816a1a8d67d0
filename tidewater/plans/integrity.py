"""Key and reference checks over the whole data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import integrity as ops
from tidewater.session import fresh_dir
from tidewater.sources.store import store_and_reload
from tidewater.sources.tables import SCHEMAS, TABLES, read_table

# Declared key of each table: its first column, except order lines.
KEY_COLUMNS = {name: [SCHEMAS[name].fields[0].name] for name in TABLES}
KEY_COLUMNS["order_details"] = ["order_id", "product_id"]

# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("trade_orders", "customer_id", "trade_customers", "customer_id"),
    ("trade_orders", "employee_id", "staff", "staff_id"),
    ("staff", "reports_to", "staff", "staff_id"),
    ("rentals", "staff_id", "staff", "staff_id"),
    ("payments", "staff_id", "staff", "staff_id"),
    ("access_log", "staff_id", "staff", "staff_id"),
    ("order_details", "order_id", "trade_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("rentals", "customer_id", "patrons", "customer_id"),
    ("payments", "customer_id", "patrons", "customer_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
)


def key_uniqueness_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Nulls, repeated keys and repeated rows for every table's declared key."""
    return ops.key_uniqueness([(n, read_table(spark, dataset, n), KEY_COLUMNS[n]) for n in TABLES])


def _key_profile_sql(name: str, keys: list[str]) -> str:
    null_any = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS table_name, '{",".join(keys)}' AS key_columns,
  (SELECT COUNT(*) FROM {name}) AS rows,
  (SELECT COUNT(*) FROM {name} WHERE {null_any}) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {key_list} FROM {name} WHERE NOT ({null_any}))) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT {key_list} FROM {name} WHERE NOT ({null_any}) GROUP BY {key_list} HAVING COUNT(*) > 1)) AS repeated_keys,
  (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"""


KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL".join(_key_profile_sql(n, KEY_COLUMNS[n]) for n in TABLES)


def orphans(spark: SparkSession, dataset: str) -> DataFrame:
    """Every orphan child row of every declared relationship."""
    out = None
    for child, col, parent, pcol in RELATIONSHIPS:
        o = ops.orphan_rows(read_table(spark, dataset, child), child, col, read_table(spark, dataset, parent),
                            parent, pcol)
        out = o if out is None else out.unionByName(o)
    return out


def orphan_references(spark: SparkSession, dataset: str) -> DataFrame:
    """Orphan rows and values per relationship; the orphan rows are stored for review."""
    stored = store_and_reload(orphans(spark, dataset), fresh_dir(spark, "orphan_rows"))
    return ops.orphan_summary(stored, [(c, col, p) for c, col, p, _ in RELATIONSHIPS])


ORPHAN_REFERENCES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       COUNT(*) AS orphan_rows, COUNT(DISTINCT x.{col}) AS orphan_values
FROM {c} x WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, col, p, pc in RELATIONSHIPS
)
