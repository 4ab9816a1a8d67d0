"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema skips schema inference, keeps types stable when a
folder holds files written by different writers, and lets Catalyst prune columns and
push filters into the Parquet scan from the first plan on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS, TSNTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # order side
    "categories": _schema(("category_id", I), ("category_name", S), ("description", S)),
    "products": _schema(
        ("product_id", I), ("product_name", S), ("supplier_id", I), ("category_id", I),
        ("quantity_per_unit", S), ("unit_price", MONEY), ("units_in_stock", I), ("discontinued", I),
    ),
    "trade_customers": _schema(
        ("customer_id", S), ("company_name", S), ("contact_name", S), ("country", S),
        ("region", S), ("city", S), ("postal_code", S), ("phone", S),
    ),
    "trade_orders": _schema(
        ("order_id", L), ("customer_id", S), ("employee_id", I), ("order_date", TSNTZ),
        ("required_date", D), ("shipped_date", D), ("ship_via", I), ("freight", MONEY),
        ("ship_city", S), ("ship_region", S), ("ship_country", S),
    ),
    "order_details": _schema(
        ("order_id", L), ("product_id", I), ("unit_price", MONEY), ("quantity", I), ("discount", RATE),
    ),
    # rental side
    "staff": _schema(
        ("staff_id", I), ("first_name", S), ("last_name", S), ("title", S), ("reports_to", I),
        ("store_id", I), ("username", S), ("db_role", S), ("can_login", B), ("active", B),
        ("hired_at", D),
    ),
    "patrons": _schema(
        ("customer_id", L), ("store_id", I), ("first_name", S), ("last_name", S), ("email", S),
        ("address_id", L), ("activebool", B), ("create_date", D), ("active", I), ("last_update", TSNTZ),
    ),
    "rentals": _schema(
        ("rental_id", L), ("rental_date", TSNTZ), ("inventory_id", L), ("customer_id", L),
        ("return_date", TSNTZ), ("staff_id", I), ("last_update", TSNTZ),
    ),
    "payments": _schema(
        ("payment_id", L), ("customer_id", L), ("staff_id", I), ("rental_id", L), ("amount", MONEY),
        ("payment_date", TSNTZ),
    ),
    "patron_changes": _schema(
        ("change_id", L), ("customer_id", L), ("seq", L), ("deleted", B), ("store_id", I),
        ("first_name", S), ("last_name", S), ("email", S), ("active", I), ("changed_at", TS),
        ("ingested_at", TS), ("actor", S),
    ),
    # operations logs
    "backup_runs": _schema(
        ("run_id", L), ("database_name", S), ("kind", S), ("status", S), ("size_bytes", L),
        ("started_at", TS), ("finished_at", TS), ("host", S), ("message", S),
    ),
    "access_log": _schema(
        ("event_id", L), ("staff_id", I), ("username", S), ("table_name", S), ("action", S),
        ("full_scan", B), ("rows_read", L), ("logged_at", TS), ("received_at", TS), ("client_addr", S),
    ),
}

# The twelve tables of the data set, in the order reports list them.
TABLES: tuple[str, ...] = (
    "trade_customers", "trade_orders", "order_details", "products", "categories", "staff",
    "patrons", "rentals", "payments", "patron_changes", "backup_runs", "access_log",
)


def table_path(dataset: str, name: str) -> str:
    """Location of table ``name`` inside a data-set folder (one Parquet file or folder each)."""
    return f"{dataset.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Scan one table of a data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset, name))


def read_tables(spark: SparkSession, dataset: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, dataset, name) for name in names}
