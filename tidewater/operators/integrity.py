"""Key and reference checks that keyed jobs rely on, since Spark enforces no keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.inline import inline_frame


def key_profile(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row: rows, rows with a NULL key column, distinct non-NULL keys, keys held by
    more than one row, and repeated rows (rows minus distinct rows).

    Keys are counted first, which shuffles key columns only; whole rows are compared just for
    keys that are repeated or NULL."""
    any_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_null", any_null)
    counts = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).alias("repeated_keys"))
    shared = per_key.where("_rows > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    per_row = df.join(shared, same_key, "left_semi").groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
    more = per_row.agg(F.coalesce(F.sum("_more"), F.lit(0))).scalar()
    return counts.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*", more.alias("repeated_rows"))


def key_uniqueness(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """:func:`key_profile` for every (name, DataFrame, key columns) entry."""
    out = None
    for name, df, keys in tables:
        p = key_profile(df, name, keys)
        out = p if out is None else out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_table: str,
                parent_column: str) -> DataFrame:
    """Child rows (repeats included) whose non-NULL ``column`` names no parent row.

    An anti join against the parent's distinct keys; a small parent is broadcast by
    Spark's size check, and adaptive execution splits a child key that holds many rows.
    Returns (child_table, child_column, parent_table, value, row) with the row as JSON."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    missing = child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.col(column).cast("string").alias("value"),
        F.to_json(F.struct(*child.columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def orphan_summary(orphans: DataFrame, relationships: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per relationship (child_table, child_column, parent_table): orphan rows and distinct
    orphan values, with zeros for relationships that have none."""
    spark = orphans.sparkSession
    rels = inline_frame(spark, list(relationships), "child_table string, child_column string, parent_table string")
    counts = orphans.groupBy("child_table", "child_column").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("value").alias("orphan_values")
    )
    return rels.join(counts, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """An order-insensitive fingerprint of a multiset of rows in one pass, no shuffle:
    the row count and the sums of two independent 64-bit row hashes (summed as exact
    decimals so they never overflow). Equal multisets give equal fingerprints."""
    cols = [F.col(c) for c in df.columns]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("h1"),
        F.coalesce(F.sum(F.hash(*cols).cast("decimal(20,0)") * F.lit(4294967311)), F.lit(0))
        .cast("decimal(38,0)").alias("h2"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same multiset of rows (by :func:`fingerprint`)."""
    cols = a.columns
    return fingerprint(a.select(*cols)).collect()[0] == fingerprint(b.select(*cols)).collect()[0]
