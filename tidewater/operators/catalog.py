"""Schema tracking: column catalogs, object census, change logs and snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.inline import inline_frame

CATALOG_SCHEMA = "table_name string, column_name string, ordinal int, data_type string"
OBJECT_KINDS = (("tables", "table"), ("views", "view"), ("routines", "routine"), ("indexes", "index"))


def catalog_rows(name: str, schema: T.StructType) -> list[tuple]:
    return [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def column_catalog(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per column of each stored table: (table_name, column_name, ordinal, data_type).

    ``tables`` maps a table name to its stored location. Each schema is what Spark reads
    from the footers of all the table's files, so a column that only some files have is listed
    too; Spark merges them in its tasks. The catalog itself is metadata, a few rows per table."""
    rows = []
    for name, path in tables.items():
        rows.extend(catalog_rows(name, spark.read.option("mergeSchema", True).parquet(path).schema))
    return inline_frame(spark, rows, CATALOG_SCHEMA).coalesce(1).orderBy("table_name", "ordinal")


def catalog_of_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """The same catalog for DataFrames in hand (their current schemas)."""
    rows = []
    for name, df in frames.items():
        rows.extend(catalog_rows(name, df.schema))
    return inline_frame(spark, rows, CATALOG_SCHEMA)


def find_columns(catalog: DataFrame, fragments: Sequence[str] = ("encrypt", "hash", "secret")) -> DataFrame:
    """Columns whose names contain any fragment, case ignored."""
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | F.col("column_name").ilike(f"%{frag}%")
    return catalog.filter(cond).select("table_name", "column_name")


def object_census(objects: DataFrame, kinds: Sequence[tuple[str, str]] = OBJECT_KINDS) -> DataFrame:
    """Distinct names per object kind, zeros included: (kind, objects)."""
    counts = objects.agg(*[
        F.count_distinct(F.when(F.col("kind") == k, F.col("name"))).alias(label) for label, k in kinds
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("kind"), F.col(label).cast("bigint").alias("objects")) for label, _ in kinds
    ])))


def table_objects(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """An object listing with one 'table' entry per stored table."""
    return inline_frame(spark, [("table", n) for n in names], "kind string, name string")


def schema_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table that differs between two catalogs: (command, object_type, object_name).

    New tables are 'CREATE TABLE', vanished ones 'DROP TABLE', and tables with a column
    added, dropped or retyped 'ALTER TABLE'."""
    b = before.select("table_name", "column_name", F.col("data_type").alias("b_type"))
    a = after.select("table_name", "column_name", F.col("data_type").alias("a_type"))
    cols = b.join(a, ["table_name", "column_name"], "full")
    per_table = cols.groupBy("table_name").agg(
        F.count("b_type").alias("nb"), F.count("a_type").alias("na"),
        F.count_if(~F.col("b_type").eqNullSafe(F.col("a_type"))).alias("changed"),
    )
    command = (F.when(F.col("nb") == 0, "CREATE TABLE")
               .when(F.col("na") == 0, "DROP TABLE")
               .when(F.col("changed") > 0, "ALTER TABLE"))
    return per_table.select(command.alias("command"), F.lit("table").alias("object_type"),
                            F.col("table_name").alias("object_name")).filter(F.col("command").isNotNull())


def schema_changes(catalogs: Sequence[tuple[DataFrame, object]], actor: str) -> DataFrame:
    """Change-log rows between each pair of successive (catalog, time) steps, without ids:
    (step, command, object_type, object_name, actor, changed_at)."""
    out = None
    for step, ((prev, _), (cur, at)) in enumerate(zip(catalogs, catalogs[1:]), start=1):
        d = schema_diff(prev, cur).select(
            F.lit(step).alias("step"), "command", "object_type", "object_name", F.lit(actor).alias("actor"),
            F.lit(at).cast("timestamp").alias("changed_at"))
        out = d if out is None else out.unionByName(d)
    return out


def schema_snapshot(catalog: DataFrame, at) -> DataFrame:
    """Column count per table with a time: (table_name, column_count, recorded_at)."""
    return catalog.groupBy("table_name").agg(F.count("column_name").cast("int").alias("column_count")).select(
        "table_name", "column_count", F.lit(at).cast("timestamp").alias("recorded_at"))
