"""Table changes as transforms: each returns a new DataFrame instead of editing in place.

Parquet tables cannot be updated in place, so a change reads the stored table, applies
one of these transforms and writes the result to a new location (see
:mod:`tidewater.sources.store`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.versions import commit_version, read_latest


def insert_rows(df: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Append ``rows`` matched by column name. Columns ``rows`` lacks take their default
    from ``defaults`` or NULL; values are cast to the table's types; extra columns fail."""
    extra = set(rows.columns) - set(df.columns)
    if extra:
        raise ValueError(f"columns not in the table: {sorted(extra)}")
    defaults = defaults or {}
    shaped = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ])
    return df.unionByName(shaped)


def update_where(df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None) -> DataFrame:
    """Set columns where ``condition`` is true (every row when it is None); a NULL
    condition leaves the row alone. Right-hand sides see the old values, all at once."""
    if condition is None:
        return df.withColumns({c: e.cast(df.schema[c].dataType) for c, e in assignments.items()})
    m = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(m, e).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, e in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str | T.DataType) -> DataFrame:
    """Add a NULL column of ``dtype`` unless a column of that name exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column if it exists."""
    return df.drop(name) if name in df.columns else df


def upgrade_columns(df: DataFrame, commands: Sequence[tuple[str, ...]]) -> tuple[DataFrame, list[tuple[str, ...]]]:
    """``df`` after ``commands`` in turn, and those of them that changed it.

    A command is ('add', name, type) or ('drop', name). Adding a column that exists, or
    dropping one that doesn't, changes nothing; an added column is NULL in every row."""
    changed = []
    for command in commands:
        action, name, *dtype = command
        after = {"add": add_column, "drop": drop_column}[action](df, name, *dtype)
        if after.columns != df.columns:
            changed.append(command)
        df = after
    return df, changed


def reset_table(spark: SparkSession, root: str, schema: T.StructType | str, version: int) -> DataFrame:
    """Start the versioned table at ``root`` afresh: commit an empty table of ``schema`` as
    ``version``. Earlier versions stay stored; readers of the latest version see no rows."""
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    commit_version(empty, root, version)
    return read_latest(spark, root, st)


def run_query(spark: SparkSession, sql: str, frames: Mapping[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run ``sql`` with named parameters bound as typed values (``:name`` in the text),
    never spliced into the statement; ``frames`` are referenced as ``{name}``."""
    return spark.sql(sql, args=params, **(frames or {}))


def rows_of(spark: SparkSession, rows: Sequence[dict], schema: T.StructType) -> DataFrame:
    """A small frame of literal rows for :func:`insert_rows` (columns by name)."""
    from tidewater.sources.inline import inline_frame

    names = [f.name for f in schema.fields]
    return inline_frame(spark, [tuple(r.get(n) for n in names) for r in rows], schema)
