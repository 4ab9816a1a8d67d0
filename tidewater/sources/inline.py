"""Inline relations: small constant tables built inside the JVM.

A ``VALUES`` list becomes a local relation that Catalyst folds into the plan, with exact
size statistics, so joins against it are broadcast and no Python worker is involved
(``createDataFrame`` from Python rows would ship the rows through a Python RDD whose
size Spark cannot see)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def inline_frame(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (a DDL string or StructType)."""
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, st.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
