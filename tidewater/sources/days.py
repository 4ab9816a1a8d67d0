"""Stored results whose days can be loaded again one by one.

A load adds a version of each part with the rows of its days. Readers take a day from the last
load that covered it, so a day that is loaded again replaces only itself. A load counts from the
moment its entry in ``loads`` is complete; what a stopped load left is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.versions import commit_version, latest_version, read_versions


def store_days(spark: SparkSession, out: str, parts: Mapping[str, DataFrame]) -> int:
    """Store ``parts`` (name to rows) as a new load, which counts only after :func:`finish_load`."""
    tried = [latest_version(spark, f"{out}/{part}") for part in ("loads", *parts)]
    load = max((v for v in tried if v is not None), default=-1) + 1
    for name, rows in parts.items():
        commit_version(rows, f"{out}/{name}", load)
    return load


def finish_load(spark: SparkSession, out: str, load: int, days: Sequence[dt.date] | None) -> None:
    """Let ``load`` count for ``days``, or for all days if that is None."""
    covered = spark.createDataFrame([(None,)] if days is None else [(d,) for d in days], "day date")
    commit_version(covered.withColumn("all_days", F.lit(days is None)), f"{out}/loads", load)


def read_days(spark: SparkSession, out: str, part: str, day: str) -> DataFrame:
    """The rows of ``part`` that count, each from the last load that covered its ``day``; rows
    without a day belong to every load, so the last load has them."""
    loads = read_versions(spark, f"{out}/loads")
    last, whole = loads.agg(F.max("v"), F.max(F.when(F.col("all_days"), F.col("v")))).first()
    by_day = loads.where("NOT all_days").groupBy(F.col("day").alias("_day")).agg(F.max("v").alias("_load"))
    rows = read_versions(spark, f"{out}/{part}").join(by_day, F.col(day) == F.col("_day"), "left")
    counts = F.when(F.col(day).isNull(), F.lit(last)).otherwise(F.greatest(F.lit(-1 if whole is None else whole), F.col("_load")))
    return rows.where(F.col("v") == counts).drop("v", "_day", "_load")
