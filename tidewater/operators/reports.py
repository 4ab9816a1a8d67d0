"""Label/value reports: scalar counts from several tables gathered as text rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.inline import inline_frame

Metric = tuple[str, Column]


def metric_rows(df: DataFrame, metrics: Sequence[Metric], label: str = "label",
                value: str = "value", order_base: int = 0, positions: Sequence[int] | None = None) -> DataFrame:
    """One aggregate pass over ``df`` giving one (label, value) row per metric.

    All metrics of one table share a single scan; values become base-10 text. Rows are
    placed at ``order_base``, ``order_base + 1``, ... in the report, or at ``positions``.
    """
    places = list(positions) if positions is not None else [order_base + i for i in range(len(metrics))]
    agg = df.agg(*[expr.alias(f"m{i}") for i, (_, expr) in enumerate(metrics)])
    rows = F.array(*[
        F.struct(F.lit(places[i]).alias("_pos"), F.lit(name).alias(label),
                 F.col(f"m{i}").cast("string").alias(value))
        for i, (name, _) in enumerate(metrics)
    ])
    return agg.select(F.inline(rows))


def constant_rows(spark: SparkSession, metrics: Sequence[tuple[str, str]], label: str = "label",
                  value: str = "value", order_base: int = 0) -> DataFrame:
    """(label, value) rows for values known up front, such as arguments."""
    return inline_frame(spark, [(order_base + i, name, val) for i, (name, val) in enumerate(metrics)],
                        f"_pos int, {label} string, {value} string")


def metric_report(parts: Sequence[DataFrame], label: str = "label", value: str = "value") -> DataFrame:
    """Union the parts built by :func:`metric_rows` / :func:`constant_rows` in the given
    order. The result holds a handful of rows, so the final sort is free."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1).orderBy("_pos").drop("_pos")
