"""Gapless increasing ids for appended log rows, computed without a single-task sort.

Rows are range-partitioned and sorted on the order columns, and each row's partition
and position are stored with it (a reliable checkpoint fixes them, so a retried task
cannot renumber). A tiny table of per-partition counts gives every partition its
offset; no shuffle beyond the range partitioning is needed. The ids are the 1-based position in the total order plus
``start``, identical whatever the input partitioning, and identical on a rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 0, output: str = "id",
               partitions: int | None = None) -> DataFrame:
    """``df`` with ``output`` = ``start`` + position in the order of ``order_by`` (which must
    be a total order, e.g. end with a unique column)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    # Sorted range partitions; monotonically_increasing_id then encodes (partition, row
    # position) of each row. The reliable checkpoint freezes both, so re-running a lost
    # task cannot renumber rows.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over this tiny table is cheap.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(output, (F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")).drop(
        "_part", "_pos", "_offset", "_mid")


def max_id(log: DataFrame | None, column: str = "id") -> int:
    """Largest id already stored in ``log`` (0 when there is no log or it is empty)."""
    if log is None:
        return 0
    value = log.agg(F.max(column)).collect()[0][0]
    return int(value) if value is not None else 0
