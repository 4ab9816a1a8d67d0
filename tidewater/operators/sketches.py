"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches, which merge map-side, so a group with a
huge number of rows costs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import utc_wall_time

SKETCH_BITS = 12  # 4096 registers: below 2 % standard error, a few kB per group


def approx_distinct(df: DataFrame, group: Sequence[str | Column], value: str, output: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Per group: an estimate of the distinct non-NULL ``value`` count, in one pass over ``df``.

    The sketch keeps the hashes themselves until there are some hundreds, so small counts are exact."""
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, bits)).alias(output))


def approx_quantiles(values: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10000,
                     prob_col: str = "q", output: str = "value") -> DataFrame:
    """(q, estimate) per probability: rank error at most about 1/``accuracy`` of the rows."""
    est = values.agg(F.percentile_approx(F.col(column).cast("double"), list(probabilities), accuracy).alias("_v"))
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probabilities]).alias(prob_col), F.col("_v").alias(output))))


def top_counts(df: DataFrame, key: str, k: int, output: str) -> DataFrame:
    """The ``k`` most frequent keys with their row counts (ties by key).

    Counting per key combines map-side, so the result is exact at the cost of one
    small shuffle of partial counts; the top-k runs without a global sort."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(output)).orderBy(F.col(output).desc(), F.col(key)).limit(k)


#: A distinct-count sketch is exact up to about 4,000 values; a quantile sketch is off by under 0.3 % of the ranks.
THETA_BITS, KLL_SIZE = 12, 1000


def daily_reads(access_log: DataFrame) -> DataFrame:
    """One row per UTC day and table with read statements: their number, and sketches of their users and of the rows they read."""
    reads = access_log.where(F.upper("action") == "SELECT").select(
        "event_id", F.to_date(utc_wall_time("logged_at")).alias("day"), F.lower("table_name").alias("table_name"), "username", "rows_read")
    return reads.dropDuplicates().groupBy("day", "table_name").agg(
        F.count(F.lit(1)).alias("statements"), F.theta_sketch_agg("username", THETA_BITS).alias("users"),
        F.kll_sketch_agg_bigint("rows_read", KLL_SIZE).alias("volumes"))


def reads_in_periods(daily: DataFrame, periods: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Statements, readers and the ``quantile`` of rows read, per period (first_date, last_date) and table, from daily summaries."""
    within = daily.join(periods, (F.col("day") >= F.col("first_date")) & (F.col("day") <= F.col("last_date")))
    merged = within.groupBy("first_date", "last_date", "table_name").agg(
        F.sum("statements").alias("statements"), F.theta_sketch_estimate(F.theta_union_agg("users", THETA_BITS)).alias("readers"),
        F.kll_merge_agg_bigint("volumes", KLL_SIZE).alias("volumes"))
    volume = F.when(F.kll_sketch_get_n_bigint("volumes") > 0, F.kll_sketch_get_quantile_bigint("volumes", F.lit(quantile)))
    return merged.select("first_date", "last_date", "table_name", "statements", "readers", volume.cast("double").alias("rows_p95"))
