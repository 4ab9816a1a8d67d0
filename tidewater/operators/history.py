"""Histories as periods of validity, and the state of a key at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import utc_wall_time
from tidewater.operators.audit import previous_in_order

#: Length of the pieces of time in which periods and events are matched.
SLOT_DAYS = 90
DAY_MICROS = 86_400_000_000


def next_change(versions: DataFrame, key: str, seq: str, changed: str, output: str, span: int = 1 << 16) -> DataFrame:
    """Adds ``output``: the earliest ``changed`` among versions of the same ``key`` with a higher ``seq``.

    A key's versions are split into runs of ``span`` sequence numbers, so that a key with a large
    share of all versions is spread over many tasks; a run takes over the minimum of the runs after it."""
    rows = versions.withColumn("_run", F.expr(f"`{seq}` div {span}"))
    before = (Window.unboundedPreceding, -1)
    runs = rows.groupBy(key, "_run").agg(F.min(changed).alias("_least"))
    later = runs.select(key, "_run", F.min("_least").over(
        Window.partitionBy(key).orderBy(F.col("_run").desc()).rowsBetween(*before)).alias("_later"))
    within = F.min(changed).over(Window.partitionBy(key, "_run").orderBy(F.col(seq).desc()).rowsBetween(*before))
    return rows.withColumn("_within", within).join(later, [key, "_run"]).withColumn(
        output, F.least("_within", "_later")).drop("_run", "_within", "_later")


def validity_periods(snapshot: DataFrame, feed: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """One row (key, change_id, columns, valid_from, valid_to) for each time that a state of a key was in force.

    At any instant the version with the highest seq among those changed by then counts, before the first
    one the snapshot row. ``valid_from`` is part of the period, null for snapshot rows; ``valid_to`` isn't, and is
    null for the state in force now. Deleted states have no row, and versions overtaken at once have none
    either. Copies of a version count once, and the order of arrival doesn't matter."""
    versions = feed.select("change_id", key, "seq", "deleted", *columns, F.col("changed_at").alias("valid_from")).dropDuplicates()
    dated = next_change(versions, key, "seq", "valid_from", "valid_to")
    held = dated.where("(valid_to IS NULL OR valid_to > valid_from) AND NOT coalesce(deleted, false)")
    first = versions.groupBy(key).agg(F.min("valid_from").alias("valid_to"))
    start = snapshot.select(key, *columns).join(first, key, "left").withColumns(
        {"change_id": F.lit(None).cast("long"), "valid_from": F.lit(None).cast("timestamp")})
    order = [key, "change_id", *columns, "valid_from", "valid_to"]
    return start.select(*order).unionByName(held.select(*order))


def overlaps(periods: DataFrame, key: str = "customer_id") -> DataFrame:
    """Periods that begin before the one before them has ended."""
    start = F.coalesce(F.unix_micros("valid_from"), F.lit(-(1 << 62)))
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(1 << 62))
    return previous_in_order(periods.withColumn("_start", start), key, "_start", end, "_end", span=SLOT_DAYS * DAY_MICROS).where("_end > _start")


def as_of(events: DataFrame, time: str, periods: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """Every row of ``events``, with ``known`` and the ``columns`` of the period in force at ``time`` (UTC wall time).

    Both sides are matched within slots of time, so that one busy key is spread over many tasks.
    A period goes to each slot between the first and the last event that it touches."""
    slot = lambda c: F.floor(F.unix_date(F.to_date(c)) / SLOT_DAYS)
    first, last = events.agg(F.min(slot(time)), F.max(slot(time))).first()
    spans = periods.select(key, *columns, utc_wall_time("valid_from").alias("_from"), utc_wall_time("valid_to").alias("_to"))
    low = F.greatest(slot("_from"), F.lit(first or 0))
    high = F.least(slot("_to"), F.lit(last or 0))
    spread = spans.where(low <= high).withColumn("_slot", F.explode(F.sequence(low, high))).withColumn("known", F.lit(True))
    a, b = events.withColumn("_slot", slot(time)).alias("a"), spread.alias("b")
    held = ((F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a._slot") == F.col("b._slot"))
            & (F.col("_from").isNull() | (F.col("_from") <= F.col(time))) & (F.col("_to").isNull() | (F.col("_to") > F.col(time))))
    return a.join(b, held, "left").select(*(f"a.{c}" for c in events.columns), F.coalesce("known", F.lit(False)).alias("known"),
                                          *(f"b.{c}" for c in columns))
