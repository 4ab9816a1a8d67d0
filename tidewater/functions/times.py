"""Time expressions that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_time(instant: str | Column) -> Column:
    """The date and time that a clock in UTC shows at ``instant``, as ``timestamp_ntz``."""
    micros = F.unix_micros(F.col(instant) if isinstance(instant, str) else instant)
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
