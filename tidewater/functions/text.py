"""Text expressions: size text, JSON row images and field splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size text units after bytes, each 1024 times the one before.
SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB")
# A value moves to the next unit once it reaches 10240 of the current one; in half-units
# the limit is 2 * 10240 - 1.
SIZE_LIMIT = 10240
HALF_UNIT_LIMIT = 2 * SIZE_LIMIT - 1


def pretty_size(num_bytes: str | Column) -> Column:
    """Byte count as text: '<n> bytes' below 10240, then kB, MB, GB, TB, PB.

    Each step works in half-units so the shown value rounds half up: h = bytes div 512
    is the size in half-kB; the value shown is (h + 1) div 2 in the first unit whose
    half-unit count is below 20479. PB has no upper limit.
    """
    b = F.col(num_bytes) if isinstance(num_bytes, str) else num_bytes
    b = b.cast("long")
    exact = b.cast("decimal(20,0)")  # exact integer division, even for petabytes
    expr = None
    for i, unit in enumerate(SIZE_UNITS):
        h = F.floor(exact / F.lit(512 * 1024 ** i).cast("decimal(20,0)"))
        shown = F.floor((h + F.lit(1)) / F.lit(2)).cast("long")
        text = F.concat(shown.cast("string"), F.lit(f" {unit}"))
        if unit == SIZE_UNITS[-1]:
            expr = expr.otherwise(text)
        else:
            cond = F.abs(h) < F.lit(HALF_UNIT_LIMIT)
            expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    small = F.abs(b) < F.lit(SIZE_LIMIT)
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        small, F.concat(b.cast("string"), F.lit(" bytes"))
    ).otherwise(expr)


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_image(columns: Sequence[str | Column]) -> Column:
    """The row as a JSON object: every listed column, NULLs written as JSON null,
    dates as YYYY-MM-DD and timestamps in ISO-8601 with microseconds."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]), JSON_OPTIONS)


def second_field(text: str | Column, sep: str = " ") -> Column:
    """The second ``sep``-separated field of ``text``; empty when there is none."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.split_part(t, F.lit(sep), F.lit(2)), F.lit(""))
