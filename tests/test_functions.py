import datetime as dt
import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tidewater.functions import cents, line_gross, line_net, pretty_size, row_image, second_field


def test_size_text_limits(spark):
    cases = {0: "0 bytes", 10239: "10239 bytes", 10240: "10 kB", 10485247: "10239 kB", 10485248: "10 MB",
             15728645: "15 MB", 1 << 40: "1024 GB", 1 << 60: "1024 PB"}
    df = spark.createDataFrame([(k,) for k in cases], "b long")
    got = {r.b: r.s for r in df.select("b", pretty_size("b").alias("s")).collect()}
    assert got == cases


def test_size_text_rounds_half_up(spark):
    # 10752 bytes is exactly 10.5 kB and rounds up; 11263 stays at 11 kB.
    df = spark.createDataFrame([(10752,), (11263,), (11264,)], "b long")
    assert [r.s for r in df.select(pretty_size("b").alias("s")).collect()] == ["11 kB", "11 kB", "11 kB"]


def test_money_is_exact_and_rounds_away_from_zero(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("0.05"), 1, decimal.Decimal("0.10")), (decimal.Decimal("-0.05"), 1, None)],
        "unit_price decimal(18,2), quantity int, discount decimal(4,2)")
    rows = df.select(line_gross().alias("g"), line_net().alias("n"), cents(line_net() / 2).alias("half")).collect()
    assert rows[0].g == decimal.Decimal("0.05") and rows[0].n == decimal.Decimal("0.0450")
    assert rows[0].half == decimal.Decimal("0.02")
    assert rows[1].n is None and rows[1].half is None
    assert spark.range(1).select(cents(F.lit(decimal.Decimal("-2.345"))).alias("c")).first().c == decimal.Decimal("-2.35")


def test_row_image_keeps_nulls_dates_and_microseconds(spark):
    df = spark.createDataFrame(
        [(1, None, dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 6))],
        "id long, email string, d date, t timestamp_ntz")
    text = df.select(row_image(df.columns).alias("j")).first().j
    assert json.loads(text) == {"id": 1, "email": None, "d": "2024-02-29", "t": "2024-01-02T03:04:05.000006"}


def test_second_field(spark):
    df = spark.createDataFrame([("Spark 4.1.2 build",), ("Spark",), ("",)], "v string")
    assert [r.f for r in df.select(second_field("v").alias("f")).collect()] == ["4.1.2", "", ""]


def _size_text(n: int) -> str:
    """The size-text rule written out plainly, for comparison."""
    if abs(n) < 10240:
        return f"{n} bytes"
    h = n // 512
    for unit in ("kB", "MB", "GB", "TB"):
        if abs(h) < 20479:
            return f"{(h + 1) // 2} {unit}"
        h //= 1024
    return f"{(h + 1) // 2} PB"



@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1 << 62), st.integers(0, 1 << 24)), min_size=1, max_size=30))
def test_size_text_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b long")
    got = [r.s for r in df.select(pretty_size("b").alias("s")).collect()]
    assert got == [_size_text(v) for v in values]
