"""Key layout: store a table so lookups on one key read a small fraction of it.

Rows go to a directory per hash bucket of the key (``key_bucket=<n>``), and within a
bucket each file holds a narrow, sorted key range. A lookup adds the bucket predicate,
which prunes directories before any file is opened, and the key predicate, which Parquet
min/max statistics use to skip row groups in the files that remain. The range split uses
a tie-break column, so a key that holds a large share of all rows is spread over several
files instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.store import materialize

BUCKET_COLUMN = "key_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def cluster_by_key(df: DataFrame, key: str, target: str, buckets: int = 16, files: int | None = None,
                   tie_break: str | None = None, if_exists: str = "error") -> bool:
    """Write ``df`` to ``target`` laid out by ``key`` (see module docstring); an existing
    target fails the call, or is kept with ``if_exists='ignore'``."""
    files = files or max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(BUCKET_COLUMN), F.col(key)] + ([F.col(tie_break)] if tie_break else [])
    laid = df.withColumn(BUCKET_COLUMN, bucket_of(F.col(key), buckets))
    arranged = laid.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # A bloom filter on the key lets readers skip row groups whose range holds the key's
    # neighbours but not the key itself.
    return materialize(arranged, target, if_exists, partition_by=[BUCKET_COLUMN],
                       options={f"parquet.bloom.filter.enabled#{key}": "true"})


def read_clustered(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The laid-out table without its bucket column, with the original column types."""
    df = spark.read.parquet(target)
    cols = [c for c in df.columns if c != BUCKET_COLUMN]
    if schema is not None:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select(*cols)


def clustered_lookup(spark: SparkSession, target: str, key: str, value, columns, buckets: int = 16) -> DataFrame:
    """Rows of a laid-out table whose ``key`` equals ``value``; reads one bucket only."""
    df = spark.read.parquet(target)
    v = F.lit(value).cast(df.schema[key].dataType)
    return df.filter((F.col(BUCKET_COLUMN) == bucket_of(v, buckets)) & (F.col(key) == v)).select(*columns)


# --- one copy for lookups by several keys -------------------------------------------------

def curve_position(df: DataFrame, keys: Sequence[str], bits: int) -> Column:
    """Where a row stands on a space-filling curve over ``keys``: each key's cell, one of
    2^``bits`` with about equally many rows, with the bits of all cells interleaved."""
    probes = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(k, probes, 10_000).alias(k) for k in keys)).first()
    position = F.lit(0).cast("long")
    for at, k in enumerate(keys):
        limits = F.array(*map(F.lit, sorted(set(cuts[k] or ()))))
        cell = F.size(F.filter(limits, lambda limit: limit <= F.col(k))).cast("long")
        for bit in range(bits):
            place = bit * len(keys) + len(keys) - 1 - at
            position = position.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), place))
    return position


def cluster_by_keys(df: DataFrame, keys: Sequence[str], target: str, files: int = 64) -> None:
    """Write ``df`` once so that lookups by any one of ``keys`` read few of its ``files`` files.

    Rows are sorted along a space-filling curve, so each file covers a small range of every key.
    These ranges are stored beside the rows, in ``target``/ranges. A value that very many rows
    hold is spread over several files by the other keys. A stopped call can be repeated."""
    bits = max(1, min(8, -(-(files - 1).bit_length() // len(keys)) + 1))
    order = [curve_position(df, keys, bits), *(F.col(k) for k in keys)]
    materialize(df.repartitionByRange(files, *order).sortWithinPartitions(*order), f"{target}/rows")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{target}/rows")
    bounds = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("min", F.min), ("max", F.max))]
    materialize(stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds), f"{target}/ranges")


def files_with(spark: SparkSession, target: str, key: str, values: Sequence) -> list[str]:
    """The files of a copy by :func:`cluster_by_keys` that can hold one of ``values`` in ``key``."""
    ranges = spark.read.parquet(f"{target}/ranges")
    wanted = F.array(*map(F.lit, values))
    held = F.exists(wanted, lambda v: (v >= F.col(f"min_{key}")) & (v <= F.col(f"max_{key}")))
    return [r.file for r in ranges.where(held).select("file").collect()]


def lookup_by_keys(spark: SparkSession, target: str, requests: Sequence[tuple[str, int]], schema: StructType) -> DataFrame:
    """(key_column, key_value) and the row, for each different request and each row that answers it."""
    found = None
    for key in sorted({k for k, _ in requests}):
        values = sorted({v for k, v in requests if k == key})
        files = files_with(spark, target, key, values)
        rows = spark.read.schema(schema).parquet(*files or [f"{target}/rows"]).where(F.col(key).isin(values) & F.lit(bool(files)))
        part = rows.select(F.lit(key).alias("key_column"), F.col(key).cast("long").alias("key_value"), "*")
        found = part if found is None else found.unionByName(part)
    return found
