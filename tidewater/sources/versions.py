"""Result tables that a streaming job rewrites per batch, as committed versions.

Batch ``n`` writes version ``n`` to a staging folder and commits it with a rename, so
readers only ever see whole versions. A batch replayed after a restart finds its
version committed and skips it, which makes the per-batch write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.store import materialize


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v="):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in _list_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    v = latest_version(spark, root, before)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/v={v}")


def commit_version(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as version ``version`` unless it is already committed."""
    return materialize(df, f"{root.rstrip('/')}/v={version}", "ignore")


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All committed versions together, each row with its version in ``v``."""
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/v=*")


def restore_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Go back to an earlier version: commit its rows and columns as the newest one."""
    earlier = spark.read.parquet(f"{root.rstrip('/')}/v={version}")
    commit_version(earlier, root, latest_version(spark, root) + 1)
    return read_latest(spark, root)
