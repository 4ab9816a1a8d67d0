"""Storing results: guarded writes, appends, versions and file listings.

Stored tables are Parquet folders. A stored table keeps no row order, so readers sort
when order matters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("ignore", "error", "overwrite", "append")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _staging_for(target: str) -> str:
    parent, name = target.rstrip("/").rsplit("/", 1)
    # A leading underscore keeps Spark's file listing away from unfinished output.
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] | None,
           options: Mapping[str, str] | None) -> None:
    writer = df.write.mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, target: str, if_exists: str = "ignore",
                partition_by: Sequence[str] | None = None, options: Mapping[str, str] | None = None) -> bool:
    """Store ``df`` as Parquet at ``target``; returns True when something was written.

    'ignore' (the default) keeps an existing target, 'error' fails on one, 'append'
    adds rows, and 'overwrite' replaces the target at the caller's explicit request.
    For 'ignore' and 'error' the rows are written to a staging folder beside the target
    and renamed into place when complete, so an interrupted write never leaves a partial
    table under the target's name and nothing stored is ever removed.
    """
    if_exists = "error" if if_exists == "errorifexists" else if_exists
    if if_exists not in WRITE_MODES:
        raise ValueError(f"unknown mode {if_exists!r}; use one of {WRITE_MODES}")
    spark = df.sparkSession
    if if_exists in ("overwrite", "append"):
        _write(df, target, if_exists, partition_by, options)
        return True
    if path_exists(spark, target):
        if if_exists == "error":
            raise FileExistsError(f"{target} already exists")
        return False
    staging = _staging_for(target)
    _write(df, staging, "errorifexists", partition_by, options)
    if path_exists(spark, target):  # another writer finished first; keep its table
        return False
    _rename(spark, staging, target)
    return True


def store_and_reload(df: DataFrame, target: str, if_exists: str = "ignore") -> DataFrame:
    """Store ``df`` (see :func:`materialize`) and return the stored copy, so later steps
    read files, not lineage. With 'ignore', an existing target is what comes back."""
    materialize(df, target, if_exists)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def run_folder(out: str, run_id: str | None = None) -> str:
    """The folder under ``out`` for one run of a job. A new run gets a new id, named for its
    start, so it computes everything again; giving a stopped run's id continues that run."""
    if run_id is None:
        run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{out.rstrip('/')}/runs/{run_id}"


def append_once(df: DataFrame, log_root: str, batch_id: str) -> bool:
    """Append ``df`` to the log at ``log_root`` under ``batch_id`` unless that batch is stored.

    Each batch is its own sub-folder, written to a staging name and renamed when complete,
    so a retried or repeated run never appends a second copy. Returns True when written.
    """
    return materialize(df, f"{log_root.rstrip('/')}/batch={batch_id}", "ignore")


def append_files_once(df: DataFrame, target: str, kept: str, batch_id: str) -> None:
    """Append ``df`` to the plain Parquet folder ``target``, once for each ``batch_id``.

    The batch is first stored whole under ``kept``, then its files move to ``target``. A
    repeated run finds it stored and moves only the files that a stopped run left there.
    """
    append_once(df, kept, batch_id)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder, to = jvm.org.apache.hadoop.fs.Path(f"{kept.rstrip('/')}/batch={batch_id}"), jvm.org.apache.hadoop.fs.Path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(to)
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            _rename(spark, status.getPath().toString(), f"{target.rstrip('/')}/{name}")


def read_log(spark: SparkSession, log_root: str, schema=None) -> DataFrame:
    """Read every committed batch of a log written by :func:`append_once`."""
    reader = spark.read.option("basePath", log_root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{log_root.rstrip('/')}/batch=*").drop("batch")


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished staging folder to its final name (a metadata operation)."""
    jvm = spark.sparkContext._jvm
    src_path, dst_path = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = src_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(src_path, dst_path):
        raise IOError(f"could not commit {src} as {dst}")


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per data file under ``paths``: (path, length).

    The listing runs through Spark's file index and the content column is pruned away, so
    no file is read; on a large folder the listing itself is spread over the executors.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(list(paths))
        .select("path", F.col("length").cast("long").alias("length"))
    )
