"""Command line: run one whole job on a data-set folder.

    python -m tidewater cleaning   <dataset> <out>
    python -m tidewater monitoring <dataset> <out>
    python -m tidewater security   <dataset> <out> --key-file <file with 32 bytes or 64 hex digits>
    python -m tidewater schema     <dataset> <out> [--run-id ID]
    python -m tidewater backup     <dataset> <out>
    python -m tidewater audit-stream <dataset> <out>
    python -m tidewater patron-merge <dataset> <out>

The job's closing report is printed; everything else is written under ``out``. Streaming
jobs drain what is in the feed and stop; rerunning them with the same ``out`` resumes
from their checkpoints. Without a cluster the job runs on a local session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from tidewater.session import SESSION_CONF, local_session


def _session() -> SparkSession:
    """The cluster session when launched through spark-submit, else a local one."""
    # spark-submit starts the JVM first and hands the Python process its gateway port.
    if "PYSPARK_GATEWAY_PORT" not in os.environ and SparkSession.getActiveSession() is None:
        return local_session()
    builder = SparkSession.builder
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _read_key(path: str) -> bytes:
    raw = open(path, "rb").read().strip()
    if len(raw) == 64:
        return bytes.fromhex(raw.decode("ascii"))
    if len(raw) == 32:
        return raw
    raise SystemExit("the key file must hold 32 bytes or 64 hex digits")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description="Run a whole tidewater job.")
    parser.add_argument("job", choices=["cleaning", "monitoring", "security", "schema", "backup", "audit-stream",
                                        "patron-merge"])
    parser.add_argument("dataset", help="folder holding one <table>.parquet per table")
    parser.add_argument("out", help="folder for the job's outputs, logs and checkpoints")
    parser.add_argument("--key-file", help="encryption key for the security job")
    parser.add_argument("--run-id", default=None, help="id of the run: a new one starts afresh, a stopped run's id continues it")
    args = parser.parse_args(argv)
    spark = _session()
    out = args.out.rstrip("/")
    if args.job == "cleaning":
        from tidewater.plans.etl import run_cleaning_job
        result = run_cleaning_job(spark, args.dataset, out, run_id=args.run_id)
    elif args.job == "monitoring":
        from tidewater.plans.monitoring import run_monitoring_job
        result = run_monitoring_job(spark, args.dataset, out, run_id=args.run_id)
    elif args.job == "security":
        if not args.key_file:
            parser.error("the security job needs --key-file")
        from tidewater.plans.security import run_security_job
        result = run_security_job(spark, args.dataset, out, _read_key(args.key_file), args.run_id)
    elif args.job == "schema":
        from tidewater.plans.schema import run_schema_job
        run_id = args.run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        result = run_schema_job(spark, args.dataset, out, run_id, at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    elif args.job == "backup":
        from tidewater.plans.backup import run_backup_job
        result = run_backup_job(spark, args.dataset, out, args.run_id)
    elif args.job == "audit-stream":
        from tidewater.plans.streams import run_audit_stream
        result = run_audit_stream(spark, args.dataset, f"{out}/audit_log", f"{out}/checkpoint")
        result = result.groupBy("operation").count()
    else:
        from tidewater.plans.streams import run_patron_merge
        result = run_patron_merge(spark, args.dataset, out)
        result = result.groupBy().count()
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
