"""A new run of a whole job takes the current tables, also into a folder that holds earlier runs."""

import pytest

from tidewater.operators import crypto
from tidewater.plans import backup, etl, monitoring, security

KEY = crypto.new_key()
JOBS = {
    "cleaning": (etl.run_cleaning_job, etl.etl_report),
    "monitoring": (monitoring.run_monitoring_job, monitoring.monitoring_report),
    "security": (lambda spark, ds, out, run_id: security.run_security_job(spark, ds, out, KEY, run_id), security.security_report),
    "backup": (backup.run_backup_job, backup.backup_report),
}


@pytest.mark.parametrize("job", JOBS)
def test_a_new_run_takes_new_data(spark, sf001, sf01, scratch, job):
    run, report = JOBS[job]
    figures = lambda df: {r[0]: r[1] for r in df.collect() if r[0] != "Summary rows"}  # the summary is kept
    run(spark, sf001, scratch, run_id="first")
    assert figures(run(spark, sf01, scratch, run_id="second")) == figures(report(spark, sf01))
    if job == "backup":
        copied = spark.read.parquet(f"{scratch}/runs/second/copies/full")
        assert copied.count() == spark.read.parquet(f"{sf01}/patrons.parquet").count()
