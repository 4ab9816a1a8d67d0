"""Results don't change with the session's time zone."""

import pytest

from tidewater.plans import backup


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query", [backup.patron_merge_job, backup.backup_size_trend, backup.table_backup, backup.backup_restore])
def test_same_rows_in_new_york(spark, sf001, query, request):
    in_utc = sorted(map(str, query(spark, sf001).collect()))
    request.getfixturevalue("new_york")
    assert sorted(map(str, query(spark, sf001).collect())) == in_utc
