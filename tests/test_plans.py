"""Physical-plan checks: batch queries stay in the JVM, top-k avoids a global sort,
filters and column pruning reach the Parquet scan."""

import os

import pytest

from tidewater.plans import approx, backup, etl, integrity, monitoring, schema, security

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

BATCH_QUERIES = [
    etl.quality_checks, etl.customer_segments, etl.status_counts, etl.country_reconciliation, etl.product_sales,
    etl.segment_by_country, etl.category_revenue, etl.pending_orders_by_region, etl.etl_report,
    monitoring.rental_lookup, monitoring.bound_patron_lookup, monitoring.top_renters_by_count,
    monitoring.top_payers_by_sum, monitoring.monthly_rentals, monitoring.unreturned_rentals,
    monitoring.store_revenue, monitoring.employee_sales, monitoring.table_inventory, monitoring.scan_hotspots,
    monitoring.monitoring_report, monitoring.user_session_report, monitoring.table_growth_trend,
    integrity.key_uniqueness_check, security.list_principals, security.grant_report,
    security.denied_access_by_user, security.audit_trail, security.audit_activity_by_actor,
    security.security_report, security.grant_drift, backup.backup_history, backup.backup_alerts,
    backup.backup_size_trend, backup.backup_report, backup.backup_gap_report, approx.approx_distinct_buyers, approx.approx_spend_quantiles,
    approx.approx_top_products, approx.approx_table_readers, schema.column_catalog, schema.object_census,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("query", [monitoring.top_renters_by_count, monitoring.top_payers_by_sum,
                                   monitoring.scan_hotspots, approx.approx_top_products])
def test_top_k_is_not_a_global_sort(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.01"))
    df._jdf.queryExecution().executedPlan()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_lookup_pushes_the_key_and_prunes_columns(spark, data_root):
    plan = _plan(monitoring.rental_lookup(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,1)]" in plan
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp_ntz,customer_id:bigint>" in plan


def test_rankings_read_only_needed_columns(spark, data_root):
    plan = _plan(monitoring.top_renters_by_count(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<customer_id:bigint,first_name:string,last_name:string>" in plan


def test_segments_aggregate_lines_before_the_join(spark, data_root):
    from tidewater.operators import etl as ops
    from tidewater.sources.tables import read_table

    ds = os.path.join(data_root, "sf0.01")
    plan = _plan(ops.customer_segments(read_table(spark, ds, "trade_customers"), read_table(spark, ds, "trade_orders"),
                                       read_table(spark, ds, "order_details")))
    assert "ReadSchema: struct<order_id:bigint,unit_price:decimal(18,2),quantity:int,discount:decimal(4,2)>" in plan
    assert plan.count("HashAggregate") >= 4
