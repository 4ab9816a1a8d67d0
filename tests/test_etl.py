"""The cleaning run on a hand-made order-side fixture whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators import etl
from tests.frames import frame


@pytest.fixture(scope="module")
def shop(spark):
    customers = frame(spark, "trade_customers", [
        dict(customer_id="A", company_name="Acme", country="USA", region="WA"),
        dict(customer_id="B", company_name="Bolt", country="UK", region=None),
        dict(customer_id="C", company_name="Cask", country="US", region=None),
        dict(customer_id="D", company_name="Dune", country=None, region="Unknown"),
        dict(customer_id="E", company_name="Étoile", country="France", region=""),
    ])
    orders = frame(spark, "trade_orders", [
        dict(order_id=1, customer_id="A", order_date=dt.datetime(2024, 1, 1), shipped_date=dt.date(2024, 1, 5), ship_region="WA"),
        dict(order_id=2, customer_id="B", order_date=dt.datetime(2024, 1, 2), shipped_date=None, ship_region=None),
        dict(order_id=3, customer_id="C", order_date=dt.datetime(2024, 1, 3), shipped_date=dt.date(2024, 1, 6), ship_region=None),
        dict(order_id=4, customer_id="E", order_date=dt.datetime(2024, 1, 4), shipped_date=None, ship_region="X"),
        dict(order_id=5, customer_id="ZZ", order_date=dt.datetime(2024, 1, 4), shipped_date=None, ship_region="X"),
    ])
    lines = frame(spark, "order_details", [
        dict(order_id=1, product_id=10, unit_price=D("100.00"), quantity=60, discount=D("0.10")),
        dict(order_id=1, product_id=11, unit_price=D("40.00"), quantity=100, discount=D("0")),
        dict(order_id=2, product_id=10, unit_price=D("100.00"), quantity=50, discount=D("0")),
        dict(order_id=3, product_id=13, unit_price=D("4999.99"), quantity=1, discount=D("0")),
        dict(order_id=99, product_id=10, unit_price=D("1.00"), quantity=1, discount=D("0")),
    ])
    products = frame(spark, "products", [
        dict(product_id=10, product_name="Tea", category_id=1, unit_price=D("120.00"), discontinued=0),
        dict(product_id=11, product_name="Jam", category_id=1, unit_price=D("40.00"), discontinued=1),
        dict(product_id=12, product_name="Oil", category_id=1, unit_price=D("5.00"), discontinued=None),
        dict(product_id=13, product_name="Gin", category_id=None, unit_price=D("4999.99"), discontinued=0),
    ])
    categories = frame(spark, "categories", [dict(category_id=1, category_name="Tools")])
    staff = frame(spark, "staff", [dict(staff_id=1, reports_to=None), dict(staff_id=2, reports_to=1)])
    return dict(customers=customers, orders=orders, lines=lines, products=products, categories=categories, staff=staff)


def test_quality_checks_in_source_order(shop):
    got = etl.quality_checks(shop["orders"], shop["customers"], shop["products"], shop["staff"]).collect()
    assert [(r.issue, r.problems) for r in got] == [
        ("Unshipped order", 3), ("Customer without region", 2), ("Order without ship region", 2),
        ("Discontinued product", 1), ("Employee without manager", 1)]


def test_quality_checks_on_empty_tables_give_zeros(spark, shop):
    empty = {k: v.limit(0) for k, v in shop.items()}
    got = etl.quality_checks(empty["orders"], empty["customers"], empty["products"], empty["staff"]).collect()
    assert [r.problems for r in got] == [0, 0, 0, 0, 0]


def test_customer_segments_boundaries_and_nulls(shop):
    seg = etl.customer_segments(etl.clean_customers(shop["customers"]), shop["orders"], shop["lines"])
    got = {r.customer_id: (r.order_rows, r.order_count, r.net_spend, r.segment) for r in seg.collect()}
    assert got == {
        "A": (2, 1, D("9400.00"), "VIP"),       # lines are counted; gross exactly 10000
        "B": (1, 1, D("5000.00"), "Standard"),  # inclusive boundary
        "C": (1, 1, D("4999.99"), "Low"),       # just below it
        "D": (0, 0, None, "Low"),               # no orders
        "E": (1, 1, None, "Low"),               # an order without lines
    }


def test_standardise_and_reconcile(shop):
    clean = etl.clean_customers(shop["customers"])
    std = etl.standardize_countries(clean, etl.external_country_codes(clean))
    pairs = {(r.country_standardized, r.external_country_standardized): r.customers
             for r in etl.country_reconciliation(std).collect()}
    assert pairs == {("United States", "United States"): 1, ("United Kingdom", "United Kingdom"): 1,
                     ("US", "United States"): 1, (None, None): 1, ("France", "France"): 1}


def test_product_sales_order_and_membership(shop):
    sales = etl.product_sales(etl.product_status(shop["products"]), shop["categories"], shop["lines"]).collect()
    assert [(r.product_id, r.status, r.units_sold, r.revenue) for r in sales] == [
        (12, "Active", None, None), (10, "Active", 111, D("11001.00")), (11, "Discontinued", 100, D("4000.00"))]


def test_etl_report_counts_every_unknown_region(shop):
    customers = etl.clean_customers(shop["customers"])
    orders = etl.clean_orders(shop["orders"])
    products = etl.product_status(shop["products"])
    seg = etl.customer_segments(customers, orders, shop["lines"])
    sales = etl.product_sales(products, shop["categories"], shop["lines"])
    got = [(r.label, r.value) for r in etl.etl_report(customers, orders, products, seg, sales).collect()]
    assert got == [("Total customers", "5"), ("Regions filled", "3"), ("Pending orders", "3"),
                   ("Discontinued products", "1"), ("Segment rows", "5"), ("Summary rows", "3")]


def test_clean_orders_adds_status_and_keeps_columns(shop):
    out = etl.clean_orders(shop["orders"])
    assert out.columns == shop["orders"].columns + ["delivery_status"]
    got = {r.order_id: (r.ship_region, r.delivery_status) for r in out.collect()}
    assert got[2] == ("Unknown", "Pending") and got[4] == ("X", "Pending") and got[1] == ("WA", "Delivered")


regions = st.one_of(st.none(), st.sampled_from(["", " ", "Unknown", "WA", "Táchira"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(regions, min_size=0, max_size=8))
def test_filling_is_idempotent(spark, values):
    df = frame(spark, "trade_customers", [dict(customer_id=str(i), company_name="x", region=v) for i, v in enumerate(values)])
    once = etl.clean_customers(df)
    twice = etl.clean_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    kept = {r.customer_id: r.region for r in once.collect()}
    assert all(kept[str(i)] == (v if v is not None else "Unknown") for i, v in enumerate(values))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from tidewater.sources.tables import read_table

    ds = os.path.join(data_root, "sf0.01")
    c, o, l = (read_table(spark, ds, n) for n in ("trade_customers", "trade_orders", "order_details"))
    base = sorted(etl.customer_segments(c, o, l).collect())
    for parts in (1, 5, 13):
        again = etl.customer_segments(c.repartition(parts), o.repartition(parts), l.repartition(parts))
        assert sorted(again.collect()) == base


def test_recode_with_a_mapping_table_matches_the_dict_form(spark, shop):
    mapping = spark.createDataFrame(list(etl.PRIMARY_FULL_NAMES.items()), "code string, name string")
    via_table = etl.recode_with_table(shop["customers"], "country", mapping, "code", "name", "std")
    via_dict = shop["customers"].withColumn("std", etl.recode("country", etl.PRIMARY_FULL_NAMES))
    assert sorted(via_table.collect()) == sorted(via_dict.collect())
