"""Invariants of the warehouse over the given tables, and checks that must fire."""

import os

import pytest
from pyspark.sql import functions as F

from goldvein.plans import jobs, quality
from goldvein.plans.warehouse import built_warehouse


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_category_revenue_sums_to_total_sales(spark, sf):
    total = jobs.sales_totals(spark, sf).first().total_sales
    by_cat = jobs.revenue_by_category(spark, sf).agg(F.sum("total_revenue")).first()[0]
    assert total == by_cat and total > 0


def test_dimension_keys_are_one_to_n(spark, sf):
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        df = built_warehouse(spark, sf).gold(name)
        n, lo, hi, distinct = df.agg(F.count("*"), F.min(key), F.max(key), F.count_distinct(key)).first()
        assert (lo, hi, distinct) == (1, n, n)


def test_fact_keeps_every_sales_line(spark, sf):
    wh = built_warehouse(spark, sf)
    fanout = jobs.dq_join_fanout(spark, sf).filter(F.col("dimension") == "dim_products")
    fact, sales = wh.gold("fact_sales").count(), wh.silver("silver_sales").count()
    assert fact >= sales
    if fanout.count() == 0:
        assert fact == sales


def test_silver_customers_pass_the_key_check(spark, sf):
    layers = quality.Layers.of(spark, sf)
    silver_keys = quality.dq_primary_key(layers, "silver").filter(F.col("table_name") == "silver_customers")
    assert silver_keys.count() == 0


@pytest.mark.parametrize("check", ["dq_primary_key", "dq_superseded", "dq_whitespace", "dq_non_negative",
                                   "dq_date_order", "dq_int_date", "dq_sales_rule", "dq_birthdate_range",
                                   "dq_orphans", "dq_join_fanout", "dq_star_integrity"])
def test_checks_fire_on_dirty_feeds(spark, data_dir, check):
    assert getattr(jobs, check)(spark, os.path.join(data_dir, "odd")).count() > 0


def test_segment_limits_take_effect(spark, sf):
    counts = lambda **limits: {r.customer_status: r.total_customer for r in jobs.customer_segments(spark, sf, **limits).collect()}
    usual, dear = counts(), counts(spend=10**9)
    assert set(usual) == {"VIP", "Regular", "New"}
    assert dear == {"Regular": usual["VIP"] + usual["Regular"], "New": usual["New"]}
    assert set(counts(months=10_000)) == {"New"}


def test_quality_report_agrees_with_checks(spark, sf):
    report = {(r.layer, r.check_name): (r.failures, r.passed) for r in jobs.dq_report(spark, sf).collect()}
    assert report[("bronze", "dq_int_date")][0] == jobs.dq_int_date(spark, sf).count()
    assert report[("gold", "dq_orphans")][0] == jobs.dq_orphans(spark, sf).count()
    assert all(p == (f == 0) for f, p in report.values())
    assert len(report) == 14


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approximate_buyers_stay_within_bounds(spark, data_dir, name):
    sf = os.path.join(data_dir, name)
    exact = {r.order_date2: r.total_customers for r in jobs.sales_trend(spark, sf).collect()}
    approx = jobs.approx_sales_trend(spark, sf).collect()
    assert {r.order_date2 for r in approx} == set(exact)
    for r in approx:
        e = exact[r.order_date2]
        assert abs(r.approx_customers - e) <= max(1, 0.05 * e)


def test_preview_returns_whole_rows(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    preview = jobs.table_preview(spark, path, "crm_sales_details", 100)
    feed = spark.read.parquet(os.path.join(path, "crm_sales_details.parquet"))
    assert preview.count() == 100
    assert preview.exceptAll(feed).count() == 0
