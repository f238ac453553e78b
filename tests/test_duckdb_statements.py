"""Every deterministic job against its independent DuckDB statement, on clean and odd data."""

import os

import pytest

from goldvein.plans import analytics, gold, insights, jobs, profile, quality, reports, warehouse
from tests.duckdb_compare import differences, duck

CASES = {
    "sales_trend": (jobs.sales_trend, analytics.SALES_TREND_SQL),
    "cumulative_sales": (jobs.cumulative_sales, analytics.CUMULATIVE_SALES_SQL),
    "product_yoy": (jobs.product_yoy, analytics.PRODUCT_YOY_SQL),
    "category_share": (jobs.category_share, analytics.CATEGORY_SHARE_SQL),
    "cost_segments": (jobs.cost_segments, reports.COST_SEGMENTS_SQL),
    "customer_segments": (jobs.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    "report_customers": (jobs.report_customers, reports.REPORT_CUSTOMERS_SQL),
    "sales_by_age_group": (jobs.sales_by_age_group, reports.SALES_BY_AGE_GROUP_SQL),
    "report_products": (jobs.report_products, reports.REPORT_PRODUCTS_SQL),
    "distinct_countries": (jobs.distinct_countries, analytics.DISTINCT_COUNTRIES_SQL),
    "product_hierarchy": (jobs.product_hierarchy, analytics.PRODUCT_HIERARCHY_SQL),
    "order_date_span": (jobs.order_date_span, analytics.ORDER_DATE_SPAN_SQL),
    "customer_age_span": (jobs.customer_age_span, analytics.CUSTOMER_AGE_SPAN_SQL),
    "sales_totals": (jobs.sales_totals, analytics.SALES_TOTALS_SQL),
    "product_count": (jobs.product_count, analytics.PRODUCT_COUNT_SQL),
    "customer_count": (jobs.customer_count, analytics.CUSTOMER_COUNT_SQL),
    "ordering_customer_count": (jobs.ordering_customer_count, analytics.ORDERING_CUSTOMER_COUNT_SQL),
    "kpi_summary": (jobs.kpi_summary, analytics.KPI_SUMMARY_SQL),
    "customers_by_country": (jobs.customers_by_country, analytics.CUSTOMERS_BY_COUNTRY_SQL),
    "customers_by_gender": (jobs.customers_by_gender, analytics.CUSTOMERS_BY_GENDER_SQL),
    "products_by_category": (jobs.products_by_category, analytics.PRODUCTS_BY_CATEGORY_SQL),
    "avg_cost_by_category": (jobs.avg_cost_by_category, analytics.AVG_COST_BY_CATEGORY_SQL),
    "revenue_by_category": (jobs.revenue_by_category, analytics.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_customer": (jobs.revenue_by_customer, analytics.REVENUE_BY_CUSTOMER_SQL),
    "items_by_country": (jobs.items_by_country, analytics.ITEMS_BY_COUNTRY_SQL),
    "top_products": (jobs.top_products, analytics.TOP_PRODUCTS_SQL),
    "bottom_products": (jobs.bottom_products, analytics.BOTTOM_PRODUCTS_SQL),
    "top_customers": (jobs.top_customers, analytics.TOP_CUSTOMERS_SQL),
    "least_active_customers": (jobs.least_active_customers, analytics.LEAST_ACTIVE_CUSTOMERS_SQL),
    "dq_primary_key": (jobs.dq_primary_key, quality.DQ_PRIMARY_KEY_SQL),
    "dq_superseded": (jobs.dq_superseded, quality.DQ_SUPERSEDED_SQL),
    "dq_whitespace": (jobs.dq_whitespace, quality.DQ_WHITESPACE_SQL),
    "dq_domain": (jobs.dq_domain, quality.DQ_DOMAIN_SQL),
    "dq_non_negative": (jobs.dq_non_negative, quality.DQ_NON_NEGATIVE_SQL),
    "dq_date_order": (jobs.dq_date_order, quality.DQ_DATE_ORDER_SQL),
    "dq_int_date": (jobs.dq_int_date, quality.DQ_INT_DATE_SQL),
    "dq_sales_rule": (jobs.dq_sales_rule, quality.DQ_SALES_RULE_SQL),
    "dq_birthdate_range": (jobs.dq_birthdate_range, quality.DQ_BIRTHDATE_RANGE_SQL),
    "dq_orphans": (jobs.dq_orphans, quality.DQ_ORPHANS_SQL),
    "dq_gender_pairs": (jobs.dq_gender_pairs, quality.DQ_GENDER_PAIRS_SQL),
    "dq_join_fanout": (jobs.dq_join_fanout, quality.DQ_JOIN_FANOUT_SQL),
    "dq_star_integrity": (jobs.dq_star_integrity, quality.DQ_STAR_INTEGRITY_SQL),
    "dq_report": (jobs.dq_report, quality.DQ_REPORT_SQL),
    "profile_columns": (jobs.profile_columns, profile.PROFILE_COLUMNS_SQL),
    "dim_customers": (jobs.dim_customers, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, gold.DIM_PRODUCTS_SQL),
    "fact_sales": (jobs.fact_sales, gold.FACT_SALES_SQL),
    "gross_margin": (jobs.gross_margin, insights.GROSS_MARGIN_SQL),
    "bought_together": (jobs.bought_together, insights.BOUGHT_TOGETHER_SQL),
    "bronze_load": (jobs.bronze_load, warehouse.BRONZE_LOAD_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, warehouse.WAREHOUSE_REFRESH_SQL),
    "profile_tables": (jobs.profile_tables, warehouse.PROFILE_TABLES_SQL),
    "sales_by_country_year": (jobs.sales_by_country_year, analytics.SALES_BY_COUNTRY_YEAR_SQL),
    "product_line_share": (jobs.product_line_share, analytics.PRODUCT_LINE_SHARE_SQL),
}

# Sort order is part of these results.
ORDERED = {"sales_trend", "cumulative_sales", "product_yoy", "product_hierarchy", "kpi_summary", "top_products",
           "bottom_products", "dq_sales_rule", "category_share", "sales_by_country_year", "product_line_share"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, source, name):
    path, con = source
    fn, sql = CASES[name]
    assert differences(fn(spark, path), con, sql, ordered=name in ORDERED) == []
