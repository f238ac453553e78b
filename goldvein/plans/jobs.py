"""Runnable jobs: each takes a Spark session and the folder holding the six feeds.

Analytical jobs read the stored star schema of a warehouse built once per
Spark application over that folder (see :func:`built_warehouse`); load jobs
run the layer loads themselves and return what they wrote. ``as_of`` is the
reporting date for ages, recency and birth-date bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from goldvein.plans import analytics, insights, profile, quality, reports, silver
from goldvein.plans.catalog import data_catalog as catalog_of
from goldvein.plans.silver import DEFAULT_AS_OF
from goldvein.plans.warehouse import built_warehouse, published_warehouse
from goldvein.sources.feeds import read_feed, read_feed_until
from goldvein.sources.schemas import FEEDS, GOLD_OBJECTS


def _gold(spark: SparkSession, source_dir: str, as_of: dt.date, *names: str) -> list[DataFrame]:
    wh = built_warehouse(spark, source_dir, as_of)
    wh.require(*names)
    return [wh.gold(n) for n in names]


# ----------------------------------------------------------------- silver


def _silver(spark: SparkSession, source_dir: str, name: str, as_of: dt.date) -> DataFrame:
    return built_warehouse(spark, source_dir, as_of).silver(name)


def silver_customers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_customers", as_of)


def silver_products(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_products", as_of)


def silver_sales(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_sales", as_of)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_demographics", as_of)


def silver_locations(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_locations", as_of)


def silver_categories(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _silver(spark, source_dir, "silver_categories", as_of)


# ------------------------------------------------------------------- gold


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, source_dir, as_of, "dim_customers")[0]


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, source_dir, as_of, "dim_products")[0]


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, source_dir, as_of, "fact_sales")[0]


def report_customers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, source_dir, as_of, "report_customers")[0]


def report_products(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, source_dir, as_of, "report_products")[0]


# ------------------------------------------------------------ exploration


def distinct_countries(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.distinct_countries(*_gold(spark, source_dir, as_of, "dim_customers"))


def product_hierarchy(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.product_hierarchy(*_gold(spark, source_dir, as_of, "dim_products"))


def order_date_span(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.order_date_span(*_gold(spark, source_dir, as_of, "fact_sales"))


def customer_age_span(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.customer_age_span(*_gold(spark, source_dir, as_of, "dim_customers"), as_of=as_of)


def sales_totals(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.sales_totals(*_gold(spark, source_dir, as_of, "fact_sales"))


def product_count(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.product_count(*_gold(spark, source_dir, as_of, "dim_products"))


def customer_count(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.customer_count(*_gold(spark, source_dir, as_of, "dim_customers"))


def ordering_customer_count(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.ordering_customer_count(*_gold(spark, source_dir, as_of, "fact_sales"))


def kpi_summary(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.kpi_summary(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products", "dim_customers"))


def customers_by_country(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.customers_by_country(*_gold(spark, source_dir, as_of, "dim_customers"))


def customers_by_gender(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.customers_by_gender(*_gold(spark, source_dir, as_of, "dim_customers"))


def products_by_category(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.products_by_category(*_gold(spark, source_dir, as_of, "dim_products"))


def avg_cost_by_category(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.avg_cost_by_category(*_gold(spark, source_dir, as_of, "dim_products"))


def revenue_by_category(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.revenue_by_category(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"))


def revenue_by_customer(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.revenue_by_customer(*_gold(spark, source_dir, as_of, "fact_sales", "dim_customers"))


def items_by_country(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.items_by_country(*_gold(spark, source_dir, as_of, "fact_sales", "dim_customers"))


def top_products(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    return analytics.top_products(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"), n=n)


def bottom_products(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    return analytics.bottom_products(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"), n=n)


def top_customers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    return analytics.top_customers(*_gold(spark, source_dir, as_of, "fact_sales", "dim_customers"), n=n)


def least_active_customers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           n: int = 3) -> DataFrame:
    return analytics.least_active_customers(*_gold(spark, source_dir, as_of, "fact_sales", "dim_customers"), n=n)


def sales_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.sales_trend(*_gold(spark, source_dir, as_of, "fact_sales"))


def approx_sales_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.approx_sales_trend(*_gold(spark, source_dir, as_of, "fact_sales"))


def customer_cohorts(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.customer_cohorts(*_gold(spark, source_dir, as_of, "fact_sales"))


def cumulative_sales(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.cumulative_sales(*_gold(spark, source_dir, as_of, "fact_sales"))


def product_yoy(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.product_yoy(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"))


def category_share(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.category_share(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"))


def sales_by_country_year(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.sales_by_country_year(*_gold(spark, source_dir, as_of, "fact_sales", "dim_customers"))


def product_line_share(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.product_line_share(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"))


def gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit for each category and year, over the feeds and all nightly deliveries."""
    sales, products, categories = (read_feed_until(spark, source_dir, n) for n in ("crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2"))
    return insights.gross_margin(silver.silver_sales(sales), silver.silver_products(products), silver.silver_categories(categories))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, for recommendations and bundles."""
    return insights.bought_together(read_feed(spark, source_dir, "crm_sales_details"))


def demand_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 1, 1), as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Units that each category will sell in the twelve months from the cutoff on."""
    return insights.demand_forecast(*_gold(spark, source_dir, as_of, "fact_sales", "dim_products"), cutoff)


# ---------------------------------------------------------------- reports


def cost_segments(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.cost_segments(*_gold(spark, source_dir, as_of, "dim_products"))


def customer_segments(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      months: int = reports.VIP_MONTHS, spend: int = reports.VIP_SPEND) -> DataFrame:
    return reports.customer_segments(*_gold(spark, source_dir, as_of, "fact_sales"), months, spend)


def sales_by_age_group(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.sales_by_age_group(*_gold(spark, source_dir, as_of, "report_customers"))


# ------------------------------------------------------------------- misc


def table_preview(spark: SparkSession, source_dir: str, table: str = "crm_sales_details",
                  n: int = 100) -> DataFrame:
    """A few unchanged rows of a feed, for a person to look at after a load."""
    return read_feed(spark, source_dir, table).limit(n)


# ------------------------------------------------------------------ loads


def bronze_load(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load the six feeds into the published bronze tables; rows per table."""
    return published_warehouse(spark, source_dir, as_of).bronze_load()


def silver_load(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the six published silver tables from a fresh bronze load; rows per table."""
    wh = published_warehouse(spark, source_dir, as_of)
    wh.bronze_load()
    return wh.silver_load()


def gold_publish(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the star schema and both reports by name; rows per object."""
    wh = published_warehouse(spark, source_dir, as_of)
    wh.bronze_load()
    wh.silver_load()
    return wh.gold_publish()


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Full reload through the three layers; rows per table written."""
    return published_warehouse(spark, source_dir, as_of).refresh()


def load_audit(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run a full reload and return its load-audit rows."""
    wh = published_warehouse(spark, source_dir, as_of)
    wh.refresh()
    return wh.audit()


def profile_tables(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Reload, then list every published table with its layer, kind and row count."""
    wh = published_warehouse(spark, source_dir, as_of)
    wh.refresh()
    return profile.profile_tables(spark, wh.store)


def profile_columns(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Position, type, NULL count and distinct count of every raw feed column."""
    wh = built_warehouse(spark, source_dir, as_of)
    wh.require(*FEEDS)
    return profile.profile_feeds({name: wh.bronze(name) for name in FEEDS})


def data_catalog(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What every column of the published gold tables holds, as stored with the columns."""
    return catalog_of(spark, dict(zip(GOLD_OBJECTS, _gold(spark, source_dir, as_of, *GOLD_OBJECTS))))


# ---------------------------------------------------------------- quality


def _dq(name: str):
    def job(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        return getattr(quality, name)(quality.Layers.of(spark, source_dir, as_of))
    job.__name__ = name
    job.__doc__ = getattr(quality, name).__doc__
    return job


dq_primary_key = _dq("dq_primary_key")
dq_superseded = _dq("dq_superseded")
dq_whitespace = _dq("dq_whitespace")
dq_domain = _dq("dq_domain")
dq_non_negative = _dq("dq_non_negative")
dq_date_order = _dq("dq_date_order")
dq_int_date = _dq("dq_int_date")
dq_sales_rule = _dq("dq_sales_rule")
dq_birthdate_range = _dq("dq_birthdate_range")
dq_orphans = _dq("dq_orphans")
dq_gender_pairs = _dq("dq_gender_pairs")
dq_join_fanout = _dq("dq_join_fanout")
dq_star_integrity = _dq("dq_star_integrity")
dq_report = _dq("dq_report")
