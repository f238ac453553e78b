"""Customer cohorts, buyer estimates of small months, overflowing lines and feeds that change."""

import collections
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from goldvein.functions import repair_price, repair_sales
from goldvein.plans import analytics, jobs
from goldvein.sources.feeds import bind_by_position
from goldvein.sources.schemas import FEEDS


def test_customer_cohorts(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    fact = spark.createDataFrame([(1, day("2020-03-05")), (1, day("2020-03-09")), (1, day("2022-01-01")), (2, day("2020-03-31")),
                                  (3, day("2021-12-01")), (None, day("2023-01-01")), (4, None)], "customer_key long, order_date timestamp_ntz")
    found = {(str(r.cohort_month), r.order_year): (r.customers, r.active_customers, r.active_share) for r in analytics.customer_cohorts(fact).collect()}
    assert found == {("2020-03-01", 2020): (2, 2, 1.0), ("2020-03-01", 2021): (2, 0, 0.0), ("2020-03-01", 2022): (2, 1, 0.5),
                     ("2021-12-01", 2021): (1, 1, 1.0), ("2021-12-01", 2022): (1, 0, 0.0)}
    assert analytics.customer_cohorts(fact.where("false")).count() == 0


def test_yearly_buyers_add_up(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    buyers = collections.Counter()
    for r in jobs.customer_cohorts(spark, sf).collect():
        buyers[r.order_year] += r.active_customers
    fact = jobs.fact_sales(spark, sf).where("customer_key is not null and order_date is not null")
    exact = fact.groupBy(F.year("order_date").alias("y")).agg(F.count_distinct("customer_key").alias("n")).collect()
    assert buyers == {r.y: r.n for r in exact}


def test_small_months_are_off_by_one_at_most(spark):
    months = (spark.range(300 * 100).selectExpr("cast(id % 300 as int) as m", "id * 7919 as customer_key", "id div 300 as i").where("i < 1 + m % 100")
              .selectExpr("add_months(date'2000-01-01', m) as d", "customer_key")
              .selectExpr("cast(d as timestamp_ntz) as order_date", "customer_key", "1 as sales_amount", "1 as quantity"))
    exact = {r.order_date2: r.total_customers for r in analytics.sales_trend(months).collect()}
    found = {r.order_date2: r.approx_customers for r in analytics.approx_sales_trend(months).collect()}
    assert found.keys() == exact.keys() and all(abs(found[m] - exact[m]) <= 1 for m in exact)


def test_an_overflowing_line_gives_null(spark):
    line = spark.createDataFrame([(None, 100_000, 100_000)], "s int, q int, p int")
    assert tuple(line.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).first()) == (None, 100_000)


def test_a_feed_with_more_columns_is_refused(spark):
    with pytest.raises(ValueError):
        bind_by_position(spark.range(1).selectExpr(*[f"id as c{i}" for i in range(5)]), FEEDS["erp_loc_a101"])


def test_a_changed_feed_gives_new_answers(spark, data_dir, scratch):
    for name in FEEDS:
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    before = jobs.customer_count(spark, scratch).first()[0]
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "crm_cust_info.parquet")).limit(50)
    rows.toPandas().to_parquet(os.path.join(scratch, "crm_cust_info.parquet"))
    assert jobs.customer_count(spark, scratch).first()[0] <= 50 < before
