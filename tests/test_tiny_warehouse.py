"""End-to-end golden test: six tiny feeds through bronze, silver and gold.

The feeds below are made up for the test; every expected figure was worked out
by hand from the cleansing and reporting rules.
"""

import datetime as dt
import os

import pytest

from goldvein.plans import analytics, reports
from goldvein.plans.warehouse import Warehouse
from goldvein.sources.schemas import FEEDS

AS_OF = dt.date(2022, 1, 1)
D = dt.date
T = dt.datetime

CUSTOMERS = [
    (1, "AW001", "Old", "Lee", "S", "F", D(2020, 1, 1)),
    (1, "AW001", " Ana", "Lee ", "m", "f", D(2020, 2, 1)),
    (2, "AW002", "Ben", None, "S", None, D(2020, 1, 5)),
    (3, "AW003", "Cy", "Roe", None, None, D(2020, 1, 6)),
    (4, "AW004", "Dee", "Fox", "X", "M", D(2020, 1, 7)),
    (None, "AW999", None, None, None, None, None),
]
PRODUCTS = [
    (10, "BI-RB-BK-1", "Racer", 400, None, T(2019, 1, 1), None),
    (11, "BI-RB-BK-1", "Racer", 500, None, T(2020, 1, 1), None),
    (12, "AC-HE-HL-1", "Helmet", None, None, T(2019, 6, 1), None),
    (13, "ZZ-ZZ-PD-1", "Pedal", 1001, None, T(2019, 6, 1), None),
]
SALES = [
    ("SO1", "BK-1", 1, 20200131, None, None, 3000, 1, 3000),
    ("SO1", "HL-1", 1, 20200131, None, None, None, 2, 10),
    ("SO2", "BK-1", 1, 20210101, None, None, 1, 3, 3000),
    ("SO3", "HL-1", 2, 20200315, None, None, 25, 2, None),
    ("SO4", "HL-1", 2, 20210401, None, None, 10, 1, -10),
    ("SO5", "PD-1", 3, 20210505, None, None, 40, 1, 40),
    ("SO6", "HL-1", 3, 0, None, None, 10, 1, 10),
    ("SO7", "NO-1", 9, 20210601, None, None, 7, 1, 7),
]
DEMOGRAPHICS = [("NASAW001", D(1992, 12, 31), "Male"), ("AW002", D(1925, 12, 31), " male "),
                ("NASAW004", D(2050, 1, 1), None)]
LOCATIONS = [("AW-001", "DE"), ("AW-002", "USA "), ("AW-004", None)]
CATEGORIES = [("BI_RB", "Bikes", None, None), ("AC_HE", "Accessories", None, None)]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    src = str(tmp_path_factory.mktemp("feeds"))
    data = {"crm_cust_info": CUSTOMERS, "crm_prd_info": PRODUCTS, "crm_sales_details": SALES,
            "erp_cust_az12": DEMOGRAPHICS, "erp_loc_a101": LOCATIONS, "erp_px_cat_g1v2": CATEGORIES}
    for name, rows in data.items():
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(os.path.join(src, f"{name}.parquet"))
    wh = Warehouse(spark, src, str(tmp_path_factory.mktemp("wh")), as_of=AS_OF, register=False)
    wh.refresh()
    return wh


def test_dim_customers(tiny):
    rows = sorted(tiny.gold("dim_customers").collect(), key=lambda r: r.customer_key)
    assert [r.customer_key for r in rows] == [1, 2, 3, 4]
    assert [r.country for r in rows] == ["Germany", "United States", None, "n/a"]
    assert [r.gender for r in rows] == ["Female", "Male", "n/a", "Male"]
    assert rows[0].first_name == "Ana" and rows[0].last_name == "Lee" and rows[0].marital_status == "Married"
    assert [r.birthdate for r in rows] == [D(1992, 12, 31), None, None, None]


def test_dim_products_and_fact(tiny):
    prods = sorted(tiny.gold("dim_products").collect(), key=lambda r: r.product_key)
    assert [(r.product_key, r.product_name, r.product_cost, r.category, r.product_id) for r in prods] == [
        (1, "Helmet", 0, "Accessories", 12), (2, "Pedal", 1001, None, 13), (3, "Racer", 500, "Bikes", 11)]
    fact = tiny.gold("fact_sales").collect()
    assert len(fact) == 8
    so7 = [r for r in fact if r.order_number == "SO7"][0]
    assert so7.product_key is None and so7.customer_key is None


def test_kpis_trend_and_share(tiny):
    fact, prod, cust = tiny.gold("fact_sales"), tiny.gold("dim_products"), tiny.gold("dim_customers")
    kpi = [tuple(r) for r in analytics.kpi_summary(fact, prod, cust).collect()]
    assert kpi == list(zip(analytics.KPI_NAMES, [12112, 12, 761, 7, 3, 4, 3]))
    cum = [(r.order_year.year, r.total_sales, r.running_total_sales, r.moving_avg_price)
           for r in analytics.cumulative_sales(fact).collect()]
    assert cum == [(2020, 3045, 3045, 1007), (2021, 9057, 12102, 885)]
    share = [(r.category, r.total_sales, r.percentage_of_sales)
             for r in analytics.category_share(fact, prod).collect()]
    assert share == [("Bikes", 12000, "99.08%"), ("Accessories", 65, "0.54%"), (None, 47, "0.39%")]


def test_report_customers(tiny):
    got = {r.customer_key: (r.customer_name, r.age, r.age_group, r.customer_status, r.total_orders, r.total_sales,
                            r.total_quantity, r.total_products, r.recency, r.lifespan, r.avg_order_value,
                            r.avg_monthly_spend)
           for r in tiny.gold("report_customers").collect()}
    assert got == {
        1: ("Ana Lee", 30, "30-39", "VIP", 2, 12020, 6, 2, 12, 12, 6010, 1001),
        2: ("Ben ", None, "50 and Above", "Regular", 2, 35, 3, 1, 9, 13, 17, 2),
        3: ("Cy Roe", None, "50 and Above", "New", 1, 40, 1, 1, 8, 0, 40, 40),
        None: (" ", None, "50 and Above", "New", 1, 7, 1, 0, 7, 0, 7, 7),
    }


def test_report_products(tiny):
    got = {r.product_key: (r.product_name, r.recency_in_months, r.product_segment, r.lifespan, r.total_orders,
                           r.total_sales, r.total_quantity, r.total_customers, r.avg_selling_price,
                           r.avg_order_revenue, r.avg_monthly_revenue)
           for r in tiny.gold("report_products").collect()}
    assert got == {
        1: ("Helmet", 9, "Low-Performer", 15, 3, 55, 5, 2, 10.8, 18, 3),
        2: ("Pedal", 8, "Low-Performer", 0, 1, 40, 1, 1, 40.0, 40, 40),
        3: ("Racer", 12, "Mid-Range", 12, 2, 12000, 4, 1, 3000.0, 6000, 1000),
        None: (None, 7, "Low-Performer", 0, 1, 7, 1, 0, 7.0, 7, 7),
    }


def test_age_groups_from_report(tiny):
    got = {r.age_group: (r.total_customers, r.total_sales)
           for r in reports.sales_by_age_group(tiny.gold("report_customers")).collect()}
    assert got == {"30-39": (1, 12020), "50 and Above": (2, 82)}
