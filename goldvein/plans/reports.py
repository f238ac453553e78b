"""Segments and the two gold reports (one row per customer, one per product).

Reports aggregate dated fact lines by surrogate key and then attach the
dimension row, so the join input is one row per key. Lines without a known
customer or product form one NULL-key row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.plans.analytics import by_key_then, dated
from goldvein.plans.gold import star_sql
from goldvein.plans.silver import DEFAULT_AS_OF

# Customer status thresholds: months of purchase history and total spend.
VIP_MONTHS = 12
VIP_SPEND = 5000


def _date(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def customer_status(lifespan: Column, sales: Column, months: int = VIP_MONTHS,
                    spend: int = VIP_SPEND) -> Column:
    """VIP: long history and high spend; Regular: long history; else New (NULL too)."""
    return G.segment([((lifespan >= months) & (sales > spend), "VIP"),
                      ((lifespan >= months) & (sales <= spend), "Regular")], "New")


def age_group(age: Column) -> Column:
    return G.segment([(age < 20, "Under 20"), (age.between(20, 29), "20-29"),
                      (age.between(30, 39), "30-39"), (age.between(40, 49), "40-49")], "50 and Above")


def cost_range(cost: Column) -> Column:
    return G.segment([(cost < 100, "Below 100"), (cost.between(100, 500), "100-500"),
                      (cost.between(500, 1000), "500-1000")], "Above 1000")


def product_segment(sales: Column) -> Column:
    return G.segment([(sales > 50000, "High-Performer"), (sales >= 10000, "Mid-Range")], "Low-Performer")


def _count_desc(df: DataFrame, by: str, name: str) -> DataFrame:
    return df.orderBy(F.col(name).desc(), F.col(by).asc_nulls_first())


def cost_segments(prod: DataFrame) -> DataFrame:
    """Number of current products per cost range."""
    seg = prod.groupBy(cost_range(F.col("product_cost")).alias("cost_range")).agg(
        F.count(F.lit(1)).alias("total_products"))
    return _count_desc(seg, "cost_range", "total_products")


def customer_segments(fact: DataFrame, months: int = VIP_MONTHS, spend: int = VIP_SPEND) -> DataFrame:
    """Customers per status over all lines, undated ones included.

    The NULL-key group takes a status but is not counted.
    """
    per = (fact.groupBy("customer_key")
           .agg(F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
                F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    per = per.select("customer_key", customer_status(G.month_diff("first_order", "last_order"),
                                                     F.col("total_sales"), months, spend).alias("customer_status"))
    seg = per.groupBy("customer_status").agg(F.count("customer_key").alias("total_customer"))
    return _count_desc(seg, "customer_status", "total_customer")


def per_key(lines: DataFrame, key: str, totals: Sequence[Column], different: dict[str, str]) -> DataFrame:
    """One row per ``key``: the totals over its lines, and how many different values columns have.

    ``different`` names each count and its column. Only the key and the counted value of a line
    are sent on for a count, so lines with many columns don't travel once for each count.
    """
    pairs = [lines.select(key, c).where(F.col(c).isNotNull()).distinct().select(key, F.lit(True).alias(name))
             for name, c in different.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), pairs, lines)
    return rows.groupBy(key).agg(*totals, *[F.count(name).alias(name) for name in different])


def report_customers(fact: DataFrame, cust: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF) -> DataFrame:
    """One row per buyer: age group, status, order totals, recency, lifespan, averages."""
    a = _date(as_of)
    per = per_key(dated(fact), "customer_key", [
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")], {"total_orders": "order_number", "total_products": "product_key"})
    r = by_key_then(per, cust, "customer_key", ["customer_number", "first_name", "last_name", "birthdate"])
    age = G.year_diff(F.col("birthdate"), a).cast("int")
    lifespan = G.month_diff("first_order_date", "last_order_date").cast("int")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return r.select(
        "customer_key", "customer_number",
        G.concat_null_empty("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_status(lifespan, sales).alias("customer_status"),
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order_date",
        G.month_diff(F.col("last_order_date"), a).cast("int").alias("recency"),
        lifespan.alias("lifespan"),
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(G.int_div(sales, orders)).cast("long")
        .alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(G.int_div(sales, lifespan)).cast("long")
        .alias("avg_monthly_spend"))


def sales_by_age_group(report: DataFrame) -> DataFrame:
    """Customers (with a customer number) and sales per age group of the customer report."""
    return report.groupBy("age_group").agg(F.count("customer_number").alias("total_customers"),
                                           F.sum("total_sales").alias("total_sales"))


def report_products(fact: DataFrame, prod: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF) -> DataFrame:
    """One row per product sold: segment, order totals, recency, lifespan, averages."""
    a = _date(as_of)
    q, s = F.col("quantity"), F.col("sales_amount")
    line_price = F.when(q != 0, s.cast("double") / q.cast("double"))
    per = per_key(dated(fact), "product_key", [
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.sum(s.cast("long")).alias("total_sales"),
        F.sum(q.cast("long")).alias("total_quantity"),
        F.avg(line_price).alias("_avg_price")], {"total_orders": "order_number", "total_customers": "customer_key"})
    r = by_key_then(per, prod, "product_key", ["product_name", "category", "subcategory", "product_cost"])
    lifespan = G.month_diff("first_sale_date", "last_sale_date").cast("int")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return r.select(
        "product_key", "product_name", "category", "subcategory", "product_cost", "last_sale_date",
        G.month_diff(F.col("last_sale_date"), a).cast("int").alias("recency_in_months"),
        product_segment(sales).alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders", "total_sales", "total_quantity", "total_customers",
        G.round_half_away("_avg_price", 1).alias("avg_selling_price"),
        F.when(orders == 0, F.lit(0).cast("long")).otherwise(G.int_div(sales, orders)).cast("long")
        .alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(G.int_div(sales, lifespan)).cast("long")
        .alias("avg_monthly_revenue"))


# ------------------------------------------------------------------------
# Independent DuckDB statements of the segments and reports, over the raw feeds.

_AS_OF = f"date '{DEFAULT_AS_OF.isoformat()}'"


def _months(a: str, b: str) -> str:
    return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}))"


COST_SEGMENTS_SQL = star_sql("""
select cost_range, count(*) as total_products from (
  select case when product_cost < 100 then 'Below 100' when product_cost between 100 and 500 then '100-500'
              when product_cost between 500 and 1000 then '500-1000' else 'Above 1000' end as cost_range
  from dim_products) d
group by cost_range order by total_products desc, cost_range""")

CUSTOMER_SEGMENTS_SQL = star_sql(f"""
select customer_status, count(customer_key) as total_customer from (
  select customer_key,
    case when lifespan >= 12 and total_sales > 5000 then 'VIP'
         when lifespan >= 12 and total_sales <= 5000 then 'Regular' else 'New' end as customer_status
  from (
    select customer_key, sum(sales_amount) as total_sales,
      {_months('min(order_date)', 'max(order_date)')} as lifespan
    from fact_sales group by customer_key) g) s
group by customer_status order by total_customer desc, customer_status""")

_REPORT_CUSTOMERS_SELECT = f"""
select a.customer_key, c.customer_number,
  coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') as customer_name,
  cast(year({_AS_OF}) - year(c.birthdate) as integer) as age,
  case when year({_AS_OF}) - year(c.birthdate) < 20 then 'Under 20'
       when year({_AS_OF}) - year(c.birthdate) between 20 and 29 then '20-29'
       when year({_AS_OF}) - year(c.birthdate) between 30 and 39 then '30-39'
       when year({_AS_OF}) - year(c.birthdate) between 40 and 49 then '40-49' else '50 and Above' end as age_group,
  case when lifespan >= 12 and total_sales > 5000 then 'VIP'
       when lifespan >= 12 and total_sales <= 5000 then 'Regular' else 'New' end as customer_status,
  total_orders, total_sales, total_quantity, total_products, last_order_date,
  cast({_months('last_order_date', _AS_OF)} as integer) as recency,
  cast(lifespan as integer) as lifespan,
  cast(case when total_sales = 0 then 0 else total_sales // nullif(total_orders, 0) end as bigint) as avg_order_value,
  cast(case when lifespan = 0 then total_sales else total_sales // nullif(lifespan, 0) end as bigint)
    as avg_monthly_spend
from (
  select customer_key, count(distinct order_number) as total_orders, cast(sum(sales_amount) as bigint) as total_sales,
    cast(sum(quantity) as bigint) as total_quantity, count(distinct product_key) as total_products,
    max(order_date) as last_order_date, {_months('min(order_date)', 'max(order_date)')} as lifespan
  from fact_sales where order_date is not null group by customer_key) a
left join dim_customers c on a.customer_key = c.customer_key"""

REPORT_CUSTOMERS_SQL = star_sql(_REPORT_CUSTOMERS_SELECT)

SALES_BY_AGE_GROUP_SQL = star_sql(f""", report_customers as ({_REPORT_CUSTOMERS_SELECT})
select age_group, count(customer_number) as total_customers, cast(sum(total_sales) as bigint) as total_sales
from report_customers group by age_group""")

_REPORT_PRODUCTS_SELECT = f"""
select a.product_key, p.product_name, p.category, p.subcategory, p.product_cost, last_sale_date,
  cast({_months('last_sale_date', _AS_OF)} as integer) as recency_in_months,
  case when total_sales > 50000 then 'High-Performer' when total_sales >= 10000 then 'Mid-Range'
       else 'Low-Performer' end as product_segment,
  cast(lifespan as integer) as lifespan, total_orders, total_sales, total_quantity, total_customers,
  cast(round(cast(avg_price as decimal(28, 9)), 1) as double) as avg_selling_price,
  cast(case when total_orders = 0 then 0 else total_sales // nullif(total_orders, 0) end as bigint)
    as avg_order_revenue,
  cast(case when lifespan = 0 then total_sales else total_sales // nullif(lifespan, 0) end as bigint)
    as avg_monthly_revenue
from (
  select product_key, max(order_date) as last_sale_date, {_months('min(order_date)', 'max(order_date)')} as lifespan,
    count(distinct order_number) as total_orders, cast(sum(sales_amount) as bigint) as total_sales,
    cast(sum(quantity) as bigint) as total_quantity, count(distinct customer_key) as total_customers,
    avg(case when quantity != 0 then cast(sales_amount as double) / quantity end) as avg_price
  from fact_sales where order_date is not null group by product_key) a
left join dim_products p on a.product_key = p.product_key"""

REPORT_PRODUCTS_SQL = star_sql(_REPORT_PRODUCTS_SELECT)
