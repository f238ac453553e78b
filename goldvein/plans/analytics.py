"""Business questions over the star schema: exploration, magnitudes, rankings, trends.

Each function takes the gold DataFrames it needs and returns the answer as a
DataFrame. Measures over the fact are aggregated by surrogate key first and
only then joined to a dimension, so the join sees one row per key instead of
one per order line; this is valid because dimension keys are unique and lines
without a dimension row carry a NULL key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.operators.ranking import magnitude, order_by_measure, top_n
from goldvein.plans.gold import star_sql
from goldvein.plans.silver import DEFAULT_AS_OF


def _lit_date(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def dated(fact: DataFrame) -> DataFrame:
    """Fact lines with a known order date."""
    return fact.filter(F.col("order_date").isNotNull())


def by_key_then(fact_agg: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach dimension columns to per-key aggregates (one row per key, NULL key kept)."""
    return fact_agg.join(dim.select(key, *cols), key, "left")


def attach_few(rows: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach dimension columns to a top-k result of at most a few rows.

    The few rows are computed once and fetched (their number is the ``n`` of
    the ranking), and the dimension is read with an ``IN`` filter on their
    keys, which reaches the Parquet scan, so the dimension is never shuffled
    and the ranked aggregate is not computed a second time.
    """
    top = rows.collect()
    keys = [r[key] for r in top if r[key] is not None]
    wanted = dim.select(key, *cols).filter(F.col(key).isin(keys))
    few = rows.sparkSession.createDataFrame(top, rows.schema)
    return few.join(wanted, key, "left")


# ------------------------------------------------------------ exploration


def distinct_countries(cust: DataFrame) -> DataFrame:
    return cust.select("country").distinct()


def product_hierarchy(prod: DataFrame) -> DataFrame:
    cols = ["category", "subcategory", "product_name"]
    return prod.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_span(fact: DataFrame) -> DataFrame:
    span = fact.agg(F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"))
    return span.select("first_order_date", "last_order_date",
                       G.year_diff("first_order_date", "last_order_date").cast("int").alias("orderdt_ranges_years"),
                       G.month_diff("first_order_date", "last_order_date").cast("int").alias("orderdt_ranges_months"))


def customer_age_span(cust: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF) -> DataFrame:
    span = cust.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    a = _lit_date(as_of)
    return span.select("oldest_birthdate", "youngest_birthdate",
                       G.year_diff("oldest_birthdate", "youngest_birthdate").cast("int").alias("customers_age_range"),
                       G.year_diff(F.col("oldest_birthdate"), a).cast("int").alias("oldest_age"),
                       G.year_diff(F.col("youngest_birthdate"), a).cast("int").alias("youngest_age"))


# ---------------------------------------------------------------- measures


def _fact_measures() -> list[Column]:
    return [F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
            G.int_avg(F.col("price").cast("long")).cast("long").alias("avg_price"),
            F.count_distinct("order_number").alias("total_orders")]


def sales_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(*_fact_measures())


def product_count(prod: DataFrame) -> DataFrame:
    return prod.agg(F.count("product_name").alias("total_products"))


def customer_count(cust: DataFrame) -> DataFrame:
    return cust.agg(F.count("customer_key").alias("total_customers"))


def ordering_customer_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("customer_key").alias("total_customers"))


KPI_NAMES = ["Total Sales", "Total Quantity", "Average Price", "Total Orders",
             "Total Products", "Total Customers", "Total Customers that Order"]


def kpi_summary(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """Seven named measures as rows, in a fixed order.

    The fact is scanned once for its five measures; the two dimension counts
    are one-row aggregates. The rows are stacked with a position column that
    fixes their order.
    """
    f = fact.agg(*_fact_measures(), F.count_distinct("customer_key").alias("ordering"))
    p = product_count(prod)
    c = customer_count(cust)

    def rows(df: DataFrame, pairs: list[tuple[int, str]]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(pos).alias("pos"), F.lit(KPI_NAMES[pos]).alias("measure_name"),
                     F.col(colname).cast("long").alias("measure_value"))
            for pos, colname in pairs])).alias("r")).select("r.*")

    stacked = (rows(f, [(0, "total_sales"), (1, "total_quantity"), (2, "avg_price"),
                        (3, "total_orders"), (6, "ordering")])
               .unionByName(rows(p, [(4, "total_products")]))
               .unionByName(rows(c, [(5, "total_customers")])))
    return stacked.coalesce(1).orderBy("pos").select("measure_name", "measure_value")


def customers_by_country(cust: DataFrame) -> DataFrame:
    return magnitude(cust, ["country"], F.count(F.lit(1)), "total_customers")


def customers_by_gender(cust: DataFrame) -> DataFrame:
    return magnitude(cust, ["gender"], F.count(F.lit(1)), "total_customers")


def products_by_category(prod: DataFrame) -> DataFrame:
    return magnitude(prod, ["category"], F.count(F.lit(1)), "total_products")


def avg_cost_by_category(prod: DataFrame) -> DataFrame:
    return magnitude(prod, ["category"], G.int_avg(F.col("product_cost")).cast("long"), "avg_cost")


def _sum_by(fact: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    return fact.groupBy(key).agg(F.sum(F.col(measure).cast("long")).alias(name))


def revenue_by_category(fact: DataFrame, prod: DataFrame) -> DataFrame:
    per_key = by_key_then(_sum_by(fact, "product_key", "sales_amount", "r"), prod, "product_key", ["category"])
    return magnitude(per_key, ["category"], F.sum("r"), "total_revenue")


def revenue_by_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    per_key = _sum_by(fact, "customer_key", "sales_amount", "total_revenue")
    named = by_key_then(per_key, cust, "customer_key", ["first_name", "last_name"])
    return (named.select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(*order_by_measure("total_revenue", ["customer_key"], False)))


def items_by_country(fact: DataFrame, cust: DataFrame) -> DataFrame:
    per_key = by_key_then(_sum_by(fact, "customer_key", "quantity", "q"), cust, "customer_key", ["country"])
    return magnitude(per_key, ["country"], F.sum("q"), "item_sold")


# ---------------------------------------------------------------- rankings


def _revenue_by_name(fact: DataFrame, prod: DataFrame) -> DataFrame:
    per_key = by_key_then(_sum_by(fact, "product_key", "sales_amount", "r"), prod, "product_key", ["product_name"])
    return per_key.groupBy("product_name").agg(F.sum("r").alias("total_revenue"))


def top_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, ranked 1..n."""
    ranked = top_n(_revenue_by_name(fact, prod), ["product_name"], "total_revenue", n, rank="rev_rank")
    return ranked.select("product_name", "total_revenue", "rev_rank")


def bottom_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue, rank 1 the lowest."""
    ranked = top_n(_revenue_by_name(fact, prod), ["product_name"], "total_revenue", n,
                   ascending=True, rank="rev_rank")
    return ranked.select("product_name", "total_revenue", "rev_rank")


def top_customers(fact: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers (the unknown-customer group included) with most revenue."""
    best = top_n(_sum_by(fact, "customer_key", "sales_amount", "total_revenue"),
                 ["customer_key"], "total_revenue", n)
    named = attach_few(best, cust, "customer_key", ["first_name", "last_name"])
    return (named.select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(*order_by_measure("total_revenue", ["customer_key"], False)))


def least_active_customers(fact: DataFrame, cust: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders."""
    orders = fact.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    few = top_n(orders, ["customer_key"], "total_orders", n, ascending=True)
    named = attach_few(few, cust, "customer_key", ["first_name", "last_name"])
    return (named.select("customer_key", "first_name", "last_name", "total_orders")
            .orderBy(*order_by_measure("total_orders", ["customer_key"], True)))


# ------------------------------------------------------------------ trends


def _month_groups(fact: DataFrame) -> DataFrame:
    return dated(fact).select(
        F.trunc("order_date", "year").alias("order_date"),
        F.date_format("order_date", "yyyy-MMM").alias("order_date2"),
        "sales_amount", "quantity", "customer_key")


def sales_trend(fact: DataFrame) -> DataFrame:
    """Per calendar month: sales, distinct buyers, units; months sort as text in a year."""
    return (_month_groups(fact).groupBy("order_date", "order_date2")
            .agg(F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
            .orderBy("order_date", "order_date2"))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with the share still buying in each later year.

    Every cohort has a row for each year from its own to the last one with sales. A
    customer is reduced to its years of purchase before cohorts are formed."""
    years = (fact.where("customer_key is not null and order_date is not null")
             .groupBy("customer_key", F.year("order_date").alias("order_year")).agg(F.min("order_date").alias("first")))
    buyers = years.groupBy("customer_key").agg(F.trunc(F.min("first"), "month").alias("cohort_month"),
                                               F.collect_list("order_year").alias("years"))
    last = fact.where("customer_key is not null").agg(F.year(F.max("order_date"))).first()[0] or 0
    sizes = (buyers.groupBy("cohort_month").agg(F.count("*").alias("customers"))
             .withColumn("order_year", F.explode(F.sequence(F.year("cohort_month"), F.lit(last)))))
    active = buyers.select("cohort_month", F.explode("years").alias("order_year")).groupBy("cohort_month", "order_year").count()
    found = F.coalesce("count", F.lit(0))
    return (sizes.join(active, ["cohort_month", "order_year"], "left")
            .select("cohort_month", "order_year", "customers", found.alias("active_customers"),
                    (found / F.col("customers")).alias("active_share")))


def approx_sales_trend(fact: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """As :func:`sales_trend`, with distinct buyers estimated by a HyperLogLog sketch.

    A sketch has 2^``sketch_bits`` registers, whatever the number of lines: at 14 the
    standard error is below 1%. Months of few buyers are counted exactly or within one,
    since the sketch keeps their hashes themselves.
    The estimate is capped by the month's count of non-NULL keys, which it
    can never truly exceed.
    """
    return (_month_groups(fact).groupBy("order_date", "order_date2")
            .agg(F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
                 F.least(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", F.lit(sketch_bits))),
                         F.count("customer_key")).alias("approx_customers"),
                 F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
            .orderBy("order_date", "order_date2"))


def cumulative_sales(fact: DataFrame) -> DataFrame:
    """Per year: sales, running total, and running truncated mean of yearly mean prices."""
    yearly = (dated(fact).groupBy(F.trunc("order_date", "year").alias("order_year"))
              .agg(F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
                   G.int_avg(F.col("price").cast("long")).alias("avg_price")))
    # One row per year, so the unpartitioned running window is small.
    upto = W.orderBy("order_year").rowsBetween(W.unboundedPreceding, W.currentRow)
    running_avg = F.call_function("div", F.sum("avg_price").over(upto),
                                  F.nullif(F.count("avg_price").over(upto), F.lit(0)))
    return (yearly.select("order_year", "total_sales",
                          F.sum("total_sales").over(upto).alias("running_total_sales"),
                          running_avg.cast("long").alias("moving_avg_price"))
            .orderBy("order_year"))


def product_yoy(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean year and previous year."""
    per_key = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key")
               .agg(F.sum(F.col("sales_amount").cast("long")).alias("s")))
    named = by_key_then(per_key, prod, "product_key", ["product_name"])
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("s").alias("total_sales"))
    whole = W.partitionBy("product_name")
    ordered = W.partitionBy("product_name").orderBy("order_year")
    avg_sales = F.call_function("div", F.sum("total_sales").over(whole),
                                F.nullif(F.count("total_sales").over(whole), F.lit(0)))
    out = yearly.select("order_year", "product_name", "total_sales",
                        avg_sales.cast("long").alias("avg_sales"),
                        F.lag("total_sales").over(ordered).alias("py_sales"))
    out = out.withColumn("diff_avg", F.col("total_sales") - F.col("avg_sales"))
    out = out.withColumn("diff_py", F.col("total_sales") - F.col("py_sales"))
    return out.select(
        F.col("order_year").cast("int").alias("order_year"), "product_name", "total_sales", "avg_sales", "diff_avg",
        G.segment([(F.col("diff_avg") > 0, "Above Average"), (F.col("diff_avg") < 0, "Below Average")],
                  "Avg").alias("avg_change"),
        "py_sales", "diff_py",
        G.segment([(F.col("diff_py") > 0, "Increase"), (F.col("diff_py") < 0, "Decrease")],
                  "No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each category's sales, all sales, and its share as text such as ``96.46%``."""
    per_key = by_key_then(_sum_by(fact, "product_key", "sales_amount", "r"), prod, "product_key", ["category"])
    per_cat = per_key.groupBy("category").agg(F.sum("r").alias("total_sales"))
    # One row per category, so the whole-table window is small.
    overall = F.sum("total_sales").over(W.partitionBy())
    out = per_cat.select("category", "total_sales", overall.alias("overall_sales"))
    return (out.select("category", "total_sales", "overall_sales",
                       G.percent_text("total_sales", "overall_sales").alias("percentage_of_sales"))
            .orderBy(*order_by_measure("total_sales", ["category"], False)))


def sales_by_country_year(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Per order year and customer country: sales, units and distinct buyers.

    Dated lines are first reduced to one row per (year, customer key), so the
    dimension join sees one row per buyer and year, and buyers are counted
    without a distinct aggregate (each key has one country). Lines without a
    known customer fall in the NULL country and add no buyer.
    """
    per = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "customer_key")
           .agg(F.sum(F.col("sales_amount").cast("long")).alias("s"), F.sum(F.col("quantity").cast("long")).alias("q")))
    named = by_key_then(per, cust, "customer_key", ["country"])
    return (named.groupBy("order_year", "country")
            .agg(F.sum("s").alias("total_sales"), F.sum("q").alias("total_quantity"),
                 F.count("customer_key").alias("total_customers"))
            .select(F.col("order_year").cast("int").alias("order_year"), "country", "total_sales",
                    "total_quantity", "total_customers")
            .orderBy("order_year", F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_first()))


def product_line_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Per order year and product line: sales and their share of the year's sales as text."""
    per = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key")
           .agg(F.sum(F.col("sales_amount").cast("long")).alias("s")))
    named = by_key_then(per, prod, "product_key", ["product_line"])
    lines = named.groupBy("order_year", "product_line").agg(F.sum("s").alias("total_sales"))
    # One row per (year, line), so the per-year window is small.
    year_sales = F.sum("total_sales").over(W.partitionBy("order_year"))
    out = lines.select("order_year", "product_line", "total_sales", year_sales.alias("year_sales"))
    return (out.select(F.col("order_year").cast("int").alias("order_year"), "product_line", "total_sales",
                       "year_sales", G.percent_text("total_sales", "year_sales").alias("percentage_of_sales"))
            .orderBy("order_year", F.col("total_sales").desc_nulls_last(), F.col("product_line").asc_nulls_first()))


# ------------------------------------------------------------------------
# Independent DuckDB statements of the questions above, over the raw feeds.
# Sums are cast back to bigint; rankings break ties as the Spark code does.

_AS_OF = f"date '{DEFAULT_AS_OF.isoformat()}'"

DISTINCT_COUNTRIES_SQL = star_sql("select distinct country from dim_customers")

PRODUCT_HIERARCHY_SQL = star_sql("""
select distinct category, subcategory, product_name from dim_products
order by category nulls first, subcategory nulls first, product_name nulls first""")

ORDER_DATE_SPAN_SQL = star_sql("""
select min(order_date) as first_order_date, max(order_date) as last_order_date,
  cast(year(max(order_date)) - year(min(order_date)) as integer) as orderdt_ranges_years,
  cast(12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date))
    as integer) as orderdt_ranges_months
from fact_sales""")

CUSTOMER_AGE_SPAN_SQL = star_sql(f"""
select min(birthdate) as oldest_birthdate, max(birthdate) as youngest_birthdate,
  cast(year(max(birthdate)) - year(min(birthdate)) as integer) as customers_age_range,
  cast(year({_AS_OF}) - year(min(birthdate)) as integer) as oldest_age,
  cast(year({_AS_OF}) - year(max(birthdate)) as integer) as youngest_age
from dim_customers""")

SALES_TOTALS_SQL = star_sql("""
select cast(sum(sales_amount) as bigint) as total_sales, cast(sum(quantity) as bigint) as total_quantity,
  cast(sum(price) // count(price) as bigint) as avg_price, count(distinct order_number) as total_orders
from fact_sales""")

PRODUCT_COUNT_SQL = star_sql("select count(product_name) as total_products from dim_products")

CUSTOMER_COUNT_SQL = star_sql("select count(customer_key) as total_customers from dim_customers")

ORDERING_CUSTOMER_COUNT_SQL = star_sql("select count(distinct customer_key) as total_customers from fact_sales")

KPI_SUMMARY_SQL = star_sql("""
select measure_name, measure_value from (
  select 0 as pos, 'Total Sales' as measure_name, cast(sum(sales_amount) as bigint) as measure_value from fact_sales
  union all select 1, 'Total Quantity', cast(sum(quantity) as bigint) from fact_sales
  union all select 2, 'Average Price', cast(sum(price) // count(price) as bigint) from fact_sales
  union all select 3, 'Total Orders', count(distinct order_number) from fact_sales
  union all select 4, 'Total Products', count(product_name) from dim_products
  union all select 5, 'Total Customers', count(customer_key) from dim_customers
  union all select 6, 'Total Customers that Order', count(distinct customer_key) from fact_sales) kpis
order by pos""")

CUSTOMERS_BY_COUNTRY_SQL = star_sql("""
select country, count(*) as total_customers from dim_customers group by country
order by total_customers desc, country nulls first""")

CUSTOMERS_BY_GENDER_SQL = star_sql("""
select gender, count(*) as total_customers from dim_customers group by gender
order by total_customers desc, gender nulls first""")

PRODUCTS_BY_CATEGORY_SQL = star_sql("""
select category, count(*) as total_products from dim_products group by category
order by total_products desc, category nulls first""")

AVG_COST_BY_CATEGORY_SQL = star_sql("""
select category, cast(sum(product_cost) // count(product_cost) as bigint) as avg_cost from dim_products
group by category order by avg_cost desc nulls last, category nulls first""")

REVENUE_BY_CATEGORY_SQL = star_sql("""
select p.category, cast(sum(f.sales_amount) as bigint) as total_revenue
from fact_sales f left join dim_products p on f.product_key = p.product_key
group by p.category order by total_revenue desc nulls last, p.category nulls first""")

REVENUE_BY_CUSTOMER_SQL = star_sql("""
select f.customer_key, c.first_name, c.last_name, cast(sum(f.sales_amount) as bigint) as total_revenue
from fact_sales f left join dim_customers c on f.customer_key = c.customer_key
group by f.customer_key, c.first_name, c.last_name
order by total_revenue desc nulls last, f.customer_key nulls first""")

ITEMS_BY_COUNTRY_SQL = star_sql("""
select c.country, cast(sum(f.quantity) as bigint) as item_sold
from fact_sales f left join dim_customers c on f.customer_key = c.customer_key
group by c.country order by item_sold desc nulls last, c.country nulls first""")

_REVENUE_BY_NAME = """
revenue_by_name as (
  select p.product_name, cast(sum(f.sales_amount) as bigint) as total_revenue
  from fact_sales f left join dim_products p on f.product_key = p.product_key group by p.product_name)"""

TOP_PRODUCTS_SQL = star_sql(f""", {_REVENUE_BY_NAME.strip()}
select product_name, total_revenue, cast(rev_rank as integer) as rev_rank from (
  select *, row_number() over (order by total_revenue desc nulls last, product_name nulls first) as rev_rank
  from revenue_by_name) ranked
where rev_rank <= 5 order by rev_rank""")

BOTTOM_PRODUCTS_SQL = star_sql(f""", {_REVENUE_BY_NAME.strip()}
select product_name, total_revenue, cast(rev_rank as integer) as rev_rank from (
  select *, row_number() over (order by total_revenue asc nulls first, product_name nulls first) as rev_rank
  from revenue_by_name) ranked
where rev_rank <= 5 order by rev_rank""")

TOP_CUSTOMERS_SQL = star_sql("""
select f.customer_key, c.first_name, c.last_name, cast(sum(f.sales_amount) as bigint) as total_revenue
from fact_sales f left join dim_customers c on f.customer_key = c.customer_key
group by f.customer_key, c.first_name, c.last_name
order by total_revenue desc nulls last, f.customer_key nulls first limit 10""")

LEAST_ACTIVE_CUSTOMERS_SQL = star_sql("""
select f.customer_key, c.first_name, c.last_name, count(distinct f.order_number) as total_orders
from fact_sales f left join dim_customers c on f.customer_key = c.customer_key
group by f.customer_key, c.first_name, c.last_name
order by total_orders asc, f.customer_key nulls first limit 3""")

SALES_TREND_SQL = star_sql("""
select cast(date_trunc('year', order_date) as date) as order_date, strftime(order_date, '%Y-%b') as order_date2,
  cast(sum(sales_amount) as bigint) as total_sales, count(distinct customer_key) as total_customers,
  cast(sum(quantity) as bigint) as total_quantity
from fact_sales where order_date is not null
group by 1, 2 order by 1, 2""")

CUMULATIVE_SALES_SQL = star_sql("""
select order_year, total_sales,
  cast(sum(total_sales) over (order by order_year rows between unbounded preceding and current row) as bigint)
    as running_total_sales,
  cast(sum(avg_price) over (order by order_year rows between unbounded preceding and current row)
    // count(avg_price) over (order by order_year rows between unbounded preceding and current row) as bigint)
    as moving_avg_price
from (
  select cast(date_trunc('year', order_date) as date) as order_year, cast(sum(sales_amount) as bigint) as total_sales,
    cast(sum(price) // nullif(count(price), 0) as bigint) as avg_price
  from fact_sales where order_date is not null group by 1) yearly
order by order_year""")

PRODUCT_YOY_SQL = star_sql("""
select cast(order_year as integer) as order_year, product_name, total_sales,
  avg_sales, total_sales - avg_sales as diff_avg,
  case when total_sales - avg_sales > 0 then 'Above Average' when total_sales - avg_sales < 0 then 'Below Average'
       else 'Avg' end as avg_change,
  py_sales, total_sales - py_sales as diff_py,
  case when total_sales - py_sales > 0 then 'Increase' when total_sales - py_sales < 0 then 'Decrease'
       else 'No Change' end as py_change
from (
  select *, cast(sum(total_sales) over (partition by product_name) // count(total_sales) over (partition by product_name)
      as bigint) as avg_sales,
    lag(total_sales) over (partition by product_name order by order_year) as py_sales
  from (
    select year(f.order_date) as order_year, p.product_name, cast(sum(f.sales_amount) as bigint) as total_sales
    from fact_sales f left join dim_products p on f.product_key = p.product_key
    where f.order_date is not null group by 1, 2) yearly) compared
order by product_name nulls first, order_year""")

CATEGORY_SHARE_SQL = star_sql("""
select category, total_sales, overall_sales,
  case when h is null then '%'
       else (case when neg and h > 0 then '-' else '' end) || cast(h // 100 as varchar)
            || case when h % 100 = 0 then '' when h % 10 = 0 then '.' || cast((h % 100) // 10 as varchar)
                    else '.' || lpad(cast(h % 100 as varchar), 2, '0') end || '%' end as percentage_of_sales
from (
  select *, (20000 * abs(cast(total_sales as hugeint)) + abs(overall_sales))
              // nullif(2 * abs(cast(overall_sales as hugeint)), 0) as h,
    (total_sales < 0) != (overall_sales < 0) as neg
  from (
    select category, total_sales, cast(sum(total_sales) over () as bigint) as overall_sales from (
      select p.category, cast(sum(f.sales_amount) as bigint) as total_sales
      from fact_sales f left join dim_products p on f.product_key = p.product_key group by p.category) c) s) t
order by total_sales desc nulls last, category nulls first""")

SALES_BY_COUNTRY_YEAR_SQL = star_sql("""
select cast(year(f.order_date) as integer) as order_year, c.country, cast(sum(f.sales_amount) as bigint) as total_sales,
  cast(sum(f.quantity) as bigint) as total_quantity, count(distinct f.customer_key) as total_customers
from fact_sales f left join dim_customers c on f.customer_key = c.customer_key
where f.order_date is not null
group by 1, 2 order by order_year, total_sales desc nulls last, country nulls first""")

PRODUCT_LINE_SHARE_SQL = star_sql("""
select order_year, product_line, total_sales, year_sales,
  case when h is null then '%'
       else (case when neg and h > 0 then '-' else '' end) || cast(h // 100 as varchar)
            || case when h % 100 = 0 then '' when h % 10 = 0 then '.' || cast((h % 100) // 10 as varchar)
                    else '.' || lpad(cast(h % 100 as varchar), 2, '0') end || '%' end as percentage_of_sales
from (
  select *, (20000 * abs(cast(total_sales as hugeint)) + abs(year_sales))
              // nullif(2 * abs(cast(year_sales as hugeint)), 0) as h,
    (total_sales < 0) != (year_sales < 0) as neg
  from (
    select order_year, product_line, total_sales,
      cast(sum(total_sales) over (partition by order_year) as bigint) as year_sales
    from (
      select cast(year(f.order_date) as integer) as order_year, p.product_line,
        cast(sum(f.sales_amount) as bigint) as total_sales
      from fact_sales f left join dim_products p on f.product_key = p.product_key
      where f.order_date is not null group by 1, 2) l) s) t
order by order_year, total_sales desc nulls last, product_line nulls first""")

