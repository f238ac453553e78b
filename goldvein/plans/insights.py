"""Margins, joint purchases and demand: questions that need more than one look at the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.plans.silver import SILVER_TABLES_SQL_CTES


def gross_margin(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross profit for each category and year, at the product cost that was valid on each order's date.

    ``sales``, ``products`` and ``categories`` are clean tables. Lines are first added up by
    product and day, which leaves at most one row a day even of a product with a large share
    of all lines; those rows then meet the versions of their product."""
    lines = sales.where(F.col("sls_order_dt").isNotNull())
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = lines.groupBy(G.match_key("sls_prd_key").alias("number"), F.col("sls_order_dt").alias("day")).agg(
        F.sum("sls_sales").alias("sales"), F.sum(F.when(costed, F.col("sls_sales"))).alias("costed_sales"),
        F.sum(F.when(costed, F.col("sls_quantity"))).alias("units"))

    # Of versions that start on the same day, the dearest counts, then the lowest category.
    starts = (products.where(F.col("prd_start_dt").isNotNull()).groupBy(G.match_key("prd_key").alias("version_of"), F.col("prd_start_dt").alias("start"))
              .agg(F.min(F.struct((-F.col("prd_cost")).alias("less"), "cat_id")).alias("v")))
    following = F.lead("start").over(W.partitionBy("version_of").orderBy("start"))
    versions = starts.select("version_of", "start", following.alias("until"), (-F.col("v.less")).alias("unit_cost"), G.match_key("v.cat_id").alias("cat_key"))
    named = categories.groupBy(G.match_key("id").alias("id")).agg(F.min("cat").alias("category"))
    valid = (F.col("number") == F.col("version_of")) & (F.col("day") >= F.col("start")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    met = daily.join(versions.join(named, F.col("cat_key") == F.col("id"), "left"), valid, "left")

    known = F.col("version_of").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    sums = met.groupBy("category", F.year("day").alias("order_year")).agg(
        total("sales").alias("sales"), total(F.when(known, F.col("costed_sales"))).alias("costed_sales"), total(F.col("units") * F.col("unit_cost")).alias("cost"))
    margin = F.col("costed_sales") - F.col("cost")
    return sums.select("*", margin.alias("margin"), F.when(F.col("costed_sales") != 0, 100.0 * margin / F.col("costed_sales")).alias("margin_pct"))


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, with how much oftener than by chance.

    Each order's different products, at most as many as there are products, are listed once and
    paired there, so order lines are never joined with themselves. All figures come from these
    lists, so that lines are shuffled once."""
    items = (sales.select(G.strip_spaces("sls_ord_num").alias("order"), G.match_key("sls_prd_key").alias("product"))
             .where(F.col("order").isNotNull() & F.col("product").isNotNull()))
    orders = items.groupBy("order").agg(F.array_sort(F.collect_set("product")).alias("products"))
    pairs = (orders.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counts = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    a, b = counts.toDF("product_a", "orders_a"), counts.toDF("product_b", "orders_b")
    # One row. No list is empty; reading them lets Spark take the shuffled lists again.
    everything = orders.agg(F.count_if(F.size("products") > 0).alias("orders"))
    n, n_a, n_b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").crossJoin(everything).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (n / n_a).alias("confidence_ab"), (n / n_b).alias("confidence_ba"),
        (n * F.col("orders") / (n_a * n_b)).alias("lift"))


#: Years whose months show the seasons, and the part of last year's growth that is expected again.
SEASON_YEARS, REPEATED_GROWTH = 3, 0.75


def demand_forecast(fact: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units that each category will sell in each of the twelve months from ``cutoff`` on.

    A category's last twelve months set the level, the growth of all sales over the year before
    moves it, and each calendar month's share of all sales in recent years spreads it over the
    months. Only lines ordered before the cutoff, the first day of a month, are read."""
    end = F.lit(cutoff)
    old = fact.where(F.col("order_date") < end).join(products.select("product_key", "category"), "product_key", "left")
    back = F.floor((G.month_diff("order_date", end) - 1) / 12)  # 0: the last twelve months
    monthly = old.groupBy("category", back.cast("int").alias("back"), F.month("order_date").alias("m")).agg(F.sum("quantity").cast("double").alias("units"))

    level = monthly.groupBy("category").agg(F.coalesce(F.sum(F.when(F.col("back") == 0, F.col("units"))), F.lit(0.0)).alias("level"))
    year = lambda k: F.coalesce(F.sum(F.when(F.col("back") == k, F.col("units"))), F.lit(0.0))
    years = monthly.agg(year(0).alias("last"), year(1).alias("before"))
    change = F.when(F.least("last", "before") > 0, (F.col("last") - F.col("before")) / F.col("last")).otherwise(0.0)
    growth = years.select(F.greatest(F.lit(0.5), F.least(F.lit(2.0), 1 + REPEATED_GROWTH * change)).alias("growth"))  # one row

    recent = monthly.where(F.col("back") < SEASON_YEARS)
    share = recent.groupBy("back", "m").agg(F.sum("units").alias("units")).withColumn("share", F.col("units") / F.nullif(F.sum("units").over(W.partitionBy("back")), F.lit(0.0)))
    full = share.groupBy("m").agg(F.sum("share").alias("share"))
    season = full.select("m", (F.col("share") / F.nullif(F.sum("share").over(W.partitionBy()), F.lit(0.0))).alias("share"))  # twelve rows at most

    ahead = level.crossJoin(growth).withColumn("month", F.explode(F.sequence(end, F.add_months(end, 11), F.expr("interval 1 month"))))
    units = F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.col("growth") * F.col("share"), F.lit(0.0)))
    return ahead.join(season, F.month("month") == F.col("m"), "left").select("category", "month", F.round(units, 3).alias("units"))


# Independent DuckDB statements over the raw feeds; the margin's feeds include all nightly deliveries.

_CLEAN_WITH_DELIVERIES = "with " + ",\n".join(
    f"all_{t} as (select * from {t} union all select * exclude (night) from {t}_nightly)"
    for t in ("crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2")) + ",\n" + (
    SILVER_TABLES_SQL_CTES.strip().replace("from crm_sales_details", "from all_crm_sales_details")
    .replace("from crm_prd_info", "from all_crm_prd_info").replace("from erp_px_cat_g1v2", "from all_erp_px_cat_g1v2"))

GROSS_MARGIN_SQL = _CLEAN_WITH_DELIVERIES + """,
days as (
  select upper(rtrim(sls_prd_key, ' ')) as number, sls_order_dt as day, sls_sales, sls_quantity
  from silver_sales where sls_order_dt is not null),
-- The version valid for each product and day that has sales.
valid as (
  select number, day, prd_cost, cat_id from (
    select d.number, d.day, p.prd_cost, p.cat_id, row_number() over (partition by d.number, d.day
      order by p.prd_start_dt desc, p.prd_cost desc, p.cat_id) as rn
    from (select distinct number, day from days) d
    join silver_products p on upper(rtrim(p.prd_key, ' ')) = d.number and p.prd_start_dt <= d.day) v where rn = 1),
sums as (
  select (select min(c.cat) from silver_categories c where upper(rtrim(c.id, ' ')) = upper(rtrim(v.cat_id, ' '))) as category,
    cast(year(d.day) as integer) as order_year, d.sls_sales, d.sls_quantity, v.prd_cost,
    v.prd_cost is not null and d.sls_sales is not null and d.sls_quantity is not null as costed
  from days d left join valid v on v.number = d.number and v.day = d.day),
totals as (
  select category, order_year, cast(coalesce(sum(sls_sales), 0) as bigint) as sales,
    cast(coalesce(sum(sls_sales) filter (costed), 0) as bigint) as costed_sales,
    cast(coalesce(sum(cast(sls_quantity as bigint) * prd_cost) filter (costed), 0) as bigint) as cost
  from sums group by category, order_year)
select *, costed_sales - cost as margin, 100.0 * (costed_sales - cost) / nullif(costed_sales, 0) as margin_pct from totals"""

BOUGHT_TOGETHER_SQL = """
with items as (
  select distinct trim(sls_ord_num, ' ') as o, upper(rtrim(sls_prd_key, ' ')) as p
  from crm_sales_details where sls_ord_num is not null and sls_prd_key is not null),
counts as (select p, count(*) as n from items group by p),
pairs as (
  select a.p as product_a, b.p as product_b, count(*) as orders_together
  from items a join items b on a.o = b.o and a.p < b.p group by all)
select product_a, product_b, orders_together, a.n as orders_a, b.n as orders_b, orders_together / a.n as confidence_ab,
  orders_together / b.n as confidence_ba, orders_together * (select count(distinct o) from items)::double / (a.n::double * b.n) as lift
from pairs join counts a on a.p = product_a join counts b on b.p = product_b"""
