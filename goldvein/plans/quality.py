"""The warehouse's data-quality checks and the one-job quality report.

Checks run on the raw feeds (bronze) and again on the clean tables (silver),
plus integrity checks over the star schema. Each returns offending rows;
:func:`dq_report` counts every check's rows for both layers in a single Spark
job and stores the result as a quality table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.operators import quality as Q
from goldvein.operators.dedup import superseded_rows
from goldvein.operators.joins import lookup, orphans
from goldvein.plans.gold import hot_sales_keys, star_sql
from goldvein.plans.silver import DEFAULT_AS_OF, OLDEST_BIRTHDATE
from goldvein.plans.warehouse import Warehouse, built_warehouse
from goldvein.sources.schemas import SILVER_OF_FEED


@dataclass
class Layers:
    """Raw feeds, clean tables and the star schema of one warehouse build."""

    spark: SparkSession
    source_dir: str
    warehouse: Warehouse
    as_of: dt.date
    _hot: dict[str, dict[str, list]] = field(default_factory=dict)

    def hot_sales_keys(self) -> dict[str, list]:
        """Product match keys and customer ids holding a large share of the clean order lines.

        Taken from the gold build, which found them while salting the fact joins.
        """
        if "sales" not in self._hot:
            self._hot["sales"] = self.warehouse.hot_keys or hot_sales_keys(self.silver("silver_sales"))
        return self._hot["sales"]

    def hot_fact_keys(self) -> dict[str, list]:
        """Product and customer surrogate keys holding a large share of the fact rows."""
        if "fact" not in self._hot:
            self._hot["fact"] = self.warehouse.hot_surrogate_keys()
        return self._hot["fact"]

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> "Layers":
        return cls(spark, source_dir, built_warehouse(spark, source_dir, as_of), as_of)

    def feed(self, name: str) -> DataFrame:
        """A raw feed, as copied unchanged into bronze."""
        return self.warehouse.bronze(name)

    def silver(self, name: str) -> DataFrame:
        return self.warehouse.silver(name)

    def gold(self, name: str) -> DataFrame:
        return self.warehouse.gold(name)

    def table(self, layer: str, feed: str) -> tuple[str, DataFrame]:
        """(table name, rows) of a feed in ``bronze`` or of its clean table in ``silver``."""
        if layer == "bronze":
            return feed, self.feed(feed)
        name = SILVER_OF_FEED[feed]
        return name, self.silver(name)


# ------------------------------------------------------------- row checks


def dq_primary_key(layers: Layers, layer: str = "bronze") -> DataFrame:
    """NULL or repeated customer and product-version ids, with their row counts."""
    cn, cust = layers.table(layer, "crm_cust_info")
    pn, prd = layers.table(layer, "crm_prd_info")
    return Q.key_counts(cust, "cst_id", cn).unionByName(Q.key_counts(prd, "prd_id", pn))


def dq_superseded(layers: Layers) -> DataFrame:
    """Older customer rows that the clean layer drops (NULL ids left out)."""
    return superseded_rows(layers.feed("crm_cust_info"), ["cst_id"], ["cst_create_date"])


def dq_whitespace(layers: Layers, layer: str = "bronze") -> DataFrame:
    """Untrimmed names, product names, order numbers and category fields."""
    parts = []
    for feed, cols in (("crm_cust_info", ["cst_firstname", "cst_lastname"]), ("crm_prd_info", ["prd_nm"]),
                       ("crm_sales_details", ["sls_ord_num"]),
                       ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"])):
        name, df = layers.table(layer, feed)
        parts.append(Q.untrimmed(df, cols, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_domain(layers: Layers) -> DataFrame:
    """Distinct values of every coded or categorical feed column, for review."""
    parts = [Q.domain_values(layers.feed(feed), cols, feed) for feed, cols in (
        ("crm_cust_info", ["cst_marital_status", "cst_gndr"]), ("crm_prd_info", ["prd_line"]),
        ("erp_cust_az12", ["gen"]), ("erp_loc_a101", ["cntry"]),
        ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_non_negative(layers: Layers, layer: str = "bronze") -> DataFrame:
    """Product versions whose cost is missing or negative."""
    _, prd = layers.table(layer, "crm_prd_info")
    return Q.null_or_negative(prd, "prd_cost", ["prd_id", "prd_key", "prd_cost"])


def dq_date_order(layers: Layers, layer: str = "bronze") -> DataFrame:
    """Versions ending before they start; lines ordered after shipping or falling due."""
    _, prd = layers.table(layer, "crm_prd_info")
    _, sales = layers.table(layer, "crm_sales_details")
    start, end = F.to_date("prd_start_dt"), F.to_date("prd_end_dt")
    products = Q.out_of_order(prd, F.col("prd_key"), [("product_end_before_start", start, end)])
    if layer == "bronze":
        order, ship, due = (G.parse_int_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    else:
        order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    lines = Q.out_of_order(sales, F.col("sls_ord_num"),
                           [("order_after_ship", order, ship), ("order_after_due", order, due)])
    return products.unionByName(lines)


def dq_int_date(layers: Layers) -> DataFrame:
    """Raw order, ship and due dates that are not real eight-digit ``yyyyMMdd`` days."""
    return Q.bad_int_dates(layers.feed("crm_sales_details"), ["sls_order_dt", "sls_ship_dt", "sls_due_dt"],
                           "sls_ord_num")


def dq_sales_rule(layers: Layers, layer: str = "silver") -> DataFrame:
    """Lines that break ``sales = quantity x price`` or have a bad measure."""
    _, sales = layers.table(layer, "crm_sales_details")
    return Q.broken_rule(sales, "sls_sales", "sls_quantity", "sls_price")


def dq_birthdate_range(layers: Layers) -> DataFrame:
    """Distinct raw birth dates before 1926-01-01 or after the reporting date."""
    return Q.outside_range(layers.feed("erp_cust_az12"), "bdate", F.lit(OLDEST_BIRTHDATE), F.lit(layers.as_of))


def dq_orphans(layers: Layers) -> DataFrame:
    """Products without a category or without sales; sales without a customer or product."""
    return _products_without_link(layers).unionByName(_sales_without_parent(
        layers, layers.silver("silver_sales"), layers.silver("silver_customers"), layers.silver("silver_products")))


def _products_without_link(layers: Layers) -> DataFrame:
    """Raw products without a category and clean products that were never sold."""
    cat_id, _ = G.split_category("prd_key")
    no_cat = orphans(layers.feed("crm_prd_info"), layers.silver("silver_categories"), G.match_key(cat_id), G.match_key(F.col("id"))).select(
        F.lit("product_without_category").alias("check_name"), F.col("prd_key").alias("record"))
    no_sales = orphans(layers.silver("silver_products"), layers.silver("silver_sales"), G.match_key(F.col("prd_key")),
                       G.match_key(F.col("sls_prd_key"))).select(
        F.lit("product_without_sales").alias("check_name"), F.col("prd_key").alias("record"))
    return no_cat.unionByName(no_sales)


def _sales_without_parent(layers: Layers, sales: DataFrame, custs: DataFrame, prods: DataFrame) -> DataFrame:
    """One row per sales line and missing parent, with the lines read once for both parents."""
    hot = layers.hot_sales_keys()
    custs = custs.select("cst_id").distinct().withColumn("_has_customer", F.lit(True))
    prods = prods.select(G.match_key(F.col("prd_key")).alias("_product")).distinct().withColumn("_has_product", F.lit(True))
    marked = lookup(sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id"), custs, F.col("sls_cust_id"), F.col("cst_id"),
                    [F.col("_has_customer")], hot=hot["customer"])
    marked = lookup(marked, prods, G.match_key(F.col("sls_prd_key")), F.col("_product"), [F.col("_has_product")], hot=hot["product"])
    misses = F.array(F.when(F.col("_has_customer").isNull(), F.lit("sale_without_customer")),
                     F.when(F.col("_has_product").isNull(), F.lit("sale_without_product")))
    flat = marked.select(F.explode(misses).alias("check_name"), F.col("sls_ord_num").alias("record"))
    return flat.filter(F.col("check_name").isNotNull())


def dq_gender_pairs(layers: Layers) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs per customer, agreeing ones included."""
    cust = layers.silver("silver_customers").select("cst_key", "cst_gndr")
    joined = lookup(cust, layers.silver("silver_demographics"), G.match_key(F.col("cst_key")),
                    G.match_key(F.col("cid")), [F.col("gen")])
    return joined.select(F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")).distinct()


def dq_join_fanout(layers: Layers) -> DataFrame:
    """Natural keys repeated by the dimension joins (each would multiply fact rows)."""
    return (Q.repeated_keys(layers.gold("dim_customers"), F.col("customer_id"), "dim_customers")
            .unionByName(Q.repeated_keys(layers.gold("dim_products"), F.col("product_number"), "dim_products")))


def dq_star_integrity(layers: Layers) -> DataFrame:
    """Fact rows pointing to no product or no customer of the star schema.

    The fact is read once: each distinct dimension key set is attached as a
    match marker with a skew-safe left lookup, and a row is emitted per
    missing marker (a NULL key never matches).
    """
    fact = layers.gold("fact_sales").select("order_number", "product_key", "customer_key")
    hot = layers.hot_fact_keys()
    prods = layers.gold("dim_products").select("product_key").distinct().withColumn("_has_product", F.lit(True))
    custs = layers.gold("dim_customers").select("customer_key").distinct().withColumn("_has_customer", F.lit(True))
    marked = lookup(fact, prods, F.col("product_key"), F.col("product_key"), [F.col("_has_product")],
                    hot=hot["product"])
    marked = lookup(marked, custs, F.col("customer_key"), F.col("customer_key"), [F.col("_has_customer")],
                    hot=hot["customer"])
    misses = F.array(F.when(F.col("_has_product").isNull(), F.lit("fact_without_product")),
                     F.when(F.col("_has_customer").isNull(), F.lit("fact_without_customer")))
    flat = marked.select(F.explode(misses).alias("check_name"), "order_number")
    return flat.filter(F.col("check_name").isNotNull())


# ----------------------------------------------------------------- report



def _count_if_any(*conds: Column) -> Column:
    total = None
    for c in conds:
        n = F.count_if(c)
        total = n if total is None else total + n
    return total


def _row_check_counts(layers: Layers, layer: str) -> DataFrame:
    """Failures of the row-level checks of one layer, one scan per table.

    Each table is aggregated once with a ``count_if`` per check; the counts
    equal the numbers of rows the row-returning checks above produce.
    """
    c = F.col
    _, cust = layers.table(layer, "crm_cust_info")
    _, prd = layers.table(layer, "crm_prd_info")
    _, sales = layers.table(layer, "crm_sales_details")
    _, cat = layers.table(layer, "erp_px_cat_g1v2")
    if layer == "bronze":
        order, ship, due = (G.parse_int_date(x) for x in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    else:
        order, ship, due = c("sls_order_dt"), c("sls_ship_dt"), c("sls_due_dt")
    sales_counts = [
        ("dq_whitespace", _count_if_any(Q.is_untrimmed(c("sls_ord_num")))),
        ("dq_date_order", _count_if_any(Q.is_after(order, ship), Q.is_after(order, due))),
        ("dq_sales_rule", _count_if_any(Q.breaks_rule(c("sls_sales"), c("sls_quantity"), c("sls_price")))),
    ]
    if layer == "bronze":
        sales_counts.append(("dq_int_date", _count_if_any(
            *[Q.is_bad_int_date(c(x)) for x in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])))
    parts = [
        Q.failure_counts(cust, [("dq_whitespace", _count_if_any(Q.is_untrimmed(c("cst_firstname")),
                                                                Q.is_untrimmed(c("cst_lastname"))))]),
        Q.failure_counts(prd, [
            ("dq_whitespace", _count_if_any(Q.is_untrimmed(c("prd_nm")))),
            ("dq_non_negative", _count_if_any(Q.is_null_or_negative(c("prd_cost")))),
            ("dq_date_order", _count_if_any(Q.is_after(F.to_date("prd_start_dt"), F.to_date("prd_end_dt"))))]),
        Q.failure_counts(sales, sales_counts),
        Q.failure_counts(cat, [("dq_whitespace", _count_if_any(
            *[Q.is_untrimmed(c(x)) for x in ("cat", "subcat", "maintenance")]))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check_name").agg(F.sum("failures").alias("failures")).select(
        F.lit(layer).alias("layer"), "check_name", "failures")


def _rows_counted(layer: str, check: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(layer).alias("layer"), F.lit(check).alias("check_name"), "failures")


def _lines_without(lines: DataFrame, key: str, parent: DataFrame, parent_key: Column, match: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """How many lines have a ``key`` that no parent has, NULL included: one row, ``failures``.

    Lines are counted for each key before the parents are looked up, so a task sends on its
    different keys instead of its lines, and no key has more than one row in the join.
    """
    per_key = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    return orphans(per_key, parent, match(F.col(key)), parent_key).agg(F.coalesce(F.sum("_lines"), F.lit(0)).alias("failures"))


def _summed(layer: str, check: str, *counts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, counts).agg(F.sum("failures").alias("failures")).select(
        F.lit(layer).alias("layer"), F.lit(check).alias("check_name"), "failures")


def _orphan_count(layers: Layers) -> DataFrame:
    """The number of rows that :func:`dq_orphans` returns."""
    sales = layers.silver("silver_sales")
    return _summed("gold", "dq_orphans", _products_without_link(layers).agg(F.count(F.lit(1)).alias("failures")),
                   _lines_without(sales, "sls_cust_id", layers.silver("silver_customers"), F.col("cst_id")),
                   _lines_without(sales, "sls_prd_key", layers.silver("silver_products"), G.match_key(F.col("prd_key")), G.match_key))


def _star_integrity_count(layers: Layers) -> DataFrame:
    """The number of rows that :func:`dq_star_integrity` returns."""
    fact = layers.gold("fact_sales")
    return _summed("gold", "dq_star_integrity",
                   *[_lines_without(fact, key, layers.gold(dim), F.col(key))
                     for key, dim in (("product_key", "dim_products"), ("customer_key", "dim_customers"))])


def quality_counts(layers: Layers) -> DataFrame:
    """Failing-row count of every check and layer, computed in one Spark job.

    Row-level checks share one aggregate pass per table; key checks and
    integrity checks, which need a grouping or a join, are counted on their own.
    """
    parts = [_row_check_counts(layers, "bronze"), _row_check_counts(layers, "silver"),
             _rows_counted("bronze", "dq_primary_key", dq_primary_key(layers, "bronze")),
             _rows_counted("silver", "dq_primary_key", dq_primary_key(layers, "silver")),
             _orphan_count(layers), _star_integrity_count(layers),
             _rows_counted("gold", "dq_join_fanout", dq_join_fanout(layers))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def dq_report(layers: Layers) -> DataFrame:
    """Run every check, store the counts as a quality table and return them."""
    layers.warehouse.require(*SILVER_OF_FEED.values(), "fact_sales")
    layers.warehouse.store.write("quality", "dq_report", quality_counts(layers).coalesce(1))
    return layers.warehouse.table("quality", "dq_report")


#: The feeds that each check of the report reads; in the silver layer, their clean tables.
CHECKED_FEEDS = {
    "dq_primary_key": ["crm_cust_info", "crm_prd_info"],
    "dq_whitespace": ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_px_cat_g1v2"],
    "dq_non_negative": ["crm_prd_info"],
    "dq_date_order": ["crm_prd_info", "crm_sales_details"],
    "dq_int_date": ["crm_sales_details"],
    "dq_sales_rule": ["crm_sales_details"],
}


def record_quality(layers: Layers, run: int) -> None:
    """Add the report of one run to the warehouse's quality history, with the rows that each check read."""
    rows = {(layer, name): n for layer, name, n in layers.warehouse.table_rows()}
    checked = [(layer, check, sum(rows[layer, f if layer == "bronze" else SILVER_OF_FEED[f]] for f in feeds))
               for layer in ("bronze", "silver") for check, feeds in CHECKED_FEEDS.items()]
    table = layers.spark.createDataFrame(checked, "layer string, check_name string, rows_checked bigint")
    report = quality_counts(layers).join(table, ["layer", "check_name"], "left").withColumn("run", F.lit(run))
    path = quality_history_path(layers.warehouse)
    layers.warehouse.store.append(path, report)
    layers.warehouse.store._point("audit", "quality_history", path)


def quality_history_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/audit/quality_history"


def quality_trend(warehouse: Warehouse) -> DataFrame:
    """All recorded reports, each check beside its figures in the run before."""
    before = W.partitionBy("layer", "check_name").orderBy("run")
    share = F.when(F.col("rows_checked") > 0, 100.0 * F.col("failures") / F.col("rows_checked"))
    return (warehouse.spark.read.parquet(quality_history_path(warehouse)).withColumn("failure_pct", share)
            .select("run", "layer", "check_name", "failures", "passed", "rows_checked", "failure_pct",
                    F.lag("failures").over(before).alias("previous_failures"), F.lag("failure_pct").over(before).alias("previous_pct")))


# ------------------------------------------------------------------------
# Independent DuckDB statements of the checks, over the raw feeds.

_AS_OF = f"date '{DEFAULT_AS_OF.isoformat()}'"


def _parsed(c: str) -> str:
    return (f"(case when {c} between 10000000 and 99999999 "
            f"then cast(try_strptime(cast({c} as varchar), '%Y%m%d') as date) end)")


def _key_counts_sql(table: str, name: str, key: str) -> str:
    return (f"select '{name}' as table_name, cast({key} as bigint) as key_value, count(*) as row_count "
            f"from {table} group by {key} having {key} is null or count(*) > 1")


def _whitespace_sql(pairs: list[tuple[str, str, str]]) -> str:
    return "\nunion all ".join(
        f"select '{name}' as table_name, '{c}' as column_name, {c} as value from {table} "
        f"where {c} != trim({c}, ' ')" for table, name, c in pairs)


_BRONZE_WS = [("crm_cust_info", "crm_cust_info", "cst_firstname"), ("crm_cust_info", "crm_cust_info", "cst_lastname"),
              ("crm_prd_info", "crm_prd_info", "prd_nm"), ("crm_sales_details", "crm_sales_details", "sls_ord_num"),
              ("erp_px_cat_g1v2", "erp_px_cat_g1v2", "cat"), ("erp_px_cat_g1v2", "erp_px_cat_g1v2", "subcat"),
              ("erp_px_cat_g1v2", "erp_px_cat_g1v2", "maintenance")]
_SILVER_WS = [("silver_customers", "silver_customers", "cst_firstname"),
              ("silver_customers", "silver_customers", "cst_lastname"),
              ("silver_products", "silver_products", "prd_nm"), ("silver_sales", "silver_sales", "sls_ord_num"),
              ("silver_categories", "silver_categories", "cat"), ("silver_categories", "silver_categories", "subcat"),
              ("silver_categories", "silver_categories", "maintenance")]

_PK_BRONZE = (_key_counts_sql("crm_cust_info", "crm_cust_info", "cst_id") + "\nunion all "
              + _key_counts_sql("crm_prd_info", "crm_prd_info", "prd_id"))
_PK_SILVER = (_key_counts_sql("silver_customers", "silver_customers", "cst_id") + "\nunion all "
              + _key_counts_sql("silver_products", "silver_products", "prd_id"))

_DATE_ORDER_BRONZE = f"""
select 'product_end_before_start' as check_name, prd_key as record, cast(prd_start_dt as date) as earlier,
  cast(prd_end_dt as date) as later from crm_prd_info where cast(prd_end_dt as date) < cast(prd_start_dt as date)
union all select 'order_after_ship', sls_ord_num, {_parsed('sls_order_dt')}, {_parsed('sls_ship_dt')}
  from crm_sales_details where {_parsed('sls_order_dt')} > {_parsed('sls_ship_dt')}
union all select 'order_after_due', sls_ord_num, {_parsed('sls_order_dt')}, {_parsed('sls_due_dt')}
  from crm_sales_details where {_parsed('sls_order_dt')} > {_parsed('sls_due_dt')}"""

_DATE_ORDER_SILVER = """
select 'product_end_before_start' as check_name, prd_key as record, prd_start_dt as earlier, prd_end_dt as later
  from silver_products where prd_end_dt < prd_start_dt
union all select 'order_after_ship', sls_ord_num, sls_order_dt, sls_ship_dt from silver_sales
  where sls_order_dt > sls_ship_dt
union all select 'order_after_due', sls_ord_num, sls_order_dt, sls_due_dt from silver_sales
  where sls_order_dt > sls_due_dt"""

_INT_DATE = "\nunion all ".join(
    f"select '{c}' as column_name, sls_ord_num, {c} as raw_value from crm_sales_details "
    f"where {c} is not null and {_parsed(c)} is null" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))


def _sales_rule_sql(table: str) -> str:
    return (f"select sls_sales, sls_quantity, sls_price from {table} where sls_sales is null or sls_quantity is null "
            f"or sls_price is null or sls_sales <= 0 or sls_quantity <= 0 or sls_price <= 0 "
            f"or cast(sls_sales as bigint) != cast(sls_quantity as bigint) * cast(sls_price as bigint)")


_ORPHANS = """
select 'product_without_category' as check_name, prd_key as record from crm_prd_info r
  where not exists (select 1 from silver_categories c
                    where upper(rtrim(c.id, ' ')) = upper(rtrim(replace(substr(r.prd_key, 1, 5), '-', '_'), ' ')))
union all select 'product_without_sales', prd_key from silver_products p
  where not exists (select 1 from silver_sales s where upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')))
union all select 'sale_without_customer', sls_ord_num from silver_sales s
  where not exists (select 1 from silver_customers c where c.cst_id = s.sls_cust_id)
union all select 'sale_without_product', sls_ord_num from silver_sales s
  where not exists (select 1 from silver_products p where upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))"""

_FANOUT = """
select 'dim_customers' as dimension, cast(customer_id as varchar) as natural_key, count(*) as row_count
  from dim_customers where customer_id is not null group by customer_id having count(*) > 1
union all select 'dim_products', product_number, count(*) from dim_products
  where product_number is not null group by product_number having count(*) > 1"""

_STAR_INTEGRITY = """
select 'fact_without_product' as check_name, order_number from fact_sales f
  where not exists (select 1 from dim_products p where p.product_key = f.product_key)
union all select 'fact_without_customer', order_number from fact_sales f
  where not exists (select 1 from dim_customers c where c.customer_key = f.customer_key)"""

DQ_PRIMARY_KEY_SQL = _PK_BRONZE

DQ_SUPERSEDED_SQL = """
select cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date from (
  select *, row_number() over (partition by cst_id order by cst_create_date desc nulls last,
    cst_key desc nulls last, cst_firstname desc nulls last, cst_lastname desc nulls last,
    cst_marital_status desc nulls last, cst_gndr desc nulls last) as rn
  from crm_cust_info where cst_id is not null) ranked
where rn > 1"""

DQ_WHITESPACE_SQL = _whitespace_sql(_BRONZE_WS)

DQ_DOMAIN_SQL = "\nunion ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value from {t}"
    for t, c in (("crm_cust_info", "cst_marital_status"), ("crm_cust_info", "cst_gndr"), ("crm_prd_info", "prd_line"),
                 ("erp_cust_az12", "gen"), ("erp_loc_a101", "cntry"), ("erp_px_cat_g1v2", "cat"),
                 ("erp_px_cat_g1v2", "subcat"), ("erp_px_cat_g1v2", "maintenance")))

DQ_NON_NEGATIVE_SQL = "select prd_id, prd_key, prd_cost from crm_prd_info where prd_cost is null or prd_cost < 0"

DQ_DATE_ORDER_SQL = _DATE_ORDER_BRONZE

DQ_INT_DATE_SQL = _INT_DATE

DQ_SALES_RULE_SQL = star_sql(_sales_rule_sql("silver_sales")
                             + " order by sls_sales nulls first, sls_quantity nulls first, sls_price nulls first")

DQ_BIRTHDATE_RANGE_SQL = (f"select distinct bdate from erp_cust_az12 where bdate is not null "
                          f"and (bdate < date '1926-01-01' or bdate > {_AS_OF})")

DQ_ORPHANS_SQL = star_sql(_ORPHANS)

DQ_GENDER_PAIRS_SQL = star_sql("""
select distinct c.cst_gndr as crm_gender, d.gen as erp_gender
from silver_customers c left join silver_demographics d on upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))""")

DQ_JOIN_FANOUT_SQL = star_sql(_FANOUT)

DQ_STAR_INTEGRITY_SQL = star_sql(_STAR_INTEGRITY)


def _count(layer: str, check: str, body: str) -> str:
    return (f"select '{layer}' as layer, '{check}' as check_name, count(*) as failures, count(*) = 0 as passed "
            f"from ({body}) x")


DQ_REPORT_SQL = star_sql("\nunion all ".join([
    _count("bronze", "dq_primary_key", _PK_BRONZE),
    _count("bronze", "dq_whitespace", _whitespace_sql(_BRONZE_WS)),
    _count("bronze", "dq_non_negative", DQ_NON_NEGATIVE_SQL),
    _count("bronze", "dq_date_order", _DATE_ORDER_BRONZE),
    _count("bronze", "dq_int_date", _INT_DATE),
    _count("bronze", "dq_sales_rule", _sales_rule_sql("crm_sales_details")),
    _count("silver", "dq_primary_key", _PK_SILVER),
    _count("silver", "dq_whitespace", _whitespace_sql(_SILVER_WS)),
    _count("silver", "dq_non_negative",
           "select prd_id from silver_products where prd_cost is null or prd_cost < 0"),
    _count("silver", "dq_date_order", _DATE_ORDER_SILVER),
    _count("silver", "dq_sales_rule", _sales_rule_sql("silver_sales")),
    _count("gold", "dq_orphans", _ORPHANS),
    _count("gold", "dq_star_integrity", _STAR_INTEGRITY),
    _count("gold", "dq_join_fanout", _FANOUT),
]))
