"""Gold layer: the star schema (two dimensions and one fact).

Dimensions get gap-free surrogate keys in a fixed sort order; the fact swaps
product numbers and customer ids for those keys. String keys match without
regard to case or trailing spaces. Joins are left joins, so unmatched rows
survive with NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.operators.joins import frequent_values, lookup
from goldvein.operators.keys import surrogate_key
from goldvein.operators.versions import current_rows
from goldvein.plans.silver import SILVER_TABLES_SQL_CTES

DIM_CUSTOMER_ORDER = ["customer_id", "customer_number", "first_name", "last_name", "country",
                      "marital_status", "gender", "birthdate", "create_date"]

DIM_PRODUCT_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id",
                     "category", "subcategory", "maintenance", "product_cost", "product_line"]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean CRM customers enriched with ERP birth date, gender and country.

    ``customer_key`` numbers rows by ``customer_id``; a customer repeated by
    the ERP joins keeps each row. Gender is the CRM value unless it is
    ``n/a``, then the ERP value, then ``n/a``.
    """
    c = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                         "cst_marital_status", "cst_gndr", "cst_create_date")
    c = lookup(c, demographics, G.match_key(F.col("cst_key")), G.match_key(F.col("cid")),
               [F.col("bdate"), F.col("gen")])
    c = lookup(c, locations, G.match_key(F.col("cst_key")), G.match_key(F.col("cid")),
               [F.col("cntry")])
    rows = c.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        G.prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    return surrogate_key(rows, [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_ORDER], "customer_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category fields.

    ``product_key`` numbers the current rows by start date then product
    number, NULL first. A product number current under two category ids
    appears twice.
    """
    cur = current_rows(products, "prd_end_dt")
    cur = lookup(cur, categories, G.match_key(F.col("cat_id")), G.match_key(F.col("id")),
                 [F.col("cat"), F.col("subcat"), F.col("maintenance")])
    rows = cur.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    return surrogate_key(rows, [F.col(c).asc_nulls_first() for c in DIM_PRODUCT_ORDER], "product_key")


def hot_sales_keys(sales: DataFrame, rows: int | None = None) -> dict[str, list]:
    """Product match keys and customer ids holding a large share of the order lines (``rows``, if known)."""
    return frequent_values(sales, {"product": G.match_key(F.col("sls_prd_key")), "customer": F.col("sls_cust_id")}, rows=rows)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               hot: dict[str, list] | None = None) -> DataFrame:
    """Clean order lines with dimension surrogate keys in place of natural keys.

    Lines join the current product version whatever their order date.
    Product numbers and customer ids that hold a large share of the lines
    (``hot``, found from a sample of the lines when not given) are salted in
    the joins, so one hot customer or best-selling product does not land in
    a single task.
    """
    hot = hot_sales_keys(sales) if hot is None else hot
    f = lookup(sales, products, G.match_key(F.col("sls_prd_key")), G.match_key(F.col("product_number")),
               [F.col("product_key")], hot=hot["product"])
    f = lookup(f, customers, F.col("sls_cust_id"), F.col("customer_id"), [F.col("customer_key")],
               hot=hot["customer"])
    return f.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


# Independent DuckDB statement of the star schema over the clean tables, as
# common table expressions; keys follow the same total orders as above.
STAR_SCHEMA_SQL_CTES = """
dim_customers as (
  select row_number() over (order by customer_id nulls first, customer_number nulls first,
      first_name nulls first, last_name nulls first, country nulls first, marital_status nulls first,
      gender nulls first, birthdate nulls first, create_date nulls first) as customer_key, *
  from (
    select c.cst_id as customer_id, c.cst_key as customer_number, c.cst_firstname as first_name,
      c.cst_lastname as last_name, l.cntry as country, c.cst_marital_status as marital_status,
      coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') as gender, d.bdate as birthdate,
      c.cst_create_date as create_date
    from silver_customers c
    left join silver_demographics d on upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    left join silver_locations l on upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) rows_),
dim_products as (
  select row_number() over (order by start_date nulls first, product_number nulls first, product_id nulls first,
      product_name nulls first, category_id nulls first, category nulls first, subcategory nulls first,
      maintenance nulls first, product_cost nulls first, product_line nulls first) as product_key, *
  from (
    select p.prd_id as product_id, p.prd_key as product_number, p.prd_nm as product_name,
      p.cat_id as category_id, c.cat as category, c.subcat as subcategory, c.maintenance,
      p.prd_cost as product_cost, p.prd_line as product_line, p.prd_start_dt as start_date
    from silver_products p
    left join silver_categories c on upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    where p.prd_end_dt is null) rows_),
fact_sales as (
  select s.sls_ord_num as order_number, p.product_key, c.customer_key, s.sls_order_dt as order_date,
    s.sls_ship_dt as shipping_date, s.sls_due_dt as due_date, s.sls_sales as sales_amount,
    s.sls_quantity as quantity, s.sls_price as price
  from silver_sales s
  left join dim_products p on upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  left join dim_customers c on s.sls_cust_id = c.customer_id)
"""


def star_sql(select: str) -> str:
    """A DuckDB query over the raw feeds with the clean tables and the star in scope."""
    return "with " + SILVER_TABLES_SQL_CTES.strip() + ",\n" + STAR_SCHEMA_SQL_CTES.strip() + "\n" + select.strip()


DIM_CUSTOMERS_SQL = star_sql("select * from dim_customers")
DIM_PRODUCTS_SQL = star_sql("select * from dim_products")
FACT_SALES_SQL = star_sql("select * from fact_sales")
