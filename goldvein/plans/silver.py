"""Silver layer: the six cleansing jobs, one per raw feed.

Each job is a pure ``DataFrame -> DataFrame`` function over the bronze copy of
its feed. Only customers shuffle (newest version per id) and products shuffle
(versions per raw key); the other four are single-pass projections.
``loaded_at`` stamps every row of one run with the same load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.operators.dedup import dedup_latest
from goldvein.operators.versions import validity_end

# Code tables of the source systems: code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Earliest birth date accepted as real; earlier ones are data-entry errors.
OLDEST_BIRTHDATE = dt.date(1926, 1, 1)
# Reporting date used when none is given: the first day after the sales history.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def stamp(loaded_at: dt.datetime | None) -> Column:
    """The load-time column: one value for every row of the run."""
    value = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    return value.alias("dwh_create_date")


def _date(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def silver_customers(cust: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest version per ``cst_id`` by ``cst_create_date``; names trimmed; codes decoded."""
    latest = dedup_latest(cust, ["cst_id"], ["cst_create_date"])
    return latest.select(
        "cst_id", "cst_key",
        G.strip_spaces("cst_firstname").alias("cst_firstname"),
        G.strip_spaces("cst_lastname").alias("cst_lastname"),
        G.map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        G.map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date", stamp(loaded_at))


def silver_products(prd: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Split the raw key, fill cost, decode line, derive each version's end date.

    Versions are grouped by the whole raw key, category part included, so a
    product that changes category keeps an open version under each key.
    """
    ended = validity_end(prd, ["prd_key"], "prd_start_dt",
                         ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"], name="_end")
    cat_id, number = G.split_category("prd_key")
    return ended.select(
        "prd_id", cat_id.alias("cat_id"), number.alias("prd_key"), "prd_nm",
        G.fill_default("prd_cost", 0).cast("long").alias("prd_cost"),
        G.map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"), stamp(loaded_at))


def silver_sales(sales: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Parse the three integer dates and repair sales and price; drops no line.

    Both repairs read the raw values in the same projection.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        G.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        G.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        G.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        G.repair_sales(s, q, p).alias("sls_sales"),
        F.col(q),
        G.repair_price(s, q, p).alias("sls_price"),
        stamp(loaded_at))


def silver_demographics(demo: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Conform the customer number, NULL impossible birth dates, decode gender."""
    return demo.select(
        G.strip_prefix("cid", "NAS").alias("cid"),
        G.null_outside("bdate", F.lit(OLDEST_BIRTHDATE), _date(as_of)).alias("bdate"),
        G.map_codes("gen", ERP_GENDER).alias("gen"),
        stamp(loaded_at))


def silver_locations(loc: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Remove dashes from the customer number; conform country codes and blanks."""
    return loc.select(G.remove_chars("cid", "-").alias("cid"),
                      G.normalize_country("cntry", COUNTRY_CODES).alias("cntry"),
                      stamp(loaded_at))


def silver_categories(cat: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category feed unchanged, with a load stamp."""
    return cat.select("id", "cat", "subcat", "maintenance", stamp(loaded_at))


def updated_customers(old: DataFrame, cust: DataFrame, delivered: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The clean customers after a delivery: only ids that it names are worked out anew, from all their versions in ``cust``."""
    ids = delivered.select("cst_id").where(F.col("cst_id").isNotNull()).distinct()
    return old.join(ids, "cst_id", "left_anti").unionByName(silver_customers(cust.join(ids, "cst_id", "left_semi"), loaded_at))


def updated_products(old: DataFrame, prd: DataFrame, delivered: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The clean product versions after a delivery: only products that it names get new end dates.

    Clean rows no longer have the raw key, so products are matched on the two parts made from it."""
    cat_id, number = G.split_category("prd_key")
    keys = delivered.select(cat_id.alias("_cat"), number.alias("_number")).distinct()
    among = lambda cat, num: cat.eqNullSafe(F.col("_cat")) & num.eqNullSafe(F.col("_number"))
    kept = old.join(keys, among(F.col("cat_id"), F.col("prd_key")), "left_anti")
    return kept.unionByName(silver_products(prd.join(keys, among(cat_id, number), "left_semi"), loaded_at))


# Independent DuckDB statement of the six clean tables (without load stamps),
# as common table expressions over the raw feeds; used to test the jobs above.
# Ties are broken on the remaining columns exactly as the Spark jobs break them.
SILVER_TABLES_SQL_CTES = """
silver_customers as (
  select cst_id, cst_key, trim(cst_firstname, ' ') as cst_firstname, trim(cst_lastname, ' ') as cst_lastname,
    case upper(trim(cst_marital_status, ' ')) when 'S' then 'Single' when 'M' then 'Married' else 'n/a' end
      as cst_marital_status,
    case upper(trim(cst_gndr, ' ')) when 'F' then 'Female' when 'M' then 'Male' else 'n/a' end as cst_gndr,
    cst_create_date
  from (
    select *, row_number() over (partition by cst_id order by cst_create_date desc nulls last,
      cst_key desc nulls last, cst_firstname desc nulls last, cst_lastname desc nulls last,
      cst_marital_status desc nulls last, cst_gndr desc nulls last) as rn
    from crm_cust_info where cst_id is not null) ranked
  where rn = 1),
silver_products as (
  select prd_id, replace(substr(raw_key, 1, 5), '-', '_') as cat_id, substr(raw_key, 7) as prd_key, prd_nm,
    cast(coalesce(prd_cost, 0) as bigint) as prd_cost,
    case upper(trim(prd_line, ' ')) when 'M' then 'Mountain' when 'R' then 'Road' when 'S' then 'Other Sales'
      when 'T' then 'Touring' else 'n/a' end as prd_line,
    cast(prd_start_dt as date) as prd_start_dt,
    cast(cast(next_start as date) - 1 as date) as prd_end_dt
  from (
    select *, prd_key as raw_key, lead(prd_start_dt) over (partition by prd_key order by prd_start_dt nulls first,
      prd_id nulls first, prd_nm nulls first, prd_cost nulls first, prd_line nulls first,
      prd_end_dt nulls first) as next_start
    from crm_prd_info) versions),
silver_sales as (
  select sls_ord_num, sls_prd_key, sls_cust_id,
    case when sls_order_dt between 10000000 and 99999999
      then cast(try_strptime(cast(sls_order_dt as varchar), '%Y%m%d') as date) end as sls_order_dt,
    case when sls_ship_dt between 10000000 and 99999999
      then cast(try_strptime(cast(sls_ship_dt as varchar), '%Y%m%d') as date) end as sls_ship_dt,
    case when sls_due_dt between 10000000 and 99999999
      then cast(try_strptime(cast(sls_due_dt as varchar), '%Y%m%d') as date) end as sls_due_dt,
    cast(case when sls_sales is null or sls_sales <= 0
              or cast(sls_sales as bigint) != cast(sls_quantity as bigint) * abs(cast(sls_price as bigint))
         then cast(sls_quantity as bigint) * abs(cast(sls_price as bigint)) else sls_sales end as integer)
      as sls_sales,
    sls_quantity,
    cast(case when sls_price is null or sls_price <= 0
         then abs(cast(sls_sales as bigint)) // nullif(cast(sls_quantity as bigint), 0) else sls_price end
      as integer) as sls_price
  from crm_sales_details),
silver_demographics as (
  select case when upper(cid) like 'NAS%' then substr(cid, 4) else cid end as cid,
    case when bdate between date '1926-01-01' and date '{as_of}' then bdate end as bdate,
    case when upper(trim(gen, ' ')) in ('F', 'FEMALE') then 'Female'
         when upper(trim(gen, ' ')) in ('M', 'MALE') then 'Male' else 'n/a' end as gen
  from erp_cust_az12),
silver_locations as (
  select replace(cid, '-', '') as cid,
    case when trim(cntry, ' ') is null or trim(cntry, ' ') = '' then 'n/a'
         when upper(trim(cntry, ' ')) = 'DE' then 'Germany'
         when upper(trim(cntry, ' ')) in ('US', 'USA') then 'United States'
         else trim(cntry, ' ') end as cntry
  from erp_loc_a101),
silver_categories as (select id, cat, subcat, maintenance from erp_px_cat_g1v2)
""".replace("{as_of}", DEFAULT_AS_OF.isoformat())
