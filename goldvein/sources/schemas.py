"""Declared schemas of the six raw feeds (the bronze layer).

Feeds are never schema-inferred. Columns bind by position to these names and
types; every column is nullable because the source systems promise nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
    ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D))

CRM_PRD_INFO = _schema(
    ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _L),
    ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS))

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
    ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
    ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I))

ERP_CUST_AZ12 = _schema(("cid", _S), ("bdate", _D), ("gen", _S))

ERP_LOC_A101 = _schema(("cid", _S), ("cntry", _S))

ERP_PX_CAT_G1V2 = _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S))

# The six feeds in load order: three from the CRM, then three from the ERP.
FEEDS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Names of the clean tables built from each feed.
SILVER_OF_FEED: dict[str, str] = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")
