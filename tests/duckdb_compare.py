"""Compare a Spark DataFrame with a DuckDB statement over the same raw feeds."""

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


def duck(sf_dir):
    con = duckdb.connect()
    for t in [*FEEDS, *[f"{t}_nightly" for t in FEEDS]]:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def differences(df, con, sql, ordered=False):
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    exp = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    problems = []
    if cols != df.columns:
        problems.append(f"columns {df.columns} != {cols}")
    g, e = (got, exp) if ordered else (sorted(got, key=_key), sorted(exp, key=_key))
    if g != e:
        missing = [r for r in e if r not in set(g)][:3]
        extra = [r for r in g if r not in set(e)][:3]
        problems.append(f"{len(got)} rows vs {len(exp)}; missing {missing}; unexpected {extra}")
    return problems
