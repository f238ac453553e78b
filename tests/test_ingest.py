"""CSV feeds and the streaming sales load, on small files written by the tests.

All rows below are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from goldvein.plans.warehouse import Warehouse
from goldvein.sources.feeds import csv_ingest, feed_lines, with_line_numbers
from goldvein.sources.schemas import CRM_SALES_DETAILS, ERP_LOC_A101, FEEDS
from goldvein.streaming.sales import ingest_sales_files


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_binds_by_position_keeps_spaces_and_flags_bad_lines(spark, scratch):
    folder = os.path.join(scratch, "erp_loc_a101")
    write_text(os.path.join(folder, "part-0.csv"), ["CID,COUNTRY", "KX-1, Germany ", "KX-2,", ",USA"])
    df = csv_ingest(spark, folder, ERP_LOC_A101)
    assert [tuple(r) for r in df.collect()] == [("KX-1", " Germany "), ("KX-2", None), (None, "USA")]
    sales = os.path.join(scratch, "sales")
    write_text(os.path.join(sales, "part-0.csv"), [
        "a,b,c,d,e,f,g,h,i", "SO1,P-1,7,20200101,20200105,20200110,10,1,10",
        "SO2,P-2,seven,20200101,,,5,1,5", "SO3,P-3,9,20200102,,,6,2,3"])
    bad = csv_ingest(spark, sales, CRM_SALES_DETAILS, keep_corrupt=True)
    flagged = bad.filter(F.col("_corrupt_record").isNotNull()).select("sls_ord_num", "sls_cust_id").collect()
    assert [tuple(r) for r in flagged] == [("SO2", None)]
    numbered = with_line_numbers(csv_ingest(spark, sales, CRM_SALES_DETAILS))
    assert sorted((r.line, r.sls_ord_num) for r in numbered.collect()) == [(1, "SO1"), (2, "SO2"), (3, "SO3")]


def test_line_numbers_follow_files_and_splits(spark, scratch):
    folder = os.path.join(scratch, "erp_loc_a101")
    for part in range(3):
        write_text(os.path.join(folder, f"part-{part}.csv"),
                   ["cid,cntry"] + [f"KX-{part}-{i},C{i}" for i in range(200)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = with_line_numbers(csv_ingest(spark, folder, ERP_LOC_A101))
        got = sorted((r.line, r.cid) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(p * 200 + i + 1, f"KX-{p}-{i}") for p in range(3) for i in range(200)]


def test_feed_lines_and_csv_bronze_load(spark, scratch, data_dir):
    root = os.path.join(scratch, "csv")
    src = os.path.join(data_dir, "sf0.001")
    for name, schema in FEEDS.items():
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet")).coalesce(1)
        (df.write.option("header", True).option("quote", "\u0000").option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(os.path.join(root, name)))
    lines = feed_lines(spark, root)
    for name in FEEDS:
        n = spark.read.parquet(os.path.join(src, f"{name}.parquet")).count()
        got = lines.filter(F.col("feed") == name).agg(F.min("line"), F.max("line"), F.count("*")).first()
        assert tuple(got) == (1, n, n)
    wh = Warehouse(spark, root, os.path.join(scratch, "wh"), fmt="csv", register=False)
    wh.refresh()
    audit = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in wh.audit().collect() if r.layer == "bronze"}
    assert all(rej == 0 for _, rej in audit.values())
    assert audit["crm_sales_details"][0] == spark.read.parquet(os.path.join(src, "crm_sales_details.parquet")).count()


def test_stream_appends_each_line_once_across_restarts(spark, scratch, data_dir):
    sales = spark.read.parquet(os.path.join(data_dir, "sf0.001", "crm_sales_details.parquet"))
    incoming = os.path.join(scratch, "incoming")
    parts = sales.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(incoming, f"batch={i}"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = ingest_sales_files(spark, os.path.join(incoming, "*"), table, ckpt, max_files_per_trigger=1).count()
    parts[2].write.parquet(os.path.join(incoming, "batch=2"))
    out = ingest_sales_files(spark, os.path.join(incoming, "*"), table, ckpt, max_files_per_trigger=1)
    assert first < out.count() == sales.count()
    cols = [c for c in out.columns if c != "dwh_create_date"]
    from goldvein.plans.silver import silver_sales
    assert out.select(cols).exceptAll(silver_sales(sales).select(cols)).count() == 0
    assert silver_sales(sales).select(cols).exceptAll(out.select(cols)).count() == 0


def test_stream_reads_csv_files(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    write_text(os.path.join(incoming, "a.csv"), [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,P-1,7,20200101,20200105,20200110,10,1,10", "SO2, P-2,8,20230231,,,,2,5"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = ingest_sales_files(spark, incoming, table, ckpt, fmt="csv").count()
    write_text(os.path.join(incoming, "b.csv"), [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO3,P-3,9,20200102,,,6,2,3"])
    out = ingest_sales_files(spark, incoming, table, ckpt, fmt="csv")
    got = sorted((r.sls_ord_num, r.sls_prd_key, r.sls_order_dt, r.sls_sales, r.sls_price) for r in out.collect())
    assert first == 2
    import datetime as dt
    assert got == [("SO1", "P-1", dt.date(2020, 1, 1), 10, 10), ("SO2", " P-2", None, 10, 5),
                   ("SO3", "P-3", dt.date(2020, 1, 2), 6, 3)]
