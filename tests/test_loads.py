"""Loads replace tables safely: reruns converge, failures keep the previous version."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from goldvein.plans.profile import profile_tables
from goldvein.plans.warehouse import Warehouse
from goldvein.sources.schemas import FEEDS, GOLD_OBJECTS
from goldvein.sources.store import TableStore


def counts(df):
    return {(r.layer, r.table_name): r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def feeds(data_dir, tmp_path_factory):
    # A private copy of the smallest tables, so the test may spoil one of them.
    dst = str(tmp_path_factory.mktemp("feeds"))
    for name in FEEDS:
        shutil.copytree(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(dst, f"{name}.parquet")) \
            if os.path.isdir(os.path.join(data_dir, "sf0.001", f"{name}.parquet")) else \
            shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_refresh_twice_gives_the_same_tables(spark, feeds, tmp_path):
    wh = Warehouse(spark, feeds, str(tmp_path / "wh"), register=True)
    first = counts(wh.refresh())
    fact_v1 = wh.store.location("gold", "fact_sales")
    again = Warehouse(spark, feeds, str(tmp_path / "wh"), register=True)
    second = counts(again.refresh())
    assert first == second and len(first) == 17
    assert again.store.location("gold", "fact_sales") != fact_v1
    assert spark.table("gold.fact_sales").count() == second[("gold", "fact_sales")]
    assert spark.table("bronze.crm_sales_details").count() == \
        spark.read.parquet(os.path.join(feeds, "crm_sales_details.parquet")).count()
    listed = {(r.layer, r.table_name): (r.kind, r.row_count) for r in profile_tables(spark, again.store).collect()}
    assert {k: v[1] for k, v in listed.items() if k in second} == second
    audit = again.audit().collect()
    assert len(audit) == 17 and all(r.error is None and r.seconds >= 0 and r.rows_rejected == 0 for r in audit)
    assert {(r.layer, r.table_name): r.rows_loaded for r in audit} == second


def test_failed_feed_keeps_previous_table_and_raises(spark, feeds, tmp_path):
    root = str(tmp_path / "wh")
    Warehouse(spark, feeds, root, register=True).refresh()
    before = spark.table("bronze.crm_sales_details").count()
    broken = str(tmp_path / "broken")
    os.makedirs(broken)
    for name in FEEDS:
        src = spark.read.parquet(os.path.join(feeds, f"{name}.parquet"))
        if name == "crm_sales_details":
            # Order dates sent as words cannot be typed as integers: the load must fail.
            src = src.withColumn("sls_order_dt", F.lit("not a date"))
        src.write.parquet(os.path.join(broken, f"{name}.parquet"))
    wh = Warehouse(spark, broken, root, register=True)
    with pytest.raises(Exception):
        wh.refresh()
    assert spark.table("bronze.crm_sales_details").count() == before
    errors = [r for r in wh.audit().collect() if r.error]
    assert [r.table_name for r in errors] == ["crm_sales_details"]
    assert all(spark.catalog.tableExists(f"gold.{n}") for n in GOLD_OBJECTS)


def test_a_question_loads_only_the_tables_it_needs(spark, scratch):
    from goldvein.plans import jobs
    from goldvein.plans.warehouse import built_warehouse
    from goldvein.sources.schemas import FEEDS

    for name, schema in FEEDS.items():
        spark.createDataFrame([(None,) * len(schema.fields)], schema).write.parquet(f"{scratch}/{name}.parquet")
    wh = built_warehouse(spark, scratch)
    loaded = lambda: {name for _, name, _ in wh.table_rows()}
    assert jobs.silver_categories(spark, scratch).count() == 1
    assert loaded() == {"erp_px_cat_g1v2", "silver_categories"}
    assert jobs.dq_sales_rule(spark, scratch).count() == 1
    assert loaded() == {"erp_px_cat_g1v2", "silver_categories", "crm_sales_details", "silver_sales"}
    assert jobs.sales_trend(spark, scratch).count() == 0
    assert len(loaded()) == 15 and not any(name.startswith("report") for name in loaded())
    assert jobs.report_customers(spark, scratch).count() == 0
    assert len(loaded()) == 16
    assert wh.history().groupBy("layer", "table_name").count().where("count > 1").count() == 0


def test_tables_are_stored_tightly(spark, scratch):
    """Loads at size are bound by what they write: zstd takes a quarter less room than snappy on order lines."""
    store = TableStore(spark, scratch, register=False)
    rec = store.write("silver", "lines", spark.range(10))
    assert all(".zstd." in f for f in os.listdir(rec.path) if f.startswith("part-"))
    assert store.read("silver", "lines").count() == 10
