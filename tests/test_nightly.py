"""A warehouse that takes in deliveries night by night, is stopped, and is opened again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from goldvein.plans import catalog, insights, jobs
from goldvein.plans.warehouse import Warehouse
from goldvein.sources.feeds import read_delivery
from goldvein.sources.schemas import FEEDS
from goldvein.sources.store import LoadRecord, with_version


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def contents(wh):
    """Rows and a checksum of every table, load stamps left out."""
    found = {}
    for layer, name, rows in wh.table_rows():
        df = wh.table(layer, name)
        digest = F.sum(F.xxhash64(*[c for c in df.columns if c != "dwh_create_date"]).cast("decimal(38,0)"))
        found[layer, name] = tuple(df.agg(F.count(F.lit(1)), digest).first())
        assert found[layer, name][0] == rows
    return found


def delivery(spark, folder, night):
    return {feed: read_delivery(spark, folder, feed, night) for feed in FEEDS}


class Stopped(Exception):
    pass


def test_each_night_equals_a_full_reload_whatever_stops_it(spark, folder, scratch, monkeypatch):
    wh = Warehouse(spark, folder, f"{scratch}/updated")
    wh.refresh()
    reloaded = Warehouse(spark, folder, f"{scratch}/reloaded", register=False)
    for night, layer in ((1, "gold"), (2, "silver"), (3, "bronze")):
        before = contents(wh)
        write = type(wh.store)._write_pointer

        def stop(store, own, pointer):
            if own == layer:
                raise Stopped
            write(store, own, pointer)

        with monkeypatch.context() as m:
            m.setattr(type(wh.store), "_write_pointer", stop)
            with pytest.raises(Stopped):
                wh.update(night, delivery(spark, folder, night))
        wh = Warehouse(spark, folder, f"{scratch}/updated")
        after = contents(wh)
        assert {k: v for k, v in after.items() if k[0] == layer} == {k: v for k, v in before.items() if k[0] == layer}

        wh.update(night, delivery(spark, folder, night))
        reloaded.night = night
        reloaded.refresh()
        updated = contents(wh)
        assert updated == contents(reloaded) and len(updated) == 17
    runs = wh.history().agg(F.max("run")).first()[0]
    wh.update(3, delivery(spark, folder, 3))
    assert contents(wh) == updated and wh.history().agg(F.max("run")).first()[0] == runs


def test_a_later_session_finds_tables_history_and_descriptions(spark, folder, scratch):
    Warehouse(spark, folder, scratch).refresh()
    for layer in ("bronze", "silver", "gold"):
        for t in spark.catalog.listTables(layer):
            spark.sql(f"drop table {layer}.{t.name}")
    wh = Warehouse(spark, folder, scratch)
    assert spark.table("gold.fact_sales").count() == wh.store.rows("gold", "fact_sales") > 0
    assert spark.table("audit.load_audit").count() == 17

    rows = catalog.data_catalog(spark, {t: wh.gold(t) for t in catalog.DESCRIPTIONS}).collect()
    for t in catalog.DESCRIPTIONS:
        shown = {r.col_name: r.comment for r in spark.sql(f"describe gold.{t}").collect()}
        assert shown == {r.column_name: r.description for r in rows if r.table_name == t}
        assert all(text and len(text) > len(name) for name, text in shown.items())
    assert {(r.table_name, r.column_name) for r in rows if r.refers_to} == set(catalog.REFERENCES)


def test_a_failed_run_stays_in_the_history(spark, folder, scratch):
    wh = Warehouse(spark, folder, scratch, register=False)
    wh.refresh()
    wh.source_dir = f"{scratch}/nowhere"
    with pytest.raises(Exception):
        wh.refresh()
    wh.source_dir, wh.night = folder, 1
    wh.refresh()
    rows = wh.history().collect()
    assert {r.run for r in rows} >= {0, wh.run} and len([r for r in rows if r.run == wh.run]) == 17
    assert all(r.seconds <= r.layer_seconds for r in rows)
    first = {(r.layer, r.table_name): r.rows_loaded for r in rows if r.run == 0}
    assert all(r.previous_rows == first[r.layer, r.table_name] for r in rows if r.run == wh.run and not r.error)


def test_audit_rows_leave_other_runs_unfinished_files_alone(spark, scratch):
    wh = Warehouse(spark, "unused", scratch, register=False)
    unfinished = f"{wh.audit_path}/_temporary/0"
    os.makedirs(unfinished)
    for rows in (1, 2):
        wh.append_audit([LoadRecord("bronze", "crm_cust_info", rows, 0, dt.datetime(2025, 1, 1), 0.5, None)])
    assert os.path.isdir(unfinished) and os.listdir(f"{scratch}/audit") == ["load_audit"]
    assert sorted(r.rows_loaded for r in wh.audit().collect()) == [1, 2]


def test_added_versions_share_a_location():
    assert with_version(None, "/w/t/a") == "/w/t/a"
    assert with_version(with_version("/w/t/a", "/w/t/b"), "/w/t/c") == "/w/t/{a,b,c}"


def test_forecast_beats_last_year_and_ignores_later_sales(spark, data_dir):
    fact, products = (f(spark, os.path.join(data_dir, "sf0.01")) for f in (jobs.fact_sales, jobs.dim_products))
    cutoff = dt.date(2024, 1, 1)
    found = {(r.category, r.month): r.units for r in insights.demand_forecast(fact, products, cutoff).collect()}
    old = fact.where(F.col("order_date") < F.lit(cutoff))
    assert found == {(r.category, r.month): r.units for r in insights.demand_forecast(old, products, cutoff).collect()}
    month = F.trunc("order_date", "month").alias("month")
    sold = {(r.category, r.month): r.units for r in fact.join(products, "product_key", "left").groupBy("category", month).agg(F.sum("quantity").alias("units")).collect()}
    plain = sum(abs((sold.get((c, m.replace(year=2023)), 0) or 0) - (sold.get((c, m), 0) or 0)) for c, m in found)
    assert sum(abs(u - (sold.get(k, 0) or 0)) for k, u in found.items()) < 0.8 * plain
    assert len(found) == 12 * len({c for c, _ in found}) and min(found.values()) >= 0


def test_margins_with_one_hot_product(spark):
    day = dt.date.fromisoformat
    sales = spark.createDataFrame(
        [("P-1 ", day("2020-01-01"), 10, 1)] * 50 + [("p-1", day("2020-03-01"), 10, 2), ("p-1", day("2021-05-01"), None, 1), ("P-1", day("2019-01-01"), 7, 1),
                                                     ("none", day("2020-01-01"), 5, 1), ("P-1", None, 99, 1), (None, day("2020-01-01"), 1, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame(
        [("P-1", "A", 4, day("2019-06-01")), ("p-1", "B", 6, day("2020-02-01")), ("P-1", "A", 6, day("2020-02-01")), ("P-1", "A", 5, day("2020-02-01")), ("P-1", "A", 9, None)],
        "prd_key string, cat_id string, prd_cost long, prd_start_dt date")
    categories = spark.createDataFrame([("a ", "Bikes"), ("A", None), ("A", "Apes"), ("B", "Bells")], "id string, cat string")
    found = {(r.category, r.order_year): tuple(r)[2:6] for r in insights.gross_margin(sales, products, categories).collect()}
    assert found == {("Apes", 2020): (510, 510, 212, 298), ("Apes", 2021): (0, 0, 0, 0), (None, 2019): (7, 0, 0, 0), (None, 2020): (6, 0, 0, 0)}
