"""Physical plans: work stays in the JVM, and filters and projections reach the scan."""

import os
import re

import pytest
from pyspark.sql import functions as F

from goldvein.plans import analytics, insights, jobs, quality
from goldvein.plans.warehouse import built_warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", ["report_customers", "product_yoy", "category_share", "kpi_summary", "dq_report",
                                  "dq_orphans", "customer_segments", "top_customers", "profile_columns"])
def test_no_python_in_plans(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)


def test_dated_filter_and_columns_reach_the_fact_scan(spark, sf):
    fact = built_warehouse(spark, sf).gold("fact_sales")
    text = plan(analytics.sales_trend(fact))
    assert "IsNotNull(order_date)" in text
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("price" not in line and "due_date" not in line for line in read)


def test_measures_aggregate_before_the_dimension_join(spark, sf):
    wh = built_warehouse(spark, sf)
    text = plan(analytics.revenue_by_category(wh.gold("fact_sales"), wh.gold("dim_products")))
    # The fact side reaches the join already grouped by product key.
    join_at = text.find("Join")
    assert join_at > 0 and "HashAggregate" in text[join_at:]


def test_lines_without_parent_are_counted_before_the_join(spark):
    lines = spark.createDataFrame([(k,) for k in [1] * 5 + [2] * 3 + [7, 7, None, None, None]], "k int")
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p int")
    counted = quality._lines_without(lines, "k", parents, F.col("p"))
    assert counted.collect() == [(5,)]
    assert quality._lines_without(lines.limit(0), "k", parents, F.col("p")).collect() == [(0,)]
    join = plan(counted).split("Join", 1)[1]
    assert "partial_count(1)" in join


def test_quality_report_reads_no_order_numbers_to_count_lines(spark, sf):
    layers = quality.Layers.of(spark, sf)
    layers.warehouse.require("fact_sales")
    for counted in (quality._orphan_count(layers), quality._star_integrity_count(layers)):
        assert not re.search(r"ReadSchema: struct<[^>]*(sls_ord_num|order_number)", plan(counted))


def test_null_keys_spread_across_join_partitions(spark):
    from goldvein.operators.joins import lookup, orphans
    left = spark.range(4000).select(F.when(F.col("id") < 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    right = spark.range(100).select(F.col("id").alias("k2"), (F.col("id") * 2).alias("w"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (lookup(left, right, F.col("k"), F.col("k2"), [F.col("w")]),
                       orphans(left, right, F.col("k"), F.col("k2"))):
            sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 4000 and max(sizes) < 1000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_hot_keys_are_salted_and_results_unchanged(spark):
    from collections import Counter

    from pyspark.sql import functions as F
    from goldvein.operators.joins import frequent_values, lookup
    # 80% of the rows share key 7; the rest are spread over 50 keys or NULL.
    left = spark.range(5000).select(
        F.when(F.col("id") % 5 != 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).cast("long").alias("k"), F.col("id").alias("v"))
    right = spark.range(60).select(F.col("id").alias("k2"), (F.col("id") * 10).alias("w")).unionByName(
        spark.createDataFrame([(7, -1)], "k2 long, w long"))
    hot = frequent_values(left, {"k": F.col("k"), "v": F.col("v")}, min_share=0.2)
    assert hot == {"k": [7], "v": []}
    hot = hot["k"]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup(left, right, F.col("k"), F.col("k2"), [F.col("w")], hot=hot, spread=16)
        plain = lookup(left, right, F.col("k"), F.col("k2"), [F.col("w")])
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
        sizes = [r[1] for r in salted.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 0.5 * sum(sizes)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_version_and_superseded_windows_do_not_partition_by_key_alone(spark):
    import datetime as dt
    import re

    from pyspark.sql import functions as F
    from goldvein.operators.dedup import superseded_rows
    from goldvein.operators.versions import validity_end

    def exchanges(df):
        return [line for line in plan(df).splitlines() if "Exchange hashpartitioning(" in line]

    # One key holds every row: the windows must partition on a finer value than the key.
    hot = F.when(F.col("id") >= 0, F.lit("HOT"))
    versions = spark.range(3000).select(hot.alias("k"),
                                        F.timestamp_add("DAY", F.col("id"), F.lit(dt.datetime(2015, 1, 1))).alias("s"),
                                        F.col("id").alias("id"))
    # Rows are exchanged on (key, bucket); only the one-row-per-bucket table is exchanged on the key.
    lines = exchanges(validity_end(versions, ["k"], "s", ["id"], name="e"))
    assert any(re.search(r"hashpartitioning\(k#\d+, _b#\d+L?, \d+\)", line) for line in lines)
    rows = spark.range(3000).select(hot.alias("k"), (F.col("id") % 97).alias("d"), F.col("id").alias("x"))
    lines = exchanges(superseded_rows(rows, ["k"], ["d"]))
    assert any(re.search(r"hashpartitioning\(k#\d+, _sub#\d+L?, \d+\)", line) for line in lines)


def test_small_feeds_are_spread_and_large_ones_left_alone(spark):
    from goldvein.sources.feeds import spread_to_cluster
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(1000).coalesce(1)
    assert spread_to_cluster(one).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores * 2)
    assert spread_to_cluster(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread_to_cluster(one).collect()) == list(range(1000))


def test_order_lines_are_shuffled_once_for_pairs_of_products(spark):
    sales = spark.createDataFrame([("1", "a"), ("1", "b"), ("1 ", "A"), ("2", "a")], "sls_ord_num string, sls_prd_key string")
    found = insights.bought_together(sales)
    text = plan(found)
    assert re.search(r"hashpartitioning\(order#\d+, \d+", text)
    assert not re.search(r"hashpartitioning\(order#\d+, product#", text)
    assert [tuple(r) for r in found.collect()] == [("A", "B", 1, 2, 1, 0.5, 1.0, 1.0)]
