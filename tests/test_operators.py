"""DataFrame operators against brute-force Python versions on small, odd inputs."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldvein.operators.dedup import dedup_latest, superseded_rows
from goldvein.operators.joins import lookup, orphans
from goldvein.operators.keys import surrogate_key
from goldvein.operators.ranking import top_n
from goldvein.operators.versions import validity_end

_keys = st.one_of(st.none(), st.integers(0, 4))
_dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
_names = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B"]))
_rows = st.lists(st.tuples(_keys, _dates, _names), min_size=0, max_size=25)


def _sort_key(v):
    return (v is not None, v if v is not None else 0)


def _best(rows):
    # Largest date (NULL lowest), then largest name (NULL lowest).
    return max(rows, key=lambda r: (_sort_key(r[1]), (r[2] is not None, r[2] or "")))


@settings(max_examples=40, deadline=None)
@given(_rows)
def test_dedup_latest_and_superseded_partition_the_rows(spark, data):
    df = spark.createDataFrame(data, "k int, d date, n string")
    kept = [tuple(r) for r in dedup_latest(df, ["k"], ["d"]).collect()]
    dropped = [tuple(r) for r in superseded_rows(df, ["k"], ["d"]).collect()]
    groups = {}
    for r in data:
        if r[0] is not None:
            groups.setdefault(r[0], []).append(r)
    assert sorted(kept) == sorted(_best(g) for g in groups.values())
    assert Counter(kept) + Counter(dropped) == Counter(r for r in data if r[0] is not None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 30)), st.sampled_from(["x", "y", None])),
                min_size=0, max_size=60), st.integers(1, 9))
def test_surrogate_key_is_gap_free_in_order(spark, data, parts):
    df = spark.createDataFrame(data, "v int, t string").repartition(parts)
    out = surrogate_key(df, [F.col("v").asc_nulls_first(), F.col("t").asc_nulls_first()], "sk").collect()
    assert sorted(r.sk for r in out) == list(range(1, len(data) + 1))
    ordered = [(r.v, r.t) for r in sorted(out, key=lambda r: r.sk)]
    assert ordered == sorted(data, key=lambda r: (_sort_key(r[0]), _sort_key(r[1])))


def test_surrogate_key_on_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(13)
    out = surrogate_key(df, [F.col("v")], "sk").select("sk", "v")
    rows = sorted(out.collect(), key=lambda r: r.sk)
    assert [r.sk for r in rows] == list(range(1, 5001))
    assert [r.v for r in rows] == sorted(r.v for r in rows)


def test_lookup_keeps_unmatched_and_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "d")], "k int, x string")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (3, "three"), (None, "null")], "k2 int, y string")
    out = lookup(left, right, F.col("k"), F.col("k2"), [F.col("y")])
    got = Counter(tuple(r) for r in out.collect())
    assert got == Counter([(1, "a", "one"), (1, "a", "uno"), (2, "b", None), (None, "c", None),
                           (3, "d", "three"), (3, "d", "three")])


def test_orphans_null_child_is_orphan_null_parent_hides_nothing(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    got = sorted((r.k for r in orphans(child, parent, F.col("k"), F.col("p")).collect()), key=_sort_key)
    assert got == [None, 2, 2]


def test_validity_end_uses_next_start(spark):
    data = [("A", dt.datetime(2020, 1, 1), 1), ("A", dt.datetime(2020, 3, 1), 2), ("A", dt.datetime(2020, 2, 1), 3),
            ("B", dt.datetime(2021, 1, 1), 4), (None, dt.datetime(2020, 1, 1), 5), (None, dt.datetime(2020, 1, 10), 6)]
    df = spark.createDataFrame(data, "k string, s timestamp_ntz, id int")
    got = {r.id: r.e for r in validity_end(df, ["k"], "s", ["id"], name="e").collect()}
    assert got == {1: dt.date(2020, 1, 31), 3: dt.date(2020, 2, 29), 2: None, 4: None,
                   5: dt.date(2020, 1, 9), 6: None}


def test_top_n_ranks_with_ties_broken_by_group(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 1)], "g string, m long")
    top = [(r.g, r.rk) for r in top_n(df, ["g"], "m", 3, rank="rk").collect()]
    assert top == [("a", 1), ("b", 2), ("d", 3)]
    low = [(r.g, r.rk) for r in top_n(df, ["g"], "m", 2, ascending=True, rank="rk").collect()]
    assert low == [("c", 1), ("d", 2)]


_versions = st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                               st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 6, 30))),
                               st.integers(0, 5)), min_size=0, max_size=30)


@settings(max_examples=40, deadline=None)
@given(_versions, st.sampled_from([1, 7, 31, 400]))
def test_validity_end_matches_brute_force(spark, data, bucket_days):
    rows = [(k, None if d is None else dt.datetime(d.year, d.month, d.day), i) for k, d, i in data]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = sorted(((r.k, r.s, r.id, r.e) for r in
                  validity_end(df, ["k"], "s", ["id"], name="e", bucket_days=bucket_days).collect()),
                 key=lambda r: (_sort_key(r[0]), _sort_key(r[1]), r[2], _sort_key(r[3])))
    want = []
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (_sort_key(r[1]), r[2]))
        for i, r in enumerate(group):
            nxt = group[i + 1][1] if i + 1 < len(group) else None
            want.append((*r, None if nxt is None else nxt.date() - dt.timedelta(days=1)))
    want.sort(key=lambda r: (_sort_key(r[0]), _sort_key(r[1]), r[2], _sort_key(r[3])))
    assert got == want


def test_orphans_with_hot_keys_match_plain(spark):
    child = spark.createDataFrame([(7,)] * 50 + [(1,), (2,), (None,), (9,), (9,)], "k int")
    parent = spark.createDataFrame([(7,), (1,), (None,)], "p int")
    plain = Counter(r.k for r in orphans(child, parent, F.col("k"), F.col("p")).collect())
    for hot in ([7], [9], [7, 9, 2]):
        salted = Counter(r.k for r in orphans(child, parent, F.col("k"), F.col("p"), hot=hot, spread=8).collect())
        assert salted == plain == Counter({2: 1, None: 1, 9: 2})
