"""Column helpers against hand-worked cases and exact Python arithmetic."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldvein import functions as G
from goldvein.plans import reports, silver


def rows(spark, data, schema, *cols):
    return [tuple(r) for r in spark.createDataFrame(data, schema).select(*cols).collect()]


def test_repair_sales_and_price(spark):
    # (raw sales, quantity, price) -> (clean sales, clean price)
    cases = [
        ((3578, 1, 3578), (3578, 3578)),
        ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)),
        ((25, 2, None), (25, 12)), ((50, 2, -10), (20, 25)), ((50, 2, 0), (0, 25)),
        ((None, 2, None), (None, None)), ((-20, 2, None), (None, 10)), ((50, 0, None), (50, None)),
        ((50, None, 10), (50, 10)), ((20, -2, 10), (-20, 10)),
    ]
    got = rows(spark, [c for c, _ in cases], "s int, q int, p int",
               G.repair_sales("s", "q", "p"), G.repair_price("s", "q", "p"))
    assert got == [e for _, e in cases]


def test_parse_int_date(spark):
    cases = [(20101229, dt.date(2010, 12, 29)), (0, None), (-1, None), (5489, None), (201012290, None),
             (20230231, None), (None, None), (20240229, dt.date(2024, 2, 29)), (99999999, None)]
    got = rows(spark, [(c,) for c, _ in cases], "x int", G.parse_int_date("x"))
    assert [g[0] for g in got] == [e for _, e in cases]


def test_integers_are_dates_exactly_when_the_calendar_has_the_day(spark):
    def day(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    cases = {y * 10000 + m * 100 + d: day(y, m, d)
             for y in (1000, 1582, 1900, 2000, 2023, 2024, 9999) for m in range(14) for d in range(33)}
    df = spark.createDataFrame([(c,) for c in cases], "x int").select("x", G.parse_int_date("x").alias("day"))
    assert {r.x: r.day for r in df.collect()} == cases
    assert "timestamp" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_country_and_codes(spark):
    data = [("USA ",), ("",), ("  ",), (None,), (" France",), ("de",), ("us",), ("Deutschland",)]
    got = rows(spark, data, "c string", G.normalize_country("c", silver.COUNTRY_CODES))
    assert [g[0] for g in got] == ["United States", "n/a", "n/a", "n/a", "France", "Germany", "United States",
                                   "Deutschland"]
    codes = [(" s",), ("m ",), ("D",), (None,), ("\tS",)]
    got = rows(spark, codes, "c string", G.map_codes("c", silver.MARITAL_STATUS))
    # Only spaces are padding; a tab makes the code unknown.
    assert [g[0] for g in got] == ["Single", "Married", "n/a", "n/a", "n/a"]


def test_prefix_dash_and_key_split(spark):
    got = rows(spark, [("NASKX1",), ("nasKX2",), ("KX3",), (None,)], "c string", G.strip_prefix("c", "NAS"))
    assert [g[0] for g in got] == ["KX1", "KX2", "KX3", None]
    got = rows(spark, [("KX-00-1",), ("KX0",)], "c string", G.remove_chars("c", "-"))
    assert [g[0] for g in got] == ["KX001", "KX0"]
    cat, num = G.split_category("k")
    got = rows(spark, [("CO-RF-FR-R92B-58",), ("AB",), (None,)], "k string", cat, num)
    assert got == [("CO_RF", "FR-R92B-58"), ("AB", ""), (None, None)]


def test_birthdate_bounds(spark):
    as_of = dt.date(2025, 1, 1)
    data = [(dt.date(1926, 1, 1),), (dt.date(1925, 12, 31),), (as_of,), (dt.date(2025, 1, 2),), (None,)]
    got = rows(spark, data, "d date", G.null_outside("d", F.lit(silver.OLDEST_BIRTHDATE), F.lit(as_of)))
    assert [g[0] for g in got] == [dt.date(1926, 1, 1), None, as_of, None, None]


def test_segments(spark):
    got = rows(spark, [(99,), (100,), (500,), (501,), (1000,), (1001,), (-5,), (None,)], "c long",
               reports.cost_range(F.col("c")))
    assert [g[0] for g in got] == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000",
                                   "Below 100", "Above 1000"]
    got = rows(spark, [(12, 5001), (12, 5000), (11, 9999), (12, None), (None, 9999)], "m int, s long",
               reports.customer_status(F.col("m"), F.col("s")))
    assert [g[0] for g in got] == ["VIP", "Regular", "New", "New", "New"]
    got = rows(spark, [(19,), (20,), (49,), (50,), (None,)], "a int", reports.age_group(F.col("a")))
    assert [g[0] for g in got] == ["Under 20", "20-29", "40-49", "50 and Above", "50 and Above"]
    got = rows(spark, [(9999,), (10000,), (50000,), (50001,), (None,)], "s long",
               reports.product_segment(F.col("s")))
    assert [g[0] for g in got] == ["Low-Performer", "Mid-Range", "Mid-Range", "High-Performer", "Low-Performer"]


def test_calendar_differences(spark):
    data = [(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2020, 12, 31), dt.date(2021, 1, 1)),
            (dt.date(2020, 1, 31), dt.date(2021, 1, 1))]
    got = rows(spark, data, "a date, b date", G.month_diff("a", "b"), G.year_diff("a", "b"))
    assert got == [(1, 0), (1, 1), (12, 1)]


def test_concat_null_empty(spark):
    got = rows(spark, [("Ana", "Lee"), ("Ben", None), (None, None)], "a string, b string",
               G.concat_null_empty("a", F.lit(" "), "b"))
    assert [g[0] for g in got] == ["Ana Lee", "Ben ", " "]


def _python_percent(part, whole):
    if part is None or whole in (None, 0):
        return "%"
    x = Fraction(100 * part, whole)
    sign = -1 if x < 0 else 1
    h = int(abs(x) * 100 + Fraction(1, 2))
    text = f"{h // 100}" + ("" if h % 100 == 0 else "." + f"{h % 100:02d}".rstrip("0"))
    return ("-" if sign < 0 and h > 0 else "") + text + "%"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)),
                          st.one_of(st.none(), st.integers(-10**12, 10**12))), min_size=1, max_size=20))
def test_percent_text_matches_exact_rounding(spark, pairs):
    got = rows(spark, pairs, "p long, w long", G.percent_text("p", "w"))
    assert [g[0] for g in got] == [_python_percent(p, w) for p, w in pairs]


def test_percent_text_examples(spark):
    got = rows(spark, [(9646, 10000), (125, 1000), (3, 100), (None, 5), (1, 3), (2, 3), (1, 8)], "p long, w long",
               G.percent_text("p", "w"))
    assert [g[0] for g in got] == ["96.46%", "12.5%", "3%", "%", "33.33%", "66.67%", "12.5%"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-50, 50)), min_size=1, max_size=20))
def test_int_div_truncates_toward_zero(spark, pairs):
    got = rows(spark, pairs, "a long, b long", G.int_div("a", "b"))
    want = [None if b == 0 else int(Fraction(a, b)) for a, b in pairs]
    assert [g[0] for g in got] == want
