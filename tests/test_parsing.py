"""Typing rules and brackets on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridegauge.functions import buckets, parsing


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_duration_bracket_edges(spark):
    cases = {-5: -5, 0: 0, 1: 1, 59: 1, 60: 5, 299: 5, 300: 10, 599: 10, 600: 20,
             1199: 20, 1200: 30, 1799: 30, 1800: 60, 3599: 60, 3600: 100, 10**12: 100, None: None}
    df = one_column(spark, list(cases), "v bigint")
    got = values_of(df, buckets.duration_bucket("v"))
    assert got == list(cases.values())


def test_distance_bracket_edges(spark):
    cases = {-1.0: 1, 0.0: 1, 0.99: 1, 1.0: 2, 1.99: 2, 2.0: 3, 2.99: 3, 3.0: 9999,
             3.99: 9999, 4.0: 4, 4.99: 4, 5.0: 5, 5.99: 5, 6.0: 6, 6.99: 6, 7.0: 7,
             7.99: 7, 8.0: 8, 8.99: 8, 9.0: 9, 9.99: 9, 10.0: 10, 34.99: 10, 35.0: 9999,
             float("nan"): 9999, float("inf"): 9999, float("-inf"): 1, None: None}
    df = one_column(spark, list(cases), "v double")
    assert values_of(df, buckets.distance_bucket("v")) == list(cases.values())


def test_contiguous_distance_brackets(spark):
    cases = {-2.0: 0, 0.5: 0, 1.0: 1, 3.5: 3, 9.99: 9, 10.0: 10, 34.9: 10, 35.0: 35,
             float("nan"): 35, None: None}
    df = one_column(spark, list(cases), "v double")
    assert values_of(df, buckets.distance_bucket("v", "contiguous")) == list(cases.values())


def test_parse_seconds(spark):
    cases = {"0": 0, "60": 60, "0060": 60, "-60": None, " 600": None, "600 ": None,
             "1,380": None, "600.5": None, "": None, "abc": None, None: None,
             "99999999999999999999": None, "9223372036854775807": 9223372036854775807,
             "60\n": None}
    df = one_column(spark, list(cases))
    assert values_of(df, parsing.parse_seconds("v")) == list(cases.values())


def test_parse_miles(spark):
    cases = {"1.5": 1.5, " 2 ": 2.0, "-0.5": -0.5, "1e1": 10.0, "1E+2": 100.0, ".5": 0.5,
             "5.": 5.0, "+3": 3.0, "inf": math.inf, "-Infinity": -math.inf, "+INF": math.inf,
             "1d": None, "0x1p3": None, "2.5mi": None, "3,2": None, ".": None, "--": None,
             "": None, None: None, "1e": None, "e5": None}
    df = one_column(spark, list(cases))
    assert values_of(df, parsing.parse_miles("v")) == list(cases.values())
    nans = values_of(one_column(spark, ["nan", "NaN", "-nan", "+NAN"]), parsing.parse_miles("v"))
    assert all(math.isnan(x) for x in nans)


def test_parse_ymd24(spark):
    cases = {
        "2016-03-07 09:15:00": dt.datetime(2016, 3, 7, 9, 15),
        "2016-3-7 9:15:00": dt.datetime(2016, 3, 7, 9, 15),
        "2016-02-29 23:59:59": dt.datetime(2016, 2, 29, 23, 59, 59),
        "2016-02-30 01:00:00": None, "2016-13-01 00:00:00": None, "2016-01-01 25:00:00": None,
        "2016-01-01 24:00:00": None, "2016-01-01 10:60:00": None, "16-01-01 10:00:00": None,
        "2016-001-01 10:00:00": None, "N/A": None, "": None, None: None,
        "2016-01-01 10:00:00 ": None, "01/01/2016 10:00:00 AM": None,
    }
    df = one_column(spark, list(cases))
    assert values_of(df, parsing.parse_ymd24("v")) == list(cases.values())


def test_parse_mdy12(spark):
    cases = {
        "01/01/2016 12:05:00 AM": dt.datetime(2016, 1, 1, 0, 5),
        "01/01/2016 12:15:00 PM": dt.datetime(2016, 1, 1, 12, 15),
        "1/1/2016 1:02:03 PM": dt.datetime(2016, 1, 1, 13, 2, 3),
        "12/31/2016 11:59:59 PM": dt.datetime(2016, 12, 31, 23, 59, 59),
        "13/32/2016 01:00:00 AM": None, "02/30/2016 01:00:00 PM": None,
        "01/01/2016 13:00:00 PM": None, "01/01/2016 00:30:00 AM": None,
        "01/01/2016 01:00:00 am": None, "n/a": None, "2016-01-01 10:00:00": None, None: None,
    }
    df = one_column(spark, list(cases))
    assert values_of(df, parsing.parse_mdy12("v")) == list(cases.values())


def test_wall_clock_kept_in_any_session_time_zone(spark):
    """A pickup in the daylight-saving gap keeps its written hour."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, ["03/13/2016 02:30:00 AM"])
        row = df.select(F.hour(parsing.parse_mdy12("v")),
                        parsing.seconds_of_day(parsing.parse_mdy12("v"))).first()
        assert (row[0], row[1]) == (2, 9000)
        ts = one_column(spark, ["2016-03-13 02:30:00"]).select(parsing.parse_ymd24("v")).first()[0]
        assert ts == dt.datetime(2016, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clock_and_elapsed_durations(spark):
    rows = [
        ("01/01/2016 12:05:00 AM", "01/01/2016 12:10:00 AM", 300, 300),
        ("01/01/2016 11:55:00 AM", "01/01/2016 12:15:00 PM", 1200, 1200),
        ("01/31/2016 11:50:00 PM", "02/01/2016 12:10:00 AM", -85200, 1200),
        ("02/29/2016 12:00:00 PM", "02/29/2016 12:00:00 PM", 0, 0),
        ("03/13/2016 02:30:00 AM", "03/13/2016 03:05:00 AM", 2100, 2100),
        ("03/13/2016 01:59:00 AM", "03/13/2016 03:01:00 AM", 3720, 3720),
        ("12/30/2016 06:00:00 PM", "12/31/2016 06:00:30 PM", 30, 86430),
        ("12/31/2016 06:10:00 PM", None, None, None),
    ]
    df = spark.createDataFrame(rows, "p string, d string, clock bigint, elapsed bigint")
    p, d = parsing.parse_mdy12("p"), parsing.parse_mdy12("d")
    got = df.select(parsing.clock_diff_seconds(p, d), parsing.elapsed_seconds(p, d)).collect()
    assert [tuple(r) for r in got] == [(r[2], r[3]) for r in rows]


def test_clock12_text_rules(spark):
    rows = ["02/30/2016 01:15:00 PM", "01/01/2016 12:05:09 AM", "x 1:02:03 PM", "nospace",
            None, "01/01/2016 13:00:00 PM"]
    df = one_column(spark, rows)
    t = parsing.clock12_text("v")
    got = df.select(t, parsing.clock12_hour(t), parsing.clock12_to_24(t)).collect()
    assert [tuple(r) for r in got] == [
        ("01:15:00 PM", 13, "13:15:00"), ("12:05:09 AM", 0, "00:05:09"),
        ("1:02:03 PM", 13, "13:02:03"), (None, None, None), (None, None, None),
        ("13:00:00 PM", None, None)]


def test_digit_codes(spark):
    cases = {"104": True, "0104": True, " 104": False, "104 ": False, "n/a": False,
             "-": False, "": False, "104\n": False}
    df = one_column(spark, list(cases))
    assert values_of(df, parsing.is_digits("v")) == list(cases.values())


def test_bracket_rejects_overlapping_ranges(spark):
    with pytest.raises(ValueError):
        buckets.bracket(F.col("v"), [(None, 2, 1), (1, 3, 2)], 0)


def test_durations_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    rows = [("03/13/2016 01:59:00 AM", "03/13/2016 03:01:00 AM"),
            ("03/13/2016 02:30:00 AM", "03/13/2016 03:05:00 AM"),
            ("11/06/2016 01:30:00 AM", "11/06/2016 01:40:00 AM")]
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = spark.createDataFrame(rows, "p string, d string")
            p, d = parsing.parse_mdy12("p"), parsing.parse_mdy12("d")
            results.append([tuple(r) for r in df.select(
                parsing.clock_diff_seconds(p, d), parsing.elapsed_seconds(p, d),
                parsing.seconds_of_day(p)).collect()])
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == [(3720, 3720, 7140), (2100, 2100, 9000), (600, 600, 5400)]
    assert results[1] == results[0] and results[2] == results[0]
