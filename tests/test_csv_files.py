"""Small CSV exports in both layouts, read from files, through every metric.

The rows are made up for these tests: a few trips per file chosen to sit on
bracket edges, with a quoted field, a leap day, junk values and missing
fields. Expected values are worked out by hand.
"""

from __future__ import annotations

import os

import pytest

from ridegauge.operators import metrics, rankings
from ridegauge.sources.csv_files import read_layout_csv, read_trips_csv
from ridegauge.sources.layouts import Layout

A_FIELDS = ("c0", "start_timestamp", "c2", "seconds", "miles", "c5", "c6", "c7", "c8", "c9",
            "c10", "c11", "c12", "c13", "c14", "company")
A_LAYOUT = Layout(source="a", fields=A_FIELDS, pickup_field="start_timestamp",
                  dropoff_field=None, distance_field="miles", time_form="ymd24",
                  duration="recorded", duration_field="seconds", company_field="company")
B_FIELDS = ("c0", "pickup", "dropoff", "c3", "c4", "c5", "c6", "c7", "c8", "c9", "miles")
B_LAYOUT = Layout(source="b", fields=B_FIELDS, pickup_field="pickup", dropoff_field="dropoff",
                  distance_field="miles", time_form="mdy12", duration="clock")

A_01 = """c0,start_timestamp,c2,seconds,miles,c5,c6,c7,c8,c9,c10,c11,c12,c13,c14,company
1,2016-1-1 00:15:00,,0,0,,,,,,,,,,,107
2,2016-1-1 00:30:00,,59,0.99,,,,,,,,,,,107
3,2016-1-1 09:00:00,,60,1,,,,,,,,,,,8
4,2016-1-13 12:00:00,,300,3.5,,,,,,,,,,,10
5,2016-1-13 23:45:00,,,4,,,,,,,,,,,
"""
A_02 = """c0,start_timestamp,c2,seconds,miles,c5,c6,c7,c8,c9,c10,c11,c12,c13,c14,company
"6 ""x"",y",2016-2-29 18:00:00,,600,10,,,,,,,,,,,107
7,2016-2-29 18:15:00,,1200,35,,,,,,,,,,,n/a
8,2016-2-3 18:30:00,,1800,1d,,,,,,,,,,,8
9,,,3600,,,,,,,,,,,,
10,2016-2-4 05:00:00,,12.5,-1,,,,,,,,,,,107
"""
B_CSV = """c0,pickup,dropoff,c3,c4,c5,c6,c7,c8,c9,miles
1,01/01/2016 12:05:00 AM,01/01/2016 12:10:00 AM,,,,,,,,1.5
2,01/01/2016 11:55:00 AM,01/01/2016 12:15:00 PM,,,,,,,,3
3,01/31/2016 11:50:00 PM,02/01/2016 12:10:00 AM,,,,,,,,5.2
4,02/29/2016 12:00:00 PM,02/29/2016 12:00:00 PM,,,,,,,,0
5,03/13/2016 02:30:00 AM,03/13/2016 03:05:00 AM,,,,,,,,34.99
6,12/30/2016 06:00:00 PM,12/31/2016 06:00:30 PM,,,,,,,,2
7,12/31/2016 06:10:00 PM,,,,,,,,,
"""


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


@pytest.fixture
def cab_trips(spark, tmp_dir):
    paths = [write(tmp_dir, "a_01.csv", A_01), write(tmp_dir, "a_02.csv", A_02)]
    return read_trips_csv(spark, paths, A_LAYOUT)


@pytest.fixture
def green_csv(spark, tmp_dir):
    return write(tmp_dir, "b.csv", B_CSV)


def pairs(df, key="bracket", value="trips"):
    return sorted((r[key], r[value]) for r in df.collect())


def test_headers_are_never_trips(cab_trips):
    assert pairs(metrics.trip_count(cab_trips), "source") == [("a", 10)]


def test_layout_a_histograms(cab_trips):
    assert pairs(metrics.duration_histogram(cab_trips)) == [
        (0, 1), (1, 1), (5, 1), (10, 1), (20, 1), (30, 1), (60, 1), (100, 1)]
    assert pairs(metrics.distance_histogram(cab_trips)) == [
        (1, 3), (2, 1), (4, 1), (10, 1), (9999, 2)]


def test_layout_a_companies(spark, cab_trips, tmp_dir):
    counts = metrics.trips_by_company(cab_trips)
    assert pairs(counts, "company") == [("10", 1), ("107", 4), ("8", 2)]
    ordered = rankings.sort_by_numeric_key(counts).orderBy("position").collect()
    assert [r.company for r in ordered] == ["8", "10", "107"]
    assert pairs(rankings.companies_above(counts, 2), "company") == [("107", 4)]
    assert pairs(rankings.companies_below(counts, 2), "company") == [("10", 1)]
    records = read_layout_csv(spark, [os.path.join(tmp_dir, "a_01.csv"),
                                      os.path.join(tmp_dir, "a_02.csv")], A_LAYOUT)
    assert sorted(r[0] for r in metrics.distinct_companies(records).collect()) == [
        "10", "107", "8", "n/a"]


def test_layout_a_time_keys(cab_trips):
    assert pairs(metrics.trips_by_hour(cab_trips), "hour") == [
        (0, 2), (5, 1), (9, 1), (12, 1), (18, 3), (23, 1)]
    assert pairs(metrics.trips_by_month(cab_trips), "month") == [(1, 5), (2, 4)]
    busy = rankings.busiest_days(cab_trips, 2).orderBy("rank").collect()
    assert [(r.day_label, r.trips) for r in busy] == [("1-1", 3), ("1-13", 2)]
    quiet = rankings.quietest_days(cab_trips, 2).orderBy("rank").collect()
    assert [(r.day_label, r.trips) for r in quiet] == [("2-3", 1), ("2-4", 1)]


def test_layout_a_means(cab_trips):
    row = metrics.trip_averages(cab_trips, days=4).first()
    assert row.avg_seconds == pytest.approx(952.375)
    assert row.avg_miles == pytest.approx(6.68625)
    assert row.mph == pytest.approx(25.274183, abs=1e-6)
    assert row.per_day_floor == 2


@pytest.mark.parametrize("mode,clock_hist", [
    ("clock", [(0, 1), (1, 1), (10, 1), (30, 1), (60, 1)]),
    ("elapsed", [(0, 1), (10, 1), (30, 2), (60, 1), (100, 1)]),
])
def test_layout_b_duration_modes(spark, green_csv, mode, clock_hist):
    trips = read_trips_csv(spark, green_csv, B_LAYOUT.with_duration(mode))
    assert pairs(metrics.duration_histogram(trips)) == clock_hist


def test_layout_b_keys_and_means(spark, green_csv):
    trips = read_trips_csv(spark, green_csv, B_LAYOUT)
    secs = [r.trip_seconds for r in trips.orderBy("pickup_ts").collect()]
    assert sorted(secs, key=lambda s: (s is None, s)) == sorted(
        [300, 1200, -85200, 0, 2100, 30, None], key=lambda s: (s is None, s))
    assert pairs(metrics.distance_histogram(trips)) == [
        (1, 1), (2, 1), (3, 1), (5, 1), (10, 1), (9999, 1)]
    assert pairs(metrics.trips_by_hour(trips), "hour") == [
        (0, 1), (2, 1), (11, 1), (12, 1), (18, 2), (23, 1)]
    assert pairs(metrics.trips_by_month(trips), "month") == [(1, 3), (2, 1), (3, 1), (12, 2)]
    row = metrics.trip_averages(trips).first()
    assert row.miles_per_record == pytest.approx(46.69 / 7)
    assert row.avg_miles == pytest.approx(46.69 / 6)


def test_header_only_and_one_row_files(spark, tmp_dir):
    header_only = write(tmp_dir, "h.csv", B_CSV.splitlines()[0] + "\n")
    one_row = write(tmp_dir, "one.csv", "\n".join(B_CSV.splitlines()[:2]) + "\n")
    assert read_trips_csv(spark, header_only, B_LAYOUT).count() == 0
    trips = read_trips_csv(spark, one_row, B_LAYOUT)
    row = metrics.trip_averages(trips).first()
    assert row.avg_seconds == 300.0 and row.avg_miles == 1.5


def test_union_of_layouts_keeps_every_row(spark, cab_trips, green_csv):
    green = read_trips_csv(spark, green_csv, B_LAYOUT)
    both = cab_trips.unionByName(green)
    assert pairs(metrics.trip_count(both), "source") == [("a", 10), ("b", 7)]
