"""Tables in several files, replaced tables, and sources without rows."""

from __future__ import annotations

import os

import helpers
import pytest
from ridegauge.operators import metrics, normalize
from ridegauge.plans import jobs
from ridegauge.sources import tables


@pytest.fixture
def in_parts(spark, sf001, tmp_dir):
    """The trip tables as folders of part files."""
    for name in helpers.TABLES:
        tables.read_table(spark, sf001, name).repartition(3).write.parquet(tables.table_path(tmp_dir, name))
    return tmp_dir


def test_streams_read_tables_of_many_files_and_notice_a_new_table(spark, data_root, sf001, in_parts):
    def check(folder):
        pairs = [(jobs.stream_trips_by_hour, jobs.trips_by_hour(spark, folder).where("source = 'a'").drop("source")),
                 (jobs.stream_duration_histogram, jobs.duration_histogram(spark, folder).where("source = 'b'").drop("source")),
                 (jobs.stream_company_counts, jobs.trips_by_company(spark, folder)),
                 (jobs.incremental_city_report, jobs.cab_city_report(spark, folder)),
                 (jobs.stream_ingest_trip_files, jobs.ingest_trip_files(spark, folder))]
        for job, want in pairs:
            got = helpers.spark_rows(job(spark, folder))
            assert got and got == helpers.spark_rows(want), job.__name__

    check(in_parts)
    for name in helpers.TABLES:
        tables.read_table(spark, os.path.join(data_root, "sf0.001"), name).write.mode("overwrite").parquet(tables.table_path(in_parts, name))
    check(in_parts)


def test_a_source_without_rows_still_has_its_row(spark, sf001):
    cab, green = tables.cab_rides(spark, sf001), tables.green_rides(spark, sf001)
    trips = normalize.trips(cab.limit(0), green)
    empty = lambda df: {tuple(r)[1:] for r in df.where("source = 'a'").collect()}
    assert empty(metrics.trip_count(trips, sources=metrics.SOURCES)) == {(0,)}
    assert empty(metrics.non_empty_counts(trips, sources=metrics.SOURCES)) == {(0, 0, 0)}
    assert empty(metrics.avg_duration(trips, sources=metrics.SOURCES)) == empty(metrics.avg_distance(trips, sources=metrics.SOURCES)) == {(None, 0)}
    assert empty(metrics.avg_distance_per_record(trips, sources=metrics.SOURCES)) == {(None, 0)}
    assert empty(metrics.avg_speed(trips, sources=metrics.SOURCES)) == {(None,)}
    assert empty(metrics.avg_trips_per_day(trips, sources=metrics.SOURCES)) == {(0, 0, 0.0)}
    assert empty(metrics.trip_averages(trips, sources=metrics.SOURCES)) == {(0, None, None, None, None, 0)}


def test_a_third_source_has_its_own_row(spark):
    trips = spark.createDataFrame([("a", None, 60, 1.0, None), ("c", None, 30, 2.0, None), ("c", None, 90, None, "7")],
                                  "source string, pickup_ts timestamp_ntz, trip_seconds bigint, trip_miles double, company string")
    assert helpers.spark_rows(metrics.trip_count(trips)) == {("a", 1): 1, ("c", 2): 1}
    assert helpers.spark_rows(metrics.trip_count(trips, metrics.SOURCES)) == {("a", 1): 1, ("b", 0): 1, ("c", 2): 1}
    assert helpers.spark_rows(metrics.avg_duration(trips)) == {("a", 60.0, 1): 1, ("c", 60.0, 2): 1}
    assert {r.source for r in metrics.trip_averages(trips).collect()} == {"a", "c"}


def test_reports_on_empty_tables(spark, sf001):
    from ridegauge.plans import reports
    cab, green = tables.cab_rides(spark, sf001).limit(0), tables.green_rides(spark, sf001).limit(0)
    assert [tuple(r) for r in reports.cab_city_report(normalize.trips(cab, None)).collect()] == [("trips_per_day", None, None, 0)]
    got = {tuple(r) for r in reports.green_city_report(normalize.trips(None, green)).collect()}
    assert got == {("trips_per_day", None, None, 0.0), ("miles_per_record", None, None, None)}
