"""Plan shape and laws that must hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import helpers
from ridegauge.operators import metrics, normalize, shares
from ridegauge.plans import jobs, reports
from ridegauge.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")
BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
              and not n.startswith(("stream_", "incremental_", "ingest_", "write_"))]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plans(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_city_report_scans_each_table_once(spark, sf001):
    plan = executed_plan(jobs.city_report(spark, sf001))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2
    assert final.count("Expand") == 1


def test_comparison_report_shares_one_aggregate(spark, sf001):
    plan = executed_plan(jobs.comparison_report(spark, sf001))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2
    assert final.count("Expand") == 1


def test_time_key_totals_agree(spark, sf001):
    trips = jobs._trips(spark, sf001)
    with_pickup = {r.source: r.with_pickup for r in metrics.non_empty_counts(trips).collect()}
    for table in (metrics.trips_by_hour(trips), metrics.trips_by_month(trips),
                  metrics.trips_by_day(trips), metrics.trips_by_weekday(trips)):
        totals = {r.source: r.t for r in table.groupBy("source").agg(F.sum("trips").alias("t")).collect()}
        assert totals == with_pickup


def test_shares_add_up_to_100(spark, sf001):
    for name in ("duration_share", "distance_share", "hourly_share", "monthly_share"):
        sums = getattr(jobs, name)(spark, sf001).groupBy("source").agg(F.sum("pct")).collect()
        assert all(abs(r[1] - 100.0) < 1e-9 for r in sums)
    for name in ("compare_duration_share", "compare_distance_share"):
        row = getattr(jobs, name)(spark, sf001).agg(F.sum("pct_a"), F.sum("pct_b")).first()
        assert abs(row[0] - 100.0) < 1e-9 and abs(row[1] - 100.0) < 1e-9


def test_report_equals_separate_metrics(spark, sf001):
    report = jobs.cab_city_report(spark, sf001)
    trips = jobs._cab_trips(spark, sf001)
    dur = report.where("metric = 'duration'").select(F.col("key").cast("int"), "value")
    assert helpers.spark_rows(dur) == helpers.spark_rows(
        metrics.duration_histogram(trips).select("bracket", "trips"))
    comp = report.where("metric = 'company'").select("key", "value")
    assert helpers.spark_rows(comp) == helpers.spark_rows(metrics.trips_by_company(trips))


def test_city_report_is_both_reports(spark, sf001):
    both = jobs.city_report(spark, sf001)
    a = both.where("source = 'a'").select("metric", "key", "rank", F.col("value").cast("bigint"))
    b = both.where("source = 'b'").drop("source")
    assert helpers.spark_rows(a) == helpers.spark_rows(jobs.cab_city_report(spark, sf001))
    assert helpers.spark_rows(b) == helpers.spark_rows(jobs.green_city_report(spark, sf001))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cab = tables.cab_rides(spark, sf001)
    green = tables.green_rides(spark, sf001)
    one = reports.city_report(normalize.trips(cab.coalesce(1), green.coalesce(1)))
    many = reports.city_report(normalize.trips(cab.repartition(13), green.repartition(7)))
    assert helpers.spark_rows(one) == helpers.spark_rows(many)


def test_missing_key_shows_zero(spark):
    counts = spark.createDataFrame([("a", 1, 5), ("b", 2, 3)], "source string, month int, trips bigint")
    got = sorted(tuple(r) for r in shares.compare_counts(counts, "month").collect())
    assert got == [(1, 5, 0), (2, 0, 3)]


def test_written_report_reads_back_unchanged(spark, sf001):
    first = jobs.write_city_report(spark, sf001)
    again = jobs.write_city_report(spark, sf001)
    want = jobs.city_report(spark, sf001)
    assert first.dtypes == want.dtypes
    assert helpers.spark_rows(again) == helpers.spark_rows(want)
    assert again.count() == want.count()


def test_ingest_rerun_leaves_table_unchanged(spark, sf001):
    first = helpers.spark_rows(jobs.ingest_trip_files(spark, sf001))
    second = helpers.spark_rows(jobs.ingest_trip_files(spark, sf001))
    assert first == second
