"""Stored tables that are replaced safely, and results kept per export file."""

from __future__ import annotations

import random

import helpers
import pytest
from pyspark.sql import functions as F

from ridegauge import stores
from ridegauge.operators import normalize, versions
from ridegauge.plans import ingest, jobs, releases, reports
from ridegauge.sources import tables
from ridegauge.sources.layouts import CAB_LAYOUT


def test_a_failed_write_leaves_the_last_report(spark, tmp_dir):
    path, schema = f"{tmp_dir}/report", "k string, v bigint"
    assert stores.published(spark, path, schema).count() == 0
    for number in range(4):
        report = spark.createDataFrame([("x", number)], schema)
        assert helpers.spark_rows(ingest.write_report(spark, report, path)) == {("x", number): 1}
        broken = report.select("k", F.raise_error(F.lit("stopped")).cast("bigint").alias("v"))
        with pytest.raises(Exception, match="stopped"):
            ingest.write_report(spark, broken, path)
        assert helpers.spark_rows(stores.published(spark, path, schema)) == {("x", number): 1}


@pytest.fixture
def folder(spark, sf001, tmp_dir):
    """The layout-A table with a Parquet file for each export file, and the others as they are."""
    cab = tables.cab_rides(spark, sf001)
    cab.withColumn("f", F.col("src_file")).repartition("f").write.partitionBy("f").parquet(tables.table_path(tmp_dir, "cab_rides"))
    tables.green_rides(spark, sf001).write.parquet(tables.table_path(tmp_dir, "green_rides"))
    return tmp_dir


def test_only_changed_files_are_worked_out_again(spark, folder, tmp_dir):
    calls = []

    def build(rows):
        calls.append(1)
        return rows.select("src_file", "ride_id")

    cab = tables.cab_rides(spark, folder)
    names = sorted(r[0] for r in cab.select("src_file").distinct().collect())
    store = stores.FileStore(spark, f"{tmp_dir}/store", cab.select("src_file", "ride_id").schema)
    some = cab.where(F.col("src_file").isin(names[:3]))
    store.commit(store.add(some, build))
    assert len(calls) == 1 and set(store.files) == set(names[:3])
    batches = {f.batch for f in store.files.values()}
    again = stores.FileStore(spark, f"{tmp_dir}/store", store.schema)
    assert again.add(some, build) == again.files and len(calls) == 1
    after = again.add(cab, build)
    assert {after[f].batch for f in names[:3]} == batches and len({f.batch for f in after.values()}) == 2
    assert again.read().count() == some.count()
    again.commit(after)
    assert helpers.spark_rows(again.read()) == helpers.spark_rows(cab.select("src_file", "ride_id"))
    again.commit(again.add(cab.where(F.col("src_file") > names[0]), build))
    assert again.read().where(F.col("src_file") == names[0]).isEmpty()


def test_batches_with_a_folder_for_each_file_are_still_read(spark, folder, tmp_dir):
    cab = tables.cab_rides(spark, folder).select("src_file", "ride_id")
    names = sorted(r[0] for r in cab.select("src_file").distinct().collect())
    old = cab.where(F.col("src_file").isin(names[:3]))
    old.withColumn("stored_file", F.col("src_file")).write.partitionBy("stored_file").parquet(f"{tmp_dir}/store/rows/stored_batch=b1")
    store = stores.FileStore(spark, f"{tmp_dir}/store", cab.schema)
    states = stores.file_states(old)
    store.commit({f: stores.StoredFile(states[f], "b1") for f in names[:3]})
    store.commit(store.add(cab, lambda rows: rows))
    assert {store.files[f].batch for f in names[:3]} == {"b1"}
    assert helpers.spark_rows(store.read()) == helpers.spark_rows(cab)


def test_stored_trips_follow_their_tables(spark, sf001, folder, data_root):
    first = helpers.spark_rows(jobs.trip_store(spark, folder))
    assert first == helpers.spark_rows(jobs.trip_store(spark, folder)) == helpers.spark_rows(jobs.trip_store(spark, sf001))
    ids = lambda df: {r.ride_id for r in df.where("ride_id is not null").select("ride_id").collect()}
    assert ids(jobs.merge_monthly_exports(spark, folder)) == ids(tables.cab_rides(spark, folder))
    small = tables.cab_rides(spark, f"{data_root}/sf0.001")
    small.write.mode("overwrite").parquet(tables.table_path(folder, "cab_rides"))
    for job in (jobs.trip_store, jobs.merge_monthly_exports):
        assert ids(job(spark, folder)) == ids(small)
    text = [f for f in jobs.trip_store(spark, folder).inputFiles() if "_rides.parquet" in f]
    assert not text


def test_releases_equal_reports_over_the_files_so_far(spark, sf001, tmp_dir):
    cab = tables.cab_rides(spark, sf001)
    names = sorted(r[0] for r in cab.select("src_file").distinct().collect())
    order = names[:]
    random.Random(4).shuffle(order)
    arrived, path = f"{tmp_dir}/arrived", f"{tmp_dir}/state"
    for new in (order[:5], order[5:6], order[5:6], order[6:]):
        cab.where(F.col("src_file").isin(new)).coalesce(1).write.mode("append").parquet(arrived)
        got = releases.monthly_releases(spark.read.parquet(arrived), CAB_LAYOUT, path)
    assert helpers.spark_rows(got) == helpers.spark_rows(releases.monthly_releases(spark.read.parquet(arrived), CAB_LAYOUT, path))
    assert {r.release for r in got.select("release").distinct().collect()} == {releases.file_month(n) for n in names}
    for name in (names[0], names[6], names[-1]):
        so_far = versions.latest_versions(cab.where(F.col("src_file") <= name))
        want = reports.cab_city_report(normalize.trips(so_far, None))
        assert helpers.spark_rows(got.where(F.col("release") == releases.file_month(name)).drop("release")) == helpers.spark_rows(want)


def test_corrections_are_taken_off_and_put_back(spark, tmp_dir):
    fields = ("ride_id", "start_time", "duration_s", "distance_mi", "company", "src_file")
    schema = ", ".join(f"{f} string" for f in ("end_time", *fields))
    trip = lambda ride, seconds, month: (None, ride, "2016-01-05 10:00:00", seconds, "1", "7", f"cab/2016-{month}/x.csv")
    deliveries = [[trip("r1", "30", "01"), trip("r2", "30", "01")], [trip("r1", "90", "03")], [trip("r1", "400", "02"), trip("r3", None, "02")]]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        got = releases.monthly_releases(spark.read.parquet(f"{tmp_dir}/in"), CAB_LAYOUT, f"{tmp_dir}/state", days=1)
    found = {(r.release[-2:], r.metric, r.key): r.value for r in got.where("metric in ('duration', 'trips_per_day')").collect()}
    assert found == {("01", "duration", "1"): 2, ("01", "trips_per_day", None): 2,
                     ("02", "duration", "1"): 1, ("02", "duration", "10"): 1, ("02", "trips_per_day", None): 3,
                     ("03", "duration", "1"): 1, ("03", "duration", "5"): 1, ("03", "trips_per_day", None): 3}


def test_every_line_is_stored_once_whatever_its_layout(spark, sf001, tmp_dir):
    other = spark.createDataFrame([("bus/2016/x.csv", 1, "a,b"), ("bus/2016/x.csv", 2, "")], "src_file string, line_no bigint, line string")
    lines = tables.ride_lines(spark, sf001).unionByName(other)
    trips = ingest.ingest_trip_files(spark, lines, tmp_dir)
    kept = ingest.read_quarantine(spark, tmp_dir)
    assert helpers.spark_rows(kept.where("reason = 'unknown'").drop("reason")) == helpers.spark_rows(other)
    key = ["src_file", "line_no"]
    assert helpers.spark_rows(trips.select(key).unionByName(kept.select(key))) == helpers.spark_rows(lines.select(key))
