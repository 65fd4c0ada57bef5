"""Streams over files landed in steps, stopped and restarted, equal batch results."""

from __future__ import annotations

import os

import helpers
from ridegauge.operators import metrics, normalize
from ridegauge.plans import ingest as batch_ingest
from ridegauge.plans import jobs, reports
from ridegauge.sources import raw_lines, tables
from ridegauge.streaming import counts, ingest


def land(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files into ``folder``, one file per call."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        staging = os.path.join(folder + "_staging", f"part{i}")
        piece.coalesce(1).write.parquet(staging)
        paths.append(staging)
    return paths


def publish(staging, landing, i):
    """Move one staged file into the landing folder whole."""
    os.makedirs(landing, exist_ok=True)
    name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staging, name), os.path.join(landing, f"file{i}.parquet"))


def test_hourly_counts_survive_restart(spark, sf001, tmp_dir):
    cab = tables.cab_rides(spark, sf001)
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    staged = land(cab, landing, 3)
    publish(staged[0], landing, 0)
    publish(staged[1], landing, 1)
    counts.trips_by_hour(spark, landing, out, max_files_per_trigger=1)
    publish(staged[2], landing, 2)
    got = counts.trips_by_hour(spark, landing, out, max_files_per_trigger=1)
    again = counts.trips_by_hour(spark, landing, out)
    want = metrics.trips_by_hour(normalize.trips(cab, None)).drop("source")
    assert helpers.spark_rows(got) == helpers.spark_rows(want)
    assert helpers.spark_rows(again) == helpers.spark_rows(want)


def test_company_and_duration_streams(spark, sf001, tmp_dir):
    cab, green = tables.cab_rides(spark, sf001), tables.green_rides(spark, sf001)
    cab_landing, green_landing = os.path.join(tmp_dir, "cab"), os.path.join(tmp_dir, "green")
    for i, path in enumerate(land(cab, cab_landing, 2)):
        publish(path, cab_landing, i)
    for i, path in enumerate(land(green, green_landing, 2)):
        publish(path, green_landing, i)
    got = counts.company_counts(spark, cab_landing, os.path.join(tmp_dir, "o1"), max_files_per_trigger=1)
    assert helpers.spark_rows(got) == helpers.spark_rows(metrics.trips_by_company(normalize.trips(cab, None)))
    got = counts.duration_histogram(spark, green_landing, os.path.join(tmp_dir, "o2"))
    want = metrics.duration_histogram(normalize.trips(None, green)).drop("source")
    assert helpers.spark_rows(got) == helpers.spark_rows(want)


def test_incremental_report_is_current_after_each_file(spark, sf001, tmp_dir):
    cab = tables.cab_rides(spark, sf001)
    files = [r[0] for r in cab.select("src_file").distinct().collect()]
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    arrived = []
    for i, name in enumerate(sorted(files, reverse=True)):
        part = cab.where(cab.src_file == name)
        staging = os.path.join(tmp_dir, "staging", str(i))
        part.coalesce(1).write.parquet(staging)
        publish(staging, landing, i)
        arrived.append(name)
        got = counts.city_report(spark, landing, out)
        if i in (0, len(files) - 1):
            so_far = cab.where(cab.src_file.isin(arrived))
            want = reports.cab_city_report(normalize.trips(so_far, None))
            assert helpers.spark_rows(got) == helpers.spark_rows(want)


def test_streaming_ingest_exactly_once(spark, sf001, tmp_dir):
    lines = tables.ride_lines(spark, sf001)
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    staged = land(lines, landing, 3)
    publish(staged[0], landing, 0)
    ingest.ingest_trip_files(spark, landing, out)
    publish(staged[1], landing, 1)
    publish(staged[2], landing, 2)
    ingest.ingest_trip_files(spark, landing, out, max_files_per_trigger=1)
    got = ingest.ingest_trip_files(spark, landing, out)
    assert helpers.spark_rows(got) == helpers.spark_rows(raw_lines.typed_records(lines))
    quarantine = batch_ingest.read_quarantine(spark, out)
    assert helpers.spark_rows(quarantine) == helpers.spark_rows(raw_lines.rejected_lines(lines))


def test_stream_jobs_on_odd_rows_equal_batch_and_rerun(spark, data_root):
    # Tables with NULLs in every column, repeated rows and repeated keys.
    odd = os.path.join(data_root, "odd")
    pairs = [
        (jobs.stream_trips_by_hour,
         lambda: jobs.trips_by_hour(spark, odd).where("source = 'a'").drop("source")),
        (jobs.stream_duration_histogram,
         lambda: jobs.duration_histogram(spark, odd).where("source = 'b'").drop("source")),
        (jobs.stream_company_counts, lambda: jobs.trips_by_company(spark, odd)),
        (jobs.incremental_city_report, lambda: jobs.cab_city_report(spark, odd)),
        (jobs.stream_ingest_trip_files, lambda: jobs.ingest_trip_files(spark, odd)),
    ]
    for stream_job, batch in pairs:
        want = helpers.spark_rows(batch())
        assert helpers.spark_rows(stream_job(spark, odd)) == want, stream_job.__name__
        assert helpers.spark_rows(stream_job(spark, odd)) == want, stream_job.__name__
