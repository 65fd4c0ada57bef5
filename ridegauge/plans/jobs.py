"""Runnable jobs: each reads the stored trip tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds
``cab_rides``, ``green_rides`` and ``ride_lines`` as Parquet, and returns a
lazy DataFrame; nothing is collected. Jobs that write keep their output
under the cluster's shared folder (``ridegauge.storage``).

Source ``a`` is the monthly-file layout (``cab_rides``), source ``b`` the
yearly-file layout (``green_rides``); layout-B trip seconds are the
date-blind clock difference unless a job says elapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import storage, stores
from ridegauge.functions import parsing
from ridegauge.operators import demand, fleet, metrics, normalize, prices, quality, rankings, shares, versions
from ridegauge.plans import ingest, releases, reports
from ridegauge.sources import raw_lines, tables
from ridegauge.sources.layouts import CAB_LAYOUT, GREEN_LAYOUT, MONEY, PLACES
from ridegauge.streaming import counts as stream_counts
from ridegauge.streaming import ingest as stream_ingest


def _cab(spark, folder):
    return tables.cab_rides(spark, folder)


def _green(spark, folder):
    return tables.green_rides(spark, folder)


def _trips(spark, folder, green_duration="clock", details=()):
    return normalize.trips(_cab(spark, folder), _green(spark, folder), green_duration, details)


def _cab_trips(spark, folder, details=()):
    return normalize.trips(_cab(spark, folder), None, details=details)


def _green_trips(spark, folder, duration="clock"):
    return normalize.trips(None, _green(spark, folder), duration)


def _lines(spark, folder):
    return tables.ride_lines(spark, folder)


# Typing and per-row views -------------------------------------------------

def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both layouts as one typed trip table; a bad field is NULL, the row stays."""
    return normalize.union_sources(_cab(spark, folder), _green(spark, folder)).select(
        "source", "ride_id", "src_file", "pickup_ts", "dropoff_ts", "trip_seconds",
        "trip_miles", "company")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off text of both layouts beside their zone-less timestamps."""
    return normalize.parse_timestamps(_cab(spark, folder), _green(spark, folder))


def parse_trip_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Distance text of both layouts beside its DOUBLE value."""
    return normalize.parse_trip_miles(_cab(spark, folder), _green(spark, folder))


def parse_trip_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A recorded duration text beside its BIGINT value."""
    return normalize.parse_trip_seconds(_cab(spark, folder))


def derive_duration_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B trip seconds as time-of-day difference, dates ignored."""
    return normalize.derive_duration(_green(spark, folder), "clock")


def derive_duration_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B trip seconds as full elapsed time."""
    return normalize.derive_duration(_green(spark, folder), "elapsed")


def pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour 0-23 of every record, both layouts."""
    return normalize.pickup_hour(_cab(spark, folder), _green(spark, folder))


def pickup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup month 1-12 of every record, both layouts, years pooled."""
    return normalize.pickup_month(_cab(spark, folder), _green(spark, folder))


def pickup_month_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup month, day and ``M-d`` label of every record, both layouts."""
    return normalize.pickup_month_day(_cab(spark, folder), _green(spark, folder))


def duration_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Duration bracket of every record, both layouts."""
    return normalize.duration_bucket(_cab(spark, folder), _green(spark, folder))


def distance_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Distance bracket of every record, both layouts."""
    return normalize.distance_bucket(_cab(spark, folder), _green(spark, folder))


def clock12_to_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour from the 12-hour time of layout-B pickup text, date unchecked."""
    return normalize.clock12_to_hour(_green(spark, folder))


def clock12_to_clock24(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B pickup time of day as ``HH:mm:ss``."""
    return normalize.clock12_to_clock24(_green(spark, folder))


def datetime12_to_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of the fully valid layout-B pickup timestamp."""
    return normalize.datetime12_to_hour(_green(spark, folder))


def date_text_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Unvalidated hour, month and day text cut from layout-A start text."""
    return normalize.date_text_parts(_cab(spark, folder))


def numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct company values through a number and back."""
    return normalize.numeric_cast(_cab(spark, folder))


# Frequency tables and means -------------------------------------------------

def trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per source."""
    return metrics.trip_count(_trips(spark, folder), sources=metrics.SOURCES)


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and duration bracket."""
    return metrics.duration_histogram(_trips(spark, folder))


def duration_histogram_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B trips per duration bracket with full elapsed time."""
    return metrics.duration_histogram(_green_trips(spark, folder, "elapsed")).drop("source")


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and distance bracket (3-4 miles share label 9999)."""
    return metrics.distance_histogram(_trips(spark, folder))


def distance_histogram_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and contiguous distance bracket."""
    return metrics.distance_histogram(_trips(spark, folder), preset="contiguous")


def trips_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips per digit company code."""
    return metrics.trips_by_company(_cab_trips(spark, folder))


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and pickup hour."""
    return metrics.trips_by_hour(_trips(spark, folder))


def trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and pickup month."""
    return metrics.trips_by_month(_trips(spark, folder))


def trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and calendar day."""
    return metrics.trips_by_day(_trips(spark, folder))


def company_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips per digit company code and pickup month."""
    return metrics.company_monthly_counts(_cab_trips(spark, folder))


def company_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips per digit company code and pickup hour: each company's day curve."""
    return metrics.company_hourly_counts(_cab_trips(spark, folder))


def trips_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per source and pickup day of the week (1 Monday to 7 Sunday)."""
    return metrics.trips_by_weekday(_trips(spark, folder))


def histogram_total(spark: SparkSession, folder: str) -> DataFrame:
    """Trips counted by each source's duration and distance histograms."""
    return metrics.histogram_total(_trips(spark, folder))


def distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL layout-A company values, junk included."""
    return metrics.distinct_companies(_cab(spark, folder))


def company_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct layout-A company values, all and digit codes only."""
    return metrics.company_count(_cab(spark, folder))


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the distinct company counts."""
    return metrics.approx_distinct_companies(_cab(spark, folder))


def non_empty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with a company and rows with a pickup time, per source."""
    return metrics.non_empty_counts(_trips(spark, folder), sources=metrics.SOURCES)


def avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration of durations >= 0 per source."""
    return metrics.avg_duration(_trips(spark, folder), sources=metrics.SOURCES)


def avg_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean finite distance per source."""
    return metrics.avg_distance(_trips(spark, folder), sources=metrics.SOURCES)


def avg_distance_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Distance sum over all records per source."""
    return metrics.avg_distance_per_record(_trips(spark, folder), sources=metrics.SOURCES)


def avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance * 3600 / mean duration per source."""
    return metrics.avg_speed(_trips(spark, folder), sources=metrics.SOURCES)


def avg_trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records over 366 days per source, floor and exact."""
    return metrics.avg_trips_per_day(_trips(spark, folder), sources=metrics.SOURCES)


def trip_averages(spark: SparkSession, folder: str) -> DataFrame:
    """All per-source means in one summary row each."""
    return metrics.trip_averages(_trips(spark, folder), sources=metrics.SOURCES)


def distance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean finite distance per source and pickup hour."""
    return metrics.distance_by_hour(_trips(spark, folder))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of trip seconds per source, each within 1% in rank."""
    return metrics.duration_quantiles(_trips(spark, folder), metrics.SOURCES)


def fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per mile per source and distance bracket."""
    return prices.fare_per_mile(_trips(spark, folder, details=("fare",)))


def tariff_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Base fare and prices per mile and minute of each source and month."""
    return prices.tariff_by_month(_trips(spark, folder, "elapsed", ("fare",)))


def area_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips between each two areas."""
    return demand.area_flows(_cab_trips(spark, folder, PLACES))


# Rankings, thresholds, shares, comparisons -----------------------------------

def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 days with the most trips per source."""
    return rankings.busiest_days(_trips(spark, folder), 5)


def quietest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 days with the fewest trips per source."""
    return rankings.quietest_days(_trips(spark, folder), 5)


def sort_by_numeric_key(spark: SparkSession, folder: str) -> DataFrame:
    """Company volumes numbered in integer order of the code."""
    return rankings.sort_by_numeric_key(metrics.trips_by_company(_cab_trips(spark, folder)))


def companies_above(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with more than 50,000 trips."""
    return rankings.companies_above(metrics.trips_by_company(_cab_trips(spark, folder)), 50000)


def companies_below(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with fewer than 50,000 trips."""
    return rankings.companies_below(metrics.trips_by_company(_cab_trips(spark, folder)), 50000)


def preview_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 smallest ride ids with their latest start text."""
    return rankings.preview_trips(_cab(spark, folder), 10)


def duration_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each source's trips per duration bracket."""
    return shares.share_of_total(metrics.duration_histogram(_trips(spark, folder)))


def distance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each source's trips per distance bracket."""
    return shares.share_of_total(metrics.distance_histogram(_trips(spark, folder)))


def hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each source's trips per pickup hour."""
    return shares.share_of_total(metrics.trips_by_hour(_trips(spark, folder)))


def monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each source's trips per pickup month."""
    return shares.share_of_total(metrics.trips_by_month(_trips(spark, folder)))


def company_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of digit-coded layout-A trips per company."""
    counts = metrics.trips_by_company(_cab_trips(spark, folder))
    return shares.share_of_total(counts, by=()).select("company", "trips", "pct")


def compare_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per month, one column per source."""
    return shares.compare_counts(metrics.trips_by_month(_trips(spark, folder)), "month")


def compare_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour labelled 1-24, one column per source."""
    counts = metrics.trips_by_hour(_trips(spark, folder))
    labelled = counts.select("source", shares.hour_label("hour").alias("hour_label"), "trips")
    return shares.compare_counts(labelled, "hour_label")


def compare_duration_share(spark: SparkSession, folder: str) -> DataFrame:
    """Duration bracket shares without bracket 0, one column per source."""
    return shares.compare_shares(metrics.duration_histogram(_trips(spark, folder)), exclude=[0])


def compare_distance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distance bracket shares without bracket 9999, one column per source."""
    return shares.compare_shares(metrics.distance_histogram(_trips(spark, folder)), exclude=[9999])


# Data quality and versions ---------------------------------------------------

def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, invalid and valid counts per source and field."""
    return quality.data_quality_profile(_cab(spark, folder), _green(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A records filed in a later month than their pickup."""
    return quality.late_rows(_cab(spark, folder))


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct layout-B records over all columns."""
    return quality.dedupe_exact_rows(_green(spark, folder))


def clock_mode_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B trips whose clock duration differs from elapsed time."""
    return quality.clock_mode_losses(_green(spark, folder))


def merge_monthly_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every layout-A ride, from a stored table that each monthly file is upserted into."""
    store = storage.job_dir(spark, "merge_monthly_exports", tables.table_path(folder, tables.CAB_TABLE))
    return versions.apply_exports(_cab(spark, folder), store, whole=True)


def export_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each later monthly file corrected in rides already delivered."""
    log = versions.change_log(_cab(spark, folder))
    change = lambda rule, field: rule(f"after.{field}") - rule(f"before.{field}")
    return log.select(
        "ride_id", "src_file", "previous_file", "changed_fields",
        change(parsing.parse_seconds, CAB_LAYOUT.duration_field).alias("seconds_change"),
        change(lambda c: metrics.finite(parsing.parse_miles(c)), CAB_LAYOUT.distance_field).alias("miles_change"))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """How many months after the trips their corrections arrive, per pickup month."""
    return quality.late_corrections(versions.change_log(_cab(spark, folder)))


# Stored trips and fleets ---------------------------------------------------------

def trip_store(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips of both layouts from a stored table; only text of new or changed files is parsed."""
    parts = []
    for layout, table in ((CAB_LAYOUT, tables.CAB_TABLE), (GREEN_LAYOUT, tables.GREEN_TABLE)):
        store = storage.job_dir(spark, "trip_store", tables.table_path(folder, table))
        parts.append(stores.refreshed(tables.read_table(spark, folder, table), store,
                                      lambda rows, layout=layout: layout.typed(rows, details=MONEY + PLACES)))
    return parts[0].unionByName(parts[1]).select(
        "source", "src_file", "ride_id", "pickup_ts", "dropoff_ts", "trip_seconds", "trip_miles", *MONEY,
        "company", *PLACES)


def _current_trips(spark, folder, *columns, merge=versions.latest_versions):
    """The latest version of every layout-A ride; Spark doesn't leave unread columns out of a version."""
    trips = _cab_trips(spark, folder, MONEY + PLACES).select("ride_id", "src_file", *columns)
    return merge(trips)


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, vehicles, trip length, speed and revenue per company, each ride counted once."""
    return fleet.company_scorecard(_current_trips(spark, folder, "company", "taxi_id", "trip_seconds", "trip_miles", "total"))


def vehicle_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Working shifts of every layout-A vehicle, at least 8 hours apart."""
    return fleet.vehicle_shifts(_current_trips(spark, folder, "taxi_id", "pickup_ts", "dropoff_ts", "trip_seconds", "total",
                                               merge=versions.latest_of_repeated))


def double_booked_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rides that one vehicle can't both have driven."""
    return fleet.double_booked_vehicles(_current_trips(spark, folder, "taxi_id", "pickup_ts", "dropoff_ts"))


def area_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A cabs that gather in or leave each area over the day, each ride counted once."""
    return demand.area_balance(_current_trips(spark, folder, "pickup_area", "dropoff_area", "pickup_ts", "dropoff_ts"))


def forecast_area_demand(spark: SparkSession, folder: str) -> DataFrame:
    """December's pickups by area and hour beside their forecast from earlier months."""
    return demand.forecast_area_demand(_current_trips(spark, folder, "pickup_area", "pickup_ts"))


def fleet_over_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Companies and vehicles active in every run of file months, from a stored summary of each file."""
    store = storage.job_dir(spark, "fleet_over_periods", tables.table_path(folder, tables.CAB_TABLE))
    return fleet.fleet_over_periods(stores.refreshed(_cab(spark, folder), store, fleet.fleet_summaries))


# Raw lines --------------------------------------------------------------------

def decode_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded fields of every non-empty, well-formed raw line."""
    return raw_lines.decode_csv_lines(_lines(spark, folder))


def header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every header line of the raw files."""
    return raw_lines.header_lines(_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, header and malformed raw lines with their reason."""
    return raw_lines.rejected_lines(_lines(spark, folder))


def scan_cab_files(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A records decoded from raw lines."""
    return raw_lines.scan_cab_files(_lines(spark, folder))


def scan_green_files(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B records decoded from raw lines."""
    return raw_lines.scan_green_files(_lines(spark, folder))


def ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips and quarantine from raw lines, stored and read back."""
    out = storage.job_dir(spark, "ingest_trip_files", tables.table_path(folder, tables.LINES_TABLE))
    return ingest.ingest_trip_files(spark, _lines(spark, folder), out)


def load_city_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips of raw lines from a layout description (here the monthly layout)."""
    return ingest.load_city_layout(_lines(spark, folder), CAB_LAYOUT)


# Reports --------------------------------------------------------------------------

def cab_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly-files job's eight results as one labelled table."""
    return reports.cab_city_report(_cab_trips(spark, folder))


def green_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly-file job's eight results as one labelled table."""
    return reports.green_city_report(_green_trips(spark, folder))


def city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both city reports with a source column, from one scan of both layouts."""
    return reports.city_report(_trips(spark, folder))


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six comparison charts as one labelled table."""
    return reports.comparison_report(_trips(spark, folder))


def merged_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly-files report over current ride versions only."""
    # Spark doesn't leave unread columns out of a version, so only those that the report needs go in.
    used = _cab(spark, folder).select("ride_id", "start_time", "end_time", "duration_s", "distance_mi", "company", "src_file")
    merged = versions.latest_versions(used)
    return reports.cab_city_report(normalize.trips(merged, None))


def monthly_report_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The layout-A report as of each monthly delivery, kept current from new files alone."""
    store = storage.job_dir(spark, "monthly_report_releases", tables.table_path(folder, tables.CAB_TABLE))
    return releases.monthly_releases(_cab(spark, folder), CAB_LAYOUT, store)


def write_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both city reports stored as Parquet and read back."""
    out = storage.job_dir(spark, "write_city_report",
                          tables.table_path(folder, tables.CAB_TABLE),
                          tables.table_path(folder, tables.GREEN_TABLE))
    return ingest.write_report(spark, city_report(spark, folder), f"{out}/city_report")


# Streams -------------------------------------------------------------------------------
# Each stream reads the files of a stored table as they are added to it. Progress
# and results live in a folder named from the table's path and oldest file: a job
# run again resumes from there, and a table that was replaced is read anew.

def _stream(spark: SparkSession, job: str, folder: str, table: str) -> tuple[str, str]:
    """What the stream watches, and its folder for progress and results."""
    path = tables.table_path(folder, table)
    return stream_counts.watched(path), storage.job_dir(spark, job, path, stream_counts.oldest_file(spark, path))


def stream_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips per hour, maintained by a stream over the record files."""
    watched, out = _stream(spark, "stream_trips_by_hour", folder, tables.CAB_TABLE)
    return stream_counts.trips_by_hour(spark, watched, out)


def stream_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B trips per duration bracket, maintained by a stream."""
    watched, out = _stream(spark, "stream_duration_histogram", folder, tables.GREEN_TABLE)
    return stream_counts.duration_histogram(spark, watched, out)


def stream_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A trips per digit company code, maintained by a stream."""
    watched, out = _stream(spark, "stream_company_counts", folder, tables.CAB_TABLE)
    return stream_counts.company_counts(spark, watched, out)


def incremental_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """The layout-A report kept current as record files arrive."""
    watched, out = _stream(spark, "incremental_city_report", folder, tables.CAB_TABLE)
    return stream_counts.city_report(spark, watched, out)


def stream_ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-line files ingested as they land into the typed table and quarantine."""
    watched, out = _stream(spark, "stream_ingest_trip_files", folder, tables.LINES_TABLE)
    return stream_ingest.ingest_trip_files(spark, watched, out)
