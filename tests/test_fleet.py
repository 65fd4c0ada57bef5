"""Companies, vehicles, prices and demand on hand-worked rows, and estimates against exact values."""

from __future__ import annotations

import datetime as dt

import helpers
import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.operators import demand, fleet, metrics, prices, quality, versions
from ridegauge.plans import jobs
from ridegauge.sources import tables

TRIP = ("source string, ride_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_seconds bigint, trip_miles double,"
        " company string, taxi_id string, fare double, total double, pickup_area string, dropoff_area string")
NAMES = [c.split()[0] for c in TRIP.split(",")]


def trips(spark, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], TRIP)


def at(hours):
    return dt.datetime(2016, 3, 1) + dt.timedelta(hours=hours)


def test_change_log_compares_neighbouring_versions(spark):
    rows = [("r1", "1.0", None, "f1"), ("r1", "1.0", None, "f1"), ("r1", "1.00", None, "f2"), ("r1", "1.00", "x", "f3"), ("r1", "1.00", "x", "f4"),
            ("r2", "1", "y", "f1"), ("r2", "1", None, "f3"), ("r3", "1", "y", "f9")]
    log = versions.change_log(spark.createDataFrame(rows, "ride_id string, miles string, payment string, src_file string"))
    assert sorted(tuple(r)[:4] for r in log.collect()) == [
        ("r1", "f2", "f1", ["miles"]), ("r1", "f3", "f2", ["payment"]), ("r2", "f3", "f1", ["payment"])]
    assert log.where("before.payment = 'y' and after.payment is null").count() == 1


def test_corrections_by_delay(spark):
    file = "cab/2016-{:02}/x.csv".format
    rows = [("r1", "2016-01-31 23:45:00", "1", file(1)), ("r1", "2016-01-31 23:45:00", "1", file(1)), ("r1", "2016-02-01 00:00:00", "1", file(2)),
            ("r1", "2016-02-01 00:00:00", "2", file(4)), ("r2", "2016-01-05 10:00:00", "1", file(2)), ("r2", "2016-01-05 10:00:00", "3", file(3)),
            ("r3", "2016-01-05 10:00:00", "1", file(1)), ("r3", "2016-01-05 10:00:00", "1", file(2)), ("r4", "N/A", "1", file(1)), ("r4", None, "1", file(2)),
            ("r5", "2016-03-05 10:00:00", "1", "a.csv"), ("r5", "2016-03-05 10:00:00", "2", "b.csv")]
    log = versions.change_log(spark.createDataFrame(rows, "ride_id string, start_time string, duration_s string, src_file string"))
    assert helpers.spark_rows(quality.late_corrections(log)) == {("2016-01", 1, 1, 0.5): 1, ("2016-01", 2, 1, 1.0): 1, ("2016-02", 2, 1, 1.0): 1}


def test_cabs_gather_where_more_trips_end(spark):
    ride = lambda start, end, hour, until: dict(pickup_area=start, dropoff_area=end, pickup_ts=hour and at(hour), dropoff_ts=until and at(until))
    given = [ride("1", "2", 7.5, 8), ride("1", "2", 7.9, 8.1), ride("2", "1", 32.5, 33), ride("1", None, 23, 23), ride(None, "2", None, 7), ride("3", "3", None, None)]
    assert helpers.spark_rows(demand.area_balance(trips(spark, *given))) == dict.fromkeys(
        [("1", 7, 2, 0, -2), ("1", 9, 0, 1, -1), ("1", 23, 1, 0, -2), ("2", 7, 0, 1, 1), ("2", 8, 1, 2, 2)], 1)


def test_scorecard(spark):
    given = [dict(company="7", taxi_id="t1", trip_seconds=60, trip_miles=1.0, total=5.0), dict(company="7", taxi_id="t1", trip_seconds=0, trip_miles=float("nan")),
             dict(company="7", taxi_id="t2", total=float("inf")), dict(company="n/a", total=9.0), dict(company="07"), dict()]
    got = {r.company: tuple(r)[1:] for r in fleet.company_scorecard(trips(spark, *given)).collect()}
    assert got == {"7": (3, 2, 30.0, 1.0, 120.0, 5.0), "07": (1, 0, None, None, None, None)}


def test_shifts_end_with_a_long_rest(spark):
    ride = lambda taxi, start, end, **more: dict(taxi_id=taxi, pickup_ts=at(start), dropoff_ts=at(end), trip_seconds=10, **more)
    given = [ride("t", 0, 12, total=1.0), ride("t", 1, 2), ride("t", 13, 13, total=2.0), ride("t", 21, 22), ride("t", 21, 21.5), ride("t", 29.9, 30),
             ride("u", 5, 4), ride(None, 5, 6), ride("v", 5, 6), ride("v", 14, 15)]
    got = {(r.taxi_id, r.shift_start): tuple(r)[2:] for r in fleet.vehicle_shifts(trips(spark, *given)).collect()}
    assert got == {("t", at(0)): (at(13), 3, 30, 3.0), ("t", at(21)): (at(30), 3, 30, None),
                   ("v", at(5)): (at(6), 1, 10, None), ("v", at(14)): (at(15), 1, 10, None)}


def test_overlaps_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    # A few vehicles with many trips, some of several days.
    given = [dict(taxi_id=f"t{rng.integers(3)}", ride_id=f"r{i:03}", pickup_ts=at(int(rng.integers(0, 200)) / 4),
                  minutes=int(rng.choice([0, 15, 16, 45, 90, 3000]))) for i in range(150)]
    for g in given:
        g["dropoff_ts"] = g["pickup_ts"] + dt.timedelta(minutes=g["minutes"])
    shared = lambda a, b: (min(a["dropoff_ts"], b["dropoff_ts"]) - max(a["pickup_ts"], b["pickup_ts"])).total_seconds()
    want = {(a["taxi_id"], a["ride_id"], b["ride_id"], shared(a, b)): 1 for i, a in enumerate(given) for b in given[i + 1:]
            if a["taxi_id"] == b["taxi_id"] and shared(a, b) > 900}
    assert len(want) > 100 and helpers.spark_rows(fleet.double_booked_vehicles(trips(spark, *given))) == want


def test_tariff_is_recovered_unless_trips_are_alike(spark):
    fare = lambda miles, seconds: 3 + 2 * miles + 0.25 * seconds / 60
    some = [(1, m, s, fare(m, s)) for m in (1.0, 2.0, 7.5) for s in (60, 600, 1500)] + [(1, 0.0, 60, 99.0), (1, 1.0, 0, 99.0), (1, 1.0, 60, float("nan"))]
    alike = [(2, m, int(60 * m), 2 * m) for m in (1.0, 2.0, 3.0, 4.0)] + [(3, 1.0, 60, 9.0), (3, 2.0, 90, 9.0)]
    rows = [dict(source="a", pickup_ts=dt.datetime(2016, month, 5), trip_miles=m, trip_seconds=s, fare=f) for month, m, s, f in some + alike]
    got = {r.month: tuple(r)[2:] for r in prices.tariff_by_month(trips(spark, *rows)).collect()}
    assert got[1] == (pytest.approx(3), pytest.approx(2), pytest.approx(0.25), 9)
    assert got[2] == (None, None, None, 4) and got[3] == (None, None, None, 2)


def test_tariff_equals_least_squares(spark, sf001):
    trips_ = jobs._trips(spark, sf001, "elapsed", ("fare",)).where("month(pickup_ts) = 4 and source = 'b'").select("trip_miles", "trip_seconds", "fare").toPandas().dropna()
    good = trips_[np.isfinite(trips_).all(axis=1) & (trips_["trip_miles"] > 0) & (trips_["trip_seconds"] > 0)]
    x = np.column_stack([np.ones(len(good)), good["trip_miles"], good["trip_seconds"] / 60])
    want = np.linalg.lstsq(x, good["fare"], rcond=None)[0]
    row = jobs.tariff_by_month(spark, sf001).where("month = 4 and source = 'b'").first()
    assert row.n == len(good) and np.allclose([row.base_fare, row.per_mile, row.per_minute], want, rtol=1e-6)


@pytest.mark.parametrize("kind", ["skewed", "tied", "few"])
def test_quantiles_keep_their_rank(spark, kind):
    rng = np.random.default_rng(1)
    values = {"skewed": np.exp(rng.normal(6, 3, 40_000)).astype(int), "tied": rng.choice([0, 60, 60, 900], 40_000), "few": np.array([5, 7])}[kind]
    rows = spark.createDataFrame([(int(v),) for v in values] + [(None,), (-5,)], "trip_seconds bigint").repartition(7)
    row = metrics.duration_quantiles(rows.withColumn("source", F.lit("a")), ("a", "b")).where("source = 'a'").first()
    assert row.n == len(values)
    for p, got in ((0.5, row.median_seconds), (0.9, row.p90_seconds)):
        assert got in values and (values < got).mean() <= p + 0.01 and (values <= got).mean() >= p - 0.01


def test_quantiles_of_nothing_are_null(spark):
    none = spark.createDataFrame([], "source string, trip_seconds bigint")
    assert helpers.spark_rows(metrics.duration_quantiles(none, ("a",))) == {("a", None, None, 0): 1}


def test_forecast_beats_last_week_and_the_mean(spark, data_root):
    found = jobs.forecast_area_demand(spark, f"{data_root}/sf0.1").toPandas()
    current = versions.latest_versions(tables.cab_rides(spark, f"{data_root}/sf0.1").select("ride_id", "src_file", "start_time", "pickup_area"))
    hours = current.selectExpr("pickup_area", "date_trunc('hour', try_cast(start_time as timestamp_ntz)) as hour").where("pickup_area is not null and hour is not null")
    counts = hours.groupBy("pickup_area", "hour").count().toPandas().set_index(["pickup_area", "hour"])["count"]
    start = np.datetime64("2016-12-01")
    ago = found["hour_start"] - ((found["hour_start"] - start) // np.timedelta64(7, "D") + 1) * np.timedelta64(7, "D")
    at_hour = lambda times: counts.reindex(list(zip(found["pickup_area"], times))).fillna(0).to_numpy()
    trips_, predicted = found["trips"].to_numpy(), found["predicted"].to_numpy()
    assert (trips_ == at_hour(found["hour_start"])).all() and len(found) == found["pickup_area"].nunique() * 744
    month = counts[(counts.index.get_level_values(1) >= start - np.timedelta64(28, "D")) & (counts.index.get_level_values(1) < start)]
    mean = found["pickup_area"].map(month.groupby(level=0).sum() / 672).fillna(0).to_numpy()
    error = lambda forecast: ((trips_ - forecast) ** 2).sum()
    assert np.isfinite(predicted).all() and predicted.min() >= 0 and abs(predicted.sum() / trips_.sum() - 1) < 0.3
    assert error(predicted) <= 0.9 * error(at_hour(ago)) and error(predicted) < error(mean)


def test_fleet_estimates_of_every_period(spark, sf001):
    cab = tables.cab_rides(spark, sf001).selectExpr("substring(src_file, 5, 7) as month", "company", "taxi_id").toPandas()
    months = sorted(cab["month"].unique())
    got = {(r.from_month, r.to_month): r for r in jobs.fleet_over_periods(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), r in got.items():
        held = cab[(cab["month"] >= a) & (cab["month"] <= b)]
        assert abs(r.companies - held["company"].nunique()) <= 0.05 * held["company"].nunique()
        assert abs(r.vehicles - held["taxi_id"].nunique()) <= 0.05 * held["taxi_id"].nunique()


def test_fleet_estimates_of_large_fleets(spark):
    rows = spark.range(90_000).selectExpr("concat('cab/2016-0', 1 + id % 3, '/x.csv') as src_file", "string(null) as company", "sha1(string(id % 50000)) as taxi_id")
    got = {(r.from_month[-1], r.to_month[-1]): r for r in fleet.fleet_over_periods(fleet.fleet_summaries(rows)).collect()}
    assert len(got) == 6 and all(r.companies == 0 for r in got.values())
    assert abs(got["1", "3"].vehicles - 50_000) < 2_500 and abs(got["2", "2"].vehicles - 30_000) < 1_500


def test_flows_and_prices_on_odd_rows(spark):
    rows = [dict(source="a", pickup_area="8", dropoff_area="32", trip_miles=2.0, fare=5.0, trip_seconds=0), dict(source="a", pickup_area="8", dropoff_area="32"),
            dict(source="a", pickup_area="08", dropoff_area="8", trip_miles=float("inf"), fare=1.0), dict(source="a", pickup_area="8", trip_miles=-1.0, fare=1.0),
            dict(source="a", trip_miles=2.5, fare=0.0)]
    table = trips(spark, *rows)
    assert helpers.spark_rows(demand.area_flows(table)) == {("8", "32", 2, 0.0, 2.0): 1, ("08", "8", 1, None, None): 1}
    assert helpers.spark_rows(prices.fare_per_mile(table)) == {("a", 3, 1.25, 2): 1}
