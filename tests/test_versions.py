"""Later file wins, in any order of applying files, and re-applying changes nothing."""

from __future__ import annotations

import os
import random

import helpers
from ridegauge import stores
from ridegauge.operators import versions
from ridegauge.sources import tables


def test_upsert_order_does_not_matter(spark, sf001, tmp_dir):
    cab = tables.cab_rides(spark, sf001)
    files = sorted(r[0] for r in cab.select("src_file").distinct().collect())
    order = files[:]
    random.Random(3).shuffle(order)
    order.append(order[0])  # one file applied twice
    store = os.path.join(tmp_dir, "merged")
    for name in order[:3] + order[-1:]:
        versions.apply_exports(cab.where(cab.src_file == name), store)
    merged = versions.apply_exports(cab.where(cab.src_file.isin(order[3:-1])), store)
    want = versions.latest_versions(cab)
    assert merged.columns == cab.columns
    assert helpers.spark_rows(merged) == helpers.spark_rows(want)
    assert merged.count() == cab.select("ride_id").distinct().count()


def test_same_file_repeats_collapse(spark):
    rows = [("r1", "x", "cab/2016-01/a.csv"), ("r1", "x", "cab/2016-01/a.csv"),
            ("r1", "y", "cab/2016-02/a.csv"), ("r2", None, "cab/2016-01/a.csv")]
    df = spark.createDataFrame(rows, "ride_id string, start_time string, src_file string")
    got = sorted(tuple(r) for r in versions.latest_versions(df).collect())
    assert got == [("r1", "y", "cab/2016-02/a.csv"), ("r2", None, "cab/2016-01/a.csv")]


def test_exports_are_stored_as_they_come(spark, tmp_dir):
    rows = [(f"r{i * 7 % 50}", str(i), f"cab/2016-0{i % 3 + 1}/a.csv") for i in range(200)]
    rows += rows[:20]
    spark.createDataFrame(rows, "ride_id string, start_time string, src_file string").coalesce(1).write.parquet(f"{tmp_dir}/in")
    exports = spark.read.parquet(f"{tmp_dir}/in")
    merged = versions.apply_exports(exports, f"{tmp_dir}/store")
    stored = stores.FileStore(spark, f"{tmp_dir}/store", exports.schema).read()
    assert [tuple(r) for r in stored.collect()] == rows, "rows were shuffled or sorted on their way into the table"
    assert helpers.spark_rows(merged) == helpers.spark_rows(versions.latest_versions(exports))


def test_rides_with_many_rows_merge_like_others(spark):
    rows = [("cab/2016-01/a.csv", "r1", "x")] * 9 + [("cab/2016-02/a.csv", "r1", None), ("cab/2016-01/a.csv", "r2", "y"),
            ("cab/2016-03/a.csv", "r2", "z"), ("cab/2016-01/a.csv", None, "n"), ("cab/2016-02/a.csv", None, "m")]
    df = spark.createDataFrame(rows, "src_file string, ride_id string, start_time string")
    for many in (1, 2, 5, 100):
        got = versions.merged_once(df, many=many)
        assert got.columns == df.columns
        assert helpers.spark_rows(got) == {("cab/2016-02/a.csv", "r1", None): 1, ("cab/2016-03/a.csv", "r2", "z"): 1,
                                           ("cab/2016-02/a.csv", None, "m"): 1}


def test_only_repeated_rides_are_merged(spark, monkeypatch):
    rows = [(f"r{i}", "f1", str(i)) for i in range(200)] + [("r1", "f1", "1"), ("r2", "f3", None), ("r2", "f2", "x"), (None, "f1", "a"), (None, "f2", "b"), ("", "f1", None)]
    records = spark.createDataFrame(rows, "ride_id string, src_file string, company string").repartition(3)
    expected = helpers.spark_rows(versions.latest_versions(records))
    merged, merge = [], versions.latest_versions
    monkeypatch.setattr(versions, "latest_versions", lambda part, *names: merged.append(part.count()) or merge(part, *names))
    found = versions.latest_of_repeated(records)
    assert found.columns == records.columns and helpers.spark_rows(found) == expected
    assert merged == [7]
    assert versions.latest_of_repeated(records.limit(0)).count() == 0
