"""Metrics without an exact SQL statement, checked against exact versions."""

from __future__ import annotations

import os

import pytest

from ridegauge.operators import metrics
from ridegauge.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_company_estimates_are_within_five_percent(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    exact = jobs.company_count(spark, sf_dir).first()
    est = jobs.approx_distinct_companies(spark, sf_dir).first()
    for exact_value, estimate in ((exact.all_values, est.all_values_estimate),
                                  (exact.digit_codes, est.digit_codes_estimate)):
        if exact_value == 0:
            assert estimate == 0
        else:
            assert abs(estimate - exact_value) <= 0.05 * exact_value


def test_distinct_company_estimates_on_many_values(spark):
    # Made-up company codes, many more than a real fleet list, so the sketch
    # has to estimate rather than count a handful of values.
    rows = [(str(i),) for i in range(20000)] + [(f"x{i}",) for i in range(5000)] + [(None,)]
    cab = spark.createDataFrame(rows, "company string")

    est = metrics.approx_distinct_companies(cab).first()
    assert abs(est.all_values_estimate - 25000) <= 0.05 * 25000
    assert abs(est.digit_codes_estimate - 20000) <= 0.05 * 20000
