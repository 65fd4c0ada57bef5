"""Duration and distance brackets.

A bracket scheme is a list of half-open ranges ``[low, high)`` with a label
each, plus a label for values no range covers. ``bracket`` turns a scheme
into one ``CASE WHEN`` expression, so labelling stays a JVM-side projection.
NULL input always gives a NULL label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Range = tuple[float | None, float | None, int]

# Duration brackets in whole seconds: labels are the upper bound in minutes,
# with 100 for an hour or more. Zero and negative durations keep their own
# value (the ``otherwise`` of the scheme).
DURATION_RANGES: list[Range] = [
    (1, 60, 1),
    (60, 300, 5),
    (300, 600, 10),
    (600, 1200, 20),
    (1200, 1800, 30),
    (1800, 3600, 60),
    (3600, None, 100),
]

# Distance brackets in miles, as the fleet reports label them: below 1 is 1,
# [1, 2) is 2, [2, 3) is 3, then [n, n+1) is n for 4 to 9 and [10, 35) is 10.
# No range covers [3, 4), so those trips share the outlier label 9999 with
# 35 miles or more and NaN.
DISTANCE_RANGES: list[Range] = [
    (None, 1, 1),
    (1, 2, 2),
    (2, 3, 3),
    (4, 5, 4),
    (5, 6, 5),
    (6, 7, 6),
    (7, 8, 7),
    (8, 9, 8),
    (9, 10, 9),
    (10, 35, 10),
]
DISTANCE_OUTLIER = 9999

# Contiguous distance brackets labelled by their lower bound: below 1 is 0,
# [n, n+1) is n for 1 to 9, [10, 35) is 10 and the rest (35 or more, NaN) 35.
CONTIGUOUS_DISTANCE_RANGES: list[Range] = [(None, 1, 0)] + [
    (n, n + 1, n) for n in range(1, 10)
] + [(10, 35, 10)]
CONTIGUOUS_OUTLIER = 35

DISTANCE_PRESETS = {
    "project": (DISTANCE_RANGES, DISTANCE_OUTLIER),
    "contiguous": (CONTIGUOUS_DISTANCE_RANGES, CONTIGUOUS_OUTLIER),
}


def bracket(value: Column, ranges: Sequence[Range], otherwise: Column | int) -> Column:
    """Label ``value`` with the range ``[low, high)`` that holds it.

    Ranges must be ascending and must not overlap; ``low`` may be None on the
    first range and ``high`` None on the last. The CASE tests only upper
    bounds in order, with gaps between ranges mapped to ``otherwise``, so
    ``value`` appears about once per range. Values no range holds get
    ``otherwise``; NULL stays NULL. Spark orders NaN above every number, so
    NaN fails every upper-bound test and gets ``otherwise`` unless the last
    range is open above.
    """
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    expr = F.when(value.isNull(), F.lit(None).cast("bigint"))
    prev_high = None
    for low, high, label in ranges:
        if low is not None:
            if prev_high is None or low > prev_high:
                expr = expr.when(value < F.lit(low), other)
            elif low < prev_high:
                raise ValueError("ranges overlap or are not ascending")
        if high is None:
            return expr.otherwise(F.lit(label))
        expr = expr.when(value < F.lit(high), F.lit(label))
        prev_high = high
    return expr.otherwise(other)


def duration_bucket(seconds: Column | str) -> Column:
    """Duration bracket (BIGINT): zero or negative seconds are their own label."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return bracket(s, DURATION_RANGES, s).cast("bigint")


def distance_bucket(miles: Column | str, preset: str = "project") -> Column:
    """Distance bracket (INT) under a preset: ``project`` or ``contiguous``."""
    m = F.col(miles) if isinstance(miles, str) else miles
    ranges, outlier = DISTANCE_PRESETS[preset]
    return bracket(m, ranges, outlier).cast("int")
