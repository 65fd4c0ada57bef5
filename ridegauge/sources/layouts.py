"""Layout descriptions: how one city's CSV export maps onto the trip table.

A layout names the fields of an export in file order and says which of them
hold the pickup and drop-off time, the recorded duration, the distance and
the company, how times are written, and how trip seconds are obtained.
Adding a city is writing one ``Layout``; no reader or metric changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridegauge.functions import parsing

# Field names of the monthly-file export (layout A), in file order.
CAB_FIELDS = [
    "ride_id", "start_time", "end_time", "duration_s", "distance_mi",
    "pickup_tract", "dropoff_tract", "pickup_area", "dropoff_area",
    "fare", "tips", "tolls", "extras", "total", "payment", "company",
    "pickup_location", "taxi_id",
]

# Field names of the yearly-file export (layout B), in file order.
GREEN_FIELDS = [
    "vendor", "pickup_time", "dropoff_time", "store_flag", "rate_code",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "passengers",
    "distance_mi", "fare", "tip", "total", "payment_code", "trip_type",
]

DURATION_MODES = ("recorded", "clock", "elapsed")

# Columns of the typed trip table, in order.
TYPED_COLUMNS = ("source", "ride_id", "src_file", "pickup_ts", "dropoff_ts",
                 "trip_seconds", "trip_miles", "company")

# Further trip columns, typed on request: money as DOUBLE, the others as written.
MONEY = ("fare", "tip", "total")
PLACES = ("taxi_id", "pickup_area", "dropoff_area")


@dataclass(frozen=True)
class Layout:
    """Where a city's export keeps each trip attribute.

    ``fields`` are the export's field names in file order. ``duration`` is
    ``recorded`` (read ``duration_field`` as unsigned seconds), ``clock``
    (drop-off time of day minus pickup time of day, dates ignored) or
    ``elapsed`` (full seconds between the two timestamps). ``time_form`` is a
    key of ``parsing.TIMESTAMP_PARSERS`` or a pattern such as ``dd.MM.yyyy HH:mm:ss``.
    ``path_prefix`` picks the layout's files out of a mixed folder of raw lines.
    ``details`` pairs further trip columns (``MONEY`` and ``PLACES``) with the
    fields that hold them. ``separator`` stands between the fields of a line.
    """

    source: str
    fields: tuple[str, ...]
    pickup_field: str
    dropoff_field: str | None
    distance_field: str
    time_form: str
    duration: str
    duration_field: str | None = None
    company_field: str | None = None
    id_field: str | None = None
    path_prefix: str = ""
    details: tuple[tuple[str, str], ...] = ()
    separator: str = ","

    def __post_init__(self):
        if self.duration not in DURATION_MODES:
            raise ValueError(f"duration must be one of {DURATION_MODES}")
        if self.duration == "recorded" and self.duration_field is None:
            raise ValueError("a recorded duration needs duration_field")
        if self.duration in ("clock", "elapsed") and self.dropoff_field is None:
            raise ValueError("a derived duration needs dropoff_field")
        parsing.check_time_form(self.time_form)

    @property
    def header(self) -> str:
        """The header line of a file in this layout."""
        return self.separator.join(self.fields)

    def with_duration(self, mode: str) -> "Layout":
        """The same layout with another duration mode."""
        return Layout(**{**self.__dict__, "duration": mode})

    # Each expression takes ``field``, a function from a field name to the
    # column holding it, so the same rules apply to named text columns and to
    # positions of a decoded field array.

    def pickup_ts(self, field=F.col) -> Column:
        return parsing.parse_timestamp(field(self.pickup_field), self.time_form)

    def dropoff_ts(self, field=F.col) -> Column:
        if self.dropoff_field is None:
            return F.lit(None).cast("timestamp_ntz")
        return parsing.parse_timestamp(field(self.dropoff_field), self.time_form)

    def trip_seconds(self, field=F.col) -> Column:
        if self.duration == "recorded":
            return parsing.parse_seconds(field(self.duration_field))
        if self.duration == "clock":
            return parsing.clock_diff_seconds(self.pickup_ts(field), self.dropoff_ts(field))
        return parsing.elapsed_seconds(self.pickup_ts(field), self.dropoff_ts(field))

    def trip_miles(self, field=F.col) -> Column:
        return parsing.parse_miles(field(self.distance_field))

    def company(self, field=F.col) -> Column:
        if self.company_field is None:
            return F.lit(None).cast("string")
        return field(self.company_field)

    def ride_id(self, field=F.col) -> Column:
        if self.id_field is None:
            return F.lit(None).cast("string")
        return field(self.id_field)

    def detail(self, name: str, field=F.col) -> Column:
        """One of the ``MONEY`` or ``PLACES`` columns; NULL if the export lacks it."""
        held = dict(self.details).get(name)
        if name in MONEY:
            return parsing.parse_miles(field(held)) if held else F.lit(None).cast("double")
        return field(held) if held else F.lit(None).cast("string")

    def typed_columns(self, field=F.col) -> dict[str, Column]:
        """Typed trip columns (without source and src_file) by name."""
        return {
            "ride_id": self.ride_id(field),
            "pickup_ts": self.pickup_ts(field),
            "dropoff_ts": self.dropoff_ts(field),
            "trip_seconds": self.trip_seconds(field),
            "trip_miles": self.trip_miles(field),
            "company": self.company(field),
        }

    def typed(self, records: DataFrame, keep: tuple[str, ...] = (), details: tuple[str, ...] = ()) -> DataFrame:
        """Text records of this layout as typed trip rows.

        Output columns: ``keep`` as given, then source, ride_id, src_file,
        pickup_ts, dropoff_ts, trip_seconds, trip_miles, company, and then the
        wanted ``details``. A bad field makes only its own column NULL.
        """
        src = F.col("src_file") if "src_file" in records.columns else F.lit(None).cast("string")
        cols = self.typed_columns()
        return records.select(
            *[F.col(k) for k in keep],
            F.lit(self.source).alias("source"),
            cols["ride_id"].alias("ride_id"),
            src.alias("src_file"),
            *[cols[n].alias(n) for n in TYPED_COLUMNS[3:]],
            *[self.detail(n).alias(n) for n in details],
        )


CAB_LAYOUT = Layout(
    source="a",
    fields=tuple(CAB_FIELDS),
    pickup_field="start_time",
    dropoff_field="end_time",
    distance_field="distance_mi",
    time_form="ymd24",
    duration="recorded",
    duration_field="duration_s",
    company_field="company",
    id_field="ride_id",
    path_prefix="cab/",
    details=(("fare", "fare"), ("tip", "tips"), ("total", "total"), ("taxi_id", "taxi_id"),
             ("pickup_area", "pickup_area"), ("dropoff_area", "dropoff_area")),
)

GREEN_LAYOUT = Layout(
    source="b",
    fields=tuple(GREEN_FIELDS),
    pickup_field="pickup_time",
    dropoff_field="dropoff_time",
    distance_field="distance_mi",
    time_form="mdy12",
    duration="clock",
    path_prefix="green/",
    details=(("fare", "fare"), ("tip", "tip"), ("total", "total")),
)

LAYOUTS = {"a": CAB_LAYOUT, "b": GREEN_LAYOUT}


def text_schema(fields, extra: tuple[str, ...] = ("src_file",)) -> StructType:
    """All-text schema of a layout's records, as stored exports carry them."""
    return StructType([StructField(f, StringType()) for f in list(fields) + list(extra)])


CAB_SCHEMA = text_schema(CAB_FIELDS)
GREEN_SCHEMA = text_schema(GREEN_FIELDS)
LINES_SCHEMA = StructType([
    StructField("src_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])
