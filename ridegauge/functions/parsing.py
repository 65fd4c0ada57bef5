"""Typing rules for trip text fields, as Spark column expressions.

Every field of a trip export is text. These functions turn one text column
into a typed column with built-in expressions only, so they stay inside
whole-stage code generation. A value that does not follow its rule becomes
NULL; the row itself is never dropped here.

Timestamps are cast to zone-less values once a pattern has accepted the text,
so the wall clock is kept exactly as written whatever the session time
zone is (a pickup at 02:30 on a daylight-saving change day stays 02:30), and
impossible dates and times give NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned integer text: ASCII digits only, at least one. \A and \z anchor the
# whole value, unlike ^ and $ which accept a trailing line break.
DIGITS_RE = r"\A[0-9]+\z"

# Decimal number text as a float parser reads it: optional sign, then digits
# with an optional point and fraction, or a point and digits, then an optional
# exponent; or a signed nan, inf or infinity. Surrounding white space is allowed.
NUMBER_RE = (
    r"(?i)\A\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|nan|inf|infinity))\s*\z"
)
NAN_RE = r"(?i)\A[+-]?nan\z"

# Layout A time text: year-month-day hour:minute:second, 24-hour clock.
YMD24_RE = (
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
)
# Layout B time text: month/day/year hour:minute:second AM or PM, 12-hour
# clock with hours 1 to 12.
MDY12_RE = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9])"
    r" (AM|PM)\z"
)
# The time-of-day part of layout B text on its own.
CLOCK12_RE = r"\A(0?[1-9]|1[0-2]):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
SECONDS_RE = r"\A([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(DIGITS_RE)


def parse_seconds(c: Column | str) -> Column:
    """Unsigned digit text as BIGINT; anything else, or overflow, is NULL."""
    return F.regexp_extract(_col(c), SECONDS_RE, 1).try_cast("bigint")


def parse_miles(c: Column | str) -> Column:
    """Decimal number text as DOUBLE (nan and inf included); else NULL.

    ``try_cast`` alone would also accept forms such as ``1d`` or ``0x1p3``
    and reject ``-nan``, so only the core matched by NUMBER_RE is cast.
    """
    core = F.regexp_extract(_col(c), NUMBER_RE, 1)
    return F.when(core.rlike(NAN_RE), F.lit(float("nan"))).otherwise(
        core.try_cast("double")).cast("double")


def _hour24(hour12: Column, meridiem: Column) -> Column:
    """Hour 0-23 from a 12-hour clock hour (1-12, already checked) and AM/PM."""
    return (hour12 % 12) + F.when(meridiem == "PM", 12).otherwise(0)


def parse_ymd24(c: Column | str) -> Column:
    """``yyyy-M-d H:mm:ss`` text as TIMESTAMP_NTZ; impossible dates are NULL.

    The cast checks the calendar (30 February, month 13, hour 25 give NULL)
    and keeps the wall clock as written, whatever the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(YMD24_RE), c.try_cast("timestamp_ntz"))


def parse_mdy12(c: Column | str) -> Column:
    """``M/d/yyyy h:mm:ss a`` text as TIMESTAMP_NTZ; impossible values are NULL.

    12 AM is hour 0 and 12 PM is hour 12; an hour outside 1-12 is invalid.
    """
    c = _col(c)
    by_clock = F.regexp_replace(c, MDY12_RE, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    hours = F.when(c.endswith("PM"), 12).otherwise(0) - F.when(c.contains(" 12:"), 12).otherwise(0)
    return F.when(c.rlike(MDY12_RE), by_clock + F.make_dt_interval(F.lit(0), hours))


TIMESTAMP_PARSERS = {"ymd24": parse_ymd24, "mdy12": parse_mdy12}


#: What each letter group of a time pattern stands for, and the digits or letters it takes.
PATTERN_PARTS = {
    "yyyy": ("year", "[0-9]{4}"), "MM": ("month", "[0-9]{2}"), "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"), "d": ("day", "[0-9]{1,2}"), "HH": ("hour", "[0-9]{2}"), "H": ("hour", "[0-9]{1,2}"),
    "hh": ("hour12", "0[1-9]|1[0-2]"), "h": ("hour12", "0?[1-9]|1[0-2]"),
    "mm": ("minute", "[0-5][0-9]"), "ss": ("second", "[0-5][0-9]"), "a": ("half", "AM|PM"),
}


def _pattern(pattern: str) -> tuple[str, dict[str, int]]:
    """The regular expression of a time pattern, and the group that holds each part."""
    pieces = re.split("(" + "|".join(PATTERN_PARTS) + ")", pattern)
    parts = [PATTERN_PARTS[p] for p in pieces[1::2]]
    groups = {name: i for i, (name, _) in enumerate(parts, 1)}
    clock = {"hour"} if "hour" in groups else {"hour12", "half"}
    if len(groups) != len(parts) or set(groups) != {"year", "month", "day", "minute", "second"} | clock:
        raise ValueError(f"time pattern {pattern!r} must hold each part of a date and time once")
    texts = [re.escape(p) for p in pieces[::2]]
    return r"\A" + "".join(t + f"({g})" for t, (_, g) in zip(texts, parts)) + texts[-1] + r"\z", groups


def parse_by_pattern(c: Column | str, pattern: str) -> Column:
    """Time text written as ``pattern``, such as ``dd.MM.yyyy HH:mm:ss``, as TIMESTAMP_NTZ; other text is NULL.

    The letters are ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d``, ``HH`` or ``H`` (0 to 23), ``hh`` or
    ``h`` (1 to 12, with ``a`` for AM or PM), ``mm`` and ``ss``. Impossible dates are NULL.
    """
    c = _col(c)
    regex, at = _pattern(pattern)
    hour = at.get("hour") or at["hour12"]
    iso = F.regexp_replace(c, regex, "${}-${}-${} ${}:${}:${}".format(
        at["year"], at["month"], at["day"], hour, at["minute"], at["second"]))
    time = F.when(c.rlike(regex), iso.try_cast("timestamp_ntz"))
    if "half" not in at:
        return time
    hour12 = F.regexp_extract(c, regex, hour).try_cast("int")
    shift = _hour24(hour12, F.regexp_extract(c, regex, at["half"])) - hour12
    return time + F.make_dt_interval(F.lit(0), shift)


def check_time_form(form: str) -> None:
    """Raise ValueError unless ``parse_timestamp`` can read the form."""
    if form not in TIMESTAMP_PARSERS:
        _pattern(form)


def parse_timestamp(c: Column | str, form: str) -> Column:
    """Parse time text by its form: ``ymd24``, ``mdy12`` or a pattern (see ``parse_by_pattern``)."""
    return TIMESTAMP_PARSERS[form](c) if form in TIMESTAMP_PARSERS else parse_by_pattern(c, form)


def clock12_text(c: Column | str) -> Column:
    """Text after the first space (the time of day); NULL when there is none."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, F.substring(c, pos + 1, 1 << 30))


def clock12_hour(time_text: Column | str) -> Column:
    """Hour 0-23 of ``h:mm:ss AM|PM`` text; the date is not looked at."""
    t = _col(time_text)
    hour12 = F.regexp_extract(t, CLOCK12_RE, 1).try_cast("int")
    return _hour24(hour12, F.regexp_extract(t, CLOCK12_RE, 4)).cast("int")


def clock12_to_24(time_text: Column | str) -> Column:
    """``h:mm:ss AM|PM`` rewritten as ``HH:mm:ss``; NULL when not such text."""
    t = _col(time_text)
    hour = clock12_hour(t)
    text = F.format_string("%02d:%s:%s", hour, F.regexp_extract(t, CLOCK12_RE, 2),
                           F.regexp_extract(t, CLOCK12_RE, 3))
    return F.when(hour.isNotNull(), text)


def wall_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp's wall clock.

    ``unix_timestamp`` reads a TIMESTAMP_NTZ value as written, with no time
    zone, unlike ``timestamp_diff``, which moves values that fall in a
    daylight-saving gap of the session time zone.
    """
    return F.unix_timestamp(_col(ts)).cast("bigint")


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a timestamp's wall clock.

    Written with one reference to ``ts`` so a large parse expression is not
    repeated in the generated code.
    """
    return F.pmod(wall_seconds(ts), F.lit(86400)).cast("bigint")


def clock_diff_seconds(start: Column | str, end: Column | str) -> Column:
    """End time of day minus start time of day, ignoring the dates."""
    return seconds_of_day(end) - seconds_of_day(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end on the zone-less wall clock."""
    return wall_seconds(end) - wall_seconds(start)


def day_label(month: Column | str, day: Column | str) -> Column:
    """Unpadded ``M-d`` label, e.g. ``2-29``."""
    return F.concat_ws("-", _col(month).cast("string"), _col(day).cast("string"))


def numeric_key(c: Column | str) -> Column:
    """Digit text read as a base-10 BIGINT (zero padding dropped); else NULL."""
    return parse_seconds(c)
