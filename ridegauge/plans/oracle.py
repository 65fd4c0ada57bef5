"""Reference SQL (DuckDB dialect) stating what each job in ``jobs`` returns.

These statements are an independent second statement of the typing rules
and metrics, used by the test suite: each runs in DuckDB over the same
Parquet tables registered as views named ``cab_rides``, ``green_rides`` and
``ride_lines``, and must give the rows of the Spark job of the same name.

The shared typing rules are written once as SQL fragments (``_miles``,
``_ymd24``, ``_mdy12``) and composed into common table expressions.
"""

from __future__ import annotations

# -- typing rules --------------------------------------------------------------

_NUMBER = r"(?i)\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*"


def _miles(x: str) -> str:
    core = f"regexp_extract({x}, '(?s)^\\s*(.*?)\\s*$', 1)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN (CASE "
        f"WHEN regexp_full_match({core}, '(?i)[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({core}, '(?i)\\+?inf(inity)?') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match({core}, '(?i)-inf(inity)?') THEN '-Infinity'::DOUBLE "
        f"ELSE TRY_CAST({core} AS DOUBLE) END) END)"
    )


def _seconds(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _ts(ok: str, parts: str, y: int, m: int, d: int, h: str, mi: int, s: int) -> str:
    p = f"string_split_regex({parts})"
    return (
        f"(CASE WHEN {ok} AND TRY_CAST({p}[{m}] AS INT) BETWEEN 1 AND 12 "
        f"AND TRY_CAST({p}[{d}] AS INT) BETWEEN 1 AND 31 AND ({h}) BETWEEN 0 AND 23 "
        f"THEN try(make_timestamp(TRY_CAST({p}[{y}] AS BIGINT), TRY_CAST({p}[{m}] AS BIGINT), "
        f"TRY_CAST({p}[{d}] AS BIGINT), {h}, TRY_CAST({p}[{mi}] AS BIGINT), "
        f"TRY_CAST({p}[{s}] AS DOUBLE))) END)"
    )


def _ymd24(x: str) -> str:
    ok = (f"regexp_full_match({x}, "
          f"'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]')")
    h = f"TRY_CAST(string_split_regex({x}, '[- :]')[4] AS BIGINT)"
    return _ts(ok, f"{x}, '[- :]'", 1, 2, 3, h, 5, 6)


def _hour12(parts: str, hi: int, mi: int) -> str:
    p = f"string_split_regex({parts})"
    return (f"(TRY_CAST({p}[{hi}] AS BIGINT) % 12 + "
            f"CASE WHEN {p}[{mi}] = 'PM' THEN 12 ELSE 0 END)")


def _mdy12(x: str) -> str:
    ok = (f"regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
          f"(?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (?:AM|PM)')")
    h = _hour12(f"{x}, '[/ :]'", 4, 7)
    return _ts(ok, f"{x}, '[/ :]'", 3, 1, 2, h, 5, 6)


def _sod(t: str) -> str:
    return f"(hour({t}) * 3600 + minute({t}) * 60 + second({t}))"


_DIGITS = "regexp_full_match(company, '[0-9]+')"

_TYPED = f"""
cab_t AS (
  SELECT *, {_seconds('duration_s')} AS trip_seconds, {_miles('distance_mi')} AS trip_miles,
         {_ymd24('start_time')} AS pickup_ts, {_ymd24('end_time')} AS dropoff_ts
  FROM cab_rides),
green_p AS (
  SELECT *, {_miles('distance_mi')} AS trip_miles,
         {_mdy12('pickup_time')} AS pickup_ts, {_mdy12('dropoff_time')} AS dropoff_ts
  FROM green_rides),
green_t AS (
  SELECT *, CAST({_sod('dropoff_ts')} - {_sod('pickup_ts')} AS BIGINT) AS trip_seconds,
         CAST(epoch(dropoff_ts) - epoch(pickup_ts) AS BIGINT) AS elapsed_seconds
  FROM green_p),
trips AS (
  SELECT 'a' AS source, ride_id, src_file, pickup_ts, dropoff_ts, trip_seconds, trip_miles, company
  FROM cab_t
  UNION ALL
  SELECT 'b', NULL, src_file, pickup_ts, dropoff_ts, trip_seconds, trip_miles, NULL
  FROM green_t)"""


def _with(*ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {_TYPED}{extra}\n"


def _dur_bracket(s: str) -> str:
    return (f"(CASE WHEN {s} IS NULL THEN NULL WHEN {s} <= 0 THEN {s} WHEN {s} < 60 THEN 1 "
            f"WHEN {s} < 300 THEN 5 WHEN {s} < 600 THEN 10 WHEN {s} < 1200 THEN 20 "
            f"WHEN {s} < 1800 THEN 30 WHEN {s} < 3600 THEN 60 ELSE 100 END)")


def _dist_bracket(m: str) -> str:
    return (f"(CASE WHEN {m} IS NULL THEN NULL WHEN isnan({m}) THEN 9999 WHEN {m} < 1 THEN 1 "
            f"WHEN {m} < 2 THEN 2 WHEN {m} < 3 THEN 3 WHEN {m} < 4 THEN 9999 "
            f"WHEN {m} < 10 THEN CAST(floor({m}) AS INT) WHEN {m} < 35 THEN 10 ELSE 9999 END)")


def _dist_contiguous(m: str) -> str:
    return (f"(CASE WHEN {m} IS NULL THEN NULL WHEN isnan({m}) THEN 35 WHEN {m} < 1 THEN 0 "
            f"WHEN {m} < 10 THEN CAST(floor({m}) AS INT) WHEN {m} < 35 THEN 10 ELSE 35 END)")


_FINITE = "(CASE WHEN NOT isnan(trip_miles) AND NOT isinf(trip_miles) THEN trip_miles END)"

# -- per-row views -----------------------------------------------------------------

UNION_SOURCES_SQL = _with() + """SELECT source, ride_id, src_file, pickup_ts, dropoff_ts,
  trip_seconds, trip_miles, company FROM trips"""

PARSE_TIMESTAMPS_SQL = _with() + """SELECT 'a' AS source, start_time AS pickup_text, end_time AS dropoff_text,
  pickup_ts, dropoff_ts FROM cab_t
UNION ALL SELECT 'b', pickup_time, dropoff_time, pickup_ts, dropoff_ts FROM green_p"""

PARSE_TRIP_MILES_SQL = _with() + """SELECT 'a' AS source, distance_mi, trip_miles FROM cab_t
UNION ALL SELECT 'b', distance_mi, trip_miles FROM green_p"""

PARSE_TRIP_SECONDS_SQL = _with() + "SELECT ride_id, src_file, duration_s, trip_seconds FROM cab_t"

DERIVE_DURATION_CLOCK_SQL = _with() + "SELECT pickup_time, dropoff_time, trip_seconds FROM green_t"

DERIVE_DURATION_ELAPSED_SQL = _with() + """SELECT pickup_time, dropoff_time,
  elapsed_seconds AS trip_seconds FROM green_t"""

_PICKUP = """pick AS (
  SELECT 'a' AS source, start_time AS pickup_text, pickup_ts FROM cab_t
  UNION ALL SELECT 'b', pickup_time, pickup_ts FROM green_p)"""

PICKUP_HOUR_SQL = _with(_PICKUP) + "SELECT source, pickup_text, CAST(hour(pickup_ts) AS INT) AS hour FROM pick"

PICKUP_MONTH_SQL = _with(_PICKUP) + "SELECT source, pickup_text, CAST(month(pickup_ts) AS INT) AS month FROM pick"

PICKUP_MONTH_DAY_SQL = _with(_PICKUP) + """SELECT source, pickup_text, CAST(month(pickup_ts) AS INT) AS month,
  CAST(day(pickup_ts) AS INT) AS day, month(pickup_ts) || '-' || day(pickup_ts) AS day_label FROM pick"""

DURATION_BUCKET_SQL = _with() + f"""SELECT source, trip_seconds,
  CAST({_dur_bracket('trip_seconds')} AS BIGINT) AS bracket FROM trips"""

DISTANCE_BUCKET_SQL = _with() + f"""SELECT source, trip_miles,
  CAST({_dist_bracket('trip_miles')} AS INT) AS bracket FROM trips"""

_TIME_TEXT = "(CASE WHEN strpos(pickup_time, ' ') > 0 THEN substr(pickup_time, strpos(pickup_time, ' ') + 1) END)"
_CLOCK_OK = f"regexp_full_match({_TIME_TEXT}, '(?:0?[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (?:AM|PM)')"

CLOCK12_TO_HOUR_SQL = f"""SELECT pickup_time, {_TIME_TEXT} AS time_text,
  CAST(CASE WHEN {_CLOCK_OK} THEN {_hour12(_TIME_TEXT + ", '[: ]'", 1, 4)} END AS INT) AS hour
FROM green_rides"""

CLOCK12_TO_CLOCK24_SQL = f"""SELECT pickup_time,
  CASE WHEN {_CLOCK_OK} THEN lpad(CAST({_hour12(_TIME_TEXT + ", '[: ]'", 1, 4)} AS VARCHAR), 2, '0')
    || ':' || string_split_regex({_TIME_TEXT}, '[: ]')[2]
    || ':' || string_split_regex({_TIME_TEXT}, '[: ]')[3] END AS clock24
FROM green_rides"""

DATETIME12_TO_HOUR_SQL = _with() + "SELECT pickup_time, CAST(hour(pickup_ts) AS INT) AS hour FROM green_p"

DATE_TEXT_PARTS_SQL = """WITH d AS (
  SELECT start_time, split_part(start_time, ' ', 1) AS date_text FROM cab_rides
  WHERE start_time IS NOT NULL),
p AS (
  SELECT *, CASE WHEN len(string_split(date_text, '-')) >= 2 THEN string_split(date_text, '-')[2] END AS month_text,
         CASE WHEN len(string_split(date_text, '-')) >= 3 THEN string_split(date_text, '-')[3] END AS day_text
  FROM d)
SELECT start_time,
  CASE WHEN length(start_time) >= 8 THEN substr(start_time, length(start_time) - 7, 2) END AS hour_text,
  date_text, month_text, day_text, month_text || '-' || day_text AS day_key
FROM p"""

NUMERIC_CAST_SQL = f"""SELECT company,
  CASE WHEN {_DIGITS} THEN TRY_CAST(company AS BIGINT) END AS company_number,
  CAST(CASE WHEN {_DIGITS} THEN TRY_CAST(company AS BIGINT) END AS VARCHAR) AS company_text
FROM (SELECT DISTINCT company FROM cab_rides WHERE company IS NOT NULL)"""

# -- frequency tables and means ------------------------------------------------------

TRIP_COUNT_SQL = _with() + "SELECT source, count(*) AS trips FROM trips GROUP BY source"

_DUR_HIST = f"""dh AS (
  SELECT source, CAST({_dur_bracket('trip_seconds')} AS INT) AS bracket, count(*) AS trips
  FROM trips WHERE trip_seconds >= 0 GROUP BY ALL)"""

_DIST_HIST = f"""th AS (
  SELECT source, CAST({_dist_bracket('trip_miles')} AS INT) AS bracket, count(*) AS trips
  FROM trips WHERE trip_miles IS NOT NULL GROUP BY ALL)"""

DURATION_HISTOGRAM_SQL = _with(_DUR_HIST) + "SELECT * FROM dh"

DURATION_HISTOGRAM_ELAPSED_SQL = _with() + f"""SELECT CAST({_dur_bracket('elapsed_seconds')} AS INT) AS bracket,
  count(*) AS trips FROM green_t WHERE elapsed_seconds >= 0 GROUP BY ALL"""

DISTANCE_HISTOGRAM_SQL = _with(_DIST_HIST) + "SELECT * FROM th"

DISTANCE_HISTOGRAM_CONTIGUOUS_SQL = _with() + f"""SELECT source,
  CAST({_dist_contiguous('trip_miles')} AS INT) AS bracket, count(*) AS trips
FROM trips WHERE trip_miles IS NOT NULL GROUP BY ALL"""

_COMPANIES = f"""co AS (
  SELECT company, count(*) AS trips FROM cab_rides WHERE {_DIGITS} GROUP BY company)"""

TRIPS_BY_COMPANY_SQL = f"WITH {_COMPANIES}\nSELECT * FROM co"

TRIPS_BY_HOUR_SQL = _with() + """SELECT source, CAST(hour(pickup_ts) AS INT) AS hour, count(*) AS trips
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

TRIPS_BY_MONTH_SQL = _with() + """SELECT source, CAST(month(pickup_ts) AS INT) AS month, count(*) AS trips
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

_DAYS = """dy AS (
  SELECT source, CAST(month(pickup_ts) AS INT) AS month, CAST(day(pickup_ts) AS INT) AS day,
         month(pickup_ts) || '-' || day(pickup_ts) AS day_label, count(*) AS trips
  FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL)"""

TRIPS_BY_DAY_SQL = _with(_DAYS) + "SELECT * FROM dy"

COMPANY_MONTHLY_COUNTS_SQL = _with() + f"""SELECT company, CAST(month(pickup_ts) AS INT) AS month,
  count(*) AS trips FROM cab_t WHERE {_DIGITS} AND pickup_ts IS NOT NULL GROUP BY ALL"""

COMPANY_HOURLY_COUNTS_SQL = _with() + f"""SELECT company, CAST(hour(pickup_ts) AS INT) AS hour,
  count(*) AS trips FROM cab_t WHERE {_DIGITS} AND pickup_ts IS NOT NULL GROUP BY ALL"""

TRIPS_BY_WEEKDAY_SQL = _with() + """SELECT source, CAST(isodow(pickup_ts) AS INT) AS weekday, count(*) AS trips
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

HISTOGRAM_TOTAL_SQL = _with() + """SELECT s.source, 'duration' AS histogram,
  (SELECT count(*) FROM trips t WHERE t.source = s.source AND t.trip_seconds >= 0) AS total
FROM (VALUES ('a'), ('b')) s(source)
UNION ALL
SELECT s.source, 'distance',
  (SELECT count(*) FROM trips t WHERE t.source = s.source AND t.trip_miles IS NOT NULL)
FROM (VALUES ('a'), ('b')) s(source)"""

DISTINCT_COMPANIES_SQL = "SELECT DISTINCT company FROM cab_rides WHERE company IS NOT NULL"

COMPANY_COUNT_SQL = f"""SELECT count(DISTINCT company) AS all_values,
  count(DISTINCT CASE WHEN {_DIGITS} THEN company END) AS digit_codes FROM cab_rides"""

NON_EMPTY_COUNTS_SQL = _with() + """SELECT source, count(*) AS rows, count(company) AS with_company,
  count(pickup_ts) AS with_pickup FROM trips GROUP BY source"""

AVG_DURATION_SQL = _with() + """SELECT source, avg(CASE WHEN trip_seconds >= 0 THEN trip_seconds END) AS avg_seconds,
  count(CASE WHEN trip_seconds >= 0 THEN trip_seconds END) AS n FROM trips GROUP BY source"""

AVG_DISTANCE_SQL = _with() + f"""SELECT source, avg({_FINITE}) AS avg_miles, count({_FINITE}) AS n
FROM trips GROUP BY source"""

AVG_DISTANCE_PER_RECORD_SQL = _with() + f"""SELECT source,
  coalesce(sum({_FINITE}), 0) / count(*) AS miles_per_record, count(*) AS records
FROM trips GROUP BY source"""

_MEANS = f"""mn AS (
  SELECT source, count(*) AS records,
         avg(CASE WHEN trip_seconds >= 0 THEN trip_seconds END) AS avg_seconds,
         avg({_FINITE}) AS avg_miles, coalesce(sum({_FINITE}), 0) / count(*) AS miles_per_record
  FROM trips GROUP BY source)"""

AVG_SPEED_SQL = _with(_MEANS) + """SELECT source,
  CASE WHEN avg_seconds <> 0 THEN avg_miles * 3600 / avg_seconds END AS mph FROM mn"""

AVG_TRIPS_PER_DAY_SQL = _with() + """SELECT source, count(*) AS records, CAST(count(*) // 366 AS BIGINT) AS per_day_floor,
  count(*) / 366 AS per_day FROM trips GROUP BY source"""

TRIP_AVERAGES_SQL = _with(_MEANS) + """SELECT source, records, avg_seconds, avg_miles, miles_per_record,
  CASE WHEN avg_seconds <> 0 THEN avg_miles * 3600 / avg_seconds END AS mph,
  CAST(records // 366 AS BIGINT) AS per_day_floor FROM mn"""

# -- rankings, shares and comparisons -----------------------------------------------

BUSIEST_DAYS_SQL = _with(_DAYS) + """SELECT * FROM (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY trips DESC, month, day) AS INT) AS rank,
         month, day, day_label, trips FROM dy) WHERE rank <= 5"""

QUIETEST_DAYS_SQL = _with(_DAYS) + """SELECT * FROM (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY trips ASC, month, day) AS INT) AS rank,
         month, day, day_label, trips FROM dy) WHERE rank <= 5"""

SORT_BY_NUMERIC_KEY_SQL = f"""WITH {_COMPANIES}
SELECT CAST(row_number() OVER (ORDER BY length(ltrim(company, '0')), ltrim(company, '0'), company) AS INT)
  AS position, company, trips FROM co"""

COMPANIES_ABOVE_SQL = f"WITH {_COMPANIES}\nSELECT company, trips FROM co WHERE trips > 50000"

COMPANIES_BELOW_SQL = f"WITH {_COMPANIES}\nSELECT company, trips FROM co WHERE trips < 50000"

PREVIEW_TRIPS_SQL = """WITH ids AS (SELECT DISTINCT ride_id FROM cab_rides ORDER BY ride_id LIMIT 10)
SELECT ride_id, v.start_time FROM (
  SELECT c.ride_id, arg_max(c, c.src_file) AS v
  FROM cab_rides c WHERE c.ride_id IN (SELECT ride_id FROM ids) GROUP BY c.ride_id)"""


def _share(cte: str, name: str, key: str) -> str:
    return (f"SELECT source, {key}, trips, trips * 100.0 / sum(trips) OVER (PARTITION BY source) AS pct "
            f"FROM {name}")


DURATION_SHARE_SQL = _with(_DUR_HIST) + _share(_DUR_HIST, "dh", "bracket")

DISTANCE_SHARE_SQL = _with(_DIST_HIST) + _share(_DIST_HIST, "th", "bracket")

HOURLY_SHARE_SQL = _with("""hr AS (SELECT source, CAST(hour(pickup_ts) AS INT) AS hour, count(*) AS trips
  FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL)""") + _share("", "hr", "hour")

MONTHLY_SHARE_SQL = _with("""mo AS (SELECT source, CAST(month(pickup_ts) AS INT) AS month, count(*) AS trips
  FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL)""") + _share("", "mo", "month")

COMPANY_SHARE_SQL = f"""WITH {_COMPANIES}
SELECT company, trips, trips * 100.0 / sum(trips) OVER () AS pct FROM co"""

COMPARE_MONTHLY_SQL = _with() + """SELECT CAST(month(pickup_ts) AS INT) AS month,
  count(*) FILTER (WHERE source = 'a') AS trips_a, count(*) FILTER (WHERE source = 'b') AS trips_b
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

COMPARE_HOURLY_SQL = _with() + """SELECT CAST(CASE WHEN hour(pickup_ts) = 0 THEN 24 ELSE hour(pickup_ts) END AS INT)
  AS hour_label,
  count(*) FILTER (WHERE source = 'a') AS trips_a, count(*) FILTER (WHERE source = 'b') AS trips_b
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL"""


def _compare_share(hist_cte: str, name: str, exclude: int) -> str:
    return _with(hist_cte) + f"""SELECT bracket,
  coalesce(sum(pct) FILTER (WHERE source = 'a'), 0.0) AS pct_a,
  coalesce(sum(pct) FILTER (WHERE source = 'b'), 0.0) AS pct_b
FROM (SELECT source, bracket, trips * 100.0 / sum(trips) OVER (PARTITION BY source) AS pct
      FROM {name} WHERE bracket <> {exclude})
GROUP BY bracket"""


COMPARE_DURATION_SHARE_SQL = _compare_share(_DUR_HIST, "dh", 0)

COMPARE_DISTANCE_SHARE_SQL = _compare_share(_DIST_HIST, "th", 9999)

# -- data quality and versions ----------------------------------------------------------

DATA_QUALITY_PROFILE_SQL = _with() + f"""SELECT 'a' AS source, f.field,
  count(*) FILTER (WHERE f.raw IS NULL) AS missing,
  count(*) FILTER (WHERE f.raw IS NOT NULL AND NOT f.ok) AS invalid,
  count(*) FILTER (WHERE f.ok) AS valid
FROM (
  SELECT 'start_time' AS field, start_time AS raw, pickup_ts IS NOT NULL AS ok FROM cab_t
  UNION ALL SELECT 'end_time', end_time, dropoff_ts IS NOT NULL FROM cab_t
  UNION ALL SELECT 'duration_s', duration_s, trip_seconds IS NOT NULL FROM cab_t
  UNION ALL SELECT 'distance_mi', distance_mi, trip_miles IS NOT NULL FROM cab_t
  UNION ALL SELECT 'company', company, coalesce({_DIGITS}, false) FROM cab_t) f
GROUP BY f.field
UNION ALL
SELECT 'b', f.field, count(*) FILTER (WHERE f.raw IS NULL),
  count(*) FILTER (WHERE f.raw IS NOT NULL AND NOT f.ok), count(*) FILTER (WHERE f.ok)
FROM (
  SELECT 'pickup_time' AS field, pickup_time AS raw, pickup_ts IS NOT NULL AS ok FROM green_p
  UNION ALL SELECT 'dropoff_time', dropoff_time, dropoff_ts IS NOT NULL FROM green_p
  UNION ALL SELECT 'distance_mi', distance_mi, trip_miles IS NOT NULL FROM green_p) f
GROUP BY f.field"""

LATE_ROWS_SQL = _with() + """SELECT * FROM (
  SELECT ride_id, src_file, pickup_ts,
    CAST((CAST(regexp_extract(src_file, '(?:^|/)([0-9]{4})-([0-9]{2})(?:/|$)', 1) AS INT) * 12
        + CAST(regexp_extract(src_file, '(?:^|/)([0-9]{4})-([0-9]{2})(?:/|$)', 2) AS INT))
      - (year(pickup_ts) * 12 + month(pickup_ts)) AS INT) AS months_late
  FROM cab_t WHERE pickup_ts IS NOT NULL) WHERE months_late > 0"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM green_rides"

CLOCK_MODE_LOSSES_SQL = _with() + """SELECT pickup_time, dropoff_time, trip_seconds AS clock_seconds,
  elapsed_seconds, CASE WHEN trip_seconds < 0 THEN 'dropped' ELSE 'shortened' END AS kind
FROM green_t WHERE trip_seconds IS NOT NULL AND elapsed_seconds IS NOT NULL
  AND trip_seconds <> elapsed_seconds"""

MERGE_MONTHLY_EXPORTS_SQL = """SELECT ride_id, v.start_time, v.end_time, v.duration_s, v.distance_mi,
  v.pickup_tract, v.dropoff_tract, v.pickup_area, v.dropoff_area, v.fare, v.tips, v.tolls, v.extras,
  v.total, v.payment, v.company, v.pickup_location, v.taxi_id, v.src_file
FROM (SELECT ride_id, arg_max(c, c.src_file) AS v FROM cab_rides c GROUP BY ride_id)"""

# -- raw lines ------------------------------------------------------------------------------

_CAB_HEADER = ("ride_id,start_time,end_time,duration_s,distance_mi,pickup_tract,dropoff_tract,"
               "pickup_area,dropoff_area,fare,tips,tolls,extras,total,payment,company,"
               "pickup_location,taxi_id")
_GREEN_HEADER = ("vendor,pickup_time,dropoff_time,store_flag,rate_code,pickup_lon,pickup_lat,"
                 "dropoff_lon,dropoff_lat,passengers,distance_mi,fare,tip,total,payment_code,"
                 "trip_type")
_F = r'(?:"(?:[^"]|"")*"|[^",][^,]*|)'

_LINES = f"""cl AS (
  SELECT src_file, line_no, line,
    CASE WHEN starts_with(src_file, 'cab/') THEN 'a' WHEN starts_with(src_file, 'green/') THEN 'b' END AS source,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS clean
  FROM ride_lines),
cls AS (
  SELECT *, CASE WHEN clean = '' THEN 'blank'
    WHEN (source = 'a' AND clean = '{_CAB_HEADER}') OR (source = 'b' AND clean = '{_GREEN_HEADER}') THEN 'header'
    WHEN NOT regexp_full_match(clean, '(?s){_F}(?:,{_F})*') THEN 'malformed' END AS reason
  FROM cl WHERE source IS NOT NULL),
dec AS (
  SELECT *, list_transform(regexp_extract_all(',' || clean, '(?s),({_F})', 1),
    lambda f: CASE WHEN f = '' OR f = '""' THEN NULL WHEN starts_with(f, '"')
              THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM cls)"""

DECODE_CSV_LINES_SQL = f"""WITH {_LINES}
SELECT src_file, line_no, fields, CAST(len(fields) AS INT) AS n_fields FROM dec
WHERE reason IS NULL OR reason = 'header'"""

HEADER_LINES_SQL = f"""WITH {_LINES}
SELECT src_file, line_no, line_no = 1 AS is_first FROM cls WHERE reason = 'header'"""

REJECTED_LINES_SQL = f"""WITH {_LINES}
SELECT src_file, line_no, reason, line FROM cls WHERE reason IS NOT NULL"""


def _scan(source: str, names: str) -> str:
    cols = ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(names.split(",")))
    return f"""WITH {_LINES}
SELECT src_file, line_no, {cols} FROM dec WHERE reason IS NULL AND source = '{source}'"""


SCAN_CAB_FILES_SQL = _scan("a", _CAB_HEADER)

SCAN_GREEN_FILES_SQL = _scan("b", _GREEN_HEADER)

_CAB_COLS = ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(_CAB_HEADER.split(",")))
_GREEN_COLS = ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(_GREEN_HEADER.split(",")))

INGEST_TRIP_FILES_SQL = f"""WITH {_LINES},
ca AS (SELECT src_file, line_no, {_CAB_COLS} FROM dec WHERE reason IS NULL AND source = 'a'),
gr AS (SELECT src_file, line_no, {_GREEN_COLS} FROM dec WHERE reason IS NULL AND source = 'b'),
gp AS (SELECT src_file, line_no, {_mdy12('pickup_time')} AS pickup_ts,
         {_mdy12('dropoff_time')} AS dropoff_ts, {_miles('distance_mi')} AS trip_miles FROM gr)
SELECT src_file, line_no, 'a' AS source, ride_id, {_ymd24('start_time')} AS pickup_ts,
  {_ymd24('end_time')} AS dropoff_ts, {_seconds('duration_s')} AS trip_seconds,
  {_miles('distance_mi')} AS trip_miles, company FROM ca
UNION ALL
SELECT src_file, line_no, 'b', NULL, pickup_ts, dropoff_ts,
  CAST({_sod('dropoff_ts')} - {_sod('pickup_ts')} AS BIGINT), trip_miles, NULL FROM gp"""

LOAD_CITY_LAYOUT_SQL = f"""WITH {_LINES},
ca AS (SELECT src_file, line_no, {_CAB_COLS} FROM dec WHERE reason IS NULL AND source = 'a')
SELECT src_file, line_no, 'a' AS source, ride_id, {_ymd24('start_time')} AS pickup_ts,
  {_ymd24('end_time')} AS dropoff_ts, {_seconds('duration_s')} AS trip_seconds,
  {_miles('distance_mi')} AS trip_miles, company FROM ca"""

# -- reports ------------------------------------------------------------------------------------


def _report(trips_from: str, source: str, company: bool, miles_per_record: bool) -> str:
    t = f"(SELECT * FROM {trips_from} WHERE source = '{source}')"
    parts = [
        f"SELECT 'duration' AS metric, CAST({_dur_bracket('trip_seconds')} AS VARCHAR) AS key, "
        f"CAST(NULL AS INT) AS rank, CAST(count(*) AS DOUBLE) AS value FROM {t} "
        f"WHERE trip_seconds >= 0 GROUP BY 2",
        f"SELECT 'distance', CAST({_dist_bracket('trip_miles')} AS VARCHAR), NULL, count(*) "
        f"FROM {t} WHERE trip_miles IS NOT NULL GROUP BY 2",
        f"SELECT 'hour', CAST(hour(pickup_ts) AS VARCHAR), NULL, count(*) FROM {t} "
        f"WHERE pickup_ts IS NOT NULL GROUP BY 2",
        f"SELECT 'month', CAST(month(pickup_ts) AS VARCHAR), NULL, count(*) FROM {t} "
        f"WHERE pickup_ts IS NOT NULL GROUP BY 2",
        f"SELECT 'trips_per_day', NULL, NULL, count(*) // 366 FROM {t}",
        f"""SELECT metric, day_label, rank, trips FROM (
  SELECT 'busiest_day' AS metric, month || '-' || day AS day_label, trips,
    row_number() OVER (ORDER BY trips DESC, month, day) AS rank
  FROM (SELECT month(pickup_ts) AS month, day(pickup_ts) AS day, count(*) AS trips FROM {t}
        WHERE pickup_ts IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5""",
        f"""SELECT metric, day_label, rank, trips FROM (
  SELECT 'quietest_day' AS metric, month || '-' || day AS day_label, trips,
    row_number() OVER (ORDER BY trips ASC, month, day) AS rank
  FROM (SELECT month(pickup_ts) AS month, day(pickup_ts) AS day, count(*) AS trips FROM {t}
        WHERE pickup_ts IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5""",
    ]
    if company:
        parts.append(f"SELECT 'company', company, NULL, count(*) FROM {t} "
                     f"WHERE {_DIGITS} GROUP BY 2")
    if miles_per_record:
        parts.append(f"SELECT 'miles_per_record', NULL, NULL, "
                     f"coalesce(sum({_FINITE}), 0) / count(*) FROM {t}")
    return "\nUNION ALL\n".join(parts)


CAB_CITY_REPORT_SQL = _with() + f"""SELECT metric, key, rank, CAST(value AS BIGINT) AS value FROM (
{_report('trips', 'a', True, False)})"""

GREEN_CITY_REPORT_SQL = _with() + f"""SELECT metric, key, rank, value FROM (
{_report('trips', 'b', False, True)})"""

CITY_REPORT_SQL = _with() + f"""SELECT 'a' AS source, * FROM ({_report('trips', 'a', True, False)})
UNION ALL
SELECT 'b' AS source, * FROM ({_report('trips', 'b', False, True)})"""

WRITE_CITY_REPORT_SQL = CITY_REPORT_SQL

MERGED_CITY_REPORT_SQL = _with("""merged AS (
  SELECT 'a' AS source, ride_id, v.pickup_ts, v.trip_seconds, v.trip_miles, v.company
  FROM (SELECT ride_id, arg_max(t, t.src_file) AS v FROM cab_t t GROUP BY ride_id))""") + f"""SELECT metric, key, rank,
  CAST(value AS BIGINT) AS value FROM (
{_report('merged', 'a', True, False)})"""


def _lined(name: str, value: str) -> str:
    return (f"SELECT key, coalesce(sum({value}) FILTER (WHERE source = 'a'), 0) AS va, "
            f"coalesce(sum({value}) FILTER (WHERE source = 'b'), 0) AS vb FROM {name} GROUP BY key")


COMPARISON_REPORT_SQL = _with(_DUR_HIST, _DIST_HIST, _COMPANIES) + f""",
mo AS (SELECT CAST(month(pickup_ts) AS VARCHAR) AS key, source, count(*) AS trips FROM trips
       WHERE pickup_ts IS NOT NULL GROUP BY ALL),
hr AS (SELECT CAST(CASE WHEN hour(pickup_ts) = 0 THEN 24 ELSE hour(pickup_ts) END AS VARCHAR) AS key,
         source, count(*) AS trips FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL),
ds AS (SELECT CAST(bracket AS VARCHAR) AS key, source,
         trips * 100.0 / sum(trips) OVER (PARTITION BY source) AS pct FROM dh WHERE bracket <> 0),
ts AS (SELECT CAST(bracket AS VARCHAR) AS key, source,
         trips * 100.0 / sum(trips) OVER (PARTITION BY source) AS pct FROM th WHERE bracket <> 9999),
lined AS (
  SELECT 'monthly' AS chart, * FROM ({_lined('mo', 'trips')})
  UNION ALL SELECT 'hourly', * FROM ({_lined('hr', 'trips')})
  UNION ALL SELECT 'duration_share', * FROM ({_lined('ds', 'pct')})
  UNION ALL SELECT 'distance_share', * FROM ({_lined('ts', 'pct')}))
SELECT 'companies_above' AS chart, company AS key, 'a' AS source, CAST(trips AS DOUBLE) AS value
FROM co WHERE trips > 50000
UNION ALL SELECT 'companies_below', company, 'a', trips FROM co WHERE trips < 50000
UNION ALL SELECT chart, key, 'a', va FROM lined
UNION ALL SELECT chart, key, 'b', vb FROM lined"""

# -- streams: after every file has landed they equal their batch versions ----------------

STREAM_TRIPS_BY_HOUR_SQL = _with() + """SELECT CAST(hour(pickup_ts) AS INT) AS hour, count(*) AS trips
FROM trips WHERE source = 'a' AND pickup_ts IS NOT NULL GROUP BY ALL"""

STREAM_DURATION_HISTOGRAM_SQL = _with(_DUR_HIST) + "SELECT bracket, trips FROM dh WHERE source = 'b'"

STREAM_COMPANY_COUNTS_SQL = TRIPS_BY_COMPANY_SQL

INCREMENTAL_CITY_REPORT_SQL = CAB_CITY_REPORT_SQL

STREAM_INGEST_TRIP_FILES_SQL = INGEST_TRIP_FILES_SQL

# -- companies, vehicles, prices and flows -------------------------------------------------


def _finite(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) AND NOT isinf({x}) THEN {x} END)"


DISTANCE_BY_HOUR_SQL = _with() + f"""SELECT source, CAST(hour(pickup_ts) AS INT) AS hour, avg({_FINITE}) AS avg_miles,
  count({_FINITE}) AS n FROM trips WHERE pickup_ts IS NOT NULL AND {_FINITE} IS NOT NULL GROUP BY ALL"""

FARE_PER_MILE_SQL = _with(f"""priced AS (
  SELECT 'a' AS source, trip_miles, {_miles('fare')} AS fare FROM cab_t
  UNION ALL SELECT 'b', trip_miles, {_miles('fare')} FROM green_t)""") + f"""SELECT source,
  CAST({_dist_bracket('trip_miles')} AS INT) AS bracket, avg(fare / trip_miles) AS fare_per_mile, count(*) AS n
FROM priced WHERE {_FINITE} > 0 AND {_finite('fare')} IS NOT NULL GROUP BY ALL"""

AREA_FLOWS_SQL = _with() + f"""SELECT pickup_area, dropoff_area, count(*) AS trips, avg(trip_seconds) AS avg_seconds,
  avg({_FINITE}) AS avg_miles FROM cab_t WHERE pickup_area IS NOT NULL AND dropoff_area IS NOT NULL GROUP BY ALL"""

TRIP_STORE_SQL = _with() + f"""SELECT 'a' AS source, src_file, ride_id, pickup_ts, dropoff_ts, trip_seconds, trip_miles,
  {_miles('fare')} AS fare, {_miles('tips')} AS tip, {_miles('total')} AS total, company, taxi_id, pickup_area, dropoff_area
FROM cab_t UNION ALL SELECT 'b', src_file, NULL, pickup_ts, dropoff_ts, trip_seconds, trip_miles,
  {_miles('fare')}, {_miles('tip')}, {_miles('total')}, NULL, NULL, NULL, NULL FROM green_t"""

_CURRENT = f"""cur AS (
  SELECT *, {_miles('total')} AS paid FROM cab_t
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY src_file DESC) = 1)"""

COMPANY_SCORECARD_SQL = _with(_CURRENT) + f"""SELECT *, CASE WHEN avg_seconds <> 0 THEN avg_miles * 3600 / avg_seconds END AS mph,
  revenue_ AS revenue FROM (
  SELECT company, count(*) AS trips, count(DISTINCT taxi_id) AS vehicles, avg(trip_seconds) AS avg_seconds,
    avg({_FINITE}) AS avg_miles, sum({_finite('paid')}) AS revenue_ FROM cur WHERE {_DIGITS} GROUP BY company)"""
COMPANY_SCORECARD_SQL = f"SELECT * EXCLUDE (revenue_) FROM ({COMPANY_SCORECARD_SQL})"

_DRIVEN = "taxi_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts >= pickup_ts"

VEHICLE_SHIFTS_SQL = _with(_CURRENT, f"""marked AS (
  SELECT *, max(dropoff_ts) OVER (PARTITION BY taxi_id ORDER BY pickup_ts, ride_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_at FROM cur WHERE {_DRIVEN})""", """shifts AS (
  SELECT *, sum(CASE WHEN free_at IS NULL OR pickup_ts >= free_at + INTERVAL 8 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY taxi_id ORDER BY pickup_ts, ride_id) AS shift FROM marked)""") + f"""SELECT taxi_id,
  min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end, count(*) AS trips, CAST(sum(trip_seconds) AS BIGINT) AS ride_seconds,
  sum({_finite('paid')}) AS takings FROM shifts GROUP BY taxi_id, shift"""

DOUBLE_BOOKED_VEHICLES_SQL = _with(_CURRENT) + """SELECT x.taxi_id, x.ride_id, y.ride_id AS other_ride_id,
  CAST(epoch(least(x.dropoff_ts, y.dropoff_ts)) - epoch(greatest(x.pickup_ts, y.pickup_ts)) AS BIGINT) AS shared_seconds
FROM cur x JOIN cur y ON x.taxi_id = y.taxi_id AND x.ride_id < y.ride_id
  AND epoch(least(x.dropoff_ts, y.dropoff_ts)) - epoch(greatest(x.pickup_ts, y.pickup_ts)) > 900
WHERE x.dropoff_ts IS NOT NULL AND y.dropoff_ts IS NOT NULL AND x.pickup_ts IS NOT NULL AND y.pickup_ts IS NOT NULL"""

_FIELDS = [f for f in _CAB_HEADER.split(",") if f != "ride_id"]

EXPORT_CHANGE_LOG_SQL = _with("once AS (SELECT DISTINCT * FROM cab_t)", f"""log AS (
  SELECT ride_id, src_file, lag(src_file) OVER w AS previous_file,
    list_filter([{', '.join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in _FIELDS)}],
      lambda x: x IS NOT NULL) AS changed_fields,
    trip_seconds - lag(trip_seconds) OVER w AS seconds_change,
    {_FINITE} - lag({_FINITE}) OVER w AS miles_change
  FROM once WINDOW w AS (PARTITION BY ride_id ORDER BY src_file))""") + """SELECT * FROM log
WHERE previous_file IS NOT NULL AND len(changed_fields) > 0"""

LATE_CORRECTIONS_SQL = _with("once AS (SELECT DISTINCT * FROM cab_t)", f"""log AS (
  SELECT lag(pickup_ts) OVER w AS told, try_cast(regexp_extract(src_file, '(?:^|/)([0-9]{{4}}-[0-9]{{2}})(?:/|$)', 1) || '-01' AS DATE) AS file_month,
    lag(src_file) OVER w IS NOT NULL AND ({' OR '.join(f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in _FIELDS)}) AS changed
  FROM once WINDOW w AS (PARTITION BY ride_id ORDER BY src_file))""", """late AS (
  SELECT strftime(told, '%Y-%m') AS trip_month, CAST(date_diff('month', told, file_month) AS INT) AS months_late, count(*) AS corrections
  FROM log WHERE changed AND told IS NOT NULL AND file_month IS NOT NULL GROUP BY ALL)""") + """SELECT *,
  sum(corrections) OVER (PARTITION BY trip_month ORDER BY months_late) / sum(corrections) OVER (PARTITION BY trip_month) AS settled FROM late"""

AREA_BALANCE_SQL = _with(_CURRENT, """ends AS (
  SELECT pickup_area AS area, hour(pickup_ts) AS hour, 1 AS pickup FROM cur
  UNION ALL SELECT dropoff_area, hour(dropoff_ts), 0 FROM cur)""") + """SELECT area, CAST(hour AS INT) AS hour,
  CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(1 - pickup) AS BIGINT) AS dropoffs,
  CAST(sum(sum(1 - 2 * pickup)) OVER (PARTITION BY area ORDER BY hour) AS BIGINT) AS gathered
FROM ends WHERE area IS NOT NULL AND hour IS NOT NULL GROUP BY area, hour"""

# Every job with a reference statement, by job name.
REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
}
