"""Reference SQL for jobs whose result plain SQL can state.

Each constant is a standalone query over views named after the source tables
(``trips``, ``trip_codes``, ``trip_feed``, ``archive_lines``) for the default
window 2014-03-01 to 2014-03-07. The test suite runs them in DuckDB and
compares the rows with the Spark jobs in :mod:`tripwise.plans.jobs`.
"""

_TRIP_COLS = (
    "vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code, "
    "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, "
    "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, total_amount, "
    "payment_type, distance_between_service, time_between_service, trip_type, imp_surcharge"
)
_IN_WINDOW = "CAST(pickup_datetime AS DATE) BETWEEN DATE '2014-03-01' AND DATE '2014-03-07'"

_RATE = "rate_code NOT IN (1, 2, 3, 4, 5, 6)"
_PASSENGERS = "passenger_count <= 0"
_LONGITUDE = "(pickup_longitude = 0 OR dropoff_longitude = 0)"
_LATITUDE = "(pickup_latitude = 0 OR dropoff_latitude = 0)"
_PAYMENT = "payment_type NOT IN (1, 2, 3, 4, 5, 6)"
_TRIP_TYPE = "trip_type NOT IN (1, 2)"
_ANY_RULE = f"({_RATE} OR {_PASSENGERS} OR {_LONGITUDE} OR {_LATITUDE} OR {_PAYMENT} OR {_TRIP_TYPE})"

_VALID = (
    "({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT isnan({lon}) AND NOT isnan({lat}) "
    "AND abs({lon}) <= 180 AND abs({lat}) <= 90)"
)
_BOTH_VALID = (
    _VALID.format(lon="pickup_longitude", lat="pickup_latitude")
    + " AND "
    + _VALID.format(lon="dropoff_longitude", lat="dropoff_latitude")
)
_HAVERSINE = (
    "CASE WHEN " + _BOTH_VALID + " THEN 2 * 6371008.8 * asin(sqrt(least(1.0, "
    "pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2) + "
    "cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * "
    "pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) END"
)


def _delete(test: str) -> str:
    return f"SELECT {_TRIP_COLS} FROM trips WHERE (({test}) AND {_IN_WINDOW}) IS NOT TRUE"


EXTRACT_DATE_RANGE_SQL = f"SELECT {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW}"

SLICE_DAY_SQL = f"SELECT {_TRIP_COLS} FROM trips WHERE CAST(pickup_datetime AS DATE) = DATE '2014-03-01'"

CLEAN_RATE_CODE_SQL = _delete(_RATE)
CLEAN_PASSENGER_COUNT_SQL = _delete(_PASSENGERS)
CLEAN_LONGITUDE_SQL = _delete(_LONGITUDE)
CLEAN_LATITUDE_SQL = _delete(_LATITUDE)
CLEAN_PAYMENT_TYPE_SQL = _delete(_PAYMENT)
CLEAN_TRIP_TYPE_SQL = _delete(_TRIP_TYPE)
CLEAN_ZERO_DISTANCE_SQL = _delete(f"trip_distance = 0 OR ({_HAVERSINE}) = 0")
DELETE_NEGATIVE_FARES_SQL = _delete("fare_amount < 0")

DEDUP_TRIPS_SQL = f"SELECT DISTINCT {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW}"

CLEAN_TRIPS_SQL = (
    f"SELECT DISTINCT {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW} AND ({_ANY_RULE}) IS NOT TRUE"
)

QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {_TRIP_COLS},
    list_filter([
      CASE WHEN {_RATE} THEN 'rate_code' END,
      CASE WHEN {_PASSENGERS} THEN 'passenger_count' END,
      CASE WHEN {_LONGITUDE} THEN 'longitude' END,
      CASE WHEN {_LATITUDE} THEN 'latitude' END,
      CASE WHEN {_PAYMENT} THEN 'payment_type' END,
      CASE WHEN {_TRIP_TYPE} THEN 'trip_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM trips WHERE {_IN_WINDOW}) WHERE len(reasons) > 0
"""

REJECTION_BREAKDOWN_SQL = f"""
WITH w AS (SELECT *, CAST(pickup_datetime AS DATE) AS report_date FROM trips WHERE {_IN_WINDOW}),
rules(rule) AS (VALUES ('rate_code'), ('passenger_count'), ('longitude'), ('latitude'),
                      ('payment_type'), ('trip_type'))
SELECT d.report_date, r.rule,
  (SELECT count(*) FROM w WHERE w.report_date = d.report_date AND (CASE r.rule
      WHEN 'rate_code' THEN {_RATE} WHEN 'passenger_count' THEN {_PASSENGERS}
      WHEN 'longitude' THEN {_LONGITUDE} WHEN 'latitude' THEN {_LATITUDE}
      WHEN 'payment_type' THEN {_PAYMENT} ELSE {_TRIP_TYPE} END) IS TRUE) AS rejected
FROM (SELECT DISTINCT report_date FROM w) d CROSS JOIN rules r
"""

DAILY_TRIP_SUMMARY_SQL = f"""
WITH w AS (SELECT *, CAST(pickup_datetime AS DATE) AS report_date,
                  COALESCE({_ANY_RULE}, FALSE) AS rejected FROM trips WHERE {_IN_WINDOW}),
kept AS (SELECT report_date, count(*) AS kept_rows FROM
           (SELECT DISTINCT {_TRIP_COLS}, report_date FROM w WHERE NOT rejected) GROUP BY report_date)
SELECT w.report_date, count(*) AS raw_rows, count(*) FILTER (WHERE rejected) AS rejected_rows,
       count(*) FILTER (WHERE NOT rejected) - COALESCE(max(k.kept_rows), 0) AS duplicate_rows,
       COALESCE(max(k.kept_rows), 0) AS kept_rows
FROM w LEFT JOIN kept k ON k.report_date = w.report_date GROUP BY w.report_date
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {_TRIP_COLS}, count(*) AS copies FROM trips WHERE {_IN_WINDOW}
GROUP BY ALL HAVING count(*) >= 2
"""

CODE_DOMAIN_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'rate_code' AS code_column, rate_code AS code FROM trips
  UNION ALL SELECT 'payment_type', payment_type FROM trips
  UNION ALL SELECT 'trip_type', trip_type FROM trips)
SELECT code_column, code, count(*) AS "rows" FROM v
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trip_codes c WHERE c.code_column = v.code_column AND c.code = v.code)
GROUP BY code_column, code
"""

ENRICH_DAYPART_SQL = f"""
SELECT CASE WHEN hour(pickup_datetime) < 6 THEN 'Night' WHEN hour(pickup_datetime) < 12 THEN 'Morning'
            WHEN hour(pickup_datetime) < 18 THEN 'Noon' WHEN hour(pickup_datetime) < 24 THEN 'Evening' END
         AS daypart_of_pickup, {_TRIP_COLS}
FROM trips
"""

GEO_DISTANCE_SQL = f"SELECT {_TRIP_COLS}, {_HAVERSINE} AS distance_m FROM trips"

INVALID_POINT_ROWS_SQL = f"""
WITH t AS (SELECT {_TRIP_COLS},
  COALESCE(isnan(pickup_longitude) OR abs(pickup_longitude) > 180, FALSE)
    OR COALESCE(isnan(pickup_latitude) OR abs(pickup_latitude) > 90, FALSE) AS bp,
  COALESCE(isnan(dropoff_longitude) OR abs(dropoff_longitude) > 180, FALSE)
    OR COALESCE(isnan(dropoff_latitude) OR abs(dropoff_latitude) > 90, FALSE) AS bd
  FROM trips)
SELECT {_TRIP_COLS}, CASE WHEN bp AND bd THEN 'both' WHEN bp THEN 'pickup' ELSE 'dropoff' END AS bad_end
FROM t WHERE bp OR bd
"""

_CLEANED = f"(SELECT DISTINCT {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW} AND ({_ANY_RULE}) IS NOT TRUE)"

VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS report_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(fare_amount) AS fare_total,
       sum(tip_amount) AS tip_total, sum(total_amount) AS amount_total
FROM {_CLEANED} GROUP BY 1, 2
"""

PAYMENT_MIX_DAILY_SQL = f"""
WITH m AS (SELECT CAST(pickup_datetime AS DATE) AS report_date, payment_type, count(*) AS trips,
                  sum(total_amount) AS amount_total FROM {_CLEANED} GROUP BY 1, 2)
SELECT m.report_date, m.payment_type, c.meaning, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.report_date) AS share, m.amount_total
FROM m LEFT JOIN (SELECT code, meaning FROM trip_codes WHERE code_column = 'payment_type') c
  ON c.code = m.payment_type
"""

TRIP_DURATION_HISTOGRAM_SQL = f"""
WITH d AS (SELECT epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS us FROM {_CLEANED})
SELECT CAST(CASE WHEN us < 0 THEN -1 WHEN us >= 7200000000 THEN 120
                 WHEN us IS NOT NULL THEN floor(us / 60000000) END AS INTEGER) AS bucket,
       count(*) AS trips
FROM d GROUP BY 1
"""

PROFILE_TRIP_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_values FROM trips"
    for c in [x.strip() for x in _TRIP_COLS.split(",")]
)

PICKUP_DATE_SQL = f"SELECT {_TRIP_COLS}, CAST(pickup_datetime AS DATE) AS pickup_date FROM trips"

TRUNCATE_TO_DAY_SQL = f"SELECT {_TRIP_COLS}, date_trunc('day', pickup_datetime) AS pickup_day_start FROM trips"

PICKUP_HOUR_SQL = f"SELECT {_TRIP_COLS}, CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour FROM trips"

DAILY_ARCHIVE_PATHS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS archive_date
              FROM range(DATE '2014-03-01', DATE '2014-03-08', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(pickup_datetime AS DATE) AS archive_date, count(*) AS trips FROM trips WHERE {_IN_WINDOW} GROUP BY 1)
SELECT days.archive_date, strftime(days.archive_date, '%Y') AS year, strftime(days.archive_date, '%m') AS month,
       strftime(days.archive_date, '%d') AS day, strftime(days.archive_date, '%Y/%m/%d') AS archive_path,
       COALESCE(c.trips, 0) AS trips
FROM days LEFT JOIN c ON c.archive_date = days.archive_date
"""

# The sink jobs return what they stored: the window's raw rows, and the
# rows kept by the six rules without dedup for the in-place rewrite.
STORED_WINDOW_SQL = EXTRACT_DATE_RANGE_SQL
REWRITTEN_ROWS_SQL = (
    f"SELECT {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW} AND ({_ANY_RULE}) IS NOT TRUE"
)
EXPORTED_DAYS_SQL = f"SELECT CAST(pickup_datetime AS DATE) AS archive_date, {_TRIP_COLS} FROM trips WHERE {_IN_WINDOW}"

_FEED_COLS = "msg_id, received_at, trip_ref, revision, action, " + _TRIP_COLS

FEED_EARLIEST_COPIES_SQL = f"""
SELECT {_FEED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn FROM trip_feed)
WHERE rn = 1
"""

LATEST_TRIP_REVISIONS_SQL = f"""
SELECT trip_ref, revision, received_at, msg_id, {_TRIP_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_ref ORDER BY revision DESC, received_at DESC, msg_id DESC) AS rn
  FROM trip_feed WHERE trip_ref IS NOT NULL)
WHERE rn = 1 AND action <> 'void'
"""

LATE_ARRIVALS_SQL = f"""
WITH f AS ({FEED_EARLIEST_COPIES_SQL}), t AS (
  SELECT msg_id, trip_ref, store_and_fwd_flag, COALESCE(dropoff_datetime, pickup_datetime) AS event_time, received_at
  FROM f)
SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS late_seconds
FROM t WHERE event_time IS NOT NULL
  AND floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) > 3600
"""

RATE_CODE_DAILY_MIX_SQL = f"""
WITH m AS (SELECT CAST(pickup_datetime AS DATE) AS report_date, rate_code, count(*) AS trips,
                  sum(fare_amount) AS fare_total FROM {_CLEANED} GROUP BY 1, 2)
SELECT m.report_date, m.rate_code, c.meaning, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.report_date) AS share, m.fare_total
FROM m LEFT JOIN (SELECT code, meaning FROM trip_codes WHERE code_column = 'rate_code') c
  ON c.code = m.rate_code
"""
