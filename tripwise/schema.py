"""Column names, order and types of the trip, enriched and report shapes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The 23 trip columns in source order (also the dedup key and CSV layout).
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("store_and_fwd_flag", T.StringType()),
    ("rate_code", T.LongType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", MONEY),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("total_amount", MONEY),
    ("payment_type", T.LongType()),
    ("distance_between_service", MONEY),
    ("time_between_service", T.LongType()),
    ("trip_type", T.LongType()),
    ("imp_surcharge", MONEY),
]
TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

DAYPART = "daypart_of_pickup"
PICKUP_CELL = "pickup_hexagon_r9"
DROPOFF_CELL = "dropoff_hexagon_r9"
REPORT_DATE = "report_date"
PICKUP_DATE = "pickup_date"

# Enriched shape: daypart first, the 23 trip columns, then the two cells.
ENRICHED_COLUMNS: list[str] = [DAYPART, *TRIP_COLUMNS, PICKUP_CELL, DROPOFF_CELL]
ENRICHED_SCHEMA = T.StructType(
    [T.StructField(DAYPART, T.StringType(), True)]
    + list(TRIP_SCHEMA.fields)
    + [
        T.StructField(PICKUP_CELL, T.StringType(), True),
        T.StructField(DROPOFF_CELL, T.StringType(), True),
    ]
)

REPORT_COLUMNS: list[str] = [PICKUP_CELL, DROPOFF_CELL, "hit_count", "label", REPORT_DATE]
REPORT_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP_CELL, T.StringType(), True),
        T.StructField(DROPOFF_CELL, T.StringType(), True),
        T.StructField("hit_count", T.LongType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField(REPORT_DATE, T.DateType(), True),
    ]
)

# Envelope columns of a feed message, placed before the 23 trip columns.
FEED_ENVELOPE: list[tuple[str, T.DataType]] = [
    ("msg_id", T.LongType()),
    ("received_at", T.TimestampNTZType()),
    ("trip_ref", T.StringType()),
    ("revision", T.LongType()),
    ("action", T.StringType()),
]
FEED_COLUMNS: list[str] = [n for n, _ in FEED_ENVELOPE] + TRIP_COLUMNS
FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_ENVELOPE] + list(TRIP_SCHEMA.fields)
)

ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

CODE_COLUMNS = ("rate_code", "payment_type", "trip_type")
