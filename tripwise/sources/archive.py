"""The daily CSV archive: export, parsing of raw archive lines, restore.

Export writes one folder per pickup day (``year=YYYY/month=MM/day=DD``) in a
single distributed write, inside a snapshot of the archive root; a day
without trips gets a header-only file. Reading resolves each day to the
newest committed snapshot that holds it, so days outside a later window keep
their earlier files.

Raw archive lines (as a table of path, line number and text) are parsed
JVM-side: quoted fields are recognised by regular expressions, values by
``try_cast``; nothing runs row by row in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.temporal import DateLike, parse_window
from tripwise.operators.window import DEFAULT_END, DEFAULT_START, extract_date_range, window_days
from tripwise.schema import PICKUP_DATE, TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA
from tripwise.session import table_path
from tripwise.sources import snapshots
from tripwise.sources.partitioned import publish_days, read_table_rows
from tripwise.sources.tables import read_archive_lines, read_trips

HEADER = ",".join(TRIP_COLUMNS)

# CSV options that round-trip trip rows: microsecond timestamps, untrimmed
# text, quotes escaped by doubling, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
}
# Reading tells an empty text (quoted) from NULL (nothing), and text may hold line
# breaks. Such files can't be split, so they are kept small.
# Without a format, times are read with and without fractions of a second.
CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "timestampNTZFormat"} | {
    "nullValue": "\u0000", "emptyValue": "", "multiLine": "true",
}
CSV_ROWS_PER_FILE = 500_000
_DAY_PATTERN = r"/(?:year=)?(\d{4})/(?:month=)?(\d{2})/(?:day=)?(\d{2})/"


def _day_parts(d) -> str:
    return f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


def export_daily_csv(
    trips: DataFrame, archive_root: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> str:
    """Write one CSV location per window day holding that day's raw trips
    (uncleaned, repeats kept) with a header line; returns the snapshot."""
    s, e = parse_window(start, end)
    spark = trips.sparkSession
    rows = extract_date_range(trips, s, e)
    day = F.to_date("pickup_datetime")
    # As text, whole seconds are written without a fraction.
    times = {f.name for f in TRIP_SCHEMA if isinstance(f.dataType, T.TimestampNTZType)}
    parts = rows.select(
        *(F.col(c).cast("string") if c in times else F.col(c) for c in TRIP_COLUMNS),
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )
    # Files follow a day's size, not the number of tasks that hold some of it.
    parts = parts.hint("rebalance", F.col("year"), F.col("month"), F.col("day"))
    target = snapshots._new_snapshot_path(archive_root)
    try:
        (
            parts.write.mode("errorifexists")
            .partitionBy("year", "month", "day")
            .options(**CSV_OPTIONS)
            .option("maxRecordsPerFile", str(CSV_ROWS_PER_FILE))
            .csv(target)
        )
        for d in window_days(s, e):
            folder = f"{target}/{_day_parts(d)}"
            if not snapshots._exists(spark, folder):
                snapshots._write_text(spark, f"{folder}/part-00000-empty.csv", HEADER + "\n")
        snapshots._write_text(spark, f"{target}/{snapshots.SCHEMA_FILE}", TRIP_SCHEMA.json())
        snapshots.commit(spark, target)
    except BaseException:
        snapshots._remove_own(spark, target)
        raise
    return target


def archive_day_folders(spark: SparkSession, archive_root: str) -> dict[str, str]:
    """Map each archived day (``YYYY-MM-DD``) to its folder in the newest
    committed snapshot that holds it. Day folders right below the root count as the
    oldest; either may be named ``YYYY/MM/DD`` or ``year=YYYY/month=MM/day=DD``."""
    out: dict[str, str] = {}
    if not snapshots._exists(spark, archive_root):
        return out
    for snap in [archive_root, *snapshots.snapshots(spark, archive_root)]:
        fs, p = snapshots._hadoop(spark, snap)
        for y in fs.listStatus(p):
            if not (y.isDirectory() and re.fullmatch(r"(year=)?\d{4}", y.getPath().getName())):
                continue
            for m in fs.listStatus(y.getPath()):
                if not m.isDirectory():
                    continue
                for d in fs.listStatus(m.getPath()):
                    if not d.isDirectory():
                        continue
                    path = d.getPath().toString()
                    hit = re.search(_DAY_PATTERN, path + "/")
                    if hit:
                        out["-".join(hit.groups())] = path
    return out


def read_daily_csv(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archive read back: one row per data line with its archive date."""
    folders = sorted(archive_day_folders(spark, archive_root).values())
    schema = TRIP_SCHEMA
    if not folders:
        return spark.createDataFrame([], T.StructType([T.StructField("archive_date", T.DateType())] + schema.fields))
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folders)
    path = F.col("_metadata.file_path")
    archive_date = F.make_date(
        F.regexp_extract(path, _DAY_PATTERN, 1).cast("int"),
        F.regexp_extract(path, _DAY_PATTERN, 2).cast("int"),
        F.regexp_extract(path, _DAY_PATTERN, 3).cast("int"),
    )
    return df.select(archive_date.alias("archive_date"), *TRIP_COLUMNS)


def export_daily_csv_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = table_path(spark, sf_dir, "export_daily_csv/archive")
    export_daily_csv(read_trips(spark, sf_dir), root, DEFAULT_START, DEFAULT_END)
    return read_daily_csv(spark, root)


# --- parsing raw archive lines ---------------------------------------------------

_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_INT_RE = r"^[+-]?\d+$"
_DEC_RE = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})$"


def _strip_line(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _field_count(text: Column) -> Column:
    # Quoted sections (with doubled quotes inside) hold no separators.
    outside = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(outside, ",", -1))


def _parse_fields(text: Column) -> Column:
    schema = ", ".join(f"`{c}` STRING" for c in TRIP_COLUMNS)
    return F.from_csv(
        text,
        F.lit(schema),
        {"quote": '"', "escape": '"', "nullValue": "\u0000null\u0000", "emptyValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"},
    )


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok flag) of one raw field; empty means NULL and is ok."""
    empty = raw.isNull() | (raw == "")
    if isinstance(dtype, T.StringType):
        return F.when(~empty, raw), F.lit(True)
    if isinstance(dtype, T.TimestampNTZType):
        val = raw.try_cast("timestamp_ntz")
        ok = empty | (raw.rlike(_TS_RE) & val.isNotNull())
    elif isinstance(dtype, T.LongType):
        val = raw.try_cast("long")
        ok = empty | (raw.rlike(_INT_RE) & val.isNotNull())
    elif isinstance(dtype, T.DecimalType):
        val = raw.try_cast(dtype.simpleString())
        ok = empty | (raw.rlike(_DEC_RE) & val.isNotNull())
    else:
        val = raw.try_cast("double")
        ok = empty | val.isNotNull()
    return F.when(~empty, val), ok


def classify_archive_lines(lines: DataFrame) -> DataFrame:
    """Every archive line with its cleaned text, kind ('skipped', 'data' or
    'bad'), reason for bad lines and, for data lines, the typed fields."""
    text = _strip_line(F.col("line"), F.col("line_no"))
    staged = lines.select("path", "line_no", "line", text.alias("_text"))
    skipped = (F.col("_text") == F.lit(HEADER)) | (F.col("_text") == "")
    # Parse each line once: the generator (inline of a one-struct array) is a
    # plan node the optimiser cannot fold into the per-field expressions below,
    # so the CSV parser is not re-run for every field.
    raw = [F.col(f"_f.`{c}`").alias(f"_raw_{c}") for c in TRIP_COLUMNS]
    staged = staged.select(
        "*", F.inline(F.array(F.struct(_field_count(F.col("_text")).alias("_n"), _parse_fields(F.col("_text")).alias("_f"))))
    ).select("path", "line_no", "line", "_text", "_n", *raw)
    typed, oks = [], []
    for name, dtype in TRIP_FIELDS:
        val, ok = _typed(F.col(f"_raw_{name}"), dtype)
        typed.append(val.alias(name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    kind = (
        F.when(skipped, F.lit("skipped"))
        .when((F.col("_n") == len(TRIP_COLUMNS)) & all_ok, F.lit("data"))
        .otherwise(F.lit("bad"))
    )
    reason = F.when(kind == "bad", F.when(F.col("_n") != len(TRIP_COLUMNS), F.lit("field_count")).otherwise(F.lit("bad_value")))
    date_text = F.regexp_extract("path", r"^(\d{4})/(\d{2})/(\d{2})/", 0)
    archive_date = F.try_to_date(F.regexp_replace(date_text, "/$", ""), "yyyy/MM/dd")
    return staged.select(
        "path", "line_no", "line", "_text", kind.alias("kind"), reason.alias("reason"),
        archive_date.alias("archive_date"), *typed,
    )


def read_daily_csv_archive(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed trip rows with path, line number and date."""
    c = classify_archive_lines(lines)
    return c.filter(F.col("kind") == "data").select("path", "line_no", "archive_date", *TRIP_COLUMNS)


def quarantine_archive_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers, blank nor valid rows, with the reason."""
    c = classify_archive_lines(lines)
    return c.filter(F.col("kind") == "bad").select("path", "line_no", "line", "reason")


def archive_manifest(lines: DataFrame) -> DataFrame:
    """Per archive file: date, header check and line counts by kind."""
    c = classify_archive_lines(lines)
    header_ok = F.max(F.when(F.col("line_no") == 1, F.col("_text") == F.lit(HEADER)))
    return c.groupBy("path").agg(
        F.first("archive_date").alias("archive_date"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"),
        F.count_if(F.col("kind") == "skipped").alias("skipped_lines"),
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files as a table of raw lines: (path, line_no, line).

    Files may lie in day folders of either kind, ``YYYY/MM/DD/`` or
    ``year=YYYY/month=MM/day=DD/``; ``path`` has the first. For files whose text may
    hold line breaks, :func:`restore_from_export` reads whole rows instead.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    day = _DAY_PATTERN + "([^/]*)$"
    file = F.col("_metadata.file_path")
    order = Window.partitionBy("path").orderBy("_at")
    return (
        lines.select(
            F.concat_ws("/", *(F.regexp_extract(file, day, i) for i in range(1, 5))).alias("path"),
            F.col("value").alias("line"),
            F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_at"),
        )
        .select("path", F.row_number().over(order).cast("long").alias("line_no"), "line")
    )


def restore_days(rows: DataFrame, location: str, start: DateLike, end: DateLike) -> DataFrame:
    """Replace the window's days of a day-partitioned raw table by archived rows.

    Rows are filed under their ``archive_date``, also those whose pickup time is
    missing or of another day, so a rerun replaces exactly what it added. Days
    outside the window are neither read nor written.
    """
    s, e = parse_window(start, end)
    spark = rows.sparkSession
    chosen = rows.filter(F.col("archive_date").between(F.lit(s), F.lit(e)))
    publish_days(chosen.select(*TRIP_COLUMNS, F.col("archive_date").alias(PICKUP_DATE)), location, replaces=(s, e))
    return read_table_rows(spark, location).select(*TRIP_COLUMNS)


def restore_from_archive(
    lines: DataFrame,
    location: str,
    quarantine_location: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Rebuild the window's days of a day-partitioned raw table from archive
    lines (see :func:`restore_days`). Damaged lines are stored apart with their reason."""
    s, e = parse_window(start, end)
    c = classify_archive_lines(lines).filter(F.col("archive_date").between(F.lit(s), F.lit(e)))
    snapshots.publish(c.filter(F.col("kind") == "bad").select("path", "line_no", "line", "reason"), quarantine_location)
    return restore_days(c.filter(F.col("kind") == "data"), location, s, e)


def restore_from_export(
    spark: SparkSession, archive_root: str, location: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """Rebuild the window's days from an archive that :func:`export_daily_csv` wrote."""
    return restore_days(read_daily_csv(spark, archive_root), location, start, end)


def read_daily_csv_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_daily_csv_archive(read_archive_lines(spark, sf_dir))


def quarantine_archive_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quarantine_archive_lines(read_archive_lines(spark, sf_dir))


def archive_manifest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return archive_manifest(read_archive_lines(spark, sf_dir))


def restore_from_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return restore_from_archive(
        read_archive_lines(spark, sf_dir),
        table_path(spark, sf_dir, "restore_from_archive/raw_trips"),
        table_path(spark, sf_dir, "restore_from_archive/quarantine"),
        DEFAULT_START,
        DEFAULT_END,
    )


def export_csv(df: DataFrame, location: str) -> str:
    """Export a whole table as comma-separated files with a header line, as
    a new snapshot of ``location``, with the options that round-trip rows."""
    return snapshots.publish(df, location, fmt="csv", options=CSV_OPTIONS | {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE)})


def export_csv_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exports the window's cleaned trips and reads the files back."""
    from tripwise.operators.cleaning import clean_trips

    location = table_path(spark, sf_dir, "export_csv/clean_trips")
    export_csv(clean_trips(read_trips(spark, sf_dir), DEFAULT_START, DEFAULT_END), location)
    return snapshots.read_current(spark, location, fmt="csv", options=CSV_READ_OPTIONS)
