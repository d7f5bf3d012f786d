"""The three stages of a window run -- load, transform, report -- and the run.

Each stage reads what the previous one stored and publishes its own table as
a new snapshot, so every stage is idempotent: a rerun, or a restart after a
stop at any point, leaves exactly what one clean run leaves. Dates are parsed
before anything is written.

Table layout under a run root::

    raw_trips/   day-partitioned raw rows of the window (load)
    archive/     one CSV folder per window day, uncleaned (load)
    enriched/    cleaned, deduplicated, enriched rows by pickup day (transform)
    report/      the labelled top-N report by report_date (report)
"""

from __future__ import annotations

import contextlib
import datetime as dt
import threading
import time
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.h3 import DEFAULT_RESOLUTION
from tripwise.functions.temporal import DateLike, parse_window
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.enrich import add_enrichment, enriched_trips
from tripwise.operators.report import DEFAULT_TOP_N, daily_counts, hotspot_report, largest_counts, ranked_report
from tripwise.operators.window import DEFAULT_END, DEFAULT_START
from tripwise.schema import ENRICHED_COLUMNS, PICKUP_DATE, REPORT_COLUMNS, REPORT_DATE, TRIP_COLUMNS
from tripwise.session import table_path
from tripwise.sources import snapshots
from tripwise.sources.archive import export_daily_csv, restore_from_export
from tripwise.sources.partitioned import read_partition_range, read_table_rows, refresh_day_partitioned, write_day_partitioned
from tripwise.sources.tables import read_trips

# All days that the trip table covers.
WHOLE_PERIOD = ("2014-02-22", "2014-03-14")


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {k: f"{root}/{k}" for k in ("raw_trips", "archive", "enriched", "report", "locks")}


def load_stage(trips: DataFrame, root: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Extract the window into the day-partitioned raw table (full refresh),
    then archive each day's raw rows as CSV from the stored table."""
    s, e = parse_window(start, end)
    p = _paths(root)
    spark = trips.sparkSession
    refresh_day_partitioned(trips, p["raw_trips"], s, e)
    stored = read_table_rows(spark, p["raw_trips"])
    export_daily_csv(stored, p["archive"], s, e)
    return stored.select(*TRIP_COLUMNS)


def transform_stage(
    spark: SparkSession,
    root: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Clean and deduplicate the loaded window, add daypart and cells, and
    publish the enriched table; the raw table is left as it is."""
    s, e = parse_window(start, end)
    p = _paths(root)
    raw = snapshots.read_current(spark, p["raw_trips"])
    window_rows = raw.filter(F.col(PICKUP_DATE).between(F.lit(s), F.lit(e))).select(*TRIP_COLUMNS)
    enriched = add_enrichment(clean_trips(window_rows, s, e), resolution)
    write_day_partitioned(enriched, p["enriched"])
    return read_table_rows(spark, p["enriched"]).select(*ENRICHED_COLUMNS)


def report_stage(
    spark: SparkSession,
    root: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank the stored enriched window and replace the report table,
    partitioned by report_date. The scan reads only the cell and time columns
    of the window's partitions; the three rankings share it (one GROUPING SETS
    aggregate)."""
    s, e = parse_window(start, end)
    p = _paths(root)
    enriched = snapshots.read_current(spark, p["enriched"]).filter(F.col(PICKUP_DATE).between(F.lit(s), F.lit(e)))
    rows = hotspot_report(enriched, n)
    snapshots.publish(rows.coalesce(1), p["report"], [REPORT_DATE])
    return snapshots.read_current(spark, p["report"]).select(*REPORT_COLUMNS)


class LockLost(RuntimeError):
    pass


@contextlib.contextmanager
def window_lock(spark: SparkSession, root: str, start, end, lease_seconds: int = 60, wait_seconds: float = 180):
    """Hold the run lock of one window for the duration of a run.

    Claims are numbered files, and the newest one holds the lock while it is
    renewed. Whoever creates the next number first has it, which the file system
    grants to one run only, be it after a release or after a lease has lapsed
    because its run died. A second run waits up to ``wait_seconds`` and then fails.

    A renewal that fails is tried again. Before a table written inside becomes visible, the
    claim is renewed once more and must still be the newest; a run that has lost it raises
    :class:`LockLost` and leaves the tables as they are.
    """
    folder = _paths(root)["locks"]
    window = f"{start.isoformat()}_{end.isoformat()}"
    fs, path = snapshots._hadoop(spark, folder)
    fs.mkdirs(path)

    def newest() -> tuple[int, float]:
        """Number of the newest claim, and when its lease ends."""
        claims = [s for s in fs.listStatus(path) if s.getPath().getName().startswith(f"{window}.")]
        if not claims:
            return 0, 0.0
        last = max(claims, key=lambda s: s.getPath().getName())
        released = last.getLen() > 0
        number = int(last.getPath().getName().rsplit(".", 1)[1])
        return number, 0.0 if released else last.getModificationTime() / 1000 + lease_seconds

    deadline = time.time() + wait_seconds
    while True:
        number, until = newest()
        mine = number + 1
        claim = f"{folder}/{window}.{mine:09d}"
        if until <= time.time() and snapshots.create_new(spark, claim):
            break
        if time.time() >= deadline:
            raise RuntimeError(f"another run of window {start}..{end} holds {folder}/{window}.{number:09d}")
        time.sleep(min(2.0, max(0.0, deadline - time.time())))

    stop = threading.Event()

    def renew() -> None:
        pause = lease_seconds / 4
        while not stop.wait(pause):
            try:
                snapshots._write_text(spark, claim, "")
                pause = lease_seconds / 4
            except Exception as error:
                warnings.warn(f"lease of {claim} not renewed, trying again: {error}")
                pause = min(1.0, lease_seconds / 20)

    def must_hold() -> None:
        if newest()[0] == mine:
            snapshots._write_text(spark, claim, "")
        if newest()[0] != mine:
            raise LockLost(f"another run of window {start}..{end} has taken over from {claim}")

    beat = threading.Thread(target=renew, name="window-lock-lease", daemon=True)
    beat.start()
    try:
        with snapshots.checked_by(must_hold):
            yield
    finally:
        stop.set()
        beat.join()
        snapshots._write_text(spark, claim, "released")


def trip_window_run(
    trips: DataFrame,
    root: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    n: int = DEFAULT_TOP_N,
    resolution: int = DEFAULT_RESOLUTION,
    lock_wait_seconds: float = 180,
) -> DataFrame:
    """Load, transform and report one window in order; returns the report.
    Only one run of a window proceeds at a time (see :func:`window_lock`)."""
    s, e = parse_window(start, end)
    spark = trips.sparkSession
    with window_lock(spark, root, s, e, wait_seconds=lock_wait_seconds):
        load_stage(trips, root, s, e)
        transform_stage(spark, root, s, e, resolution)
        return report_stage(spark, root, s, e, n)


# --- jobs over the source tables ---------------------------------------------------


def load_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_stage(read_trips(spark, sf_dir), table_path(spark, sf_dir, "load_stage"))


def transform_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = table_path(spark, sf_dir, "transform_stage")
    load_stage(read_trips(spark, sf_dir), root)
    return transform_stage(spark, root)


def report_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = table_path(spark, sf_dir, "report_stage")
    load_stage(read_trips(spark, sf_dir), root)
    transform_stage(spark, root)
    return report_stage(spark, root)


def trip_window_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trip_window_run(read_trips(spark, sf_dir), table_path(spark, sf_dir, "trip_window_run"))


def read_enriched_range_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the enriched table of the whole trip period, then reads the default window from it."""
    root = table_path(spark, sf_dir, "read_enriched_range")
    load_stage(read_trips(spark, sf_dir), root, *WHOLE_PERIOD)
    transform_stage(spark, root, *WHOLE_PERIOD)
    return read_partition_range(spark, _paths(root)["enriched"], DEFAULT_START, DEFAULT_END)


def read_report_range_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the default window's report, then reads its first three days."""
    root = table_path(spark, sf_dir, "read_report_range")
    trip_window_run(read_trips(spark, sf_dir), root)
    return read_partition_range(spark, _paths(root)["report"], DEFAULT_START, "2014-03-03").select(*REPORT_COLUMNS)


def rebuild_from_daily_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives the whole trip period as daily CSV files, then rebuilds the default window's raw table from them."""
    root = table_path(spark, sf_dir, "rebuild_from_daily_files")
    load_stage(read_trips(spark, sf_dir), root, *WHOLE_PERIOD)
    return restore_from_export(spark, _paths(root)["archive"], f"{root}/rebuilt")


def weekly_reports(trips: DataFrame, first_end: dt.date, last_end: dt.date, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The report of every seven-day window that ends from ``first_end`` to ``last_end``.

    Trips are cleaned, placed and counted once by day. A count that is not among the N largest of its own
    day can't be among those of a window, so only these few join every window that they are in."""
    enriched = enriched_trips(trips, first_end - dt.timedelta(days=6), last_end)
    ends = F.sequence(F.greatest(F.col(REPORT_DATE), F.lit(first_end)), F.least(F.date_add(REPORT_DATE, 6), F.lit(last_end)))
    of_days = largest_counts(daily_counts(enriched), n, [REPORT_DATE])
    return ranked_report(of_days.withColumn("window_end", F.explode(ends)), n, ["window_end"])


def backfill_weekly_reports(
    trips: DataFrame, location: str, first_end: DateLike, last_end: DateLike, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Store the report of every seven-day window that ends from ``first_end`` to
    ``last_end``; reports of other windows stay. Returns the stored table."""
    s, e = parse_window(first_end, last_end)
    snapshots.publish(weekly_reports(trips, s, e, n), location, ["window_end"], replaces=(s, e))
    return snapshots.read_current(trips.sparkSession, location).select("window_end", *REPORT_COLUMNS)


def backfill_weekly_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = table_path(spark, sf_dir, "backfill_weekly_reports/reports")
    return backfill_weekly_reports(read_trips(spark, sf_dir), location, "2014-02-28", "2014-03-14")
