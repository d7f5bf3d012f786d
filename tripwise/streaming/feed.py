"""Structured Streaming over the trip message feed.

The feed is a table of Parquet files holding messages in arrival order. A
message can be delivered more than once (same ``msg_id``); every job counts
it once, as its earliest copy, whichever file that comes in.

Each job appends the columns it needs to a log with Spark's own file sink, which
with the stream's checkpoint takes every message in exactly once, over any number of
stops and restarts. Beside the log stands a table of the messages as the job settled
them: copies dropped, revisions compared. A call reads that table and the log's newer
files only. The table is rewritten once they amount to ``MERGE_SHARE`` of it; a smaller batch is
merged when it is read, so it costs no more than its own rows. Settling doesn't depend on the order
in which messages come, so no watermark drops anything.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.h3 import DEFAULT_RESOLUTION, hex_cell
from tripwise.functions.temporal import truncate_to_hour, whole_seconds_floor
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.enrich import add_enrichment
from tripwise.operators.report import DEFAULT_TOP_N, hotspot_report
from tripwise.operators.window import DEFAULT_END, DEFAULT_START
from tripwise.schema import FEED_COLUMNS, FEED_SCHEMA, PICKUP_CELL, PICKUP_DATE, REPORT_COLUMNS, TRIP_COLUMNS
from tripwise.session import table_path
from tripwise.sources import snapshots
from tripwise.sources.partitioned import MAX_RECORDS_PER_FILE
from tripwise.sources.tables import read_trip_feed

# One file or a folder of part files; both match.
FEED_FILES = "trip_feed*.parquet"

# New messages that make a job rewrite its table, as a share of the table's rows.
MERGE_SHARE = 0.1


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = FEED_FILES, max_files: int | None = None) -> DataFrame:
    """The feed as a stream of messages (new files become new batches)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*FEED_COLUMNS)


def earliest_copies(messages: DataFrame) -> DataFrame:
    """One row per msg_id: the copy with the earliest received_at. Copies that
    arrived at the same time are told apart by their values, so reruns agree."""
    others = [c for c in messages.columns if c not in ("msg_id", "received_at")]
    copy = F.struct(F.col("received_at").isNull().alias("unknown"), "received_at", *others)
    return messages.groupBy("msg_id").agg(F.min(copy).alias("m")).select("msg_id", "m.*").select(*messages.columns)


def collect_feed(
    spark: SparkSession, feed_folder: str, location: str, columns: list[str] = FEED_COLUMNS, max_files: int | None = None
) -> DataFrame:
    """Append what is new in the feed to the log at ``location``, in micro-batches, and return the whole log."""
    root = location.rstrip("/")
    query = (
        read_feed_stream(spark, feed_folder, max_files=max_files)
        .select(*columns)
        .writeStream.format("parquet")
        .option("path", f"{root}/log")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = T.StructType([FEED_SCHEMA[c] for c in columns])
    if not snapshots._exists(spark, f"{root}/log"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/log")


def settled_feed(
    spark: SparkSession,
    feed_folder: str,
    location: str,
    settle: Callable[[DataFrame], DataFrame],
    columns: list[str] = FEED_COLUMNS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Take in what is new in the feed, and return all messages so far as ``settle`` leaves them.

    ``settle`` may add columns, and must give the same result when its own result is
    settled again together with more messages. ``prepare`` works on each message alone and runs once for each.
    """
    log = collect_feed(spark, feed_folder, location, columns, max_files)
    table = f"{location.rstrip('/')}/messages"
    files = log.inputFiles()
    if snapshots.table_exists(spark, table):
        merged = set(json.loads(snapshots.read_note(spark, table)))
        stored = snapshots.read_current(spark, table)
        fresh = [f for f in files if f not in merged]
        if not fresh:
            return stored
        news = spark.read.schema(log.schema).parquet(*fresh)
        is_small = news.count() < MERGE_SHARE * stored.count()
        news = prepare(news) if prepare else news
        messages = settle(stored.select(*news.columns).unionByName(news))
        if is_small:
            return messages
    else:
        messages = settle(prepare(log) if prepare else log)
    if partition_by:
        messages = messages.hint("rebalance", F.col(partition_by))
    options = {"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)}
    snapshots.publish(messages, table, [partition_by] if partition_by else None, options=options, note=json.dumps(files))
    return snapshots.read_current(spark, table)


def stream_ingest_feed(spark: SparkSession, feed_folder: str, location: str, max_files: int | None = None) -> DataFrame:
    """Ingest the feed into a table partitioned by pickup date that holds each
    message once; safe to stop and restart at any point."""
    settle = lambda messages: earliest_copies(messages).withColumn(PICKUP_DATE, F.to_date("pickup_datetime"))
    return settled_feed(spark, feed_folder, location, settle, partition_by=PICKUP_DATE, max_files=max_files).select(*FEED_COLUMNS)


def stream_dedup_messages(spark: SparkSession, feed_folder: str, location: str) -> DataFrame:
    """The feed without redelivered copies: one row per msg_id."""
    return settled_feed(spark, feed_folder, location, earliest_copies).select(*FEED_COLUMNS)


# --- latest revision per trip ----------------------------------------------------

_WINNER_ORDER = ["revision", "received_at", "msg_id"]


def latest_revisions(messages: DataFrame) -> DataFrame:
    """Per trip_ref, the message with the highest (revision, received_at,
    msg_id), voids included as tombstones."""
    key = F.struct(*[F.col(c) for c in _WINNER_ORDER])
    best = F.max_by(F.struct(*[F.col(c) for c in FEED_COLUMNS]), key)
    return messages.filter(F.col("trip_ref").isNotNull()).groupBy("trip_ref").agg(best.alias("m")).select("m.*")


def current_trips(winners: DataFrame) -> DataFrame:
    """Live trips: winners that are not voids, in the merged-table shape."""
    return winners.filter(F.col("action") != "void").select("trip_ref", "revision", "received_at", "msg_id", *TRIP_COLUMNS)


def upsert_latest_trip_revision(spark: SparkSession, feed_folder: str, location: str) -> DataFrame:
    """The current trip table: new messages are merged into it by trip reference, and voided trips leave it.

    Of a voided trip only the void's own reference and number stay, in a partition apart, so
    that an older revision that comes late can't bring the trip back."""
    erased = [F.when(F.col("action") != "void", F.col(c)).alias(c) for c in TRIP_COLUMNS]
    others = [c for c in FEED_COLUMNS if c not in TRIP_COLUMNS]
    settle = lambda messages: latest_revisions(messages).select(*others, *erased)
    return current_trips(settled_feed(spark, feed_folder, location, settle, partition_by="action"))


def revision_periods(messages: DataFrame) -> DataFrame:
    """Each message once, with ``was_current`` and, in ``valid_to``, when the next one after it became current.

    A message becomes current when it arrives, if none received by then has a
    higher (revision, received_at, msg_id), and stays so until the next one does.
    """
    known = earliest_copies(messages.select(*FEED_COLUMNS)).filter(F.col("trip_ref").isNotNull())
    arrival = Window.partitionBy("trip_ref").orderBy("received_at")
    key = F.struct(*_WINNER_ORDER)
    best = F.max(key).over(arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later = arrival.rowsBetween(1, Window.unboundedFollowing)
    return known.withColumn("was_current", key == best).withColumn(
        "valid_to", F.min(F.when(F.col("was_current"), F.col("received_at"))).over(later)
    )


def trip_revision_history(spark: SparkSession, feed_folder: str, location: str) -> DataFrame:
    """Which version of each trip was current from when to when. Voids end a period and start none.

    The history is a partition of the stored table; the other one holds what was never current."""
    periods = settled_feed(spark, feed_folder, location, revision_periods, partition_by="was_current")
    return periods.filter(F.col("was_current") & (F.col("action") != "void")).select(
        "trip_ref", F.col("received_at").alias("valid_from"), "valid_to", "revision", "msg_id", "action", *TRIP_COLUMNS
    )


# --- aggregates over the stream ----------------------------------------------------

_COUNTED = ["msg_id", "received_at", "action", "pickup_datetime", "pickup_longitude", "pickup_latitude"]


def _new_trip_cells(spark: SparkSession, feed_folder: str, location: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """'new' messages, each once, with their pickup cell and hour, which are worked out once for each message."""
    placed = lambda messages: messages.select(
        "msg_id", "received_at", "action",
        hex_cell("pickup_longitude", "pickup_latitude", resolution).alias(PICKUP_CELL),
        truncate_to_hour("pickup_datetime").alias("hour_start"),
    )
    return settled_feed(spark, feed_folder, location, earliest_copies, _COUNTED, placed).filter(F.col("action") == "new")


def stream_hourly_cell_counts(spark: SparkSession, feed_folder: str, location: str) -> DataFrame:
    """Trips per (pickup cell, pickup hour) from 'new' messages, each message
    once; late messages update their hour."""
    return (
        _new_trip_cells(spark, feed_folder, location)
        .filter(F.col("hour_start").isNotNull())
        .groupBy(PICKUP_CELL, "hour_start")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def rank_top_cells(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    w = Window.orderBy(F.desc("trips"), F.asc(PICKUP_CELL))
    return (
        counts.orderBy(F.desc("trips"), F.asc(PICKUP_CELL))
        .limit(n)
        .select(F.row_number().over(w).cast("int").alias("rank"), PICKUP_CELL, F.col("trips").cast("long"))
    )


def stream_running_top_cells(spark: SparkSession, feed_folder: str, location: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top-N pickup cells by 'new' messages among all that have arrived."""
    counts = (
        _new_trip_cells(spark, feed_folder, location)
        .filter(F.col(PICKUP_CELL).isNotNull())
        .groupBy(PICKUP_CELL)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return rank_top_cells(counts, n)


def late_arrivals(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages whose earliest copy arrived more than ``threshold_seconds``
    after the trip ended (or started, when the end is unknown)."""
    times = ["msg_id", "received_at", "trip_ref", "store_and_fwd_flag", "pickup_datetime", "dropoff_datetime"]
    first = earliest_copies(messages.select(*times))
    event_time = F.coalesce(F.col("dropoff_datetime"), F.col("pickup_datetime"))
    late = whole_seconds_floor(event_time, F.col("received_at"))
    return (
        first.select("msg_id", "trip_ref", "store_and_fwd_flag", event_time.alias("event_time"), "received_at",
                     late.alias("late_seconds"))
        .filter(F.col("late_seconds") > threshold_seconds)
    )


def stream_report_refresh(
    spark: SparkSession, feed_folder: str, root: str, start=DEFAULT_START, end=DEFAULT_END, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Take in what has arrived, then replace the stored hotspot report by
    one on each trip's latest revision."""
    trips = upsert_latest_trip_revision(spark, feed_folder, f"{root.rstrip('/')}/trips").select(*TRIP_COLUMNS)
    report = f"{root.rstrip('/')}/report"
    # At most 3 * n rows, so one file holds them.
    snapshots.publish(hotspot_report(add_enrichment(clean_trips(trips, start, end)), n).select(*REPORT_COLUMNS).coalesce(1), report)
    return snapshots.read_current(spark, report).select(*REPORT_COLUMNS)


# --- jobs over the source tables ---------------------------------------------------


def stream_ingest_feed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_ingest_feed(spark, sf_dir, table_path(spark, sf_dir, "stream_ingest_feed/feed"))


def stream_dedup_messages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_dedup_messages(spark, sf_dir, table_path(spark, sf_dir, "stream_dedup_messages/messages"))


def upsert_latest_trip_revision_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return upsert_latest_trip_revision(spark, sf_dir, table_path(spark, sf_dir, "upsert_latest_trip_revision/trips"))


def stream_hourly_cell_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_hourly_cell_counts(spark, sf_dir, table_path(spark, sf_dir, "stream_hourly_cell_counts/counts"))


def stream_late_arrivals_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_arrivals(read_trip_feed(spark, sf_dir))


def stream_running_top_cells_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_running_top_cells(spark, sf_dir, table_path(spark, sf_dir, "stream_running_top_cells/top"))


def stream_report_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_report_refresh(spark, sf_dir, table_path(spark, sf_dir, "stream_report_refresh"))


def trip_revision_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trip_revision_history(spark, sf_dir, table_path(spark, sf_dir, "trip_revision_history"))
