"""Feed streams: exactly-once ingestion across restarts, latest revisions,
and stream aggregates equal to their batch definitions."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.enrich import add_enrichment
from tripwise.operators.report import hotspot_report
from tripwise.plans import reference_sql as R
from tripwise.schema import REPORT_COLUMNS, TRIP_COLUMNS
from tripwise.sources import snapshots
from tripwise.sources.tables import read_trip_feed
from tripwise.streaming import feed

EARLIEST_SQL = R.FEED_EARLIEST_COPIES_SQL
UPSERT_SQL = R.LATEST_TRIP_REVISIONS_SQL
LATE_SQL = R.LATE_ARRIVALS_SQL


def split_feed(spark, sf_dir, scratch, parts=3):
    """A landing folder holding the feed as several files in arrival order."""
    folder = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    order = Window.orderBy("received_at", "msg_id")
    rows = read_trip_feed(spark, sf_dir).withColumn("_part", F.ntile(parts).over(order))
    for p in range(1, parts + 1):
        (rows.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"stage-{p}")))
    return folder


def land(folder, part):
    """Move one staged file into the landing folder (as the feed delivers it)."""
    src = os.path.join(folder, f"stage-{part}")
    f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
    os.link(os.path.join(src, f), os.path.join(folder, f"trip_feed-{part:03d}.parquet"))


def test_ingest_is_exactly_once_across_restarts(spark, sf001, scratch):
    folder = split_feed(spark, sf001, scratch)
    loc = os.path.join(tempfile.mkdtemp(prefix="ingest-", dir=scratch), "feed")
    land(folder, 1)
    feed.stream_ingest_feed(spark, folder, loc, max_files=1)
    land(folder, 2)
    feed.stream_ingest_feed(spark, folder, loc, max_files=1)
    feed.stream_ingest_feed(spark, folder, loc, max_files=1)  # nothing new: no change
    land(folder, 3)
    got = feed.stream_ingest_feed(spark, folder, loc, max_files=1)
    assert_same(got, duck(sf001), EARLIEST_SQL)
    # every message was taken in once, and is stored once
    assert spark.read.parquet(f"{loc}/log").count() == read_trip_feed(spark, sf001).count()
    stored = snapshots.read_current(spark, f"{loc}/messages")
    assert stored.count() == stored.select("msg_id").distinct().count() == got.count()


JOBS = [
    feed.stream_ingest_feed, feed.stream_dedup_messages, feed.upsert_latest_trip_revision,
    feed.stream_hourly_cell_counts, feed.stream_running_top_cells, feed.stream_report_refresh,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_feed_table_may_be_a_folder_of_part_files(spark, sf0001, scratch, job):
    root = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    read_trip_feed(spark, sf0001).repartition(3).write.parquet(f"{root}/trip_feed.parquet")
    whole, parts = job(spark, sf0001, f"{root}/whole"), job(spark, root, f"{root}/parts")
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_earliest_copy_counts_wherever_it_comes(spark, sf0001, scratch):
    """A later file brings a copy with another pickup time, and one that was received earlier."""
    rows = read_trip_feed(spark, sf0001).filter("action = 'new' and pickup_datetime is not null").orderBy("msg_id").limit(40)
    rows = rows.dropDuplicates(["msg_id"]).withColumn("received_at", F.lit("2014-03-05 12:00:00").cast("timestamp_ntz"))
    moved = rows.withColumn("pickup_datetime", F.expr("pickup_datetime + interval 3 days"))
    later = moved.filter("msg_id % 2 = 0").withColumn("received_at", F.expr("received_at + interval 1 hour"))
    earlier = moved.filter("msg_id % 2 = 1").withColumn("received_at", F.expr("received_at - interval 1 hour"))
    want = rows.filter("msg_id % 2 = 0").unionByName(earlier)
    folder = tempfile.mkdtemp(prefix="copies-", dir=scratch)
    same = lambda a, b: Counter(a.collect()) == Counter(b.select(*a.columns).collect())
    for copies in (rows, later.unionByName(earlier)):
        copies.coalesce(1).write.mode("append").parquet(f"{folder}/trip_feed.parquet")
        ingested = feed.stream_ingest_feed(spark, folder, f"{folder}/i")
        unique = feed.stream_dedup_messages(spark, folder, f"{folder}/d")
        hourly = feed.stream_hourly_cell_counts(spark, folder, f"{folder}/h")
        top = feed.stream_running_top_cells(spark, folder, f"{folder}/t")
    assert same(ingested, want) and same(unique, want)
    hours = want.groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")).count()
    assert same(hourly.groupBy("hour_start").agg(F.sum("trips").alias("count")), hours)
    assert top.agg(F.sum("trips")).first()[0] <= want.count()


def test_a_small_batch_leaves_stored_files_alone(spark, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="small-", dir=scratch)
    table = f"{folder}/trip_feed.parquet"
    read_trip_feed(spark, sf0001).write.parquet(table)
    feed.upsert_latest_trip_revision(spark, folder, f"{folder}/t").count()
    files = lambda: {f: os.stat(os.path.join(f"{folder}/t/log", f)).st_mtime_ns for f in os.listdir(f"{folder}/t/log") if f.endswith(".parquet")}
    before = files()
    read_trip_feed(spark, sf0001).limit(2).coalesce(1).write.mode("append").parquet(table)
    feed.upsert_latest_trip_revision(spark, folder, f"{folder}/t").count()
    after = files()
    assert len(after) == len(before) + 1 and before.items() <= after.items()
    assert len(snapshots.snapshots(spark, f"{folder}/t/messages")) == 1


def test_voided_trips_leave_the_stored_table_for_good(spark, sf0001, scratch):
    """A void comes before and after the revisions it ends, in batches small and large."""
    trip = read_trip_feed(spark, sf0001).filter("action = 'new' and trip_ref is not null").limit(1)
    message = lambda n, revision, action: trip.withColumns({"msg_id": F.lit(n).cast("long"), "revision": F.lit(revision).cast("long"), "action": F.lit(action)})
    folder = tempfile.mkdtemp(prefix="void-", dir=scratch)
    for sent, left in [((1, 1, "new"), 1), ((2, 3, "void"), 0), ((3, 2, "correct"), 0)]:
        message(*sent).coalesce(1).write.mode("append").parquet(f"{folder}/trip_feed.parquet")
        assert feed.upsert_latest_trip_revision(spark, folder, f"{folder}/t").count() == left
        stored = snapshots.read_current(spark, f"{folder}/t/messages")
        assert stored.filter("total_amount is not null or pickup_datetime is not null").count() == left


def test_dedup_and_upsert_match_batch_definitions(spark, sf001, scratch):
    con = duck(sf001)
    loc = os.path.join(tempfile.mkdtemp(prefix="dedup-", dir=scratch), "m")
    assert_same(feed.stream_dedup_messages(spark, sf001, loc), con, EARLIEST_SQL)
    folder = split_feed(spark, sf001, scratch)
    up = os.path.join(tempfile.mkdtemp(prefix="upsert-", dir=scratch), "t")
    for p in (1, 2, 3):
        land(folder, p)
        got = feed.upsert_latest_trip_revision(spark, folder, up)
    assert_same(got, con, UPSERT_SQL)
    assert_same(feed.late_arrivals(read_trip_feed(spark, sf001)), con, LATE_SQL)


def test_stream_aggregates_equal_batch(spark, sf001, scratch):
    batch = feed.earliest_copies(read_trip_feed(spark, sf001)).filter(F.col("action") == "new")
    from tripwise.functions.h3 import hex_cell
    from tripwise.functions.temporal import truncate_to_hour

    cells = batch.select(hex_cell("pickup_longitude", "pickup_latitude").alias("pickup_hexagon_r9"),
                         truncate_to_hour("pickup_datetime").alias("hour_start"))
    want = cells.filter("hour_start IS NOT NULL").groupBy("pickup_hexagon_r9", "hour_start").agg(
        F.count(F.lit(1)).alias("trips"))
    loc = os.path.join(tempfile.mkdtemp(prefix="hourly-", dir=scratch), "c")
    got = feed.stream_hourly_cell_counts(spark, sf001, loc)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    top_want = feed.rank_top_cells(
        cells.filter("pickup_hexagon_r9 IS NOT NULL").groupBy("pickup_hexagon_r9").agg(F.count(F.lit(1)).alias("trips")))
    top_loc = os.path.join(tempfile.mkdtemp(prefix="top-", dir=scratch), "t")
    top = feed.stream_running_top_cells(spark, sf001, top_loc)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [tuple(r) for r in top_want.orderBy("rank").collect()]


def test_report_refresh_equals_report_on_latest_revisions(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="refresh-", dir=scratch)
    got = feed.stream_report_refresh(spark, sf001, root)
    latest = feed.current_trips(feed.latest_revisions(read_trip_feed(spark, sf001))).select(*TRIP_COLUMNS)
    want = hotspot_report(add_enrichment(clean_trips(latest))).select(*REPORT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = feed.stream_report_refresh(spark, sf001, root)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
