"""How trips move through the city over time: waits, overlaps, weekly change and public route counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.geo import point_is_valid
from tripwise.functions.h3 import cell_parent, hex_cell
from tripwise.functions.temporal import DateLike, micros_between, parse_window, truncate_to_hour, whole_seconds_floor
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.enrich import enriched_trips
from tripwise.operators.window import DEFAULT_END, DEFAULT_START
from tripwise.schema import DROPOFF_CELL, PICKUP_CELL, REPORT_DATE
from tripwise.session import checkpoint_root
from tripwise.sources.tables import read_table, read_trips

HOUR_MICROS = 3_600_000_000


def _exact_percentile(share: float, value: str):
    """The smallest value that at least ``share`` of the rows don't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {value})").cast("long")


def next_pickup_after_dropoff(enriched: DataFrame) -> DataFrame:
    """Per dropoff cell, how long until the next rider is picked up there:
    (cell, dropoffs, followed, median_wait_seconds).

    Times are put in order hour by hour, so a busy cell is spread over many tasks.
    Where an hour has no later pickup, the first one of the cell's following hours is next.
    """
    micros = micros_between(F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("at"))
    pickups = (
        enriched.filter(F.col(PICKUP_CELL).isNotNull() & F.col("pickup_datetime").isNotNull())
        .select(F.col(PICKUP_CELL).alias("cell"), F.col("pickup_datetime").alias("at")).distinct()
        .withColumn("is_pickup", F.lit(True))
    )
    dropoffs = enriched.filter(
        F.col(DROPOFF_CELL).isNotNull() & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    ).select(F.col(DROPOFF_CELL).alias("cell"), F.col("dropoff_datetime").alias("at"), F.lit(False).alias("is_pickup"))
    events = pickups.unionByName(dropoffs).withColumn("micros", micros).withColumn(
        "hour", F.floor(F.col("micros") / HOUR_MICROS)
    )
    pickup_at = F.when(F.col("is_pickup"), F.col("at"))
    by_hour = events.groupBy("cell", "hour").agg(F.min(pickup_at).alias("first"))
    later = F.min("first").over(
        Window.partitionBy("cell").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    )
    # Latest first: what precedes a row by at least a microsecond is strictly later than it.
    same_hour = F.min(pickup_at).over(
        Window.partitionBy("cell", "hour").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    )
    waits = (
        events.withColumn("next", same_hour)
        .filter(~F.col("is_pickup"))
        .join(by_hour.select("cell", "hour", later.alias("later")), ["cell", "hour"])
        .select("cell", whole_seconds_floor(F.col("at"), F.coalesce("next", "later")).alias("wait"))
    )
    return waits.groupBy("cell").agg(
        F.count(F.lit(1)).alias("dropoffs"),
        F.count("wait").alias("followed"),
        _exact_percentile(0.5, "wait").alias("median_wait_seconds"),
    )


def trips_under_way_by_hour(cleaned: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """For every hour of the window, the most trips under way at once and their mean number.

    A trip counts from its pickup until just before its dropoff. Each hour starts
    with the trips already under way, and changes are summed by instant before they
    are put in order, so an hour holds no more rows than it has instants.
    """
    s, e = parse_window(start, end)
    first, last = (F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz") for d in (s, e + dt.timedelta(days=1)))
    hour = F.expr("INTERVAL 1 HOUR")
    hours = spark_hours(cleaned.sparkSession, s, e)
    spans = (
        cleaned.filter((F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("pickup_datetime") < last))
        .select(F.greatest("pickup_datetime", first).alias("start"), F.least("dropoff_datetime", last).alias("end"))
        .filter(F.col("start") < F.col("end"))
        .select("start", "end", F.explode(
            F.sequence(truncate_to_hour("start"), truncate_to_hour(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")), hour)
        ).alias("hour_start"))
        .select("hour_start", F.greatest("start", "hour_start").alias("start"), F.least("end", F.col("hour_start") + hour).alias("end"))
    )
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    by_instant = (
        spans.select("hour_start", F.inline(changes)).groupBy("hour_start", "at").agg(F.sum("change").alias("change"))
        .withColumn("under_way", F.sum("change").over(Window.partitionBy("hour_start").orderBy("at")))
    )
    peaks = by_instant.groupBy("hour_start").agg(F.max("under_way").alias("peak"))
    means = spans.groupBy("hour_start").agg(F.sum(micros_between("start", "end")).alias("micros"))
    return (
        hours.join(peaks, "hour_start", "left").join(means, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("peak", F.lit(0)).cast("long").alias("peak_trips"),
            (F.coalesce("micros", F.lit(0)) / HOUR_MICROS).alias("mean_trips"),
        )
    )


def spark_hours(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row for each hour of the days from ``first`` to ``last``; none if they are reversed."""
    n = max(0, ((last - first).days + 1) * 24)
    start = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
    return spark.range(n).select((start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))


def pickup_cell_week_change(enriched: DataFrame, start: DateLike = DEFAULT_START) -> DataFrame:
    """Trips and rank of every pickup cell from ``start`` on and before it, and the change between the two.

    Ranks come from how many cells have each count, so cells themselves are never sorted.
    """
    first, _ = parse_window(start, start)
    now = F.to_date("pickup_datetime") >= F.lit(first)
    cells = enriched.groupBy(PICKUP_CELL).agg(F.count_if(now).alias("trips_now"), F.count_if(~now).alias("trips_before"))
    for when in ("now", "before"):
        above = F.sum("cells").over(Window.orderBy(F.desc(f"trips_{when}")).rowsBetween(Window.unboundedPreceding, -1))
        ranks = (
            cells.filter(F.col(f"trips_{when}") > 0).groupBy(f"trips_{when}").agg(F.count(F.lit(1)).alias("cells"))
            .select(f"trips_{when}", (F.coalesce(above, F.lit(0)) + 1).alias(f"rank_{when}"))
        )
        cells = cells.join(ranks, f"trips_{when}", "left")
    change = (F.col("trips_now") - F.col("trips_before")).alias("change")
    return cells.select(PICKUP_CELL, "trips_now", "trips_before", change, "rank_now", "rank_before")


def private_route_counts(enriched: DataFrame, k: int = 10, finest: int = 9, coarsest: int = 5) -> DataFrame:
    """Daily route counts of which none stands for fewer than ``k`` trips.

    Routes with fewer trips are merged into those between the next coarser cells, and
    so on. What is left at the end, or has no cell, is given as a number per day.
    """
    checkpoint_root(enriched.sparkSession)
    counts = (
        enriched.groupBy(F.col(PICKUP_CELL).alias("pickup_cell"), F.col(DROPOFF_CELL).alias("dropoff_cell"), F.to_date("pickup_datetime").alias(REPORT_DATE))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    known = F.col("pickup_cell").isNotNull() & F.col("dropoff_cell").isNotNull()
    left, rest, published = counts.filter(known), counts.filter(~known), []
    for resolution in range(finest, coarsest - 1, -1):
        if resolution < finest:
            parents = [cell_parent(c, resolution).alias(c) for c in ("pickup_cell", "dropoff_cell")]
            left = left.groupBy(*parents, REPORT_DATE).agg(F.sum("trips").alias("trips")).checkpoint()
        published.append(left.filter(F.col("trips") >= k).withColumn("resolution", F.lit(resolution)))
        left = left.filter(F.col("trips") < k)
    none = F.lit(None)
    hidden = rest.unionByName(left).groupBy(REPORT_DATE).agg(F.sum("trips").alias("trips")).select(
        none.cast("string").alias("pickup_cell"), none.cast("string").alias("dropoff_cell"), REPORT_DATE, "trips", none.cast("int").alias("resolution")
    )
    for part in published:
        hidden = hidden.unionByName(part)
    return hidden.select("resolution", "pickup_cell", "dropoff_cell", REPORT_DATE, "trips")


def route_hour_travel_times(rides: DataFrame, zone_resolution: int = 7) -> DataFrame:
    """Median and 90th percentile travel time between zones for every hour of the day.

    Repeated rows count once; rides without both times and places, or that end before they start, are left out."""
    zone = lambda end: cell_parent(hex_cell(f"{end}_longitude", f"{end}_latitude"), zone_resolution)
    good = (
        rides.distinct()
        .filter(F.col("dropoff_datetime") >= F.col("pickup_datetime"))
        .filter(point_is_valid("pickup_longitude", "pickup_latitude") & point_is_valid("dropoff_longitude", "dropoff_latitude"))
    )
    return (
        good.select(
            zone("pickup").alias("pickup_zone"), zone("dropoff").alias("dropoff_zone"),
            F.hour("pickup_datetime").alias("hour"), whole_seconds_floor("pickup_datetime", "dropoff_datetime").alias("seconds"),
        )
        .groupBy("pickup_zone", "dropoff_zone", "hour")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _exact_percentile(0.5, "seconds").alias("median_seconds"),
            _exact_percentile(0.9, "seconds").alias("p90_seconds"),
        )
    )


def fastest_zone_connections(rides: DataFrame, zone_resolution: int = 7) -> DataFrame:
    """The fastest way between any two zones by observed times, by way of others if need be:
    (from_zone, to_zone, seconds, legs, direct_seconds).

    A leg takes its rides' median time (the smallest that at least half of them don't exceed). Each
    round lengthens by one leg the ways that the last round made faster, until none is left. Of equally fast ways,
    the one with the fewest legs counts. Rides are read once; the rounds see one row per pair of zones.
    """
    checkpoint_root(rides.sparkSession)
    zone = lambda end: cell_parent(hex_cell(f"{end}_longitude", f"{end}_latitude"), zone_resolution)
    timed = (
        rides.distinct()
        .filter(point_is_valid("pickup_longitude", "pickup_latitude") & point_is_valid("dropoff_longitude", "dropoff_latitude"))
        .select(zone("pickup").alias("from_zone"), zone("dropoff").alias("to_zone"), whole_seconds_floor("pickup_datetime", "dropoff_datetime").alias("seconds"))
        .filter((F.col("seconds") >= 1) & (F.col("from_zone") != F.col("to_zone")))
    )
    legs = timed.groupBy("from_zone", "to_zone").agg(_exact_percentile(0.5, "seconds").alias("seconds")).checkpoint()
    way = F.struct("seconds", F.lit(1).alias("legs"))
    best = legs.select("from_zone", "to_zone", way.alias("way"), F.lit(True).alias("is_new")).checkpoint()
    onward = legs.select(F.col("from_zone").alias("to_zone"), F.col("to_zone").alias("next_zone"), F.col("seconds").alias("more"))
    while not best.filter("is_new").isEmpty():
        longer = (
            best.filter("is_new").join(onward, "to_zone").filter(F.col("from_zone") != F.col("next_zone"))
            .select("from_zone", F.col("next_zone").alias("to_zone"),
                    F.struct((F.col("way.seconds") + F.col("more")).alias("seconds"), (F.col("way.legs") + 1).alias("legs")).alias("way"), F.lit(None).alias("old"))
        )
        known = best.select("from_zone", "to_zone", "way", F.col("way").alias("old"))
        best = (
            known.unionByName(longer).groupBy("from_zone", "to_zone").agg(F.min("way").alias("way"), F.max("old").alias("old"))
            .select("from_zone", "to_zone", "way", (F.col("old").isNull() | (F.col("way") != F.col("old"))).alias("is_new"))
            .checkpoint()
        )
    direct = legs.withColumnRenamed("seconds", "direct_seconds")
    return best.join(direct, ["from_zone", "to_zone"], "left").select("from_zone", "to_zone", "way.seconds", "way.legs", "direct_seconds")


def cell_demand_change(enriched: DataFrame) -> DataFrame:
    """The day from which each cell's share of all pickups changed most: (cell, change_date, share_before, share_after, score).

    The score compares how likely the counts are with a share of its own before and after the day, and with
    one share throughout, so a day that is busy everywhere is no change. Any day
    counts that has pickups before it and from it on; of equally good ones, the earliest.
    """
    days = enriched.filter(F.col(PICKUP_CELL).isNotNull()).groupBy(F.col(PICKUP_CELL).alias("cell"), F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    checkpoint_root(enriched.sparkSession)
    days = days.checkpoint()
    totals = days.groupBy("day").agg(F.sum("n").alias("n"))
    # One row that lists the days of the period, with the pickups of all cells.
    period = totals.agg(
        F.sum("n").alias("all_cells"), F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"),
        F.sequence(F.date_add(F.min("day"), 1), F.greatest(F.max("day"), F.date_add(F.min("day"), 1))).alias("dates"), (F.max("day") > F.min("day")).alias("splits"),
    ).filter("splits")
    cells = days.groupBy("cell").agg(F.sum("n").alias("own"), F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("own_by_day"))
    so_far = Window.partitionBy("cell").orderBy("change_date").rowsBetween(Window.unboundedPreceding, 0)
    day_before = F.date_sub("change_date", 1)
    before = lambda by_day: F.sum(F.coalesce(F.try_element_at(by_day, day_before), F.lit(0))).over(so_far)
    split = cells.crossJoin(F.broadcast(period)).withColumn("change_date", F.explode("dates")).select(
        "cell", "change_date", "own", "all_cells", before("own_by_day").alias("c1"), before("by_day").alias("t1")
    )
    fit = lambda c, t: F.when(c > 0, c * F.ln(c / t)).otherwise(0.0)
    c1, t1, c2, t2 = F.col("c1"), F.col("t1"), F.col("own") - F.col("c1"), F.col("all_cells") - F.col("t1")
    scored = split.select(
        "cell", "change_date", (c1 / t1).alias("share_before"), (c2 / t2).alias("share_after"),
        (fit(c1, t1) + fit(c2, t2) - fit(F.col("own"), F.col("all_cells"))).alias("score"),
    ).withColumn("best", F.max("score").over(Window.partitionBy("cell")))
    first = F.min(F.struct("change_date", "share_before", "share_after", "score")).alias("first")
    return scored.filter(F.col("score") >= F.col("best") - 1e-9).groupBy("cell").agg(first).select("cell", "first.*")


# --- jobs over the source tables ---------------------------------------------------


def next_pickup_after_dropoff_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return next_pickup_after_dropoff(enriched_trips(read_trips(spark, sf_dir)))


def trips_under_way_by_hour_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trips_under_way_by_hour(clean_trips(read_trips(spark, sf_dir)))


def pickup_cell_week_change_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The default window against the week before it."""
    return pickup_cell_week_change(enriched_trips(read_trips(spark, sf_dir), "2014-02-22", DEFAULT_END))


def publish_private_routes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return private_route_counts(enriched_trips(read_trips(spark, sf_dir)))


def route_hour_travel_times_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_hour_travel_times(read_table(spark, sf_dir, "station_rides"))


def fastest_zone_connections_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fastest_zone_connections(read_table(spark, sf_dir, "station_rides"))


def cell_demand_change_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Over the whole trip period."""
    return cell_demand_change(enriched_trips(read_trips(spark, sf_dir), "2014-02-22", "2014-03-14"))
