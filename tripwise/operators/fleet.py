"""How few cabs could serve all trips, and which cab would drive which.

A cab that has dropped its riders goes on to a later pickup that it can reach in
time. Each trip that follows another one saves a cab, so the fleet is smallest when most
trips follow one. Taking the shortest pauses first comes very close to that.

Short pauses join trips that are near in time and place. So the search runs in
levels of growing reach: trips meet in boxes of time and place, are matched there
shortest pause first, and only what is left goes on to larger boxes. A box
with too many trips, such as a busy stand, is dealt at random into groups, so
no task has more than a small group to match at any level, whatever the size of the table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import EARTH_RADIUS_M, point_is_valid
from tripwise.functions.temporal import micros_between
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.nearby import AXES, RIDE, earth_point
from tripwise.session import checkpoint_root
from tripwise.sources.tables import read_trips

#: Trip ends that are matched together, give or take chance.
GROUP = 1000
#: Longest pause at the first level in seconds, its growth by level, and the size of a box in pauses.
FIRST_PAUSE, GROWTH, BOX = 180, 3, 4
#: Moves the boxes by this share of their size at each level, so that no border stays in place.
SHIFT = 0.618034


def shortest_pauses(free: np.ndarray, places: np.ndarray, due: np.ndarray, starts: np.ndarray, speed: float, longest: float):
    """Match cabs free at a time and place with pickups due at theirs: index pairs, shortest pause first.

    Times are in seconds, places in metres from the Earth's centre, one row each."""
    pause = due[None, :] - free[:, None]
    cab, pickup = np.nonzero((pause >= 0) & (pause <= longest))
    pause = pause[cab, pickup]
    chord = np.linalg.norm(places[cab] - starts[pickup], axis=1)
    drive = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, chord / (2 * EARTH_RADIUS_M))) / speed
    # A hair slower, so that rounding never lets a cab come late.
    in_time = drive * (1 + 1e-6) <= pause
    cab, pickup, pause = cab[in_time], pickup[in_time], pause[in_time]
    cab_left, pickup_left = np.ones(len(free), bool), np.ones(len(due), bool)
    for at in np.lexsort((pickup, cab, pause)):
        if cab_left[cab[at]] and pickup_left[pickup[at]]:
            cab_left[cab[at]] = pickup_left[pickup[at]] = False
            yield cab[at], pickup[at]


def _match_ends(columns: list[str], speed: float, longest: float):
    """Fill ``partner`` within each group of trip ends."""

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("trip", "ascending")]).select(columns)
        at = table.column("at").to_numpy() / 1e6
        place = np.column_stack([table.column(axis).to_numpy() for axis in AXES])
        is_pickup = table.column("is_pickup").to_numpy()
        cabs, pickups = np.flatnonzero(~is_pickup), np.flatnonzero(is_pickup)
        trips = table.column("trip").to_pylist()
        partner = [None] * len(trips)
        for i, j in shortest_pauses(at[cabs], place[cabs], at[pickups], place[pickups], speed, longest):
            a, b = cabs[i], pickups[j]
            partner[a], partner[b] = trips[b], trips[a]
        return table.set_column(columns.index("partner"), "partner", pa.array(partner, pa.int64()))

    return match


def following_trips(ends: DataFrame, speed: float) -> DataFrame:
    """Which trip each trip follows in the same cab: (trip, before), without the trips that a cab begins with.

    ``ends`` has each trip's pickup and dropoff as rows: trip, is_pickup, at (microseconds), x, y, z."""
    first, last = ends.agg(F.min("at"), F.max("at")).first()
    left = ends.withColumn("partner", F.lit(None).cast("long"))
    found, pause, level = None, FIRST_PAUSE, 0
    while True:
        final = first is None or pause * 1e6 > last - first
        sides = {"at": pause * BOX * 1e6, **{axis: pause * BOX * speed for axis in AXES}}
        steps = [F.floor(F.col(c) / side + SHIFT * level % 1) for c, side in sides.items()]
        # Boxes of equal hash only share a group. The last box holds all that is left.
        boxed = left.withColumn("box", F.lit(0).cast("long") if final else F.xxhash64(*steps))
        sizes = boxed.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
        matched = (
            boxed.join(sizes, "box")
            .withColumn("part", F.pmod(F.xxhash64("trip", "is_pickup", F.lit(level)), "groups"))
            .groupBy("box", "part").applyInArrow(_match_ends(left.columns, speed, np.inf if final else pause), left.schema)
            .checkpoint()
        )
        pairs = matched.filter(F.col("is_pickup") & F.col("partner").isNotNull()).select("trip", F.col("partner").alias("before"))
        found = pairs if found is None else found.unionByName(pairs)
        if final:
            return found
        left = matched.filter(F.col("partner").isNull())
        pause, level = pause * GROWTH, level + 1


def chain_places(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Each trip with the first trip of its chain and its place in it: (trip, head, steps), steps from 0.

    Every round doubles how far back a trip looks."""
    chains = trips.select("trip").join(links, "trip", "left").select(
        "trip", F.coalesce("before", "trip").alias("head"), F.col("before").isNotNull().cast("long").alias("steps")
    ).checkpoint()
    total = None
    while True:
        now = chains.agg(F.sum("steps")).first()[0]
        if now == total or not now:
            return chains
        total = now
        further = chains.select(F.col("trip").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
        chains = chains.join(further, "head").select(
            "trip", F.col("_head").alias("head"), (F.col("steps") + F.col("_steps")).alias("steps")
        ).checkpoint()


def cab_fleet_schedule(cleaned: DataFrame, speed_kmh: float = 20) -> DataFrame:
    """Give every trip to a cab, with close to the fewest cabs: the columns in ``RIDE``, cab and trip_no.

    A cab may begin anywhere, drives to its next pickup at ``speed_kmh`` along the great circle, and may wait
    there. trip_no counts a cab's trips from 1 in time order; cab numbers have gaps. Rows that agree in
    ``RIDE`` are one trip; trips with an unknown end, or that don't end after they start, are left out.
    """
    checkpoint_root(cleaned.sparkSession)
    valid = point_is_valid("pickup_longitude", "pickup_latitude") & point_is_valid("dropoff_longitude", "dropoff_latitude")
    trips = (
        cleaned.filter(valid & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
        .select(*RIDE).distinct().withColumn("trip", F.monotonically_increasing_id()).checkpoint()
    )
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")

    def end(name: str):
        place = earth_point(f"{name}_longitude", f"{name}_latitude")
        at = micros_between(epoch, F.col(f"{name}_datetime"))
        return F.struct(F.lit(name == "pickup").alias("is_pickup"), at.alias("at"), place.alias("place"))

    ends = trips.select("trip", F.inline(F.array(end("pickup"), end("dropoff")))).select("trip", "is_pickup", "at", "place.*")
    chains = chain_places(trips, following_trips(ends, speed_kmh / 3.6))
    return trips.join(chains, "trip").select(*RIDE, F.col("head").alias("cab"), (F.col("steps") + 1).alias("trip_no"))


def cab_fleet_schedule_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cab_fleet_schedule(clean_trips(read_trips(spark, sf_dir)))
