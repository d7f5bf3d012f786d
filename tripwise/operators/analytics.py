"""Aggregations over cleaned and enriched trips.

Every report here pre-aggregates to (cell, day)-sized groups before any
window function runs, so no window partition ever holds raw trip rows: even a
pickup point holding a third of all trips is one row per day after the first,
map-side combined, aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.temporal import duration_seconds, truncate_to_hour
from tripwise.schema import DAYPART, DROPOFF_CELL, PICKUP_CELL, REPORT_DATE, TRIP_COLUMNS


def _day() -> Column:
    return F.to_date("pickup_datetime").alias(REPORT_DATE)


def _n(name: str = "hit_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def daypart_cell_counts(enriched: DataFrame) -> DataFrame:
    """Pickups per (cell, part of day, date)."""
    return enriched.groupBy(PICKUP_CELL, DAYPART, _day()).agg(_n())


def daypart_daily_counts(enriched: DataFrame) -> DataFrame:
    """Trips per (date, part of day) with the part's share of the day."""
    counts = enriched.groupBy(_day(), DAYPART).agg(_n("trips"))
    day_total = F.sum("trips").over(Window.partitionBy(REPORT_DATE))
    return counts.select(REPORT_DATE, DAYPART, "trips", (F.col("trips") / day_total).alias("share"))


def hourly_pickup_counts(enriched: DataFrame) -> DataFrame:
    """Pickups per (cell, clock hour)."""
    return enriched.groupBy(PICKUP_CELL, truncate_to_hour("pickup_datetime").alias("hour_start")).agg(_n())


def cell_flow_balance(enriched: DataFrame) -> DataFrame:
    """Pickups, dropoffs and net flow per (cell, date) for non-NULL cells.

    Rows are first collapsed to daily routes, then each route is unfolded into
    its two ends, so the explode never multiplies raw rows.
    """
    routes = enriched.groupBy(PICKUP_CELL, DROPOFF_CELL, _day()).agg(_n("n"))
    ends = routes.select(
        REPORT_DATE,
        F.explode(
            F.array(
                F.struct(F.col(PICKUP_CELL).alias("cell"), F.col("n").alias("p"), F.lit(0).cast("long").alias("d")),
                F.struct(F.col(DROPOFF_CELL).alias("cell"), F.lit(0).cast("long").alias("p"), F.col("n").alias("d")),
            )
        ).alias("e"),
    ).select("e.cell", REPORT_DATE, "e.p", "e.d")
    return (
        ends.filter(F.col("cell").isNotNull())
        .groupBy("cell", REPORT_DATE)
        .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
        .withColumn("net", F.col("pickups") - F.col("dropoffs"))
    )


def route_pair_symmetry(enriched: DataFrame) -> DataFrame:
    """Trips each way between two distinct non-NULL cells over the window."""
    p, d = F.col(PICKUP_CELL), F.col(DROPOFF_CELL)
    pairs = enriched.filter(p.isNotNull() & d.isNotNull() & (p != d)).select(
        F.least(p, d).alias("cell_a"), F.greatest(p, d).alias("cell_b"), (p < d).alias("_forward")
    )
    return pairs.groupBy("cell_a", "cell_b").agg(
        F.count_if("_forward").cast("long").alias("a_to_b"), F.count_if(~F.col("_forward")).cast("long").alias("b_to_a")
    )


def rolling_cell_counts(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Each non-NULL pickup cell's daily count with its trailing ``days`` total
    (missing days count as zero)."""
    daily = enriched.filter(F.col(PICKUP_CELL).isNotNull()).groupBy(PICKUP_CELL, _day()).agg(_n("day_count"))
    day_no = F.datediff(F.col(REPORT_DATE), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(PICKUP_CELL).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(PICKUP_CELL, REPORT_DATE, "day_count", F.sum("day_count").over(w).cast("long").alias("trailing_7d"))


def busiest_hour_per_cell(enriched: DataFrame) -> DataFrame:
    """Each pickup cell's busiest hour of day (ties to the smaller hour), in
    one aggregate over (cell, hour) counts: the max of (count, -hour)."""
    hourly = enriched.groupBy(PICKUP_CELL, F.hour("pickup_datetime").alias("hour")).agg(_n("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy(PICKUP_CELL).agg(best.alias("b"), F.sum("n").cast("long").alias("total_count")).select(
        PICKUP_CELL,
        (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("b.n").cast("long").alias("peak_count"),
        "total_count",
    )


def cell_activity_days(enriched: DataFrame) -> DataFrame:
    """Active days, first and last active date and pickups per pickup cell."""
    daily = enriched.groupBy(PICKUP_CELL, _day()).agg(_n("n"))
    return daily.groupBy(PICKUP_CELL).agg(
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.min(REPORT_DATE).alias("first_date"),
        F.max(REPORT_DATE).alias("last_date"),
        F.sum("n").cast("long").alias("total_count"),
    )


def top_cells_per_day(pickup_counts: DataFrame, n: int = 10) -> DataFrame:
    """Each day's N busiest pickup cells from (cell, date) counts, ranked
    without gaps, ties by cell ascending with NULL first."""
    w = Window.partitionBy(REPORT_DATE).orderBy(F.desc("hit_count"), F.asc_nulls_first(PICKUP_CELL))
    return (
        pickup_counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(REPORT_DATE, F.col("rank").cast("int"), PICKUP_CELL, F.col("hit_count").cast("long"))
    )


def top_destinations_per_origin(enriched: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup cell, its k most frequent dropoff cells and their share
    of the cell's trips."""
    routes = enriched.groupBy(PICKUP_CELL, DROPOFF_CELL).agg(_n())
    by_origin = Window.partitionBy(PICKUP_CELL)
    ranked = by_origin.orderBy(F.desc("hit_count"), F.asc_nulls_first(DROPOFF_CELL))
    return (
        routes.select(
            PICKUP_CELL,
            DROPOFF_CELL,
            "hit_count",
            F.row_number().over(ranked).alias("rank"),
            F.sum("hit_count").over(by_origin).alias("_total"),
        )
        .filter(F.col("rank") <= k)
        .select(
            PICKUP_CELL,
            F.col("rank").cast("int"),
            DROPOFF_CELL,
            F.col("hit_count").cast("long"),
            (F.col("hit_count") / F.col("_total")).alias("share"),
        )
    )


def same_cell_route_share(enriched: DataFrame) -> DataFrame:
    """Per day, the share of trips starting and ending in the same cell."""
    same = F.coalesce(F.col(PICKUP_CELL) == F.col(DROPOFF_CELL), F.lit(False))
    return (
        enriched.groupBy(_day())
        .agg(_n("trips"), F.count_if(same).cast("long").alias("same_cell"))
        .withColumn("share", F.col("same_cell") / F.col("trips"))
    )


def route_fare_summary(enriched: DataFrame) -> DataFrame:
    """Trips and mean fare, distance and duration per directed cell route."""
    return enriched.groupBy(PICKUP_CELL, DROPOFF_CELL).agg(
        _n("trips"),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
        F.avg(duration_seconds()).alias("avg_seconds"),
    )


def cross_midnight_trips(enriched: DataFrame) -> DataFrame:
    """Trips that end on a later calendar day than they start."""
    return enriched.filter(F.to_date("dropoff_datetime") > F.to_date("pickup_datetime"))


def vendor_daily_summary(cleaned: DataFrame) -> DataFrame:
    """Trips, passengers and money per (vendor as stored, pickup day)."""
    return cleaned.groupBy("vendor_id", _day()).agg(
        _n("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("amount_total"),
    )


def payment_mix_daily(cleaned: DataFrame, codes: DataFrame) -> DataFrame:
    """Each day's trips and takings by payment type with the type's meaning.

    The code list is a fixed, tiny table; Spark broadcasts it only if its
    measured size is under the broadcast threshold.
    """
    mix = cleaned.groupBy(_day(), "payment_type").agg(_n("trips"), F.sum("total_amount").alias("amount_total"))
    meanings = codes.filter(F.col("code_column") == "payment_type").select(
        F.col("code").alias("payment_type"), "meaning"
    ).dropDuplicates(["payment_type"])
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(REPORT_DATE))
    return mix.join(meanings, "payment_type", "left").select(
        REPORT_DATE, "payment_type", "meaning", "trips", share.alias("share"), "amount_total"
    )


def duration_bucket(max_minutes: int = 120) -> Column:
    """-1 for negative durations, whole minutes 0..max-1, max for longer;
    NULL when either time is NULL."""
    secs = duration_seconds()
    return (
        F.when(secs < 0, F.lit(-1))
        .when(secs >= max_minutes * 60, F.lit(max_minutes))
        .when(secs.isNotNull(), F.floor(secs / 60).cast("int"))
    )


def trip_duration_histogram(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(duration_bucket().cast("int").alias("bucket")).agg(_n("trips"))


def code_domain_violations(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Non-NULL code values that the code list does not define, with counts.

    Codes are counted first (a handful of groups), then anti-joined with the
    code list, so the join never sees raw rows.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in ("rate_code", "payment_type", "trip_type"))
    values = trips.selectExpr(f"stack(3, {stack}) as (code_column, code)").filter(F.col("code").isNotNull())
    counted = values.groupBy("code_column", "code").agg(_n("rows"))
    known = codes.select("code_column", "code")
    return counted.join(known, ["code_column", "code"], "left_anti")


def profile_trip_columns(trips: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for each trip column.

    Rows are unpivoted to (column, value) pairs and equal pairs counted first, so
    a row adds narrow pairs and repeated values are summed before the shuffle.
    Doubles are compared by value (-0.0 equals 0.0).
    """
    dtypes = dict(trips.dtypes)
    pairs = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c) + F.lit(0.0) if dtypes[c] == "double" else F.col(c)).cast("string").alias("value"),
            )
            for c in TRIP_COLUMNS
        )
    )
    counted = trips.select(F.inline(pairs)).groupBy("column_name", "value").agg(_n("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    # A row for every column, also of an empty table.
    names = trips.sparkSession.range(1).select(F.explode(F.array(*(F.lit(c) for c in TRIP_COLUMNS))).alias("column_name"))
    number = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_values")]
    return names.join(found, "column_name", "left").select("column_name", *number)


def rate_code_daily_mix(cleaned: DataFrame, codes: DataFrame) -> DataFrame:
    """Each day's cleaned trips and fares by rate code, with the code's
    meaning and its share of the day's trips (NULL code a group)."""
    mix = cleaned.groupBy(_day(), "rate_code").agg(_n("trips"), F.sum("fare_amount").alias("fare_total"))
    meanings = codes.filter(F.col("code_column") == "rate_code").select(
        F.col("code").alias("rate_code"), "meaning"
    ).dropDuplicates(["rate_code"])
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(REPORT_DATE))
    return mix.join(meanings, "rate_code", "left").select(
        REPORT_DATE, "rate_code", "meaning", "trips", share.alias("share"), "fare_total"
    )


def route_travel_time_percentiles(
    enriched: DataFrame, zone_resolution: int = 7, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile trip duration (seconds) between zones --
    the coarser ancestor cells (resolution 7 by default) of the two trip
    cells -- over the window, for all zone pairs, with the number of trips
    whose times are both known. Quantile summaries keep per-group state
    bounded, so a pair carrying a large share of all trips costs no more memory.
    """
    from tripwise.functions.h3 import cell_parent

    secs = duration_seconds()
    known = enriched.filter(
        F.col(PICKUP_CELL).isNotNull() & F.col(DROPOFF_CELL).isNotNull() & secs.isNotNull()
    )
    q = F.percentile_approx(secs, [0.5, 0.9], accuracy)
    return (
        known.groupBy(
            cell_parent(PICKUP_CELL, zone_resolution).alias("pickup_zone"),
            cell_parent(DROPOFF_CELL, zone_resolution).alias("dropoff_zone"),
        )
        .agg(_n("trips"), q.alias("_q"))
        .select("pickup_zone", "dropoff_zone", "trips",
                F.col("_q")[0].alias("seconds_p50"), F.col("_q")[1].alias("seconds_p90"))
    )


def feed_correction_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long after a trip's first message its corrections and voids
    arrive: per day of the first message, the count of later revisions and
    the median and 95th percentile lag in seconds.

    Messages are reduced to their earliest copy, and each trip's first
    arrival is found by a grouped min keyed by trip_ref, then joined back
    (both sides hash-partitioned on trip_ref; no group is collected)."""
    from tripwise.functions.temporal import micros_between

    first_copy = F.min_by(F.struct("trip_ref", "action", "received_at"), F.col("received_at"))
    msgs = messages.groupBy("msg_id").agg(first_copy.alias("m")).select("m.*").filter(F.col("trip_ref").isNotNull())
    first = msgs.groupBy("trip_ref").agg(F.min("received_at").alias("first_at"))
    later = msgs.filter(F.col("action").isin("correct", "void")).join(first, "trip_ref")
    lag = micros_between(F.col("first_at"), F.col("received_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        later.groupBy(F.to_date("first_at").alias("first_day"))
        .agg(F.count(F.lit(1)).alias("revisions"), F.count_if(F.col("action") == "void").alias("voids"), q.alias("_q"))
        .select("first_day", "revisions", "voids", F.col("_q")[0].alias("lag_seconds_p50"),
                F.col("_q")[1].alias("lag_seconds_p95"))
    )


def tip_rate_by_daypart_and_cell(enriched: DataFrame) -> DataFrame:
    """For card trips (payment type 1) with a positive fare: per pickup cell
    and part of day, the trips, the share that recorded a tip and the mean tip
    as a fraction of the fare, with the number of such trips."""
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    card = enriched.filter((F.col("payment_type") == 1) & (fare > 0) & tip.isNotNull() & F.col(PICKUP_CELL).isNotNull())
    return (
        card.groupBy(PICKUP_CELL, DAYPART)
        .agg(_n("trips"), F.avg((tip > 0).cast("double")).alias("tipped_share"), F.avg(tip / fare).alias("mean_tip_rate"))
    )
