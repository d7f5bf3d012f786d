"""Approximate and sampled answers with stated error bounds.

Each runs in one pass with mergeable, bounded-size state per group (HLL
sketches, quantile summaries) or a stateless per-row decision (sampling), so
cost grows with the data but memory per group does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.temporal import duration_seconds
from tripwise.operators.enrich import enriched_trips
from tripwise.operators.window import DEFAULT_END, DEFAULT_START
from tripwise.schema import DAYPART, DROPOFF_CELL, ENRICHED_COLUMNS, PICKUP_CELL, REPORT_DATE
from tripwise.session import checkpoint_root
from tripwise.sources.tables import read_trips

# HLL sketch size: 2^14 buckets give about 0.8% relative standard error, and
# small sets stay in the sketch's exact coupon mode.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def approx_distinct_cells_per_day(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL pickup cells per day from an HLL sketch."""
    sketch = F.hll_sketch_agg(F.col(PICKUP_CELL), lg_k)
    return (
        enriched.filter(F.col(PICKUP_CELL).isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias(REPORT_DATE))
        .agg(sketch.alias("_s"))
        .select(REPORT_DATE, F.hll_sketch_estimate("_s").cast("long").alias("cells"))
    )


def approx_trip_quantiles(enriched: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Distance and duration quantiles per part of day (NULL a group)."""
    p = [float(x) for x in probs]
    dist = F.percentile_approx(F.col("trip_distance").cast("double"), p, QUANTILE_ACCURACY)
    secs = F.percentile_approx(duration_seconds(), p, QUANTILE_ACCURACY)
    out = enriched.groupBy(DAYPART).agg(dist.alias("_d"), secs.alias("_s"))
    cols = [DAYPART]
    for i, q in enumerate(p):
        tag = f"q{int(round(q * 100))}"
        cols += [F.col("_d")[i].alias(f"distance_{tag}"), F.col("_s")[i].alias(f"seconds_{tag}")]
    order = [DAYPART] + [f"distance_q{int(round(q * 100))}" for q in p] + [f"seconds_q{int(round(q * 100))}" for q in p]
    return out.select(*cols).select(*order)


def heavy_routes(enriched: DataFrame, share: float = 0.001) -> DataFrame:
    """Directed routes carrying more than ``share`` of the trips with both
    cells known, with their trip counts.

    Counts are exact (a map-side combined aggregate keyed by route, bounded by
    the number of cell pairs), which satisfies any estimate bound; the total
    is one scalar aggregate."""
    known = enriched.filter(F.col(PICKUP_CELL).isNotNull() & F.col(DROPOFF_CELL).isNotNull())
    # the route table is read twice (total and filter): checkpoint it once
    routes = known.groupBy(PICKUP_CELL, DROPOFF_CELL).agg(F.count(F.lit(1)).alias("est_trips")).checkpoint()
    # the total is a one-row table: broadcasting it has a proven size bound
    total = routes.agg(F.sum("est_trips").alias("n")).withColumn("_k", F.lit(0))
    threshold = F.col("n") * F.lit(share)
    return (
        routes.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .filter(F.col("est_trips") > threshold)
        .select(PICKUP_CELL, DROPOFF_CELL, F.col("est_trips").cast("long"))
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the row's content and the seed, so the sample
    is the same for the same seed and rows however the data is partitioned
    or retried (``DataFrame.sample`` depends on partitioning)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)
    return df.filter(u < F.lit(fraction))


def _enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enriched_trips(read_trips(spark, sf_dir), DEFAULT_START, DEFAULT_END)


def approx_distinct_cells_per_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_cells_per_day(_enriched(spark, sf_dir))


def approx_trip_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_trip_quantiles(_enriched(spark, sf_dir))


def approx_heavy_routes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return heavy_routes(_enriched(spark, sf_dir), 0.001)


def sample_trips_per_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sample_rows(_enriched(spark, sf_dir), 0.01, seed=20140301).select(*ENRICHED_COLUMNS)
