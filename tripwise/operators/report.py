"""Cell and route counts and the labelled top-N hotspot report.

Rankings are over the whole window, not per day: a cell can rank on several
days. Ties at the cut are broken by date, then the ranking's cells ascending
with NULL first, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.schema import DROPOFF_CELL, PICKUP_CELL, REPORT_COLUMNS, REPORT_DATE

DEFAULT_TOP_N = 10

PICKUP_LABEL = "TOP_{n}_PICKUP_HEXAGONS"
DROPOFF_LABEL = "TOP_{n}_DROPOFF_HEXAGONS"
ROUTES_LABEL = "TOP_{n}_ROUTES"


def _report_date() -> Column:
    # Every ranking is dated by the pickup, also for dropoffs and routes.
    return F.to_date("pickup_datetime").alias(REPORT_DATE)


def count_pickup_cells(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(PICKUP_CELL, _report_date()).agg(F.count(F.lit(1)).alias("hit_count"))


def count_dropoff_cells(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(DROPOFF_CELL, _report_date()).agg(F.count(F.lit(1)).alias("hit_count"))


def count_routes(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(PICKUP_CELL, DROPOFF_CELL, _report_date()).agg(F.count(F.lit(1)).alias("hit_count"))


def _top(counts: DataFrame, cells: list[str], n: int) -> DataFrame:
    order = [F.desc("hit_count"), F.asc(REPORT_DATE)] + [F.asc_nulls_first(c) for c in cells]
    # orderBy + limit plans as TakeOrderedAndProject: per-partition top-n,
    # never a global sort.
    return counts.orderBy(*order).limit(n)


def label_report_rows(top: DataFrame, label: str) -> DataFrame:
    """Fit a ranking to the report shape with a typed NULL for an unused cell."""
    cols = []
    for c in (PICKUP_CELL, DROPOFF_CELL):
        cols.append(F.col(c) if c in top.columns else F.lit(None).cast("string").alias(c))
    return top.select(*cols, F.col("hit_count").cast("long").alias("hit_count"), F.lit(label).alias("label"), REPORT_DATE)


def top_pickup_cells(enriched: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return label_report_rows(_top(count_pickup_cells(enriched), [PICKUP_CELL], n), PICKUP_LABEL.format(n=n))


def top_dropoff_cells(enriched: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return label_report_rows(_top(count_dropoff_cells(enriched), [DROPOFF_CELL], n), DROPOFF_LABEL.format(n=n))


def top_routes(enriched: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    return label_report_rows(_top(count_routes(enriched), [PICKUP_CELL, DROPOFF_CELL], n), ROUTES_LABEL.format(n=n))


def hotspot_report(enriched: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The three rankings in one labelled table of at most 3N rows.

    One scan and one shuffle: the three groupings are a single GROUPING SETS
    aggregate, and each ranking keeps its N rows through a window limit that
    Spark pushes below the shuffle (WindowGroupLimit), so only N candidates per
    partition and ranking move.
    """
    return ranked_report(daily_counts(enriched), n)


def daily_counts(enriched: DataFrame) -> DataFrame:
    """Trips by day and pickup cell, dropoff cell or both; ``_ranking`` tells which."""
    return (
        enriched.select(PICKUP_CELL, DROPOFF_CELL, _report_date())
        .groupingSets(
            [[PICKUP_CELL, REPORT_DATE], [DROPOFF_CELL, REPORT_DATE], [PICKUP_CELL, DROPOFF_CELL, REPORT_DATE]],
            PICKUP_CELL,
            DROPOFF_CELL,
            REPORT_DATE,
        )
        .agg(F.count(F.lit(1)).alias("hit_count"), F.grouping_id().alias("_ranking"))
    )


def largest_counts(counts: DataFrame, n: int, within: list[str]) -> DataFrame:
    """The N largest counts of each ranking, separately for each value of ``within``."""
    order = Window.partitionBy(*within, "_ranking").orderBy(
        F.desc("hit_count"), F.asc(REPORT_DATE), F.asc_nulls_first(PICKUP_CELL), F.asc_nulls_first(DROPOFF_CELL)
    )
    return counts.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")


def ranked_report(counts: DataFrame, n: int = DEFAULT_TOP_N, within: list[str] | None = None) -> DataFrame:
    """The N largest counts of each ranking, labelled; separately for each value of ``within``."""
    within, gid = list(within or []), F.col("_ranking")
    # grouping_id has one bit per grouping column, pickup the highest:
    # 2 = dropoff grouped out, 4 = pickup grouped out, 0 = all three present.
    label = (
        F.when(gid == 2, F.lit(PICKUP_LABEL.format(n=n)))
        .when(gid == 4, F.lit(DROPOFF_LABEL.format(n=n)))
        .otherwise(F.lit(ROUTES_LABEL.format(n=n)))
    )
    return largest_counts(counts, n, within).select(
        *within, PICKUP_CELL, DROPOFF_CELL, F.col("hit_count").cast("long").alias("hit_count"), label.alias("label"), REPORT_DATE
    )
