"""Groups of cells that mostly exchange trips among themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.h3 import cell_parent
from tripwise.operators.enrich import enriched_trips
from tripwise.operators.graph import graph_nodes, trip_edges
from tripwise.schema import DROPOFF_CELL, PICKUP_CELL
from tripwise.session import checkpoint_root, stored
from tripwise.sources.tables import read_trips

#: Gain in modularity below which a cell stays where it is.
LEAST_GAIN = 5e-7


def _chosen_alone(moves: DataFrame) -> DataFrame:
    """Moves that no better one shares a group with; their gains simply add up."""
    order = F.struct("gain", "cell")
    touched = moves.select(order.alias("move"), F.explode(F.array("group", "to_group")).alias("touched"))
    best = touched.withColumn("best", F.max("move").over(Window.partitionBy("touched"))).filter(F.col("move") == F.col("best"))
    return best.groupBy("move.cell").agg(F.count(F.lit(1)).alias("sides")).filter("sides = 2").select("cell")


def trade_groups(enriched: DataFrame, start_resolution: int = 6) -> DataFrame:
    """Every cell with its group, named by the smallest cell in it: (cell, group_id).

    Groups are drawn so that moving any single cell to another group, or to one of its own,
    hardly raises the modularity: the share of trips within groups, beyond what cells with as many trips would
    have by chance. They start as the coarser hexagons, and each round only improves on them.

    In a round, every cell finds its best move from the trips between it and each group. Half of all
    cells then move at once, which is fast but may overshoot. If it does, the round is taken
    back, and from then on only the best move of each group is made, which always gains. Trips are
    counted by pair of cells first, so rounds see pairs, never trips.
    """
    checkpoint_root(enriched.sparkSession)
    known = enriched.select(PICKUP_CELL, DROPOFF_CELL).checkpoint()
    pairs = trip_edges(known).checkpoint()
    total = pairs.agg(F.sum("weight")).first()[0] or 0.0
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    links = both.filter("src != dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    ends = both.groupBy(F.col("src").alias("cell")).agg(F.sum("weight").alias("ends"))
    grouped = (
        graph_nodes(known).join(ends, "cell")
        .select("cell", "ends", cell_parent("cell", start_resolution).alias("group")).checkpoint()
    )
    if not total:
        return grouped.select("cell", F.col("group").alias("group_id"))

    def with_best_move(grouped: DataFrame, turn: int) -> DataFrame:
        sizes = grouped.groupBy("group").agg(F.sum("ends").alias("group_ends"))
        trade = (
            links.join(grouped.select(F.col("cell").alias("dst"), F.col("group").alias("to_group")), "dst")
            .groupBy(F.col("src").alias("cell"), "to_group").agg(F.sum("weight").alias("trade"))
            .join(sizes.select(F.col("group").alias("to_group"), F.col("group_ends").alias("to_ends")), "to_group")
        )
        own = F.col("to_group") == F.col("group")
        # What counts for a group: trips with it, less those expected by its size without the cell.
        pull = F.col("trade") / total - F.col("ends") * (F.col("to_ends") - F.when(own, F.col("ends")).otherwise(0.0)) / (2 * total * total)
        alone = F.struct(F.lit(0.0).alias("pull"), F.concat_ws(":", "cell", F.lit(turn)).alias("to_group"))
        best = (
            grouped.join(trade, "cell").withColumn("pull", pull).groupBy("cell")
            .agg(F.max(F.when(~own, F.struct("pull", "to_group"))).alias("other"), F.max(F.when(own, F.col("pull"))).alias("own_pull"), F.sum(F.when(own, F.col("trade"))).alias("own_trade"))
        )
        stay = F.coalesce("own_pull", -F.col("ends") * (F.col("group_ends") - F.col("ends")) / (2 * total * total))
        return stored(
            grouped.join(sizes, "group").join(best, "cell", "left").withColumn("best", F.greatest("other", alone))
            .select("cell", "ends", "group", "group_ends", F.coalesce("own_trade", F.lit(0.0)).alias("own_trade"),
                    F.col("best.to_group").alias("to_group"), (F.col("best.pull") - stay).alias("gain"))
        )

    def moved(moves: DataFrame, goes: Column) -> DataFrame:
        return moves.select("cell", "ends", F.when(goes, F.col("to_group")).otherwise(F.col("group")).alias("group"))

    goes = F.col("gain") > LEAST_GAIN
    together, going, before, quality, turn = True, 0, None, None, 0
    while True:
        moves = with_best_move(grouped, turn)
        # Trips within cells count for any grouping alike.
        drawn = goes & (F.pmod(F.xxhash64("cell", F.lit(turn)), F.lit(2)) == 0)
        inner, expected, wanting, next_going = moves.agg(
            F.sum("own_trade"), F.sum(F.col("ends") * F.col("group_ends")), F.count_if(goes), F.count_if(drawn)
        ).first()
        now = inner / (2 * total) - expected / (4 * total * total)
        # Where no cell was drawn, nothing could overshoot.
        if together and going and now <= quality:
            moves, together = before, False
        elif not wanting:
            break
        else:
            before, quality, going = moves, now, next_going
        if together:
            grouped = moved(moves, drawn)
        else:
            chosen = _chosen_alone(moves.filter(goes)).withColumn("chosen", F.lit(True))
            grouped = moved(moves.join(chosen, "cell", "left"), F.coalesce("chosen", F.lit(False)))
        turn += 1
    names = moves.groupBy("group").agg(F.min("cell").alias("group_id"))
    return moves.join(names, "group").select("cell", "group_id")


def cell_trade_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trade_groups(enriched_trips(read_trips(spark, sf_dir)))
