"""Intermediate tables, distributed running totals and values sent to tasks."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.session import checkpoint_root


def staged(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    What comes after reads the files, so neither a second use nor a lost
    executor repeats the work before. The files stay until the checkpoint
    folder is cleaned, as checkpoints do.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value of bounded size; calling the result inside a task unpacks it.

    The value's class travels along, as executors may not have this package."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def literal_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table, built as literals inside the plan."""
    structs = [F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def with_running_total(df: DataFrame, group: str, block: str, order: list[str | Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``block`` cuts each group into runs of consecutive rows (it rises with
    ``order``), so a group of any size is summed by many tasks: totals by block
    give each block its start, and a window within the block does the rest.
    Neither ``group`` nor ``block`` may hold NULL.
    """
    before = (W.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, block)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(W.partitionBy(group).orderBy(block).rowsBetween(*before)), F.lit(0)))
        .select(group, block, "_start")
    )
    within = F.coalesce(F.sum(value).over(W.partitionBy(group, block).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return df.withColumn(name, within).join(starts, [group, block]).withColumn(name, F.col(name) + F.col("_start")).drop("_start")


def with_places(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's place in its group from 0, and ``group_rows``, the group's size.

    Groups and order are columns; NULLs are a group of their own and come first, and
    rows that tie get places in any order. All rows are sorted at once over
    many tasks, so a group may hold any share of them: what a task has of a group is
    numbered there, after as many rows as the tasks before it have.
    """
    # Stored first: sampling the ranges would repeat the work before, and ties need fixed rows.
    rows = staged(df.withColumn("_tie", F.monotonically_increasing_id()))
    keys = [*groups, *order, "_tie"]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = staged(ranged.withColumn("_row", F.monotonically_increasing_id()).drop("_tie"))
    # The upper bits of such a number are the task's own.
    part = F.shiftright("_row", 33)
    named = [F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)]
    found = placed.groupBy(*named, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    same = W.partitionBy(*(f"_group{i}" for i in range(len(groups))))
    earlier = F.sum("_rows").over(same.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    starts = found.withColumn("_shift", F.coalesce(earlier, F.lit(0)) - F.col("_first")).withColumn("group_rows", F.sum("_rows").over(same))
    match = part == F.col("_part")
    for i, g in enumerate(groups):
        match = match & F.col(g).eqNullSafe(F.col(f"_group{i}"))
    return placed.join(starts, match).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"), "group_rows")
