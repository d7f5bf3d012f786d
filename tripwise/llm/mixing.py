"""Mixing corpus sources to target weights.

Every source's documents are shuffled into one stream of words, which is cut
into blocks of equal length and starts over when it ends. A schedule of slots
says which source gives the next block: slot numbers are spread over the
sources by multiples of the golden ratio, so that any stretch of the schedule
holds the sources in nearly their target shares. The r-th slot of a source
takes the r-th block of its stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.llm.staging import staged, with_running_total
from tripwise.llm.text import word_count
from tripwise.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: Most times that a source's words are taken.
MAX_PASSES = 2
#: Words that one slot of the schedule takes.
BLOCK_WORDS = 512
#: Documents or slots that one task puts in order.
RUN_ROWS = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_no, source_size, runs, target).

    ``runs`` says in how many parts its documents are put in order.

    The mix is shared by weight, but no source gives more than ``MAX_PASSES``
    times its words. What it can't give goes to the others by weight: sorted by
    how soon they fill up, the first sources are full, and all others get the
    same amount for each unit of weight. One row per source is sorted, never
    documents.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / RUN_ROWS).alias("runs")
    )
    number = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(w)) for w in SOURCE_WEIGHTS))
    sources = sources.withColumn("source_no", number).withColumns(
        {
            "weight": F.get(weights, F.col("source_no") % len(SOURCE_WEIGHTS)),
            "most": F.col("source_size") * float(MAX_PASSES),
        }
    )
    by_fill = W.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = W.partitionBy()
    given = F.coalesce(F.sum("most").over(by_fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * MIX_SHARE - given) / open_weight
    return (
        sources.withColumn("level", level)
        .withColumn("is_full", F.col("most") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("is_full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            "runs",
            F.when(F.col("is_full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def golden_step(total: int) -> int:
    """A number near total over the golden ratio whose multiples spread best over 0 to total - 1.

    How unevenly multiples of g fall modulo n is bounded by the sum of the
    quotients in Euclid's algorithm for both, which the golden ratio keeps at one each.
    """

    def unevenness(step: int) -> float:
        a, b, quotients = total, step, 0
        while b:
            quotients += a // b
            a, b = b, a % b
        return quotients if a == 1 else math.inf

    near = round(total * (math.sqrt(5) - 1) / 2)
    return min(range(max(1, near - 50), near + 51), key=lambda step: (unevenness(step), abs(step - near)))


def slot_schedule(sources: DataFrame) -> DataFrame:
    """The order in which sources give blocks: (slot, source_no, rank).

    ``sources`` has source_no and words, the whole number of words to take.
    With n slots in all, slot k stands at place k * g mod n, where g is about n
    over the golden ratio and shares no factor with n (see ``golden_step``).
    These places are the numbers 0 to n - 1, each once, and every source owns as
    many neighbouring places as it has blocks to give.
    """
    spark = sources.sparkSession
    owned = sources.withColumn("slots", F.ceil(F.col("words") / BLOCK_WORDS)).withColumn(
        "last_place", F.sum("slots").over(W.orderBy("source_no")) - 1
    )
    total = owned.agg(F.sum("slots")).first()[0] or 0
    step = golden_step(total)
    # Places and sources meet in cells, so that each slot sees few sources.
    cell = max(1, total // 10_000)
    first_place = F.col("last_place") - F.col("slots") + 1
    cells = owned.filter(F.col("slots") > 0).select(
        "source_no",
        first_place.alias("first_place"),
        "last_place",
        F.explode(F.sequence(F.floor(first_place / cell), F.floor(F.col("last_place") / cell))).alias("cell"),
    )
    whole = "decimal(19,0)"
    place = F.pmod(F.col("id").cast(whole) * F.lit(step).cast(whole), F.lit(max(1, total)).cast(whole)).cast("long")
    slots = (
        spark.range(total)
        .select(F.col("id").alias("slot"), place.alias("place"))
        .withColumn("cell", F.floor(F.col("place") / cell))
        .join(cells, "cell")
        .filter(F.col("place").between(F.col("first_place"), F.col("last_place")))
        .select("slot", "source_no", F.floor(F.col("slot") / RUN_ROWS).alias("run"), F.lit(1).alias("one"))
    )
    return with_running_total(slots, "source_no", "run", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes from each document.

    ``sizes`` has doc_id, source and size (words, bigint); it is read several
    times, so pass a stored table. Returns its rows with source_size, target,
    taken (words, repeats counted) and first_slot, the place of the document's
    first words in the schedule (NULL if nothing is taken). A document is taken
    at most ``MAX_PASSES`` times; where a source's target ends within a document,
    a part of it. Documents without words are never taken. Reruns agree: the
    shuffle depends on doc_id, size and ``seed`` alone. A NULL source is a source
    of its own.
    """
    targets = staged(source_targets(sizes))
    schedule = slot_schedule(targets.select("source_no", F.round("target").cast("long").alias("words")))
    # Position of a document in its source's shuffled stream.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11)
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    streamed = numbered.withColumn("draw", draw).withColumn(
        "run", F.floor(F.col("draw") / F.lit(float(2**53)) * F.col("runs"))
    )
    placed = staged(
        with_running_total(streamed, "source_no", "run", ["draw", "doc_id", "size"], "size", "start").drop("run", "runs", "draw")
    )
    words = F.round("target").cast("long")
    passes = placed.filter(F.col("size") > 0).select(
        "source_no", "start", "size", words.alias("words"),
        F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))).alias("pass"), "source_size",
    ).withColumn("at", F.col("pass") * F.col("source_size") + F.col("start"))
    end = F.least(F.col("at") + F.col("size"), F.col("words"))
    pieces = (
        passes.withColumn("end", end)
        .filter(F.col("at") < F.col("end"))
        .select(
            "source_no", "start", "at", "end",
            F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))).alias("rank"),
        )
        .withColumn(
            "piece",
            F.least("end", (F.col("rank") + 1) * BLOCK_WORDS) - F.greatest("at", F.col("rank") * BLOCK_WORDS),
        )
    )
    taken = (
        pieces.join(schedule, ["source_no", "rank"])
        .groupBy("source_no", "start")
        .agg(F.sum("piece").alias("_taken"), F.min("slot").alias("first_slot"))
        .withColumn("_has_words", F.lit(True))
    )
    return (
        placed.withColumn("_has_words", F.col("size") > 0)
        .join(taken, ["source_no", "start", "_has_words"], "left")
        .withColumn("taken", F.coalesce("_taken", F.lit(0)).cast("long"))
        .drop("_taken", "_has_words", "source_no", "start")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of every document: (doc_id, source, size), stored."""
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mix_sources(document_sizes(read_table(spark, sf_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: documents with their columns, in the order of the schedule.

    Texts stay whole: a document comes as often as the mix takes its words,
    rounded, so at most one per source counts for more or less than planned.
    Documents without words are left out. Rows that repeat doc_id, source and size are
    taken alike.
    """
    key = ["doc_id", "source", "size"]
    mix = mix_sources(document_sizes(docs), seed).groupBy(*key).agg(
        F.max(F.round(F.try_divide("taken", "size")).cast("int")).alias("_times"), F.min("first_slot").alias("_slot")
    )
    times = staged(mix.filter(F.col("_times") > 0).select(*(F.col(k).alias(f"_{k}") for k in key), "_times", "_slot"))
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), word_count(F.col("text")).alias("_words"))
    return (
        whole.join(
            times,
            F.col("doc.doc_id").eqNullSafe(F.col("_doc_id"))
            & F.col("doc.source").eqNullSafe(F.col("_source"))
            & (F.col("_words") == F.col("_size")),
        )
        .select("doc", "_slot", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_time"))
        .repartitionByRange("_time", "_slot")
        .sortWithinPartitions("_time", "_slot")
        .select("doc.*")
    )
