"""Documents dealt to numbered shards by jump consistent hashing.

A document's key decides its shard together with the number of shards, without
any table. When a shard is added, only the documents that move into it change
their place. Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import with_places
from tripwise.llm.text import bound, or_empty
from tripwise.sources.tables import read_table

SHARDS = 40
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16
#: The hash's generator of random numbers: state = state * MULTIPLIER + 1, modulo 2**64.
MULTIPLIER = 2862933555777941757
#: Jumps made before a longer loop is tried; a key makes about ln(shards) of them.
USUAL_JUMPS = 32
_STATE = "decimal(20,0)"


def jumps(key: Column, shards: int) -> Column:
    """A struct of ``shard``, from 0 to shards - 1, and ``next``, the shard that the key jumps to once there are more than ``next``.

    ``key`` is a 64-bit hash. Its jumps lead through ever higher shards, the same for
    any number of shards; the last one below ``shards`` counts."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    whole = lambda n: F.lit(str(n)).cast(_STATE)

    def jump(at: Column, _: Column) -> Column:
        moved = bound(
            F.pmod(at["state"] * whole(MULTIPLIER) + whole(1), whole(1 << 64)).cast(_STATE),
            lambda state: F.struct(
                state.alias("state"),
                at["next"].alias("shard"),
                ((at["next"] + 1) * (F.lit(float(1 << 31)) / (F.floor(state / whole(1 << 33)).cast("double") + 1))).cast("long").alias("next"),
            ),
        )
        return F.when(at["next"] < shards, moved).otherwise(at)

    start = F.struct(
        F.pmod(key.cast(_STATE), whole(1 << 64)).cast(_STATE).alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")
    )
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    return bound(
        usual,
        lambda at: F.when(at["next"] >= shards, at).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(shards)), at, jump)),
    )


def with_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard if there were one more.

    Equal keys share a shard; NULL keys count as equal."""
    at = jumps(F.xxhash64(key), shards)
    return (
        docs.withColumn("_jumps", at)
        .withColumn("shard", F.col("_jumps.shard").cast("int"))
        .withColumn("grown_shard", F.when(F.col("_jumps.next") == shards, F.lit(shards)).otherwise(F.col("shard")).cast("int"))
        .drop("_jumps")
    )


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: (doc_id, size, text_crc32, shard, slot, grown_shard).

    ``docs`` has doc_id and text, of which NULL takes no bytes. Slots number the documents of a
    shard from 0 in the order of their ids, NULL first; repeated rows have slots of their own."""
    text = or_empty(F.col("text"))
    rows = with_shards(
        docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
        shards,
    )
    return with_places(rows, ["shard"], ["doc_id"]).select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, location: str, shards: int = SHARDS) -> None:
    """Write documents with all their columns into one folder per shard (``shard=0``, ...), of as many files as its size asks for."""
    with_shards(docs, shards).drop("grown_shard").hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(location)


def sharding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, by the law that its key alone decides."""
    plan = shard_plan(read_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
