"""Trip traits that occur together unusually often."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.enrich import enriched_trips
from tripwise.schema import DAYPART, DROPOFF_CELL, PICKUP_CELL
from tripwise.session import checkpoint_root
from tripwise.sources.tables import read_trips

TRAIT_COLUMNS = [
    "vendor_id", "store_and_fwd_flag", "rate_code", "passenger_count", "payment_type", "trip_type", DAYPART, PICKUP_CELL, DROPOFF_CELL,
]


def _named_traits() -> list[Column]:
    named = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in TRAIT_COLUMNS]
    return [*named, F.when(F.col("tip_amount") > 0, "tipped=yes").when(F.col("tip_amount").isNotNull(), "tipped=no")]


def trip_traits() -> Column:
    """A trip's traits as texts ``column=value``; NULL columns give none."""
    return F.array_compact(F.array(*_named_traits()))


def numbered_traits(known: Column) -> Column:
    """A trip's traits as their places, from 1, in the array ``known``; others are left out."""
    return F.array_compact(F.array(*(F.nullif(F.array_position(known, t), F.lit(0)).cast("int") for t in _named_traits())))


def trait_rules(enriched: DataFrame, percent: int = 1, gain_percent: int = 20) -> DataFrame:
    """Rules by which some traits make another one likelier: (if_traits, then_trait, trips, confidence, lift).

    A rule holds for at least ``percent`` of all trips, and its confidence exceeds that of every rule
    with fewer conditions by at least ``gain_percent``, so that no needless condition is listed.

    Spark's FP-growth finds the frequent sets of traits. It keeps all trips at hand, so they hold
    numbers instead of texts, and only of traits that are frequent by themselves. All else sees these sets only, whose
    number depends on the required share and not on the number of trips. Counts are compared as
    whole numbers, so that limits are met exactly.
    """
    checkpoint_root(enriched.sparkSession)
    trips = enriched.select(*TRAIT_COLUMNS, "tip_amount").checkpoint()
    total = trips.count()
    # Each column has at most 100 / percent such values.
    frequent = trips.select(F.explode(trip_traits()).alias("trait")).groupBy("trait").count().filter(F.col("count") * 100 >= total * percent)
    known = F.array(*(F.lit(r["trait"]) for r in frequent.orderBy(F.desc("count"), "trait").collect())).cast("array<string>")
    # A little lower, as the exact limit follows.
    model = FPGrowth(itemsCol="items", minSupport=percent / 100 * 0.999).fit(trips.select(numbered_traits(known).alias("items")))
    sets = (
        model.freqItemsets.filter(F.col("freq") * 100 >= total * percent)
        .select(F.array_sort(F.transform("items", lambda i: F.element_at(known, i))).alias("traits"), F.col("freq").alias("n"))
        .unionByName(enriched.sparkSession.range(1).select(F.array().cast("array<string>").alias("traits"), F.lit(total).cast("long").alias("n")))
        .checkpoint()
    )

    def counted(traits: str, name: str) -> DataFrame:
        return sets.select(F.col("traits").alias(traits), F.col("n").alias(name))

    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # At least (100 + gain) / 100 times the confidence of the rule "some, then trait".
    stands_out = whole("trips") * whole("n_some") * 100 >= whole("n_some_then") * whole("n_if") * (100 + gain_percent)
    rules = (
        sets.filter(F.size("traits") > 1).select(F.col("n").alias("trips"), "traits", F.explode("traits").alias("then_trait"))
        .select("trips", "then_trait", F.array_remove("traits", F.col("then_trait")).alias("if_traits"))
        .join(counted("if_traits", "n_if"), "if_traits")
        .join(counted("then", "n_then"), F.array("then_trait") == F.col("then"))
        .drop("then")
        .withColumns({"n_some": F.lit(total), "n_some_then": F.col("n_then")})
        .filter(stands_out).drop("n_some", "n_some_then")
    )
    subsets = F.aggregate(
        "if_traits", F.array(F.array().cast("array<string>")), lambda found, trait: F.concat(found, F.transform(found, lambda s: F.array_append(s, trait)))
    )
    needless = (
        rules.select("*", F.explode(subsets).alias("some")).filter(F.size("some") < F.size("if_traits"))
        .withColumn("some_then", F.array_sort(F.array_append("some", F.col("then_trait"))))
        .join(counted("some", "n_some"), "some").join(counted("some_then", "n_some_then"), "some_then")
        .filter(~stands_out).select("if_traits", "then_trait").distinct()
    )
    confidence = F.col("trips") / F.col("n_if")
    return rules.join(needless, ["if_traits", "then_trait"], "left_anti").select(
        "if_traits", "then_trait", "trips", confidence.alias("confidence"), (confidence / (F.col("n_then") / F.lit(total))).alias("lift")
    )


def trip_trait_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trait_rules(enriched_trips(read_trips(spark, sf_dir)))
