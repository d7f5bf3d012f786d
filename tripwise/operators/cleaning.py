"""NULL-aware cleaning rules and exact deduplication.

A rule removes a row only when its test is TRUE for a row inside the window:
a NULL test keeps the row, exactly like a SQL ``DELETE ... WHERE``. All rules
of a pass are fused into one filter so the scan, the filter and the partial
aggregation of the dedup run in one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.geo import trip_distance_m
from tripwise.functions.temporal import DateLike, pickup_date
from tripwise.operators.window import DEFAULT_END, DEFAULT_START, in_window
from tripwise.schema import REPORT_DATE, TRIP_COLUMNS

VALID_CODES = (1, 2, 3, 4, 5, 6)
VALID_TRIP_TYPES = (1, 2)


@dataclass(frozen=True)
class Rule:
    """A named reject test over the trip columns."""

    name: str
    test: Column


def _rules() -> list[Rule]:
    return [
        Rule("rate_code", ~F.col("rate_code").isin(*VALID_CODES)),
        Rule("passenger_count", F.col("passenger_count") <= 0),
        Rule("longitude", (F.col("pickup_longitude") == 0) | (F.col("dropoff_longitude") == 0)),
        Rule("latitude", (F.col("pickup_latitude") == 0) | (F.col("dropoff_latitude") == 0)),
        Rule("payment_type", ~F.col("payment_type").isin(*VALID_CODES)),
        Rule("trip_type", ~F.col("trip_type").isin(*VALID_TRIP_TYPES)),
    ]


def default_rules() -> list[Rule]:
    """The six rules applied by :func:`clean_trips`, in reporting order."""
    return _rules()


def zero_distance_rule() -> Rule:
    """Opt-in rule: zero metered distance or both ends at the same place."""
    return Rule("zero_distance", (F.col("trip_distance") == 0) | (trip_distance_m() == 0))


def rule(name: str) -> Rule:
    for r in [*_rules(), zero_distance_rule()]:
        if r.name == name:
            return r
    raise KeyError(name)


def fires(test: Column, start: DateLike, end: DateLike) -> Column:
    """TRUE exactly when a row is inside the window and its test is TRUE."""
    return F.coalesce(test & in_window(start, end), F.lit(False))


def delete_in_window(
    trips: DataFrame, condition: Column, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """Remove in-window rows for which ``condition`` is TRUE; keep every other row."""
    return trips.filter(~fires(condition, start, end))


def reject_any(rules: Iterable[Rule]) -> Column:
    tests = [r.test for r in rules]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def apply_rules(
    trips: DataFrame, rules: Iterable[Rule], start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """Apply several rules in one fused filter. Removing p then q equals
    removing (p OR q) under the same NULL rule, so order never matters."""
    rules = list(rules)
    if not rules:
        return trips
    return trips.filter(~fires(reject_any(rules), start, end))


def clean_rule(trips: DataFrame, name: str, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Apply one named rule inside the window, keeping all other rows."""
    return delete_in_window(trips, rule(name).test, start, end)


def dedup_trips(trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """One row per distinct combination of the 23 trip columns within the window.

    The aggregation hashes all 23 columns, so even a pickup point holding a
    third of all rows spreads evenly over the shuffle; the map-side partial
    aggregate collapses copies before they are shuffled.
    """
    return trips.filter(in_window(start, end)).select(*TRIP_COLUMNS).distinct()


def clean_trips(
    trips: DataFrame,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    rules: Iterable[Rule] | None = None,
) -> DataFrame:
    """Window filter, the six rules in one pass, then exact dedup."""
    rules = list(default_rules() if rules is None else rules)
    kept = trips.filter(in_window(start, end))
    if rules:
        kept = kept.filter(~F.coalesce(reject_any(rules), F.lit(False)))
    return kept.select(*TRIP_COLUMNS).distinct()


def quarantine_rejected_trips(
    trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END
) -> DataFrame:
    """In-window rows broken by at least one rule, with the names of all the
    rules they break (in rule order); repeats kept."""
    return (
        trips.filter(in_window(start, end))
        .select(*TRIP_COLUMNS, rule_reasons().alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def rule_reasons(rules: Iterable[Rule] | None = None) -> Column:
    """Names of the rules whose test is TRUE for a row, in rule order."""
    rules = list(default_rules() if rules is None else rules)
    return F.filter(
        F.array(*[F.when(F.coalesce(r.test, F.lit(False)), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def rejection_breakdown(trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Per window day with rows and per rule, how many rows the rule rejects
    (0 allowed). One aggregation pass: a conditional count per rule, then an
    unpivot of six columns per day."""
    rules = default_rules()
    counts = (
        trips.filter(in_window(start, end))
        .groupBy(pickup_date().alias(REPORT_DATE))
        .agg(*[F.count_if(F.coalesce(r.test, F.lit(False))).alias(r.name) for r in rules])
    )
    stack = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    return counts.selectExpr(REPORT_DATE, f"stack({len(rules)}, {stack}) as (rule, rejected)")


def daily_trip_summary(trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Per window day: raw rows, rows rejected by any rule, extra copies that
    dedup removes, and rows kept. raw = rejected + duplicate + kept.

    One shuffle: rows are grouped by all 23 columns plus the reject flag (the
    grouping the dedup needs anyway, pre-aggregated map-side), and the per-day
    totals are summed from the copy counts.
    """
    rejected = F.coalesce(reject_any(default_rules()), F.lit(False))
    groups = (
        trips.filter(in_window(start, end))
        .groupBy(*TRIP_COLUMNS, rejected.alias("_rejected"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return groups.groupBy(pickup_date().alias(REPORT_DATE)).agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.sum(F.when(F.col("_rejected"), F.col("_copies")).otherwise(0)).cast("long").alias("rejected_rows"),
        F.sum(F.when(~F.col("_rejected"), F.col("_copies") - 1).otherwise(0)).cast("long").alias("duplicate_rows"),
        F.count_if(~F.col("_rejected")).cast("long").alias("kept_rows"),
    )


def duplicate_groups(trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Distinct in-window rows occurring at least twice, with their copies."""
    return (
        trips.filter(in_window(start, end))
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


# Columns that tell one trip from another, and the parts of a charged total.
TRIP_IDENTITY = [
    "vendor_id", "pickup_datetime", "dropoff_datetime",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "imp_surcharge"]


def conflicting_trip_records(cleaned: DataFrame) -> DataFrame:
    """Trips that are stored in several versions, with the columns in which these differ.

    A column differs if its smallest and largest value do, or if only some rows have one."""
    others = [c for c in TRIP_COLUMNS if c not in TRIP_IDENTITY]
    seen = [F.struct(F.min(c).alias("least"), F.max(c).alias("most"), F.count(c).alias("known")).alias(f"_{c}") for c in others]
    versions = F.count(F.lit(1)).alias("versions")
    differs = [
        F.when((F.col(f"_{c}.least") != F.col(f"_{c}.most")) | F.col(f"_{c}.known").between(1, F.col("versions") - 1), F.lit(c))
        for c in others
    ]
    return (
        cleaned.groupBy(*TRIP_IDENTITY).agg(versions, *seen)
        .filter(F.col("versions") > 1)
        .select(*TRIP_IDENTITY, "versions", F.array_compact(F.array(*differs)).alias("differing_columns"))
    )


def fare_total_mismatches(cleaned: DataFrame) -> DataFrame:
    """Trips whose charged total is not the sum of its parts, with that sum and the difference."""
    money = "decimal(22,2)"
    parts = sum((F.coalesce(F.col(c), F.lit(0)).cast("decimal(12,2)") for c in FARE_PARTS), F.lit(0).cast("decimal(12,2)"))
    return (
        cleaned.select(*TRIP_COLUMNS, parts.cast(money).alias("parts_total"))
        .withColumn("difference", (F.col("total_amount") - F.col("parts_total")).cast(money))
        .filter(F.col("difference") != 0)
    )
