"""Exact copies of texts, found by sorting the texts themselves.

Documents are dealt to tasks by ranges of their texts, with range borders
taken from a sample, and sorted, so that equal texts lie side by side and only
neighbours are compared, over their whole length. Texts that make up a large
share of the table never travel: they are counted where they are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.llm.staging import staged
from tripwise.llm.text import lower_ascii, or_empty, sha256_hex
from tripwise.sources.tables import read_table

#: Characters of a text's start and end that decide its range.
EDGE = 48
#: Rows sampled to find texts with very many copies, and how many of them a text must hold.
SAMPLE_ROWS = 20_000
SAMPLE_HITS = 20
#: Bytes of text that a range may hold; larger tables get more ranges than Spark's usual number.
RANGE_BYTES = 256 << 20


def _place(text: Column) -> dict[str, Column]:
    """Where a text sorts: its start, its length and its end. Equal texts agree."""
    text = or_empty(text)
    return {
        "_head": lower_ascii(F.substring(text, 1, EDGE)),
        "_length": F.length(text),
        "_tail": lower_ascii(F.substring(text, -EDGE, EDGE)),
    }


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Mark all but one row of each group of equal texts.

    ``docs`` has doc_id and text, and any other columns. Texts are equal if they
    are identical after lower-casing A-Z; NULL equals the empty text. The row
    with the smallest or the largest doc_id stays (``keep``), NULL ids only if
    there is no other; of rows that repeat that id, one stays. Returns every row:
    ``doc`` (the whole input row), keep_id, group_size, kept and text_sha256 (of
    the lower-cased text).
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")
    # The row number tells repeated rows apart.
    rows = docs.select(row, F.monotonically_increasing_id().alias("_row")).withColumns(_place(F.col("doc.text")))
    place = ["_head", "_length", "_tail"]
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = math.ceil(size / RANGE_BYTES)
    # Without a number, Spark may also join ranges that turn out small.
    number = [ranges] if ranges > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    frequent = (
        docs.sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=1)
        .select(F.xxhash64(*_place(F.col("text")).values()).alias("_key"))
        .groupBy("_key").count().filter(F.col("count") >= SAMPLE_HITS)
    )
    # At most SAMPLE_ROWS / SAMPLE_HITS numbers, give or take chance.
    frequent_keys = [r["_key"] for r in frequent.collect()]
    is_frequent = F.xxhash64(*place).isin(frequent_keys) if frequent_keys else F.lit(False)
    rank = F.struct(F.col("doc.doc_id").isNotNull().alias("known"), F.col("doc.doc_id").alias("id"), F.col("_row").alias("row"))
    if keep == "smallest":
        rank = F.struct(F.col("doc.doc_id").isNull().alias("known"), F.col("doc.doc_id").alias("id"), F.col("_row").alias("row"))
    best = F.max if keep == "largest" else F.min
    found = [F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("best.row") == F.col("_row")).alias("kept")]

    same = W.partitionBy(*place, "_text")
    sorted_rows = (
        rows.filter(~is_frequent)
        .repartitionByRange(*number, *place)
        .withColumn("_text", lower_ascii(F.col("doc.text")))
        .withColumn("best", best(rank).over(same))
        .withColumn("size", F.count(F.lit(1)).over(same))
        .select("doc", *found, sha256_hex(F.col("_text")).alias("text_sha256"))
    )
    if not frequent_keys:
        return sorted_rows
    # Stored, as both uses must see the same row numbers, even if the input comes in another order when it is read again.
    there = staged(rows.filter(is_frequent).select("doc", "_row", sha256_hex(lower_ascii(F.col("doc.text"))).alias("text_sha256")))
    groups = there.groupBy("text_sha256").agg(best(rank).alias("best"), F.count(F.lit(1)).alias("size"))
    counted = there.join(groups, "text_sha256").select("doc", *found, "text_sha256")
    return sorted_rows.unionByName(counted)


def exact_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_copies(docs, keep="largest").select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
