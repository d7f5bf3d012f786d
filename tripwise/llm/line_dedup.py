"""Dropping lines that many documents share (menus, notices, boilerplate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import staged
from tripwise.llm.text import ASCII_SPACE, bound, lower_ascii, or_empty, sha256_hex
from tripwise.sources.tables import read_table

#: Shortest line, in characters, that counts as repeated.
MIN_CHARS = 20
#: Documents that must hold a line for it to go.
MIN_DOCS = 3


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold.

    ``docs`` has doc_id and text. Lines end at line feeds; a NULL or empty text is
    one empty line. Lines compare without white space at either end and with
    A-Z lower-cased, and only those of ``min_chars`` or more count. The document
    with the largest doc_id keeps all its copies of a line. Returns doc_id, text
    (the other lines in order), n_lines (before) and n_dropped. Rows that repeat a
    doc_id count as one document and are cleaned alike; all rows with a NULL id
    count as one document, the smallest.

    Lines travel as 128-bit hashes; of the texts, only a list of dropped line
    numbers meets each one again.
    """
    # Rows that repeat an id may differ in text, so both name a row.
    rows = docs.select("doc_id", or_empty(F.col("text")).alias("text")).withColumn("_version", F.xxhash64("text"))
    line = F.btrim(F.col("line"), F.lit(ASCII_SPACE))
    lines = (
        rows.select("doc_id", "_version", F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1)).alias("pos", "line"))
        .withColumn("line", line)
        .filter(F.length("line") >= min_chars)
        .select("doc_id", "_version", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    # Stored, so that the join below may split a line that very many documents hold.
    repeated = staged(
        lines.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= min_docs)
        .drop("n")
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_version").alias("_dropped_version"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    met = rows.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_dropped_version")), "left"
    )
    rest = bound(
        F.split("text", "\n", -1),
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")),
                lambda pos: F.get(all_lines, pos),
            ),
            "\n",
        ),
    )
    return met.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256")
    )
