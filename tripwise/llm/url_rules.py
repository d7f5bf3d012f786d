"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the start of a path; it covers that host and all its
subdomains, and of several fitting rules the longest wins. Written as
reversed host plus path, every rule is one interval of keys, and rules of one
host nest. A URL is looked up once for each domain it belongs to
(``blog.example.org``, ``example.org``, ``org``). Rule boundaries and URL keys
are sorted together, and the boundary last passed tells the innermost rule
that is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.llm.staging import literal_table
from tripwise.llm.text import lower_ascii, or_empty
from tripwise.sources.tables import read_table

#: (host, start of the path, verdict)
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: URLs of one domain that one task sweeps.
SWEEP_ROWS = 20_000


def url_host(url: Column) -> Column:
    """Lower-case host: between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(F.regexp_extract(or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Path: after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _domains(host: Column) -> Column:
    """The host and every domain above it, labels reversed: ``[org, org.example]``."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), ".")
    )


def _boundaries(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: (domain, key, opens, rule).

    A rule opens at its own path and closes after the last path that starts
    with it; what is open then is the longest other rule around it. A byte 0xFF,
    which UTF-8 never uses, marks the close. Of rules for the same host and
    path, a blocking one holds.
    """
    rules = rules.select(
        F.array_join(F.reverse(F.split(lower_ascii(F.col("host")), r"\.", -1)), ".").alias("domain"),
        F.col("path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict"),
        ).alias("own"),
    ).groupBy("domain", "path").agg(F.max("own").alias("own"))
    starts = rules.filter(F.length("path") > 0).select(
        "domain", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("n")
    )
    around = (
        starts.select("domain", "path", F.expr("left(path, n)").alias("outer"))
        .join(rules.select("domain", F.col("path").alias("outer"), F.col("own").alias("parent")), ["domain", "outer"])
        .groupBy("domain", "path")
        .agg(F.max("parent").alias("parent"))
    )
    key = F.encode("path", "UTF-8")
    return rules.join(around, ["domain", "path"], "left").select(
        "domain",
        F.explode(
            F.array(
                F.struct(key.alias("key"), F.col("own").alias("open")),
                F.struct(F.concat(key, F.expr("X'FF'")).alias("key"), F.col("parent").alias("open")),
            )
        ).alias("b"),
    ).select("domain", "b.key", "b.open")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per distinct URL that a rule fits or not: url, host, path, rule, verdict.

    ``rules`` has host, path and verdict; ``rule`` is the winning rule's host
    and path, or NULL with the ``default`` verdict. NULL URLs are left out:
    no rule fits them. Repeated URLs are judged once. A domain with many
    URLs is dealt to several tasks, each with all of that domain's boundaries.
    """
    parts = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct().withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    keys = parts.filter(F.length("host") > 0).select("url", "path", F.explode(_domains(F.col("host"))).alias("domain"))
    edges = _boundaries(rules)
    shares = (
        keys.join(edges.select("domain").distinct(), "domain", "left_semi")
        .groupBy("domain")
        .agg(F.ceil(F.count(F.lit(1)) / SWEEP_ROWS).cast("int").alias("shares"))
    )
    points = keys.join(shares, "domain").select(
        "domain",
        F.pmod(F.xxhash64("url"), F.col("shares")).cast("int").alias("share"),
        F.encode("path", "UTF-8").alias("key"),
        F.lit(True).alias("is_url"),
        "url",
        F.lit(None).cast(edges.schema["open"].dataType).alias("open"),
    )
    marks = edges.join(shares, "domain").select(
        "domain",
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        "key",
        F.lit(False).alias("is_url"),
        F.lit(None).cast("string").alias("url"),
        "open",
    )
    # A boundary that opens nothing must count too, so the whole struct is wrapped.
    passed = F.last(F.when(~F.col("is_url"), F.struct("open")), ignorenulls=True).over(
        W.partitionBy("domain", "share").orderBy("key", "is_url").rowsBetween(W.unboundedPreceding, 0)
    )
    hits = (
        points.unionByName(marks)
        # Else the joins' partitions by domain alone would serve, with a large domain in one task.
        .repartition("domain", "share")
        .withColumn("hit", passed["open"])
        .filter(F.col("is_url") & F.col("hit").isNotNull())
        .groupBy("url")
        .agg(F.max("hit").alias("hit"))
    )
    return parts.join(hits, "url", "left").select(
        "url", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every page with its URL's host, path, winning rule and verdict."""
    found = judge_urls(pages, rules).filter(F.col("rule").isNotNull()).select("url", "rule", F.col("verdict").alias("_verdict"))
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("_verdict", F.lit("allow")).alias("verdict"),
    )


def judge_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = literal_table(spark, CRAWL_RULES, ["host", "path", "verdict"])
    return judge_pages(read_table(spark, sf_dir, "pages"), rules)
