"""Session settings and the storage locations a job writes to."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; each is only applied when the session lacks it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Static overwrite: a full refresh must not keep partitions of days that
    # became empty.
    "spark.sql.sources.partitionOverwriteMode": "static",
}

OUTPUT_DIR_CONF = "spark.tripwise.outputDir"


def build_session(master: str | None = None, app_name: str = "tripwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session. Explicit ``conf`` always applies; each
    recommended setting applies only when the cluster's configuration does
    not set it already."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    cluster = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key not in conf and not cluster.contains(key):
            spark.conf.set(key, value)
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder where a job's tables and archives live.

    ``spark.tripwise.outputDir`` wins when set; otherwise tables go under the
    session's warehouse directory, where Spark keeps its own tables. On a cluster
    that is shared storage, which may well be mounted as a plain folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tripwise"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it. Only a
    session that runs on this machine alone gets a temporary one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="tripwise-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    For loops of many rounds: ``checkpoint()`` keeps the size that Spark estimated for the plan
    before, joins multiply such estimates, and after some 15 rounds the numbers are so long
    that planning never ends. Files have their own size."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_tag(path: str) -> str:
    """Short, stable name for an input folder, used to keep outputs apart:
    its last path component plus a hash of the whole path."""
    parsed = urlparse(path)
    parts = [p for p in (parsed.path or path).rstrip("/").split("/") if p]
    digest = hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{parts[-1] if parts else 'default'}-{digest}"


def table_path(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Location of the named output table for jobs reading ``sf_dir``."""
    return f"{output_root(spark)}/{dataset_tag(sf_dir)}/{name}"
