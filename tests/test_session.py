"""Session helpers: output locations and settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tripwise import session


def test_outputs_of_different_inputs_stay_apart():
    a = session.dataset_tag("/data/a/sf0.01")
    b = session.dataset_tag("/data/b/sf0.01/")
    assert a.startswith("sf0.01-") and b.startswith("sf0.01-") and a != b
    assert session.dataset_tag("/data/a/sf0.01/") == a


def test_output_root_prefers_the_explicit_setting(spark):
    assert session.output_root(spark) == spark.conf.get(session.OUTPUT_DIR_CONF).rstrip("/")
    path = session.table_path(spark, "/data/a/sf0.01", "raw_trips")
    assert path.startswith(session.output_root(spark)) and path.endswith("/raw_trips")


@pytest.mark.parametrize("warehouse", ["/mnt/shared/tables", "file:/mnt/shared/tables/", "hdfs://names/tables"])
def test_a_cluster_keeps_tables_in_its_warehouse(warehouse):
    # A stand-in for a cluster's session: its warehouse may be a mounted folder.
    cluster = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=SimpleNamespace(master="spark://head:7077")
    )
    assert session.output_root(cluster) == warehouse.rstrip("/") + "/tripwise"


def test_checkpoint_root_reads_the_session(spark):
    assert session.checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_recommended_settings_do_not_override_explicit_ones(spark):
    s = session.build_session(**{"spark.sql.sources.partitionOverwriteMode": "static"})
    assert s is spark
    assert s.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_stored_tables_do_not_keep_the_estimates_of_joins(spark):
    numbers = spark.range(10)
    for _ in range(5):
        numbers = session.stored(numbers.join(numbers.withColumnRenamed("id", "other"), numbers["id"] == F.col("other")).select("id"))
    assert numbers.count() == 10
    assert int(str(numbers._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
