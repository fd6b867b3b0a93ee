"""Loading jobs checked against their SQL: conformed shards, the flat table (batch and stream)."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from clickwork.plans import loading
from clickwork.session import scratch_path
from clickwork.sources.sinks import materialize


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_flat_table_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    flat = loading.flatten_events(spark, root)
    assert len(flat.columns) == 132
    assert_same(flat, duck(root), loading.FLATTEN_EVENTS_SQL)


def test_stream_flattening_matches_batch(spark, small):
    assert_same(loading.streaming_flat_events(spark, small), duck(small), loading.FLATTEN_EVENTS_SQL)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_conformed_shards_and_quarantine(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(loading.conform_shards(spark, root), duck(root), loading.CONFORM_SHARDS_SQL)
    assert_same(loading.flat_event_quarantine(spark, root), duck(root), loading.FLAT_EVENT_QUARANTINE_SQL)


def test_refresh_restarted_after_a_stop_equals_an_uninterrupted_run(spark, small):
    """A run that dies after writing one partition, then reruns, ends like a clean run."""
    import datetime as dt
    import tempfile

    from pyspark.sql import functions as F

    from clickwork.operators.flatten import flatten_events
    from clickwork.plans import pipeline

    export = pipeline.export(spark, small)
    loaded = export.where(F.col("table_suffix") <= "20240625")
    scratch = tempfile.mkdtemp(prefix="refresh-test-")
    clean, stopped = f"{scratch}/clean", f"{scratch}/stopped"
    for target in (clean, stopped):
        loading.refresh_flat_events(loaded, target, "2024-07-01")
    c = loading.refresh_checkpoint(spark, stopped, "2024-07-01")
    # the interrupted run: only the checkpoint day got rewritten before the stop
    partial = flatten_events(export.where(F.col("table_suffix") >= (c - dt.timedelta(days=1)).strftime("%Y%m%d")))
    (partial.where(F.col("event_date") == F.lit(c)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(stopped))
    loading.refresh_flat_events(export, stopped, "2024-07-01")
    loading.refresh_flat_events(export, clean, "2024-07-01")
    cols = loading.REFRESH_COLUMNS
    a = spark.read.parquet(clean).select(*cols)
    b = spark.read.parquet(stopped).select(*cols)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_written_steps_read_small_pieces(spark):
    path = scratch_path(spark, "numbers")
    spark.range(6_000_000).select(F.xxhash64("id").alias("number")).coalesce(1).write.option("parquet.block.size", 8 << 20).parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        copy = materialize(spark.read.parquet(path).withColumn("task", F.spark_partition_id()), "numbers_by_task")
        assert copy.select("task").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
