"""Structured Streaming versions of the flattening and the daily event counts.

Export shards are read as a file stream with the declared export schema. Both
jobs keep their progress in a checkpoint folder, so a stopped job restarts
where it left off without reading a shard twice.

* ``stream_flat_events``: flattening is stateless, so the stream writes flat
  rows straight to a Parquet sink partitioned by local date (exactly once
  through the sink's commit log).
* ``stream_daily_event_counts``: running events and distinct devices per
  (stored event_date, event_name). Distinct counts are not a streaming
  aggregate, so each micro-batch writes its partial result under its batch id
  (a replayed batch overwrites its own folder), and the report merges the
  partials: events are summed, devices are counted over the distinct
  (date, name, device) rows of all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwork.functions.keys import PROPERTY_TZ
from clickwork.operators.flatten import flatten_events
from clickwork.sources.export import EXPORT_DDL


def read_export_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Shards of ``folder`` (optionally only files matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(EXPORT_DDL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_flat_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                       tz: str = PROPERTY_TZ, available_now: bool = True,
                       file_glob: str | None = None) -> StreamingQuery:
    """Start the flattening stream from the shards in ``source`` into ``target``."""
    flat = flatten_events(read_export_stream(spark, source, file_glob), tz)
    writer = (flat.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).partitionBy("event_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_partials(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("events"))
        devices = (batch.where(F.col("user_pseudo_id").isNotNull())
                   .select("event_date", "event_name", "user_pseudo_id").distinct())
        counts.write.mode("overwrite").parquet(os.path.join(state_dir, "events", f"batch={batch_id}"))
        devices.write.mode("overwrite").parquet(os.path.join(state_dir, "devices", f"batch={batch_id}"))
    return write


def stream_daily_event_counts(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                              available_now: bool = True, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the counting stream; partial results accumulate under ``state_dir``."""
    rows = read_export_stream(spark, source, file_glob, max_files_per_trigger) \
        .select("event_date", "event_name", "user_pseudo_id")
    writer = (rows.writeStream.foreachBatch(_write_partials(state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_event_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running report from the partials written so far."""
    events = (spark.read.parquet(os.path.join(state_dir, "events"))
              .groupBy("event_date", "event_name").agg(F.sum("events").cast("bigint").alias("events")))
    devices = (spark.read.parquet(os.path.join(state_dir, "devices"))
               .groupBy("event_date", "event_name")
               .agg(F.count_distinct("user_pseudo_id").alias("devices")))
    return events.join(devices, ["event_date", "event_name"], "left").select(
        "event_date", "event_name", "events", F.coalesce("devices", F.lit(0)).alias("devices"))
