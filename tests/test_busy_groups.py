"""Busy users, sessions and items are cut into time slices, with the same results as whole windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwork.operators import events, identity, paths, slices

HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def busy(spark):
    """Keyed events made up for the test: user ``u0`` has half of all rows on one day."""
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, "u0").otherwise(F.concat(F.lit("u"), (F.col("id") % 97).cast("string"))).alias("primary_user_id"),
        (F.lit(20_000 * 24 * HOUR) + F.pmod(F.xxhash64("id"), F.lit(24 * 60)) * 60_000_000).alias("event_micros"),
        (F.col("id") % 7).alias("part"), F.concat(F.lit("item"), (F.col("id") % 3).cast("string")).alias("item_id"),
        F.when(F.col("id") % 11 == 0, F.concat(F.lit("list"), F.col("id").cast("string"))).alias("item_list_id"),
        F.concat(F.lit("/page"), F.col("id").cast("string")).alias("page_location"))
    rows = rows.withColumns({"full_session_id": F.concat_ws("-", "primary_user_id", "part"),
                             "_h": F.md5(F.concat_ws("-", "primary_user_id", "event_micros", "part"))})
    return rows.cache()


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_no_slice_holds_a_busy_day(spark, busy):
    cut = slices.time_slices(busy, ["primary_user_id"], "event_micros", 100)
    held = slices.in_slices(busy, cut, ["primary_user_id"], "event_micros").groupBy("primary_user_id", "_slice").count()
    assert held.agg(F.max("count")).first()[0] < 120
    assert slices.time_slices(busy, ["primary_user_id"], "event_micros", 3000) is None


def test_event_numbers(busy):
    assert _rows(events.number_events(busy, most_rows=100)) == _rows(events.number_events(busy))
    numbers = events.number_events(busy, most_rows=100).where("primary_user_id = 'u0'").select("user_event_number").collect()
    assert sorted(r[0] for r in numbers) == list(range(1, len(numbers) + 1))


def test_no_task_numbers_a_large_share(busy):
    held = events.number_events(busy, most_rows=100).groupBy(F.spark_partition_id()).count()
    assert held.agg(F.max("count")).first()[0] < 600


def test_page_paths(busy):
    views = events.number_events(busy).withColumn("page_title", F.col("page_location"))
    assert _rows(paths.page_paths(views, most_rows=20)) == _rows(paths.page_paths(views))


def test_next_login(busy):
    key = F.struct(F.lit("ga_session_id").alias("key"), F.struct(F.lit(None).cast("string").alias("string_value"), F.col("part").alias("int_value"),
                   F.lit(None).cast("double").alias("float_value"), F.lit(None).cast("double").alias("double_value")).alias("value"))
    export = busy.select(F.when(F.col("part") < 5, F.col("primary_user_id")).alias("user_pseudo_id"), F.col("event_micros").alias("event_timestamp"),
                         F.lit("view").alias("event_name"), F.col("part").alias("event_bundle_sequence_id"), F.lit("s").alias("stream_id"),
                         F.col("item_list_id").alias("user_id"), F.array(key).alias("event_params"))
    assert _rows(identity.session_user_id(export, most_rows=50)) == _rows(identity.session_user_id(export))
