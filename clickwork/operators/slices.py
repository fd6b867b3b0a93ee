"""Cuts busy groups into time slices, so that no window holds more rows than a task can.

A window per user, session or item puts the whole group in one task, and one crawler can
hold half of all rows. Groups with more than ``most_rows`` rows are therefore counted by
minute and cut where the running count passes a multiple of ``most_rows``. Windows then run
within (group, slice), and a small table with one row per group and slice carries counts or
values from earlier slices. Rows of one minute always stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize

MOST_ROWS = 1_000_000
MINUTE_MICROS = 60_000_000


def _minute(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(MINUTE_MICROS)).alias("_minute")


def busy_groups(rows: DataFrame, keys: Sequence[str], most_rows: int = MOST_ROWS, counts: DataFrame | None = None) -> DataFrame | None:
    """The keys of groups with more than ``most_rows`` rows, or None if there are none.

    There is at most one for every ``most_rows`` rows, so every task can hold the list.
    ``counts`` holds the rows per group (``count``), where the caller has counted them.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    busy = materialize(counts.where(F.col("count") > most_rows).select(*keys), "busy_groups")
    return None if busy.isEmpty() else busy


def time_slices(rows: DataFrame, keys: Sequence[str], micros: str, most_rows: int = MOST_ROWS,
                counts: DataFrame | None = None) -> DataFrame | None:
    """(keys, _minute, _slice) of the busy groups, or None if there are none.

    Slices count from 0 and rise with time. Groups with a NULL key are never cut.
    """
    busy = busy_groups(rows, keys, most_rows, counts)
    if busy is None:
        return None
    per_minute = rows.join(F.broadcast(busy), list(keys), "left_semi").groupBy(*keys, _minute(micros)).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_minute")) - F.col("_n")
    return materialize(per_minute.select(*keys, "_minute", F.floor(before / F.lit(most_rows)).alias("_slice")), "time_slices")


def in_slices(rows: DataFrame, slices: DataFrame | None, keys: Sequence[str], micros: str) -> DataFrame:
    """Adds ``_slice``; it is 0 throughout for groups that are not busy."""
    if slices is None:
        return rows.withColumn("_slice", F.lit(0).cast("long"))
    return rows.withColumn("_minute", _minute(micros)).join(slices, [*keys, "_minute"], "left") \
        .withColumn("_slice", F.coalesce("_slice", F.lit(0))).drop("_minute")
