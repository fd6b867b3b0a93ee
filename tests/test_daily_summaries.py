"""Active devices from daily sketches, and exports that are stored as dated folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwork.operators import reports
from clickwork.plans import pipeline
from clickwork.plans.reports import rolling_active_devices
from clickwork.sources.export import read_dated_folders


def test_active_devices_equal_exact_counts(spark, small):
    active = {}
    day = lambda text: dt.datetime.strptime(text, "%Y%m%d").date()
    for date, device in pipeline.export(spark, small).select("event_date", "user_pseudo_id").distinct().collect():
        active.setdefault(day(date), set()).add(device)
    rows = rolling_active_devices(spark, small).orderBy("report_date").collect()
    assert [r[0] for r in rows] == [min(active) + dt.timedelta(days=i) for i in range((max(active) - min(active)).days + 1)]
    for row in rows:
        for days, got in zip((1, 7, 30), tuple(row)[1:]):
            exact = len(set().union(*(active.get(row[0] - dt.timedelta(days=i), set()) for i in range(days))) - {None})
            assert got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact


def test_sketches_of_many_devices_stay_close(spark):
    events = spark.range(300_000).selectExpr("string(id % 60000) AS user_pseudo_id", "if(id < 150000, '20240101', '20240103') AS event_date")
    days = reports.rolling_active_devices(reports.device_summaries(events), dt.date(2024, 1, 1), dt.date(2024, 1, 4)).orderBy("report_date").collect()
    assert [d["active_1_day"] > 0 for d in days] == [True, False, True, False]
    assert all(abs(d["active_7_days"] - 60_000) < 3_000 for d in days)


@pytest.mark.parametrize("pattern, shards", [
    ("events_*2024*", {"20240101", "intraday_20240102"}), ("events_2023*", {"20231231"}), ("events_*", {"20231231", "20240101", "intraday_20240102"}),
    ("events_{2024*", set()), ("nothing*", set())])
def test_only_matching_folders_are_read(spark, tmp_path, pattern, shards):
    rows = spark.range(2).selectExpr("id AS event_timestamp", "'view' AS event_name")
    for name in ("events_20231231", "events_20240101", "events_intraday_20240102"):
        wide = rows if name < "events_2024" else rows.withColumn("is_active_user", F.lit(True))
        wide.write.parquet(str(tmp_path / name))
    if pattern != "events_*":
        (tmp_path / "events_damaged").mkdir()
        (tmp_path / "events_damaged" / "part-0.parquet").write_bytes(b"made up: not a Parquet file")
    found = read_dated_folders(spark, str(tmp_path), pattern).collect()
    assert {r["shard"] for r in found} == shards and len(found) == 2 * len(shards)
    assert all(r["partition_date"].strftime("%Y%m%d") == r["shard"][-8:] and r["is_active_user"] == (True if r["shard"] > "2024" else None) for r in found)
