"""Hand-built rows with the results that the stated rules give, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickwork.functions.keys import url_click_id, url_host
from clickwork.operators import forecast, paths
from clickwork.plans import loading, pipeline
from clickwork.session import scratch_path


def test_url_parts_with_empty_values(spark):
    urls = ["file:///a/b", "no scheme", "https://h.com:80/?wbraid=&x=1&wbraid=abc", "https://h.com?wbraid=q#f", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string") \
        .select("i", url_host("u").alias("host"), url_click_id("u", "wbraid").alias("id")).orderBy("i").collect()
    assert [(r.host, r.id) for r in rows] == [("", None), (None, None), ("h.com", None), ("h.com", "q#f"), (None, None)]


def test_user_segments(spark):
    # a user none of whose sessions has a medium has no answer to whether one came by cost-per-click
    events = spark.createDataFrame([("a", None), ("b", "add_to_cart"), ("b", None)] + [("c", "page_view")] * 3, "primary_user_id string, event_name string")
    attributed = spark.createDataFrame([("a", (None,)), ("b", ("cpc",)), ("c", ("email",))],
                                       "primary_user_id string, last_non_direct_attribution struct<session_manual_medium string>")
    got = {r[0]: tuple(r)[1:] for r in paths.user_segments(events, attributed).collect()}
    assert got == {"a": (False, None, False, False), "b": (False, True, True, True), "c": (True, False, False, True)}


def _ads_tables(spark):
    day = dt.date(2024, 6, 30)
    visits = spark.createDataFrame(
        [("g1", "Spring", "u1", "s1", day), ("g1", "Spring", "u1", "s2", day), ("g2", None, "u2", "s3", day),
         ("g3", "Other", "u3", "s4", day), ("g1", "Spring", "u4", "s5", dt.date(2024, 5, 31))],
        "session_gclid string, session_campaign_name string, primary_user_id string, full_session_id string, session_date date")
    clicks = spark.createDataFrame([("g1", 1), ("g1", 1), ("g2", 1), ("g3", 9)], "click_view_gclid string, campaign_id long")
    campaigns = spark.createDataFrame([(1, 7, "Spring Sale", "SEARCH", "ENABLED", day, day), (1, 7, "Old", "SEARCH", "ENABLED", dt.date(2024, 6, 1), day)],
                                      "campaign_id long, customer_id long, campaign_name string, campaign_advertising_channel_type string, "
                                      "campaign_status string, _data_date date, _latest_date date")
    stats = spark.createDataFrame([(1, day, 10, 3, 2, 1_500_000), (1, day, 5, 1, 1, 250_000), (1, dt.date(2024, 5, 31), 100, 0, 0, 0)],
                                  "campaign_id long, _data_date date, metrics_impressions long, metrics_interactions long, metrics_clicks long, metrics_cost_micros long")
    return visits, clicks, campaigns, stats


def test_every_training_day_counts(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 100.0 + i % 7) for i in range(152)]
    fit = lambda rows: forecast.fit_forecast(spark.createDataFrame(rows, "date date, value double"), [], "date", "value").first()
    changed = [(d, v + 500 * (d == dt.date(2024, 1, 10))) for d, v in days]
    assert fit(days).n_obs == 152 and fit(days).intercept != fit(changed).intercept
    assert fit(days[:1]).n_obs == 1


def test_streams_read_a_table_of_several_files(spark, small):
    folder = scratch_path(spark, "split_export")
    for name in ("web_events", "legacy_events"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert loading.streaming_flat_events(spark, folder).count() == pipeline.export(spark, small).count()


def test_refresh_after_a_stop_and_after_rows_were_withdrawn(spark, small):
    export = pipeline.export(spark, small)
    target = scratch_path(spark, "stopped_refresh")
    # a full load that stopped after some dates: partitions are there, the list of dates is not
    loading.flatten(export.where("table_suffix < '20240105'"), "America/New_York").write.partitionBy("event_date").parquet(target)
    assert loading.refresh_flat_events(export, target, "2024-07-01") is None
    assert loading.loaded_events(spark, target).count() == export.count()
    last = loading.loaded_events(spark, target).agg(F.max("event_date")).first()[0]
    kept = export.where(F.col("table_suffix") < last.strftime("%Y%m%d"))
    kept = kept.where(F.to_date(F.from_utc_timestamp(F.timestamp_micros("event_timestamp"), "America/New_York")) < F.lit(last))
    loading.refresh_flat_events(kept, target, "2024-07-01")
    assert loading.loaded_events(spark, target).agg(F.max("event_date")).first()[0] < last
