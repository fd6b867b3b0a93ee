"""Loading jobs: conformed shards, the flat event table, its incremental refresh
and the quarantine of rows the event layer cannot key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickwork.functions.keys import PROPERTY_TZ
from clickwork.operators.flatten import flatten_events as flatten
from clickwork.plans import pipeline
from clickwork.session import scratch_path
from clickwork.sources.sinks import small_splits, write_partitioned

CONFORM_COLUMNS = ["table_suffix", "event_date", "event_timestamp", "event_name",
                   "event_bundle_sequence_id", "user_id", "user_pseudo_id", "stream_id", "platform",
                   "is_active_user", "collected_traffic_source"]


def conform_shards(spark: SparkSession, root: str) -> DataFrame:
    """New and legacy shards as one table with one declared schema."""
    return pipeline.export(spark, root)


CONFORM_SHARDS_SQL = ("SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM legacy_events")


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the whole export and write it partitioned by local date; read it back."""
    target = scratch_path(spark, "flat_events")
    write_partitioned(pipeline.flat_events(spark, root), target)
    return spark.read.parquet(target)


def flat_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write keyable rows to one table and rows without a device, with a reason, to another.

    Both sides come from one pass: rows are tagged, and each write filters the
    tag, so every export row lands in exactly one table.
    """
    export = pipeline.export(spark, root)
    tagged = export.withColumn("reason", F.when(F.col("user_pseudo_id").isNull(), F.lit("no_device")))
    accepted_path = scratch_path(spark, "accepted_events")
    quarantine_path = scratch_path(spark, "quarantined_events")
    tagged.where(F.col("reason").isNull()).drop("reason").write.parquet(accepted_path)
    (tagged.where(F.col("reason").isNotNull())
     .select("table_suffix", "event_date", "event_timestamp", "event_name", "stream_id",
             "event_bundle_sequence_id", "reason")
     .write.parquet(quarantine_path))
    return spark.read.parquet(quarantine_path)


FLAT_EVENT_QUARANTINE_SQL = """
SELECT table_suffix, event_date, event_timestamp, event_name, stream_id, event_bundle_sequence_id,
       'no_device' AS reason
FROM (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM legacy_events)
WHERE user_pseudo_id IS NULL
"""


def _finished_load(spark: SparkSession, target: str) -> tuple[int, list[dt.date]] | None:
    """Number and dates of the last load that finished; None if none did."""
    try:
        loads = spark.read.parquet(f"{target}.loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = loads.groupBy("load").agg(F.array_sort(F.collect_set("event_date")).alias("dates")).orderBy(F.desc("load")).first()
    return (last["load"], last["dates"]) if last else None


def loaded_events(spark: SparkSession, target: str) -> DataFrame:
    """The flat event table as of its last finished load.

    Partitions that a later load found no rows for any more are left out, and so is
    what a stopped load has written for dates that were not there before.
    """
    load = _finished_load(spark, target)
    rows = spark.read.parquet(target)
    return rows.where(F.col("event_date").isin(load[1]) if load and load[1] else F.lit(False))


def refresh_checkpoint(spark: SparkSession, target: str, as_of: str, days: int = 4) -> dt.date | None:
    """The earlier of ``as_of - days`` and the target's greatest event date; None if no load finished."""
    load = _finished_load(spark, target)
    if load is None or not load[1]:
        return None
    return min(dt.date.fromisoformat(as_of) - dt.timedelta(days=days), load[1][-1])


def refresh_flat_events(export: DataFrame, target: str, as_of: str, days: int = 4,
                        tz: str = PROPERTY_TZ) -> dt.date | None:
    """Rebuild every local date from the checkpoint on; full load when none has finished.

    Shards are read from one day before the checkpoint (a late local date can sit
    in the next shard), rows are kept from the checkpoint date on, and only the
    partitions present in the new rows are overwritten (dynamic partition
    overwrite). The dates that now hold rows are then listed beside the table;
    a load counts once its list is written, so a stopped run is done again in full.
    Returns the checkpoint. Read the table with :func:`loaded_events`.
    """
    spark = export.sparkSession
    before = _finished_load(spark, target)
    c = refresh_checkpoint(spark, target, as_of, days)
    rows = export
    if c is not None:
        first_shard = (c - dt.timedelta(days=1)).strftime("%Y%m%d")
        rows = export.where(F.col("table_suffix") >= first_shard)
    flat = flatten(rows, tz)
    if c is not None:
        flat = flat.where(F.col("event_date") >= F.lit(c))
    with small_splits(spark):
        (flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(target))
    dates = flat.select("event_date").distinct()
    if c is not None:
        dates = dates.union(spark.createDataFrame([(d,) for d in before[1] if d < c], "event_date date"))
    dates.withColumn("load", F.lit(before[0] + 1 if before else 1)).coalesce(1).write.mode("append").parquet(f"{target}.loads")
    return c


REFRESH_COLUMNS = ["event_date", "partition_date", "event_timestamp", "event_name", "user_pseudo_id",
                   "ga_session_id", "page_location"]


def _stream_path(root: str, table: str) -> str:
    """A pattern that matches one table, be it a single file or a folder of part files."""
    return os.path.join(root, f"{{{table}}}.parquet")


def streaming_flat_events(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the export as a stream into a partitioned table; read the table back."""
    from clickwork.streaming.jobs import stream_flat_events
    target = scratch_path(spark, "stream_flat_events")
    checkpoint = scratch_path(spark, "stream_flat_events_ckpt")
    for table in pipeline.EXPORT_TABLES:
        with small_splits(spark):
            q = stream_flat_events(spark, _stream_path(root, table), os.path.join(target, table),
                                   os.path.join(checkpoint, table))
            q.awaitTermination()
    parts = [spark.read.parquet(os.path.join(target, t)) for t in pipeline.EXPORT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running events and devices per date and event name from web_events read as a stream."""
    from clickwork.streaming.jobs import daily_event_counts, stream_daily_event_counts
    state = scratch_path(spark, "daily_counts_state")
    checkpoint = scratch_path(spark, "daily_counts_ckpt")
    stream_daily_event_counts(spark, _stream_path(root, "web_events"), state, checkpoint).awaitTermination()
    return daily_event_counts(spark, state)


STREAMING_DAILY_EVENT_COUNTS_SQL = """
SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices
FROM web_events GROUP BY 1, 2
"""


def _flatten_sql() -> str:
    from clickwork.functions.params import FLAT_PARAMS
    leaves = {
        "analytics_storage": "privacy_info.analytics_storage",
        "ads_storage": "privacy_info.ads_storage",
        "uses_transient_token": "privacy_info.uses_transient_token",
        "user_first_touch_timestamp": "make_timestamp(user_first_touch_timestamp)",
        "ltv_revenue": "user_ltv.revenue", "ltv_currency": "user_ltv.currency",
        "device_category": "device.category", "mobile_brand_name": "device.mobile_brand_name",
        "mobile_model_name": "device.mobile_model_name",
        "mobile_marketing_name": "device.mobile_marketing_name",
        "mobile_os_hardware_model": "device.mobile_os_hardware_model",
        "operating_system": "device.operating_system",
        "operating_system_version": "device.operating_system_version",
        "vendor_id": "device.vendor_id", "advertising_id": "device.advertising_id",
        "device_language": "device.language", "is_limited_ad_tracking": "device.is_limited_ad_tracking",
        "browser": "device.web_info.browser", "browser_version": "device.web_info.browser_version",
        "city": "geo.city", "metro": "geo.metro", "region": "geo.region", "country": "geo.country",
        "sub_continent": "geo.sub_continent", "continent": "geo.continent",
        "app_id": "app_info.id", "app_version": "app_info.version",
        "install_store": "app_info.install_store", "firebase_app_id": "app_info.firebase_app_id",
        "install_source": "app_info.install_source",
        "first_user_campaign": "lower(traffic_source.name)",
        "first_user_medium": "lower(traffic_source.medium)",
        "first_user_source": "lower(traffic_source.source)",
        "platform": "platform",
        **{f: f"ecommerce.{f}" for f in (
            "total_item_quantity", "purchase_revenue_in_usd", "purchase_revenue", "refund_value_in_usd",
            "refund_value", "shipping_value_in_usd", "shipping_value", "tax_value_in_usd", "tax_value",
            "unique_items")},
        "ecommerce_transaction_id": "ecommerce.transaction_id",
    }
    t = "collected_traffic_source."
    traffic = {
        "event_manual_campaign_id": t + "manual_campaign_id",
        "event_manual_campaign_name": f"lower({t}manual_campaign_name)",
        "event_manual_source": f"lower({t}manual_source)",
        "event_manual_medium": f"lower({t}manual_medium)",
        "event_manual_content": f"lower({t}manual_content)",
        "event_manual_term": f"lower({t}manual_term)",
        "event_gclid": t + "gclid", "event_dclid": t + "dclid", "event_srsltid": t + "srsltid",
    }

    def first(key, slot):
        return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"

    params = [f"{first(k, slot)} AS {name}" for k, slot, name in FLAT_PARAMS if name != "ga_session_id"]
    cols = (["user_pseudo_id", "stream_id", "event_name", "event_bundle_sequence_id",
             "make_timestamp(event_timestamp) AS event_timestamp",
             "CAST(timezone('America/New_York', make_timestamptz(event_timestamp)) AS DATE) AS event_date",
             "event_server_timestamp_offset", "user_id"]
            + [f"{v} AS {k}" for k, v in leaves.items()]
            + ["is_active_user", "user_properties", "items",
               "CAST(strptime(regexp_extract(table_suffix, '[0-9]+'), '%Y%m%d') AS DATE) AS partition_date",
               f"coalesce({first('ga_session_id', 'int_value')}, 0) AS ga_session_id"]
            + params + [f"{v} AS {k}" for k, v in traffic.items()]
            + ["CASE WHEN contains(page_location, '://') THEN regexp_extract(page_location, "
               "'^.*?://([^/?#:]*)', 1) END AS hostname"])
    return "SELECT " + ",\n  ".join(cols) + "\nFROM export"


def flat_select_sql() -> str:
    """The flat-table SELECT over a relation named ``export``."""
    return _flatten_sql()


# The flat event table: every export row with its struct leaves, promoted
# parameters, lower-cased traffic text, local date and host.
FLATTEN_EVENTS_SQL = "WITH {} {}".format(
    "export AS (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM legacy_events)",
    _flatten_sql())
