"""Reading the raw event export and the ads tables.

The export arrives as daily shards. Newer shards carry ``collected_traffic_source``
and ``is_active_user``; older ones do not. Reading every shard with one declared
schema makes Spark fill the missing columns (top level and nested) with typed
NULLs, so downstream jobs see one table whatever the shard age.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARAM = ("ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, "
          "float_value: DOUBLE, double_value: DOUBLE>>>")

_ITEM = ("STRUCT<item_id: STRING, item_name: STRING, item_brand: STRING, item_variant: STRING, "
         "item_category: STRING, item_category2: STRING, item_category3: STRING, "
         "item_category4: STRING, item_category5: STRING, price_in_usd: DOUBLE, price: DOUBLE, "
         "quantity: BIGINT, item_revenue_in_usd: DOUBLE, item_revenue: DOUBLE, "
         "item_refund_in_usd: DOUBLE, item_refund: DOUBLE, coupon: STRING, affiliation: STRING, "
         "location_id: STRING, item_list_id: STRING, item_list_name: STRING, "
         "item_list_index: STRING, promotion_id: STRING, promotion_name: STRING, "
         "creative_name: STRING, creative_slot: STRING>")

TRAFFIC_SOURCE_TYPE = ("STRUCT<manual_campaign_id: STRING, manual_campaign_name: STRING, "
                       "manual_source: STRING, manual_medium: STRING, manual_term: STRING, "
                       "manual_content: STRING, gclid: STRING, dclid: STRING, srsltid: STRING>")

# The declared export schema, in the column order of the newest shards.
EXPORT_DDL = ", ".join([
    "table_suffix STRING",
    "event_date STRING",
    "event_timestamp BIGINT",
    "event_name STRING",
    f"event_params {_PARAM}",
    "event_previous_timestamp BIGINT",
    "event_value_in_usd DOUBLE",
    "event_bundle_sequence_id BIGINT",
    "event_server_timestamp_offset BIGINT",
    "user_id STRING",
    "user_pseudo_id STRING",
    "privacy_info STRUCT<analytics_storage: STRING, ads_storage: STRING, uses_transient_token: STRING>",
    f"user_properties {_PARAM}",
    "user_first_touch_timestamp BIGINT",
    "user_ltv STRUCT<revenue: DOUBLE, currency: STRING>",
    "device STRUCT<category: STRING, mobile_brand_name: STRING, mobile_model_name: STRING, "
    "mobile_marketing_name: STRING, mobile_os_hardware_model: STRING, operating_system: STRING, "
    "operating_system_version: STRING, vendor_id: STRING, advertising_id: STRING, "
    "language: STRING, is_limited_ad_tracking: STRING, time_zone_offset_seconds: BIGINT, "
    "web_info: STRUCT<browser: STRING, browser_version: STRING, hostname: STRING>>",
    "geo STRUCT<city: STRING, country: STRING, continent: STRING, region: STRING, "
    "sub_continent: STRING, metro: STRING>",
    "app_info STRUCT<id: STRING, version: STRING, install_store: STRING, "
    "firebase_app_id: STRING, install_source: STRING>",
    "traffic_source STRUCT<name: STRING, medium: STRING, source: STRING>",
    "stream_id STRING",
    "platform STRING",
    "ecommerce STRUCT<total_item_quantity: BIGINT, purchase_revenue_in_usd: DOUBLE, "
    "purchase_revenue: DOUBLE, refund_value_in_usd: DOUBLE, refund_value: DOUBLE, "
    "shipping_value_in_usd: DOUBLE, shipping_value: DOUBLE, tax_value_in_usd: DOUBLE, "
    "tax_value: DOUBLE, transaction_id: STRING, unique_items: BIGINT>",
    f"items ARRAY<{_ITEM}>",
    f"collected_traffic_source {TRAFFIC_SOURCE_TYPE}",
    "is_active_user BOOLEAN",
])

# Table names inside a warehouse folder.
EXPORT_TABLES = ("web_events", "legacy_events")


def table_path(root: str, name: str) -> str:
    """Path of one table inside a warehouse folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder as it is stored."""
    return spark.read.parquet(table_path(root, name))


def read_export(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read export shards with the declared schema.

    Every path is read with the same schema, so columns that old shards lack
    come back as typed NULLs and the union needs no reconciliation.
    """
    return spark.read.schema(EXPORT_DDL).parquet(*list(paths))


def read_export_tables(spark: SparkSession, root: str,
                       tables: Iterable[str] = EXPORT_TABLES) -> DataFrame:
    """The whole export of a warehouse folder: new and legacy shards as one table."""
    return read_export(spark, [table_path(root, t) for t in tables])


def shards_after(export: DataFrame, after: str) -> DataFrame:
    """Shards whose suffix is strictly greater than ``after`` (string comparison).

    ``table_suffix`` is the partition-like column, so the filter is pushed to the
    scan and prunes row groups (and directories in a partitioned layout).
    """
    return export.where(F.col("table_suffix") > F.lit(after))


def shards_with_prefix(export: DataFrame, prefix: str) -> DataFrame:
    """Wildcard read of ``events_<prefix>*`` shards."""
    return export.where(F.col("table_suffix").startswith(prefix))


def recent_shards(export: DataFrame, as_of: str | Column, days: int = 30) -> DataFrame:
    """Shards after ``as_of - days`` (written yyyyMMdd), with no upper bound."""
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    bound = F.date_format(F.date_sub(as_of_col, days), "yyyyMMdd")
    return export.where(F.col("table_suffix") > bound)


def preview(spark: SparkSession, root: str, name: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, for a quick look."""
    return read_table(spark, root, name).limit(n)


def read_dated_folders(spark: SparkSession, base: str, pattern: str = "events_*") -> DataFrame:
    """An export stored as one folder per day under ``base``, such as ``events_20240630``.

    Only folders whose name fits ``pattern`` are opened; ``*`` stands for any text. ``shard``
    is the name after ``events_`` and ``partition_date`` its first digits as a date. Columns
    that a file lacks are NULL. A pattern without a match gives no rows.
    """
    stored = EXPORT_DDL.removeprefix("table_suffix STRING, ")
    literal = re.sub(r"([\\\[\]{}?])", r"\\\1", pattern)
    try:
        rows = spark.read.schema(stored).parquet(os.path.join(base, literal))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], stored).withColumn("_folder", F.lit(""))
    else:
        rows = rows.withColumn("_folder", F.element_at(F.split("_metadata.file_path", "/"), -2))
    shard = F.regexp_extract("_folder", "^(events_)?(.*)$", 2)
    digits = F.regexp_extract(shard, "[0-9]+", 0)
    return rows.select(shard.alias("shard"), F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date").alias("partition_date"),
                       *(c for c in rows.columns if c != "_folder"))
