"""Flat events: one narrow projection of the nested export (no shuffle).

Struct leaves become columns, promoted parameters are read from the bag,
traffic text is lower-cased (ids are not), the reporting date is recomputed in
the property zone and the shard suffix becomes ``partition_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.keys import PROPERTY_TZ, local_date, suffix_date, url_host
from clickwork.functions.params import FLAT_PARAMS, param_columns, param_map


def _struct_leaves() -> list[Column]:
    c = F.col
    return [
        c("privacy_info.analytics_storage").alias("analytics_storage"),
        c("privacy_info.ads_storage").alias("ads_storage"),
        c("privacy_info.uses_transient_token").alias("uses_transient_token"),
        F.timestamp_micros(c("user_first_touch_timestamp")).alias("user_first_touch_timestamp"),
        c("user_ltv.revenue").alias("ltv_revenue"),
        c("user_ltv.currency").alias("ltv_currency"),
        c("device.category").alias("device_category"),
        c("device.mobile_brand_name").alias("mobile_brand_name"),
        c("device.mobile_model_name").alias("mobile_model_name"),
        c("device.mobile_marketing_name").alias("mobile_marketing_name"),
        c("device.mobile_os_hardware_model").alias("mobile_os_hardware_model"),
        c("device.operating_system").alias("operating_system"),
        c("device.operating_system_version").alias("operating_system_version"),
        c("device.vendor_id").alias("vendor_id"),
        c("device.advertising_id").alias("advertising_id"),
        c("device.language").alias("device_language"),
        c("device.is_limited_ad_tracking").alias("is_limited_ad_tracking"),
        c("device.web_info.browser").alias("browser"),
        c("device.web_info.browser_version").alias("browser_version"),
        c("geo.city").alias("city"),
        c("geo.metro").alias("metro"),
        c("geo.region").alias("region"),
        c("geo.country").alias("country"),
        c("geo.sub_continent").alias("sub_continent"),
        c("geo.continent").alias("continent"),
        c("app_info.id").alias("app_id"),
        c("app_info.version").alias("app_version"),
        c("app_info.install_store").alias("install_store"),
        c("app_info.firebase_app_id").alias("firebase_app_id"),
        c("app_info.install_source").alias("install_source"),
        F.lower(c("traffic_source.name")).alias("first_user_campaign"),
        F.lower(c("traffic_source.medium")).alias("first_user_medium"),
        F.lower(c("traffic_source.source")).alias("first_user_source"),
        c("platform"),
        c("ecommerce.total_item_quantity").alias("total_item_quantity"),
        c("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
        c("ecommerce.purchase_revenue").alias("purchase_revenue"),
        c("ecommerce.refund_value_in_usd").alias("refund_value_in_usd"),
        c("ecommerce.refund_value").alias("refund_value"),
        c("ecommerce.shipping_value_in_usd").alias("shipping_value_in_usd"),
        c("ecommerce.shipping_value").alias("shipping_value"),
        c("ecommerce.tax_value_in_usd").alias("tax_value_in_usd"),
        c("ecommerce.tax_value").alias("tax_value"),
        c("ecommerce.unique_items").alias("unique_items"),
        c("ecommerce.transaction_id").alias("ecommerce_transaction_id"),
    ]


def _traffic_fields() -> list[Column]:
    t = "collected_traffic_source."
    c = F.col
    return [
        c(t + "manual_campaign_id").alias("event_manual_campaign_id"),
        F.lower(c(t + "manual_campaign_name")).alias("event_manual_campaign_name"),
        F.lower(c(t + "manual_source")).alias("event_manual_source"),
        F.lower(c(t + "manual_medium")).alias("event_manual_medium"),
        F.lower(c(t + "manual_content")).alias("event_manual_content"),
        F.lower(c(t + "manual_term")).alias("event_manual_term"),
        c(t + "gclid").alias("event_gclid"),
        c(t + "dclid").alias("event_dclid"),
        c(t + "srsltid").alias("event_srsltid"),
    ]


def flatten_events(export: DataFrame, tz: str = PROPERTY_TZ,
                   params: list[tuple[str, str, str]] = FLAT_PARAMS) -> DataFrame:
    """One flat row per export row.

    ``params`` is the (key, slot, column) list of promoted parameters; callers
    add their own keys or pass a shorter list. A missing ``ga_session_id``
    becomes 0. Unused columns are pruned by the optimizer, so downstream jobs
    pay only for the parameters they read.
    """
    bagged = export.withColumn("_bag", param_map("event_params"))
    promoted = param_columns(params, F.col("_bag"))
    base = bagged.select(
        "user_pseudo_id", "stream_id", "event_name", "event_bundle_sequence_id",
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        local_date("event_timestamp", tz).alias("event_date"),
        "event_server_timestamp_offset", "user_id",
        *_struct_leaves(),
        "is_active_user", "user_properties", "items",
        suffix_date("table_suffix").alias("partition_date"),
        *promoted,
        *_traffic_fields(),
    )
    names = [p[2] for p in params]
    if "ga_session_id" in names:
        base = base.withColumn("ga_session_id", F.coalesce(F.col("ga_session_id"), F.lit(0)))
    if "page_location" in names:
        base = base.withColumn("hostname", url_host("page_location"))
    return base
