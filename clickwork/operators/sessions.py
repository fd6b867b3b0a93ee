"""Session roll-up: one aggregation of keyed events per (session, user).

Touches (first and last traffic values), bounds (start, end, landing page),
engagement and the first geo and device values are all aggregates over the same
grouping, so they come out of a single partial-plus-final aggregate. First and
last values use the guarded ``min_by``/``max_by`` (constant state per group), so
a busy user or session is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.ordered import first_non_null, last_non_null

SESSION_KEYS = ["full_session_id", "primary_user_id"]
ORDER = ["event_micros", "event_id"]

# The event-scoped traffic fields whose first and last values each session keeps.
TRAFFIC_FIELDS = [
    ("event_manual_source", "session_manual_source"),
    ("event_manual_medium", "session_manual_medium"),
    ("event_manual_term", "session_manual_term"),
    ("event_manual_content", "session_manual_content"),
    ("event_manual_campaign_id", "session_manual_campaign_id"),
    ("event_manual_campaign_name", "session_manual_campaign_name"),
    ("event_gclid", "session_gclid"),
    ("event_dclid", "session_dclid"),
    ("event_srsltid", "session_srsltid"),
    ("event_wbraid", "session_wbraid"),
    ("event_gbraid", "session_gbraid"),
    ("event_fbclid", "session_fbclid"),
]

GEO_FIELDS = ["country", "city", "metro", "region", "sub_continent", "continent"]
DEVICE_FIELDS = ["device_category", "device_language", "mobile_brand_name", "mobile_model_name",
                 "mobile_marketing_name", "mobile_os_hardware_model", "operating_system",
                 "operating_system_version", "vendor_id", "advertising_id",
                 "is_limited_ad_tracking", "browser", "browser_version", "platform"]

DEFAULT_CONVERSIONS = ("purchase",)


def _first(c: str) -> Column:
    return first_non_null(c, ORDER)


def touch_aggregates() -> list[Column]:
    """Aggregates of the session touch table."""
    aggs = [
        _first("referring_domain").alias("referring_domain"),
        _first("first_user_campaign").alias("first_user_campaign"),
        _first("first_user_medium").alias("first_user_medium"),
        _first("first_user_source").alias("first_user_source"),
    ]
    aggs += [_first(src).alias(dst) for src, dst in TRAFFIC_FIELDS]
    aggs += [last_non_null(src, ORDER).alias("last_" + dst) for src, dst in TRAFFIC_FIELDS]
    return aggs


def bound_aggregates() -> list[Column]:
    """Date, end, whole-second duration, landing page and title, first login."""
    return [
        F.min_by("event_date", F.struct(*ORDER)).alias("session_date"),
        F.timestamp_micros(F.max("event_micros")).alias("session_end"),
        ((F.max("event_micros") - F.min("event_micros")) / F.lit(1_000_000)).cast("bigint")
        .alias("session_duration"),
        _first("page_location").alias("landing_page"),
        _first("page_title").alias("landing_page_title"),
        _first("user_id").alias("user_id"),
    ]


def engagement_aggregates(conversions: Sequence[str] = DEFAULT_CONVERSIONS) -> list[Column]:
    """Raw counters from which :func:`engagement_columns` derives the flags."""
    name = F.col("event_name")
    return [
        F.count_if(name.isin("page_view", "screen_view")).alias("_views"),
        F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).alias("_engagement"),
        F.count_if(name.isin(*conversions)).alias("total_conversions"),
        _first("ga_session_number").alias("ga_session_number"),
    ]


def engagement_columns() -> dict[str, Column]:
    engaged = ((F.col("_views") > 1) | (F.col("_engagement") >= 10_000)
               | (F.col("total_conversions") > 0))
    return {
        "session_engaged": F.when(engaged, "1").otherwise("0"),
        "session_type": F.when(F.col("ga_session_number") > 1, "Returning").otherwise("New"),
    }


def context_aggregates() -> list[Column]:
    """First geo, device and platform values and the active-user flag."""
    return ([_first(c).alias(c) for c in GEO_FIELDS + DEVICE_FIELDS]
            + [F.max("is_active_user").alias("is_active_user")])


def session_rollup(events: DataFrame, conversions: Sequence[str] = DEFAULT_CONVERSIONS,
                   extra_aggs: dict[str, Column] | None = None,
                   parts: Sequence[str] = ("touches", "bounds", "engagement", "context")) -> DataFrame:
    """One row per (full_session_id, primary_user_id) with the requested parts."""
    builders = {
        "touches": touch_aggregates,
        "bounds": bound_aggregates,
        "engagement": lambda: engagement_aggregates(conversions),
        "context": context_aggregates,
    }
    aggs: list[Column] = [F.timestamp_micros(F.min("event_micros")).alias("session_start")]
    for p in parts:
        aggs += builders[p]()
    if extra_aggs:
        aggs += [c.alias(n) for n, c in extra_aggs.items()]
    out = events.groupBy(*SESSION_KEYS).agg(*aggs)
    if "engagement" in parts:
        out = out.withColumns(engagement_columns()).drop("_views", "_engagement")
    return out
