"""Reports straight off the raw export: counts, page reports, parameter profile,
shard audits and data-quality gates.

All of them are single aggregations over a narrow projection of the export, so
each is one scan plus one shuffle of partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.keys import md5_key, suffix_date, utc_date
from clickwork.functions.params import INT, STRING, param
from clickwork.sources.export import recent_shards, shards_after


def event_overview(export: DataFrame) -> DataFrame:
    """One row: events, distinct devices and distinct days of the export."""
    return export.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_pseudo_id").alias("user_count"),
        F.count_distinct("event_date").alias("day_count"),
    )


def approx_event_overview(export: DataFrame) -> DataFrame:
    """As :func:`event_overview` with the devices counted by a sketch of fixed size.

    The sketch keeps the smallest hashes, so it needs no distinct shuffle, is exact
    while the devices fit in it and within about one percent beyond that.
    """
    return export.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_pseudo_id", F.lit(14))).alias("user_count"),
        F.count_distinct("event_date").alias("day_count"),
    )


def page_location() -> Column:
    return param("page_location", STRING).alias("page_location")


def top_pages_exploded(export: DataFrame, event_name: str = "page_view") -> DataFrame:
    """Unnest each page view's parameter bag and count entries by location.

    An entry counts under its own value when its key is ``page_location`` and
    under NULL otherwise, so the NULL group counts parameters, not events.
    """
    entries = (export.where(F.col("event_name") == event_name)
               .select(F.explode("event_params").alias("p")))
    return (entries
            .select(F.when(F.col("p.key") == "page_location",
                           F.col("p.value.string_value")).alias("page_location"))
            .groupBy("page_location")
            .agg(F.count(F.lit(1)).alias("events")))


def top_pages(export: DataFrame, event_name: str | None = "page_view",
              count_name: str = "events") -> DataFrame:
    """Events per page location, most viewed first.

    ``event_name=None`` counts every event (rows without a location form the
    NULL group).
    """
    rows = export if event_name is None else export.where(F.col("event_name") == event_name)
    return (rows.select(page_location())
            .groupBy("page_location")
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col("page_location").asc_nulls_last()))


def daily_top_pages(export: DataFrame, after: str, event_name: str = "page_view") -> DataFrame:
    """Page views per (stored event_date, location) over shards after ``after``."""
    rows = shards_after(export, after).where(F.col("event_name") == event_name)
    return (rows.select("event_date", page_location())
            .groupBy("event_date", "page_location")
            .agg(F.count(F.lit(1)).alias("events")))


def rolling_top_pages(export: DataFrame, as_of: str, days: int = 30,
                      event_name: str = "page_view") -> DataFrame:
    """Page views per (event_date, location) over shards of the last ``days`` days."""
    rows = recent_shards(export, as_of, days).where(F.col("event_name") == event_name)
    return (rows.select("event_date", page_location())
            .groupBy("event_date", "page_location")
            .agg(F.count(F.lit(1)).alias("events")))


def param_key_profile(export: DataFrame) -> DataFrame:
    """Per parameter key: entries, rows carrying it, and which value slots are filled.

    Each row first folds its own bag into one record per distinct key (array
    functions, no shuffle), so a key repeated in a bag counts its row once; only
    per-key partial sums cross the network.
    """
    def count_where(k: Column, extra=None) -> Column:
        def pred(p):
            same = p["key"].eqNullSafe(k)
            return same if extra is None else same & extra(p["value"])
        return F.size(F.filter("event_params", pred))

    def empty(v: Column) -> Column:
        return v.isNull() | (v["string_value"].isNull() & v["int_value"].isNull()
                             & v["float_value"].isNull() & v["double_value"].isNull())

    per_key = F.transform(
        F.array_distinct(F.transform("event_params", lambda p: p["key"])),
        lambda k: F.struct(
            k.alias("key"),
            count_where(k).alias("entries"),
            count_where(k, lambda v: v["string_value"].isNotNull()).alias("string_entries"),
            count_where(k, lambda v: v["int_value"].isNotNull()).alias("int_entries"),
            count_where(k, lambda v: v["float_value"].isNotNull()).alias("float_entries"),
            count_where(k, lambda v: v["double_value"].isNotNull()).alias("double_entries"),
            count_where(k, empty).alias("empty_entries"),
        ))
    counts = ("entries", "string_entries", "int_entries", "float_entries",
              "double_entries", "empty_entries")
    return (export.select(F.inline(per_key))
            .groupBy("key").agg(
                F.sum("entries").cast("bigint").alias("entries"),
                F.count(F.lit(1)).alias("events_with_key"),
                *[F.sum(c).cast("bigint").alias(c) for c in counts[1:]],
            ))


def raw_session_segment(export: DataFrame, event_name: str = "add_to_cart") -> DataFrame:
    """Flag each raw session (hashed without a default session id) for one event name."""
    sid = md5_key("stream_id", "user_pseudo_id", param("ga_session_id", INT))
    flag = f"sessionSegment_{event_name}"
    return (export.select(sid.alias("full_session_id"),
                          (F.col("event_name") == event_name).alias("hit"))
            .groupBy("full_session_id")
            .agg(F.bool_or("hit").alias(flag)))


def daily_sessions(export: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct session keys per UTC date (and optional series keys).

    A session that crosses UTC midnight counts on both days; rows whose key
    would be NULL are not counted.
    """
    sid = md5_key("stream_id", "user_pseudo_id", param("ga_session_id", INT))
    return (export.select(*keys, utc_date("event_timestamp").alias("date"), sid.alias("sid"))
            .groupBy(*keys, "date")
            .agg(F.count_distinct("sid").alias("sessions")))


def shard_arrival_audit(export: DataFrame) -> DataFrame:
    """Per shard: rows, late and early rows, largest lag and the event-date range."""
    lag = F.datediff(suffix_date("table_suffix"), F.to_date("event_date", "yyyyMMdd"))
    return (export.select("table_suffix", "event_date", lag.alias("lag"))
            .groupBy("table_suffix").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("event_date") < F.col("table_suffix")).alias("late_rows"),
                F.count_if(F.col("event_date") > F.col("table_suffix")).alias("early_rows"),
                F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).cast("int")
                .alias("max_lag_days"),
                F.min("event_date").alias("min_event_date"),
                F.max("event_date").alias("max_event_date"),
            ))


def export_validation(export: DataFrame) -> DataFrame:
    """Per shard: counts of rows that later jobs drop, repair or treat specially.

    Duplicates are counted by grouping whole rows (nested values included) by
    an MD5 of their JSON text; the grouping is a partial aggregate, so a shard
    full of copies is combined map-side.
    """
    row_hash = F.md5(F.to_json(F.struct(*[F.col(c) for c in export.columns])))
    value_entry = F.get(F.filter("event_params", lambda p: p["key"] == "value"), 0)["value"]
    flagged = export.select(
        "table_suffix",
        row_hash.alias("row_hash"),
        F.col("user_pseudo_id").isNull().alias("no_device"),
        F.coalesce(F.exists("event_params", lambda p: (p["key"] == "ga_session_id")
                            & p["value"]["int_value"].isNotNull()), F.lit(False))
        .alias("has_session"),
        F.col("event_params").isNull().alias("null_params"),
        (F.size("event_params") == 0).alias("empty_params"),
        (F.size(F.array_distinct(F.transform("event_params", lambda p: p["key"])))
         < F.size("event_params")).alias("repeated_keys"),
        (value_entry["double_value"].isNull() & value_entry["int_value"].isNotNull())
        .alias("value_as_int"),
    )
    per_copy = flagged.groupBy("table_suffix", "row_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("no_device").alias("no_device"),
        F.first("has_session").alias("has_session"),
        F.first("null_params").alias("null_params"),
        F.first("empty_params").alias("empty_params"),
        F.first("repeated_keys").alias("repeated_keys"),
        F.first("value_as_int").alias("value_as_int"),
    )
    n = F.col("copies")

    def rows_where(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), n).otherwise(0)).cast("bigint")

    return per_copy.groupBy("table_suffix").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        rows_where("no_device").alias("no_device"),
        F.sum(F.when(~F.col("has_session"), n).otherwise(0)).cast("bigint").alias("no_session"),
        rows_where("null_params").alias("null_params"),
        rows_where("empty_params").alias("empty_params"),
        rows_where("repeated_keys").alias("repeated_keys"),
        rows_where("value_as_int").alias("value_as_int"),
    )


def ecommerce_daily_revenue(export: DataFrame) -> DataFrame:
    """Per stored event_date: purchases, transactions, revenue, items sold, buyers."""
    tx = F.col("ecommerce.transaction_id")
    qty = F.aggregate(F.coalesce(F.col("items"), F.array()),
                      F.lit(None).cast("bigint"),
                      lambda acc, it: F.when(it["quantity"].isNull(), acc)
                      .otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + it["quantity"]))
    return (export.where(F.col("event_name") == "purchase")
            .select("event_date",
                    F.when(tx != "(not set)", tx).alias("tx"),
                    F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
                    qty.alias("qty"),
                    "user_pseudo_id")
            .groupBy("event_date").agg(
                F.count(F.lit(1)).alias("purchase_events"),
                F.count_distinct("tx").alias("transactions"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_usd"),
                F.sum("qty").cast("bigint").alias("items_sold"),
                F.count_distinct("user_pseudo_id").alias("buyers"),
            ))


# ---------------------------------------------------------------- active devices

#: log2 of a sketch's registers; the relative standard error is about 0.8%.
SKETCH_SIZE = 14


def device_summaries(export: DataFrame) -> DataFrame:
    """One sketch of the distinct devices per reporting date; late rows count under their own date.

    Sketches merge, so a device count over any range of dates reads these few rows instead
    of the events.
    """
    return export.where(F.col("user_pseudo_id").isNotNull()).groupBy(F.to_date("event_date", "yyyyMMdd").alias("event_date")) \
        .agg(F.hll_sketch_agg("user_pseudo_id", F.lit(SKETCH_SIZE)).alias("devices"))


def rolling_active_devices(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Devices active in the 1, 7 and 30 days that end with each day from ``first`` to ``last``."""
    spans = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}
    day = F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", max(spans.values()) - 1))).alias("report_date")
    age = F.datediff("report_date", "event_date")
    counts = summaries.select("event_date", "devices", day).groupBy("report_date").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("devices")))).alias(name) for name, n in spans.items()))
    days = summaries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    return days.join(counts, "report_date", "left").select("report_date", *(F.coalesce(n, F.lit(0)).alias(n) for n in spans))
