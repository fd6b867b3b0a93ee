"""Identity stitching: devices to logins.

The identity graph is one hop: each device maps to the most recent login seen
on it. There is no transitive closure across devices. Every step first reduces
the events to one row per (device, login) with a partial aggregate, so a hot
device is combined map-side and the per-device step sees a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwork.functions.params import INT, param
from clickwork.operators.slices import MOST_ROWS, in_slices, time_slices


def _ts_micros(df: DataFrame):
    t = df.schema["event_timestamp"].dataType.simpleString()
    return F.col("event_timestamp") if t == "bigint" else F.unix_micros("event_timestamp")


def device_logins(events: DataFrame) -> DataFrame:
    """One row per (device, login or NULL) with the latest timestamp (epoch micros)."""
    return (events.select("user_pseudo_id", "user_id", _ts_micros(events).alias("ts"))
            .groupBy("user_pseudo_id", "user_id")
            .agg(F.max("ts").alias("last_ts")))


def identity_graph(events: DataFrame) -> DataFrame:
    """Per device: latest non-NULL login (ties to the greatest id) and distinct logins.

    A device that never logged in keeps a row with a NULL login and 0 users; rows
    without a device form one NULL device.
    """
    return graph_of_logins(device_logins(events))


def graph_of_logins(logins: DataFrame) -> DataFrame:
    """The identity graph from (device, login, latest timestamp) rows, which can be stored and merged."""
    login = F.col("user_id")
    return logins.groupBy("user_pseudo_id").agg(
        F.max_by(login, F.when(login.isNotNull(), F.struct("last_ts", "user_id"))).alias("user_id"),
        F.count(login).alias("shared_users"),
    )


def shared_devices(graph: DataFrame) -> DataFrame:
    """Devices used by more than one login."""
    return graph.where(F.col("shared_users") > 1)


def stitch_identity(events: DataFrame) -> DataFrame:
    """``ig_user_pseudo_id``, ``primary_user_id`` (latest login, else device), ``shared_users``."""
    return stitched(identity_graph(events))


def stitched(graph: DataFrame) -> DataFrame:
    """The stitched identity of an identity graph."""
    return graph.select(
        F.col("user_pseudo_id").alias("ig_user_pseudo_id"),
        F.coalesce("user_id", "user_pseudo_id").alias("primary_user_id"),
        "shared_users",
    )


def identity_graph_ranked(events: DataFrame) -> DataFrame:
    """Per device, every (device, login) pair seen last; NULL logins and ties kept."""
    pairs = device_logins(events)
    last = pairs.groupBy(F.col("user_pseudo_id").alias("ig_user_pseudo_id")).agg(F.max("last_ts").alias("device_last"))
    # the time is part of the join key, so the rows without a device spread over tasks
    seen_last = pairs["user_pseudo_id"].eqNullSafe(last["ig_user_pseudo_id"]) & (pairs["last_ts"] == last["device_last"])
    return pairs.join(last, seen_last).select("ig_user_pseudo_id", F.col("user_id").alias("primary_user_id"))


def shared_device_histogram(identity: DataFrame) -> DataFrame:
    """Number of devices per ``shared_users`` value."""
    return identity.groupBy("shared_users").agg(F.count(F.lit(1)).alias("devices"))


def cross_device_users(export: DataFrame, identity: DataFrame) -> DataFrame:
    """Stitched users reached from two or more devices, with activity bounds.

    Events are reduced to one row per device before the join, so only the
    per-device summary meets the identity table.
    """
    per_device = (export.where(F.col("user_pseudo_id").isNotNull())
                  .groupBy("user_pseudo_id").agg(
                      F.count(F.lit(1)).alias("events"),
                      F.min("event_timestamp").alias("first_ts"),
                      F.max("event_timestamp").alias("last_ts")))
    joined = per_device.join(identity, per_device["user_pseudo_id"] == identity["ig_user_pseudo_id"])
    return (joined.groupBy("primary_user_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("events").cast("bigint").alias("events"),
        F.min("first_ts").alias("first_event_timestamp"),
        F.max("last_ts").alias("last_event_timestamp"))
        .where(F.col("devices") >= 2))


def session_user_id(export: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Each row's user: own login, else the next login in its session, else the device.

    The next login is the smallest (timestamp, login) at or after the row among the
    session's logged-in rows. It is found in two bounded passes so that a huge
    session (all consent-denied rows form one) never becomes one window:

    1. within (session, time slice), a running minimum in descending time order;
    2. across slices, the first login of each later slice, from an aggregate with
       one row per session and slice.
    """
    ts = F.col("event_timestamp")
    sid = F.coalesce(param("ga_session_id", INT), F.lit(0))
    group = F.when(F.col("user_pseudo_id").isNull(), F.lit("")).otherwise(
        F.concat_ws("\u0001", "stream_id", "user_pseudo_id", sid.cast("string")))
    rows = export.select(
        "user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id", "user_id",
        group.alias("grp"))
    rows = in_slices(rows, time_slices(rows, ["grp"], "event_timestamp", most_rows), ["grp"], "event_timestamp")
    login = F.when(F.col("user_id").isNotNull(), F.struct(ts.alias("t"), F.col("user_id").alias("u")))
    rows = rows.repartition("grp", "_slice")
    in_slice = Window.partitionBy("grp", "_slice").orderBy(ts.desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("next_in_slice", F.min(login).over(in_slice))
    slice_first = rows.groupBy("grp", "_slice").agg(F.min(login).alias("first_login"))
    later = Window.partitionBy("grp").orderBy(F.col("_slice").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = slice_first.select("grp", "_slice", F.min("first_login").over(later).alias("next_slice_login"))
    out = rows.join(carry, (rows["grp"] == carry["grp"]) & (rows["_slice"] == carry["_slice"]), "left")
    nxt = F.coalesce(F.col("next_in_slice"), F.col("next_slice_login"))
    return out.select(
        rows["user_pseudo_id"], rows["event_timestamp"], rows["event_name"],
        rows["event_bundle_sequence_id"], rows["user_id"],
        F.coalesce(rows["user_id"], nxt["u"], rows["user_pseudo_id"]).alias("primary_user_id"))
