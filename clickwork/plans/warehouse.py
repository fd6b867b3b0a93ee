"""The stored warehouse: built in one job, refreshed when shards arrive, read by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions.keys import session_key
from clickwork.functions.params import FLAT_PARAMS, INT, param
from clickwork.operators import domains, events, flatten, identity, users
from clickwork.operators.sessions import SESSION_KEYS, session_rollup
from clickwork.plans import pipeline
from clickwork.plans.sessions import BOUND_COLUMNS, ENGAGEMENT_COLUMNS, build_sessions, channel_report
from clickwork.session import scratch_path
from clickwork.sources.export import read_table
from clickwork.sources.layers import LayerStore
from clickwork.sources.sinks import fit_session, materialize

LAYERS = ("identity", "events", "sessions", "users")
REFRESHED_COLUMNS = [*BOUND_COLUMNS, *(c for c in ENGAGEMENT_COLUMNS if c not in SESSION_KEYS), "change"]


def store_warehouse(export: DataFrame, suffixes: DataFrame, target: str) -> LayerStore:
    """Writes identity, keyed events, sessions and users under ``target``, each from the one before.

    The four tables become current together. ``suffixes`` are the public domain-suffix rules.
    """
    fit_session(export)
    store = LayerStore(export.sparkSession, target)
    ident = store.write("identity", identity.stitch_identity(export))
    sources = domains.registrable_domains(domains.referral_sources(export), suffixes, "event_manual_source")
    flat = flatten.flatten_events(export, params=FLAT_PARAMS)
    keyed = store.write("events", events.key_events(flat, ident, domains=sources.withColumnRenamed("event_manual_source", "source")))
    store.write("sessions", build_sessions(keyed))
    store.write("users", users.user_profiles(keyed))
    store.publish()
    return store


def reconciled(store: LayerStore) -> DataFrame:
    """Rows, distinct users and purchases of each stored table; users and purchases must agree."""
    purchases = {"identity": F.lit(None), "events": F.count_if(F.col("event_name") == "purchase"),
                 "sessions": F.sum("total_conversions"), "users": F.sum("total_purchases")}
    found = [store.read(layer).agg(F.lit(layer).alias("layer"), F.count("*").alias("rows"), F.count_distinct("primary_user_id").alias("primary_users"),
                                   purchases[layer].cast("long").alias("purchases")) for layer in LAYERS]
    return found[0].union(found[1]).union(found[2]).union(found[3])


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Builds the warehouse from the export of a folder and reconciles what was stored."""
    return reconciled(store_warehouse(pipeline.export(spark, root), read_table(spark, root, "domain_suffixes"), scratch_path(spark, "warehouse")))


def stored_sessions_by_channel(store: LayerStore) -> DataFrame:
    """The channel report, from the stored events instead of the export."""
    return channel_report(store.read("events"))


def _stored_form(flat: DataFrame, ident: DataFrame) -> DataFrame:
    """Bounds and engagement of the sessions of flat events, with their device."""
    keyed = events.key_events(flat, ident, numbered=False)
    return session_rollup(keyed, extra_aggs={"user_pseudo_id": F.min("user_pseudo_id")}, parts=("bounds", "engagement"))


def recomputed(export: DataFrame, touched: DataFrame, ident: DataFrame) -> DataFrame:
    """The stored form of the sessions of ``export`` whose key is in ``touched`` (column ``_session``).

    Events are flat before they meet the keys, so that no parameter bags are shuffled.
    """
    flat = flatten.flatten_events(export).withColumn("_session", session_key())
    return _stored_form(flat.join(touched, "_session", "left_semi").drop("_session"), ident)


def refresh_sessions(export: DataFrame, target: str) -> LayerStore:
    """Brings the session table under ``target`` up to date with the shards of ``export`` it has not seen.

    Only sessions that got rows are computed again, from all their rows. The latest login of
    every device is stored too: where a new shard changes it, the device's other sessions move
    to the new user without being computed. ``change`` says what this refresh did to a session:
    ``new``, ``restitched`` (now under another user), ``updated`` or ``unchanged``. A run that
    stops leaves the former table; the next one does the whole refresh.
    """
    fit_session(export)
    store = LayerStore(export.sparkSession, target)
    shards, before, logins = store.read("shards"), store.read("sessions"), store.read("logins")
    # one name per day
    seen = [r[0] for r in shards.collect()] if shards is not None else []
    arrived = export.where(~F.col("table_suffix").isin(seen)) if seen else export
    store.write("shards", export.select("table_suffix").distinct())

    now = identity.device_logins(arrived)
    if logins is not None:
        now = now.unionByName(logins).groupBy("user_pseudo_id", "user_id").agg(F.max("last_ts").alias("last_ts"))
    ident = identity.stitched(identity.graph_of_logins(store.write("logins", now)))
    if before is None:
        store.write("sessions", _stored_form(flatten.flatten_events(export), ident).withColumn("change", F.lit("new")))
        store.publish()
        return store

    with_key = lambda rows: rows.withColumn("ga_session_id", F.coalesce(param("ga_session_id", INT), F.lit(0))).withColumn("_session", session_key())
    touched = with_key(arrived.where("user_pseudo_id IS NOT NULL")).select("_session").distinct()
    touched = store.write("touched", touched)
    again = recomputed(export, touched, ident)
    kept = before.drop("change").join(touched, before["full_session_id"] == touched["_session"], "left_anti")
    moved = kept.withColumnRenamed("primary_user_id", "_former") \
        .join(ident.select(F.col("ig_user_pseudo_id").alias("user_pseudo_id"), "primary_user_id"), "user_pseudo_id").drop("_former")
    rows = again.unionByName(moved)

    content = [c for c in rows.columns if c not in SESSION_KEYS]
    old = before.select(F.col("full_session_id").alias("_id"), F.col("primary_user_id").alias("_user"), F.struct(*content).alias("_old"))
    change = F.when(F.col("_id").isNull(), "new").when(F.col("_user") != F.col("primary_user_id"), "restitched") \
        .when(~F.col("_old").eqNullSafe(F.struct(*content)), "updated").otherwise("unchanged")
    store.write("sessions", rows.join(old, rows["full_session_id"] == old["_id"], "left").select(*rows.columns, change.alias("change")))
    store.publish()
    return store


def erase_users(target: str, logins: DataFrame) -> LayerStore:
    """Rewrites the stored ``events`` under ``target`` without the users of ``logins`` (column ``user_id``).

    Erased are the rows with one of these logins, and all rows of devices whose latest login is
    one of them, also those from before the login. Rows without a device go only by their own
    login. The layer ``erasures`` counts the rows per date before and after. A run that stops
    leaves the former table, from which the next one starts again. Files of former builds
    still hold the erased rows: ``store.former_folders()`` names them, for the owner to delete.
    """
    store = LayerStore(logins.sparkSession, target)
    stored = store.read("events")
    logins = materialize(logins.select("user_id").where("user_id IS NOT NULL").distinct(), "erased_logins")
    ident = identity.stitch_identity(stored).where("ig_user_pseudo_id IS NOT NULL")
    devices = ident.join(logins, ident["primary_user_id"] == logins["user_id"], "left_semi").select(F.col("ig_user_pseudo_id").alias("user_pseudo_id"))
    left = stored.join(logins, "user_id", "left_anti").join(materialize(devices, "erased_devices"), "user_pseudo_id", "left_anti")
    left = store.write("events", left.select(*stored.columns))
    rows = stored.select("event_date", F.lit(1).alias("_before"), F.lit(0).alias("_left")) \
        .union(left.select("event_date", F.lit(0), F.lit(1)))
    store.write("erasures", rows.groupBy("event_date").agg(
        F.sum("_before").alias("rows_before"), F.sum(F.col("_before") - F.col("_left")).alias("rows_erased"), F.sum("_left").alias("rows_left")))
    store.publish()
    return store
