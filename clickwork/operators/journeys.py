"""Shopping funnels and weekly retention.

The funnel finds each step by its own join: a session's earliest event of that name that is
not before the former step. Events of busy sessions are dealt over several tasks for it, so
no task holds all events of a crawler's session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.ordered import first_non_null
from clickwork.operators.sessions import ORDER, SESSION_KEYS
from clickwork.operators.slices import MOST_ROWS, busy_groups
from clickwork.sources.sinks import materialize

SHOPPING_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
#: A busy session's events are dealt over so many places.
PLACES = 64


def funnel(events: DataFrame, steps: Sequence[str] = SHOPPING_STEPS, by: str = "device_category", most_rows: int = MOST_ROWS) -> DataFrame:
    """Sessions and users that reach each of ``steps`` in order, and the mean seconds from the step before.

    ``by`` is an event column; a session belongs to its first non-null value. Each value gets
    a row for every step, with zeros where nobody came so far. A step may share its time with
    the one before. Repeated events change nothing.
    """
    first = F.min(F.when(F.col("event_name") == steps[0], F.col("event_micros")))
    sessions = materialize(events.groupBy(*SESSION_KEYS).agg(first_non_null(by, ORDER).alias(by), first.alias("at")), "funnel_sessions")
    later = materialize(events.where(F.col("event_name").isin(list(steps[1:]))).select(*SESSION_KEYS, "event_name", "event_micros"), "funnel_events")
    busy = busy_groups(later, SESSION_KEYS, most_rows)
    keys = SESSION_KEYS if busy is None else [*SESSION_KEYS, "_place"]

    def dealt(rows: DataFrame, places: Column) -> DataFrame:
        if busy is None:
            return rows
        marked = rows.join(F.broadcast(busy.withColumn("_busy", F.lit(True))), SESSION_KEYS, "left")
        return marked.withColumn("_place", F.explode(F.when(F.col("_busy"), places).otherwise(F.array(F.lit(0))))).drop("_busy")

    later = dealt(later, F.array(F.pmod(F.xxhash64("event_micros"), F.lit(PLACES)).cast("int")))
    reached = sessions.where("at IS NOT NULL").withColumn("before", F.lit(None).cast("long"))
    counted = sessions.select(by).distinct().select(
        by, F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"), F.lit(None).cast("string").alias("user"), F.lit(None).cast("long").alias("micros"))
    for number, name in enumerate(steps, 1):
        if number > 1:
            start = dealt(reached.drop("before"), F.sequence(F.lit(0), F.lit(PLACES - 1)))
            found = later.where(F.col("event_name") == name).join(start, keys).where(F.col("event_micros") >= F.col("at")) \
                .groupBy(*keys, by, F.col("at").alias("before")).agg(F.min("event_micros").alias("at"))
            if busy is not None:
                found = found.groupBy(*SESSION_KEYS, by, "before").agg(F.min("at").alias("at"))
            reached = materialize(found, "funnel_step")
        counted = counted.union(reached.select(by, F.lit(number), "primary_user_id", F.col("at") - F.col("before")))
    names = F.element_at(F.array(*map(F.lit, steps)), F.col("step"))
    return counted.groupBy(by, "step").agg(F.count("user").alias("sessions"), F.count_distinct("user").alias("users"), (F.avg("micros") / F.lit(1_000_000)).alias("mean_seconds")) \
        .select(by, "step", names.alias("event_name"), "sessions", "users", "mean_seconds")


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """For users who first came in a week, the share that was active in that week and each later one.

    ``sessions`` has ``primary_user_id``, ``session_date`` and ``first_visit``, the date on which
    the user first came as far as the session knows. Weeks start on Monday. Users without a
    first visit are left out, and so are sessions before it.
    """
    weeks = materialize(sessions.groupBy("primary_user_id", F.trunc("session_date", "week").alias("week"))
                        .agg(F.min("first_visit").alias("first_visit")), "active_weeks")
    users = weeks.groupBy("primary_user_id").agg(F.trunc(F.min("first_visit"), "week").alias("cohort_week")).where("cohort_week IS NOT NULL")
    cohorts = users.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    number = (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    active = weeks.join(users, "primary_user_id").where(F.col("week") >= F.col("cohort_week")) \
        .groupBy("cohort_week", number.alias("week_number")).agg(F.count("*").alias("active_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
