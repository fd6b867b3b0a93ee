"""User, path and segment jobs, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions.keys import local_date
from clickwork.operators import journeys, paths, users
from clickwork.operators.attribution import session_attribution as attribute
from clickwork.operators.sessions import session_rollup
from clickwork.plans import pipeline
from clickwork.plans.identity import KEYED_EVENTS_CTE
from clickwork.plans.reports import EXPORT_CTE
from clickwork.plans.sessions import BOUNDS_CTE, FLAT_FIELD_SQL, TOUCH_EVENTS_CTE
from clickwork.sources.sinks import materialize


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The user table, literal rules."""
    return users.user_profiles(pipeline.keyed_events(spark, root, with_domains=False, numbered=False))


def user_profiles_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The user table with latest most-recent fields and both scroll forms counted."""
    return users.user_profiles(pipeline.keyed_events(spark, root, with_domains=False, corrected=True, numbered=False),
                               corrected=True)


def user_activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dates and core counters per stitched user."""
    return users.user_activity_totals(pipeline.keyed_events(spark, root, with_domains=False, numbered=False))


USER_ACTIVITY_TOTALS_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}
SELECT primary_user_id,
       min(CAST(timezone('America/New_York', make_timestamptz(user_first_touch_timestamp)) AS DATE))
         AS first_session_date,
       max(CAST(timezone('America/New_York', make_timestamptz(event_timestamp)) AS DATE))
         AS most_recent_session_date,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_name_keyed IN ('page_view', 'screen_view')) AS total_views,
       CAST(sum(eng) AS BIGINT) AS total_engagement_time,
       count(*) FILTER (WHERE event_name_keyed = 'session_start') AS total_sessions,
       max(ga_session_number) AS lifetime_sessions,
       count(*) FILTER (WHERE event_name_keyed = 'scroll') AS total_scrolls,
       count(*) FILTER (WHERE event_name_keyed = 'view_item') AS total_items_viewed,
       count(*) FILTER (WHERE event_name_keyed = 'add_to_cart') AS total_adds_to_cart,
       count(*) FILTER (WHERE event_name_keyed = 'begin_checkout') AS total_checkouts_started,
       count(*) FILTER (WHERE event_name_keyed = 'purchase') AS total_purchases,
       count(*) FILTER (WHERE event_name_keyed = 'login') AS total_logins
FROM keyed GROUP BY 1
"""


def user_snapshots(spark: SparkSession, root: str, age_days: int = 10) -> DataFrame:
    """Profiles as of ten days after each user's first session."""
    return users.user_snapshots(pipeline.keyed_events(spark, root, with_domains=False, corrected=True, numbered=False),
                                age_days)


def page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Views numbered per session with prior and next pages."""
    views = paths.page_views(pipeline.keyed_events(spark, root, with_domains=False))
    return paths.page_paths(materialize(views, "page_views"))


PAGE_PATHS_CTE = """
views AS (SELECT event_id, full_session_id, primary_user_id, event_timestamp, page_location, page_title
          FROM keyed WHERE event_name_keyed IN ('page_view', 'screen_view')),
paths AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS session_view_number,
    coalesce(lag(page_location) OVER w, 'ENTRANCE') AS prior_page_location,
    coalesce(lag(page_title) OVER w, 'ENTRANCE') AS prior_page_title,
    coalesce(lead(page_location) OVER w, 'EXIT') AS next_page_location,
    coalesce(lead(page_title) OVER w, 'EXIT') AS next_page_title
  FROM views WINDOW w AS (PARTITION BY full_session_id ORDER BY event_timestamp, event_id NULLS FIRST))
"""

PAGE_PATHS_SQL = f"WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {PAGE_PATHS_CTE} SELECT * FROM paths"


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of moves from each page to each next page."""
    return paths.page_transitions(page_paths(spark, root))


PAGE_TRANSITIONS_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {PAGE_PATHS_CTE}
SELECT page_location, next_page_location, count(*) AS transitions,
       count(DISTINCT full_session_id) AS sessions
FROM paths GROUP BY 1, 2
"""


def session_segments(spark: SparkSession, root: str) -> DataFrame:
    """Thank-you page, outside-US and combined flags per session."""
    return paths.session_segments(pipeline.keyed_events(spark, root, with_domains=False, numbered=False))


SESSION_SEGMENTS_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE},
s AS (SELECT full_session_id,
             bool_or(coalesce(regexp_matches(page_location, 'ordercompleted'), false)) AS t,
             first(geo.country ORDER BY event_timestamp, event_id NULLS FIRST)
               FILTER (WHERE geo.country IS NOT NULL) AS country
      FROM keyed GROUP BY 1)
SELECT full_session_id, t AS sessionSegment_viewed_thankyou_page,
       country <> 'United States' AS sessionSegment_outsideUnitedStates,
       coalesce(t AND country <> 'United States', false) AS sessionSegment_outsideUS_viewedThankyou
FROM s
"""


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Views, cost-per-click, cart and combined flags per user."""
    ev = materialize(pipeline.keyed_events(spark, root, numbered=False), "keyed_events")
    attributed = attribute(materialize(session_rollup(ev, parts=("touches",)), "session_touches"))
    return paths.user_segments(ev, attributed)


def _param_sql(key: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.string_value"


def _first_sql(expr: str, desc: bool = False) -> str:
    d = " DESC" if desc else ""
    return (f"first({expr} ORDER BY event_timestamp{d}, event_id{d} NULLS FIRST) "
            f"FILTER (WHERE {expr} IS NOT NULL)")


def _user_profile_columns(corrected: bool = False) -> list[str]:
    cols = [f"{_first_sql(FLAT_FIELD_SQL[src])} AS {dst}" for src, dst in users.FIRST_ATTRIBUTES]
    cols += [f"{_first_sql(FLAT_FIELD_SQL[src], desc=corrected)} AS {dst}"
             for src, dst in users.RECENT_ATTRIBUTES]
    cols += [
        "min(CAST(timezone('America/New_York', make_timestamptz(user_first_touch_timestamp)) AS DATE))"
        " AS first_session_date",
        "max(CAST(timezone('America/New_York', make_timestamptz(event_timestamp)) AS DATE))"
        " AS most_recent_session_date",
        "count(*) AS total_events",
        "count(*) FILTER (WHERE event_name_keyed IN ('page_view', 'screen_view')) AS total_views",
        "CAST(sum(eng) AS BIGINT) AS total_engagement_time",
        "count(*) FILTER (WHERE event_name_keyed = 'session_start') AS total_sessions",
        "max(ga_session_number) AS lifetime_sessions",
    ]
    # corrected, every original scroll counts, with or without a percent
    cols += [f"count(*) FILTER (WHERE {'event_name' if corrected and event == 'scroll' else 'event_name_keyed'}"
             f" = '{event}') AS {col}" for col, event in users.EVENT_COUNTERS]
    cols.append("count(*) FILTER (WHERE event_name_keyed = 'page_view' "
                "AND regexp_matches(page_location, '/example')) AS total_example_pages_viewed")
    cols += [f"{_first_sql(_param_sql(src))} AS {dst}" for src, dst in users.DEMANDBASE_ATTRIBUTES]
    return cols


def _user_profiles_sql(corrected: bool = False) -> str:
    cols = _user_profile_columns(corrected)
    return (f"WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE} SELECT primary_user_id, "
            + ",\n       ".join(cols) + "\nFROM keyed GROUP BY 1")


# The user table, literal mode (most-recent fields take the earliest value).
USER_PROFILES_SQL = _user_profiles_sql()

# The user table, corrected mode (latest most-recent values, all scrolls counted).
USER_PROFILES_CORRECTED_SQL = _user_profiles_sql(corrected=True)


_LOCAL_FIRST_TOUCH = ("CAST(timezone('America/New_York', make_timestamptz(user_first_touch_timestamp))"
                      " AS DATE)")
_LOCAL_EVENT_DATE = "CAST(timezone('America/New_York', make_timestamptz(event_timestamp)) AS DATE)"

# Corrected user profiles over each user's events up to ten days after the first
# session, with retention and the four segment flags.
USER_SNAPSHOTS_CTE = f"""
{KEYED_EVENTS_CTE},
firsts AS (SELECT primary_user_id, min({_LOCAL_FIRST_TOUCH}) AS f FROM keyed GROUP BY 1),
cut AS (SELECT k.* FROM keyed k JOIN firsts USING (primary_user_id)
        WHERE {_LOCAL_EVENT_DATE} <= f + INTERVAL 10 DAY),
prof AS (SELECT primary_user_id, {", ".join(_user_profile_columns(True))} FROM cut GROUP BY 1),
snapshots AS (
  SELECT *, CAST(first_session_date + INTERVAL 10 DAY AS DATE) AS profile_aggregation_date,
         date_diff('day', first_session_date, most_recent_session_date) AS days_retained,
         total_views > 2 AS userSegment_three_plus_pageviews,
         total_items_viewed > 0 AS userSegment_viewedPDP,
         total_adds_to_cart > 0 AS userSegment_addedItemToCart,
         total_checkouts_started > 0 AS userSegment_startedCheckout
  FROM (SELECT * EXCLUDE (f) REPLACE (f AS first_session_date) FROM prof JOIN firsts USING (primary_user_id)))
"""

USER_SNAPSHOTS_SQL = f"WITH {EXPORT_CTE}, {USER_SNAPSHOTS_CTE} SELECT * FROM snapshots"


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device category that go from a product view to a purchase, step by step."""
    return journeys.funnel(pipeline.keyed_events(spark, root, with_domains=False, numbered=False))


PURCHASE_FUNNEL_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE},
s0 AS (SELECT full_session_id AS s, primary_user_id AS u,
              first(device.category ORDER BY event_timestamp, event_id NULLS FIRST) FILTER (WHERE device.category IS NOT NULL) AS device_category
       FROM keyed GROUP BY 1, 2),
s1 AS (SELECT full_session_id AS s, min(event_timestamp) AS ts FROM keyed WHERE event_name = 'view_item' GROUP BY 1),
s2 AS (SELECT s, ts AS before, min(event_timestamp) AS ts FROM s1 JOIN keyed ON s = full_session_id AND event_timestamp >= ts
       WHERE event_name = 'add_to_cart' GROUP BY 1, 2),
s3 AS (SELECT s, ts AS before, min(event_timestamp) AS ts FROM s2 JOIN keyed ON s = full_session_id AND event_timestamp >= ts
       WHERE event_name = 'begin_checkout' GROUP BY 1, 2),
s4 AS (SELECT s, ts AS before, min(event_timestamp) AS ts FROM s3 JOIN keyed ON s = full_session_id AND event_timestamp >= ts
       WHERE event_name = 'purchase' GROUP BY 1, 2),
reached AS (SELECT s, 1 AS step, NULL AS micros FROM s1 UNION ALL SELECT s, 2, ts - before FROM s2
            UNION ALL SELECT s, 3, ts - before FROM s3 UNION ALL SELECT s, 4, ts - before FROM s4),
steps AS (SELECT unnest([1, 2, 3, 4]) AS step, unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name)
SELECT device_category, CAST(steps.step AS INTEGER) AS step, event_name, count(reached.s) AS sessions,
       count(DISTINCT u) FILTER (WHERE reached.s IS NOT NULL) AS users, avg(micros) / 1e6 AS mean_seconds
FROM s0 CROSS JOIN steps LEFT JOIN reached ON reached.s = s0.s AND reached.step = steps.step GROUP BY 1, 2, 3
"""


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first came in a week, how many were active in each later one."""
    events = pipeline.keyed_events(spark, root, with_domains=False, numbered=False)
    first_visit = F.min(local_date(F.unix_micros("user_first_touch_timestamp")))
    return journeys.weekly_retention(session_rollup(events, extra_aggs={"first_visit": first_visit}, parts=("bounds",)))


RETENTION_COHORTS_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {BOUNDS_CTE},
u AS (SELECT primary_user_id, CAST(date_trunc('week', min(CAST(timezone('America/New_York',
             make_timestamptz(user_first_touch_timestamp)) AS DATE))) AS DATE) AS cohort_week FROM keyed GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_users FROM u GROUP BY 1),
active AS (SELECT DISTINCT cohort_week, primary_user_id, date_diff('day', cohort_week, CAST(date_trunc('week', session_date) AS DATE)) // 7 AS week_number
           FROM bounds JOIN u USING (primary_user_id))
SELECT cohort_week, CAST(week_number AS INTEGER) AS week_number, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN size USING (cohort_week) WHERE week_number >= 0 GROUP BY 1, 2, 3
"""
