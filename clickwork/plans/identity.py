"""Identity and event-key jobs, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators import domains, identity
from clickwork.plans import pipeline
from clickwork.plans.reports import EXPORT_CTE, _first
from clickwork.sources.export import read_table
from clickwork.sources.sinks import materialize


# Device -> latest login (ties to the greatest id), distinct logins; one hop.
IDENTITY_CTE = """
pairs AS (SELECT user_pseudo_id, user_id, max(event_timestamp) AS last_ts FROM export GROUP BY 1, 2),
graph AS (SELECT user_pseudo_id,
                 first(user_id ORDER BY last_ts DESC, user_id DESC) FILTER (WHERE user_id IS NOT NULL)
                   AS user_id,
                 count(user_id) AS shared_users
          FROM pairs GROUP BY 1),
ident AS (SELECT user_pseudo_id AS ig_user_pseudo_id,
                 coalesce(user_id, user_pseudo_id) AS primary_user_id, shared_users FROM graph)
"""


def identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest login and number of logins."""
    return identity.identity_graph(pipeline.export(spark, root))


IDENTITY_GRAPH_SQL = f"WITH {EXPORT_CTE}, {IDENTITY_CTE} SELECT * FROM graph"


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by more than one login."""
    return identity.shared_devices(identity.identity_graph(pipeline.export(spark, root)))


SHARED_DEVICES_SQL = f"WITH {EXPORT_CTE}, {IDENTITY_CTE} SELECT * FROM graph WHERE shared_users > 1"


def identity_graph_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The (device, login) pairs seen last on each device, NULL logins and ties kept."""
    return identity.identity_graph_ranked(pipeline.export(spark, root))


IDENTITY_GRAPH_RANKED_SQL = f"""
WITH {EXPORT_CTE},
pairs AS (SELECT user_pseudo_id, user_id, max(event_timestamp) AS last_ts FROM export GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY user_pseudo_id ORDER BY last_ts DESC) AS r FROM pairs)
SELECT user_pseudo_id AS ig_user_pseudo_id, user_id AS primary_user_id FROM ranked WHERE r = 1
"""


def stitch_identity(spark: SparkSession, root: str) -> DataFrame:
    """The stitched identity table, written to the shared checkpoint folder and read back."""
    return materialize(pipeline.stitched_identity(spark, root), "stitched_identity")


STITCH_IDENTITY_SQL = f"WITH {EXPORT_CTE}, {IDENTITY_CTE} SELECT * FROM ident"


def shared_device_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Devices per number of logins."""
    return identity.shared_device_histogram(pipeline.stitched_identity(spark, root))


SHARED_DEVICE_HISTOGRAM_SQL = f"""
WITH {EXPORT_CTE}, {IDENTITY_CTE}
SELECT shared_users, count(*) AS devices FROM ident GROUP BY 1
"""


def cross_device_users(spark: SparkSession, root: str) -> DataFrame:
    """Stitched users seen on two or more devices."""
    exp = pipeline.export(spark, root)
    return identity.cross_device_users(exp, identity.stitch_identity(exp))


CROSS_DEVICE_USERS_SQL = f"""
WITH {EXPORT_CTE}, {IDENTITY_CTE}
SELECT i.primary_user_id, count(DISTINCT e.user_pseudo_id) AS devices, count(*) AS events,
       min(e.event_timestamp) AS first_event_timestamp, max(e.event_timestamp) AS last_event_timestamp
FROM export e JOIN ident i ON e.user_pseudo_id = i.ig_user_pseudo_id
GROUP BY 1 HAVING count(DISTINCT e.user_pseudo_id) >= 2
"""


def session_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Each event's user from its own or the session's next login."""
    return identity.session_user_id(pipeline.export(spark, root))


SESSION_USER_ID_SQL = f"""
WITH {EXPORT_CTE},
r AS (SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, user_id,
             CASE WHEN user_pseudo_id IS NOT NULL THEN stream_id || chr(1) || user_pseudo_id || chr(1)
                  || CAST(coalesce({_first('ga_session_id', 'int_value')}, 0) AS VARCHAR) END AS grp
      FROM export),
n AS (SELECT *, min(CASE WHEN user_id IS NOT NULL THEN {{'t': event_timestamp, 'u': user_id}} END)
                  OVER (PARTITION BY grp ORDER BY event_timestamp DESC
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nxt FROM r)
SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, user_id,
       coalesce(user_id, nxt.u, user_pseudo_id) AS primary_user_id
FROM n
"""


def referring_domains(spark: SparkSession, root: str) -> DataFrame:
    """Registrable domain of each referral source."""
    web = read_table(spark, root, "web_events")
    return domains.referring_domains(web, read_table(spark, root, "domain_suffixes"))


def event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable ids, stitched user and the three sequence numbers of every keyed event."""
    ev = pipeline.keyed_events(spark, root, with_domains=False)
    return ev.select("event_id", "full_session_id", "primary_user_id",
                     F.col("event_micros").alias("event_timestamp"), "event_name",
                     "event_number", "session_event_number", "user_event_number",
                     "engagement_time_msec")


# The keyed events of the export: flat fields read here, identity joined, keys and numbers.
KEYED_EVENTS_CTE = f"""
{IDENTITY_CTE},
flat AS (SELECT *, coalesce({_first('ga_session_id', 'int_value')}, 0) AS sid,
                {_first('ga_session_number', 'int_value')} AS ga_session_number,
                {_first('page_location', 'string_value')} AS page_location,
                {_first('page_title', 'string_value')} AS page_title,
                {_first('percent_scrolled', 'int_value')} AS percent_scrolled,
                coalesce({_first('engagement_time_msec', 'int_value')}, 0) AS eng
         FROM export WHERE user_pseudo_id IS NOT NULL),
j AS (SELECT f.*, i.primary_user_id,
             md5(stream_id || user_pseudo_id || CAST(sid AS VARCHAR)) AS full_session_id,
             md5(user_pseudo_id || CAST(sid AS VARCHAR) || event_name || CAST(event_timestamp AS VARCHAR)
                 || CAST(event_bundle_sequence_id AS VARCHAR)) AS h
      FROM flat f JOIN ident i ON f.user_pseudo_id = i.ig_user_pseudo_id),
nd AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY stream_id NULLS FIRST, user_id NULLS FIRST,
                 page_location NULLS FIRST, percent_scrolled NULLS FIRST, eng NULLS FIRST,
                 lower(collected_traffic_source.manual_campaign_name) NULLS FIRST) AS event_number
       FROM j),
keyed AS (SELECT *, h || '_' || CAST(event_number AS VARCHAR) AS event_id,
                 CASE WHEN event_name = 'scroll' THEN 'scroll_' || CAST(percent_scrolled AS VARCHAR)
                      ELSE event_name END AS event_name_keyed,
                 row_number() OVER (PARTITION BY full_session_id ORDER BY event_timestamp,
                                    h || '_' || CAST(event_number AS VARCHAR) NULLS FIRST)
                   AS session_event_number,
                 row_number() OVER (PARTITION BY primary_user_id ORDER BY event_timestamp,
                                    h || '_' || CAST(event_number AS VARCHAR) NULLS FIRST)
                   AS user_event_number
          FROM nd)
"""

EVENT_KEYS_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}
SELECT event_id, full_session_id, primary_user_id, event_timestamp, event_name_keyed AS event_name,
       CAST(event_number AS INTEGER) AS event_number,
       CAST(session_event_number AS INTEGER) AS session_event_number,
       CAST(user_event_number AS INTEGER) AS user_event_number, eng AS engagement_time_msec
FROM keyed
"""


def enrich_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Hostname and URL click ids of every distinct page location."""
    from clickwork.functions.keys import url_click_id, url_host
    from clickwork.functions.params import STRING, param
    locs = (pipeline.export(spark, root).select(param("page_location", STRING).alias("page_location"))
            .where(F.col("page_location").isNotNull()).distinct())
    return locs.select("page_location", url_host("page_location").alias("hostname"),
                       url_click_id("page_location", "wbraid").alias("event_wbraid"),
                       url_click_id("page_location", "gbraid").alias("event_gbraid"),
                       url_click_id("page_location", "fbclid").alias("event_fbclid"))


ENRICH_PAGE_URLS_SQL = f"""
WITH {EXPORT_CTE},
l AS (SELECT DISTINCT {_first('page_location', 'string_value')} AS page_location FROM export)
SELECT page_location,
       CASE WHEN contains(page_location, '://') THEN regexp_extract(page_location, '^.*?://([^/?#:]*)', 1) END AS hostname,
       nullif(regexp_extract(page_location, '[?&]wbraid=([^&]*)', 1), '') AS event_wbraid,
       nullif(regexp_extract(page_location, '[?&]gbraid=([^&]*)', 1), '') AS event_gbraid,
       nullif(regexp_extract(page_location, '[?&]fbclid=([^&]*)', 1), '') AS event_fbclid
FROM l WHERE page_location IS NOT NULL
"""
