"""Report jobs over a warehouse folder, each with the SQL that states its result.

A warehouse folder holds one Parquet table per name (``web_events.parquet``,
``legacy_events.parquet``, ...). Each job reads what it needs and returns the
report DataFrame; the SQL constants are the same reports written for DuckDB over
views of the same names, used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators import reports
from clickwork.sources.export import read_export_tables
from clickwork.sources.sinks import materialize

# The export as one relation: new and legacy shards, legacy rows lacking the newer columns.
EXPORT_CTE = ("export AS (SELECT * FROM web_events "
              "UNION ALL BY NAME SELECT * FROM legacy_events)")


def _first(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


def event_overview(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and days of the whole export."""
    return reports.event_overview(read_export_tables(spark, root))


EVENT_OVERVIEW_SQL = f"""
WITH {EXPORT_CTE}
SELECT count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count,
       count(DISTINCT event_date) AS day_count
FROM export
"""


def approx_event_overview(spark: SparkSession, root: str) -> DataFrame:
    """Event overview with a sketch-based device count."""
    return reports.approx_event_overview(read_export_tables(spark, root))


def top_pages_exploded(spark: SparkSession, root: str) -> DataFrame:
    """Page-view parameter entries per location after unnesting the bags."""
    return reports.top_pages_exploded(read_export_tables(spark, root))


TOP_PAGES_EXPLODED_SQL = f"""
WITH {EXPORT_CTE},
entries AS (SELECT unnest(event_params) AS p FROM export WHERE event_name = 'page_view')
SELECT CASE WHEN p.key = 'page_location' THEN p.value.string_value END AS page_location,
       count(*) AS events
FROM entries GROUP BY 1
"""


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page views per location."""
    return reports.top_pages(read_export_tables(spark, root))


TOP_PAGES_SQL = f"""
WITH {EXPORT_CTE}
SELECT {_first('page_location', 'string_value')} AS page_location, count(*) AS events
FROM export WHERE event_name = 'page_view' GROUP BY 1
"""


def top_locations_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of every name per location."""
    return reports.top_pages(read_export_tables(spark, root), event_name=None,
                             count_name="page_views")


TOP_LOCATIONS_ALL_EVENTS_SQL = f"""
WITH {EXPORT_CTE}
SELECT {_first('page_location', 'string_value')} AS page_location, count(*) AS page_views
FROM export GROUP BY 1
"""

DAILY_TOP_PAGES_AFTER = "20240515"


def daily_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views per location over shards after a fixed shard date."""
    return reports.daily_top_pages(read_export_tables(spark, root), DAILY_TOP_PAGES_AFTER)


DAILY_TOP_PAGES_SQL = f"""
WITH {EXPORT_CTE}
SELECT event_date, {_first('page_location', 'string_value')} AS page_location, count(*) AS events
FROM export WHERE table_suffix > '{DAILY_TOP_PAGES_AFTER}' AND event_name = 'page_view'
GROUP BY 1, 2
"""

ROLLING_AS_OF = "2024-07-01"


def rolling_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices active in the last day, week and month, for every date of the export."""
    export = read_export_tables(spark, root)
    summaries = materialize(reports.device_summaries(export), "device_summaries")
    day = F.to_date("event_date", "yyyyMMdd")
    first, last = export.agg(F.min(day), F.max(day)).first()
    return reports.rolling_active_devices(summaries, first, last)


def rolling_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views per location over the last 30 days of shards."""
    return reports.rolling_top_pages(read_export_tables(spark, root), ROLLING_AS_OF, 30)


ROLLING_TOP_PAGES_SQL = f"""
WITH {EXPORT_CTE}
SELECT event_date, {_first('page_location', 'string_value')} AS page_location, count(*) AS events
FROM export
WHERE table_suffix > strftime(DATE '{ROLLING_AS_OF}' - INTERVAL 30 DAY, '%Y%m%d')
  AND event_name = 'page_view'
GROUP BY 1, 2
"""


def param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and filled value slots of every parameter key."""
    return reports.param_key_profile(read_export_tables(spark, root))


PARAM_KEY_PROFILE_SQL = f"""
WITH {EXPORT_CTE},
numbered AS (SELECT row_number() OVER () AS rid, event_params FROM export),
entries AS (SELECT rid, unnest(event_params) AS p FROM numbered)
SELECT p.key AS key, count(*) AS entries, count(DISTINCT rid) AS events_with_key,
       count(p.value.string_value) AS string_entries, count(p.value.int_value) AS int_entries,
       count(p.value.float_value) AS float_entries, count(p.value.double_value) AS double_entries,
       count(*) FILTER (WHERE p.value IS NULL OR (p.value.string_value IS NULL
           AND p.value.int_value IS NULL AND p.value.float_value IS NULL
           AND p.value.double_value IS NULL)) AS empty_entries
FROM entries GROUP BY 1
"""


def raw_session_segment(spark: SparkSession, root: str) -> DataFrame:
    """Raw sessions flagged for an add-to-cart event."""
    return reports.raw_session_segment(read_export_tables(spark, root))


RAW_SESSION_SEGMENT_SQL = f"""
WITH {EXPORT_CTE}
SELECT md5(stream_id || user_pseudo_id || CAST({_first('ga_session_id', 'int_value')} AS VARCHAR))
         AS full_session_id,
       bool_or(event_name = 'add_to_cart') AS sessionSegment_add_to_cart
FROM export GROUP BY 1
"""


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per UTC date."""
    return reports.daily_sessions(read_export_tables(spark, root))


DAILY_SESSIONS_SQL = f"""
WITH {EXPORT_CTE}
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS date,
       count(DISTINCT md5(stream_id || user_pseudo_id
             || CAST({_first('ga_session_id', 'int_value')} AS VARCHAR))) AS sessions
FROM export GROUP BY 1
"""


def shard_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and largest arrival lag per shard."""
    return reports.shard_arrival_audit(read_export_tables(spark, root))


SHARD_ARRIVAL_AUDIT_SQL = f"""
WITH {EXPORT_CTE}
SELECT table_suffix, count(*) AS rows,
       count(*) FILTER (WHERE event_date < table_suffix) AS late_rows,
       count(*) FILTER (WHERE event_date > table_suffix) AS early_rows,
       CAST(greatest(coalesce(max(date_diff('day', strptime(event_date, '%Y%m%d'),
                                            strptime(table_suffix, '%Y%m%d'))), 0), 0) AS INTEGER)
         AS max_lag_days,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM export GROUP BY 1
"""


def export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per shard counts of rows later jobs drop, repair or treat specially."""
    return reports.export_validation(read_export_tables(spark, root))


def ecommerce_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, transactions, revenue, items sold and buyers per date."""
    return reports.ecommerce_daily_revenue(read_export_tables(spark, root))


ECOMMERCE_DAILY_REVENUE_SQL = f"""
WITH {EXPORT_CTE},
p AS (SELECT * FROM export WHERE event_name = 'purchase')
SELECT event_date, count(*) AS purchase_events,
       count(DISTINCT CASE WHEN ecommerce.transaction_id <> '(not set)'
                           THEN ecommerce.transaction_id END) AS transactions,
       coalesce(sum(ecommerce.purchase_revenue_in_usd), 0.0) AS revenue_usd,
       CAST(sum(list_sum(list_transform(items, lambda i: i.quantity))) AS BIGINT) AS items_sold,
       count(DISTINCT user_pseudo_id) AS buyers
FROM p GROUP BY 1
"""


EXPORT_VALIDATION_SQL = f"""
WITH {EXPORT_CTE},
flags AS (
  SELECT table_suffix, count(*) AS rows,
         count(*) FILTER (WHERE user_pseudo_id IS NULL) AS no_device,
         count(*) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda p:
             p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false)) AS no_session,
         count(*) FILTER (WHERE event_params IS NULL) AS null_params,
         count(*) FILTER (WHERE len(event_params) = 0) AS empty_params,
         count(*) FILTER (WHERE len(list_distinct(list_transform(event_params, lambda p: p.key)))
             + CASE WHEN list_count(list_transform(event_params, lambda p: p.key)) < len(event_params)
                    THEN 1 ELSE 0 END < len(event_params)) AS repeated_keys,
         count(*) FILTER (WHERE {_first('value', 'double_value')} IS NULL
                            AND {_first('value', 'int_value')} IS NOT NULL) AS value_as_int
  FROM export GROUP BY 1)
SELECT f.table_suffix, f.rows, f.rows - d.n_distinct AS duplicate_rows, no_device, no_session,
       null_params, empty_params, repeated_keys, value_as_int
FROM flags f JOIN (SELECT table_suffix, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM export) d
                   GROUP BY 1) d USING (table_suffix)
"""
