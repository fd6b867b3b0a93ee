"""Item, ecommerce, wide-event and ads jobs, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions.keys import local_date
from clickwork.functions.ordered import first_non_null
from clickwork.operators import ads, attribution, baskets, items, users
from clickwork.operators.sessions import ORDER, SESSION_KEYS
from clickwork.plans import pipeline
from clickwork.plans.identity import KEYED_EVENTS_CTE
from clickwork.plans.reports import EXPORT_CTE
from clickwork.plans.sessions import (BOUNDS_CTE, TOUCH_EVENTS_CTE, build_sessions,
                                     session_rollup)
from clickwork.sources.export import read_table
from clickwork.sources.sinks import materialize

AS_OF = "2024-07-01"


def _keyed(spark, root, **kw):
    return pipeline.keyed_events(spark, root, with_domains=False, **kw)


def flatten_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each keyed event."""
    return items.flatten_items(_keyed(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product views, cart adds and sales at every level of the category tree."""
    rows = items.flatten_items(_keyed(spark, root), {"categories": items.category_path()})
    return items.roll_up_categories(rows, "categories")


ITEMS_CTE = """
item_rows AS (
  SELECT user_pseudo_id, full_session_id, sid AS ga_session_id, event_name_keyed AS event_name,
         event_timestamp, event_bundle_sequence_id, event_id, unnest(items, recursive := true)
  FROM keyed WHERE items IS NOT NULL AND len(items) > 0),
item_table AS (SELECT *, item_id || event_id AS item_event_id,
                         item_id || full_session_id AS item_session_id FROM item_rows)
"""

CATEGORY_SALES_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {ITEMS_CTE},
paths AS (SELECT *, [item_category, item_category2, item_category3, item_category4, item_category5] AS fields FROM item_table),
levels AS (SELECT *, coalesce(list_position(fields, NULL), 6) - 1 AS depth FROM paths),
parts AS (SELECT *, unnest(CASE WHEN depth = 0 THEN [0] ELSE range(1, CAST(depth AS INTEGER) + 1) END) AS level FROM levels)
SELECT CASE WHEN level > 0 THEN array_to_string(fields[1:level], ' > ') END AS category_path, CAST(level AS INTEGER) AS level,
       count(DISTINCT full_session_id) FILTER (WHERE event_name = 'view_item') AS viewing_sessions,
       count(DISTINCT full_session_id) FILTER (WHERE event_name = 'add_to_cart') AS adding_sessions,
       count(DISTINCT full_session_id) FILTER (WHERE event_name = 'purchase') AS buying_sessions,
       CAST(coalesce(sum(coalesce(quantity, 1)) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS quantity,
       coalesce(sum(coalesce(item_revenue_in_usd, 0)) FILTER (WHERE event_name = 'purchase'), 0) AS item_revenue
FROM parts GROUP BY ALL
"""

FLATTEN_ITEMS_SQL = f"WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {ITEMS_CTE} SELECT * FROM item_table"


def _item_rows(spark, root):
    """The item table, written once: attribution reads it twice."""
    return materialize(flatten_items(spark, root), "item_rows")


def item_attribution(spark: SparkSession, root: str) -> DataFrame:
    """List, promotion and creative fields carried forward per item and session."""
    return items.attribute_items(_item_rows(spark, root)).select(
        "event_id", "item_id", "full_session_id", "event_name", "event_timestamp",
        *items.FILLED_FIELDS)


def _fill_sql(f: str) -> str:
    return (f"CASE WHEN item_id IS NULL THEN {f} ELSE coalesce({f}, "
            f"(max({{'t': event_timestamp, 'e': event_id, 'v': {f}}}) FILTER (WHERE {f} IS NOT NULL) "
            f"OVER (PARTITION BY item_id, full_session_id ORDER BY event_timestamp "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v) END AS {f}")


ITEM_ATTRIBUTION_CTE = f"""
attributed_items AS (
  SELECT * EXCLUDE ({", ".join(items.FILLED_FIELDS)}),
         {", ".join(_fill_sql(f) for f in items.FILLED_FIELDS)}
  FROM item_table)
"""

ITEM_ATTRIBUTION_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {ITEMS_CTE}, {ITEM_ATTRIBUTION_CTE}
SELECT event_id, item_id, full_session_id, event_name, event_timestamp,
       {", ".join(items.FILLED_FIELDS)} FROM attributed_items
"""


def item_list_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart adds, purchases and revenue per attributed item list."""
    return items.item_list_performance(items.attribute_items(_item_rows(spark, root)))


ITEM_LIST_PERFORMANCE_SQL = f"""
WITH {EXPORT_CTE}, {KEYED_EVENTS_CTE}, {ITEMS_CTE}, {ITEM_ATTRIBUTION_CTE}
SELECT item_list_name,
       count(*) FILTER (WHERE event_name = 'view_item_list') AS items_viewed,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS items_added,
       CAST(coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(quantity, 1) END), 0) AS BIGINT)
         AS items_purchased,
       coalesce(sum(CASE WHEN event_name = 'purchase' THEN item_revenue END), 0.0) AS item_revenue
FROM attributed_items GROUP BY 1
"""


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """The enriched event table: identity, keys, URL click ids, referring domain, numbers."""
    return pipeline.keyed_events(spark, root).drop("event_micros")


def _enrich_sql(with_ads: bool = False) -> str:
    from clickwork.plans.identity import IDENTITY_CTE
    from clickwork.plans.loading import flat_select_sql
    from clickwork.plans.sessions import DOMAINS_CTE

    def url(name):
        return f"nullif(regexp_extract(page_location, '[?&]{name}=([^&]*)', 1), '')"
    ads_cols = ("coalesce(l.campaign_name, f.event_manual_campaign_name) AS event_manual_campaign_name, "
                "l.campaign_advertising_channel_type," if with_ads else "")
    ads_join = "LEFT JOIN lookup l ON f.event_gclid = l.click_view_gclid" if with_ads else ""
    return f"""
WITH {EXPORT_CTE}, {IDENTITY_CTE}, {DOMAINS_CTE}, {AD_CAMPAIGN_LOOKUP_CTE},
flat AS ({flat_select_sql()}),
j AS (SELECT f.* EXCLUDE (engagement_time_msec{", event_manual_campaign_name" if with_ads else ""}),
             coalesce(f.engagement_time_msec, 0) AS engagement_time_msec,
             {ads_cols}
             i.primary_user_id, i.shared_users,
             md5(stream_id || user_pseudo_id || CAST(ga_session_id AS VARCHAR)) AS full_session_id,
             md5(user_pseudo_id || CAST(ga_session_id AS VARCHAR) || event_name
                 || CAST(epoch_us(event_timestamp) AS VARCHAR)
                 || CAST(event_bundle_sequence_id AS VARCHAR)) AS h,
             {url('wbraid')} AS event_wbraid, {url('gbraid')} AS event_gbraid,
             {url('fbclid')} AS event_fbclid,
             CASE WHEN f.event_manual_medium = 'referral' THEN d.referring_domain END AS referring_domain
      FROM flat f JOIN ident i ON f.user_pseudo_id = i.ig_user_pseudo_id
      LEFT JOIN domains d ON f.event_manual_source = d.source
      {ads_join}),
nd AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY stream_id NULLS FIRST, user_id NULLS FIRST,
                 page_location NULLS FIRST, percent_scrolled NULLS FIRST,
                 engagement_time_msec NULLS FIRST, event_manual_campaign_name NULLS FIRST
                 {", campaign_advertising_channel_type NULLS FIRST" if with_ads else ""}) AS n FROM j),
k AS (SELECT * EXCLUDE (event_name, n), CAST(n AS INTEGER) AS event_number,
             h || '_' || CAST(n AS VARCHAR) AS event_id,
             CASE WHEN event_name = 'scroll' THEN 'scroll_' || CAST(percent_scrolled AS VARCHAR)
                  ELSE event_name END AS event_name
      FROM nd)
SELECT * EXCLUDE (h),
       CAST(row_number() OVER (PARTITION BY full_session_id ORDER BY event_timestamp, event_id NULLS FIRST)
            AS INTEGER) AS session_event_number,
       CAST(row_number() OVER (PARTITION BY primary_user_id ORDER BY event_timestamp, event_id NULLS FIRST)
            AS INTEGER) AS user_event_number
FROM k
"""




def ad_campaign_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Click id to current campaign name, channel type and account."""
    return ads.ad_campaign_lookup(read_table(spark, root, "ad_clicks"),
                                  read_table(spark, root, "ad_campaigns"))


AD_CAMPAIGN_LOOKUP_CTE = """
lookup AS (SELECT DISTINCT c.campaign_id, c.click_view_gclid, lower(a.campaign_name) AS campaign_name,
                  a.campaign_advertising_channel_type, a.customer_id
           FROM ad_clicks c JOIN ad_campaigns a ON c.campaign_id = a.campaign_id
           WHERE a._data_date = a._latest_date AND a.campaign_status <> 'PAUSED')
"""

AD_CAMPAIGN_LOOKUP_SQL = f"WITH {AD_CAMPAIGN_LOOKUP_CTE} SELECT * FROM lookup"

# The enriched event table, literal scroll names.
ENRICH_EVENTS_SQL = _enrich_sql()

# The enriched event table with the click-id campaign override.
ENRICH_EVENTS_WITH_ADS_SQL = _enrich_sql(with_ads=True)


def enrich_events_with_ads(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events whose click id overrides the campaign name and adds the channel type."""
    # written, a short lookup has a known size and goes to every task; the events stay where they are
    lookup = materialize(ad_campaign_lookup(spark, root), "ad_campaign_lookup")
    return pipeline.keyed_events(spark, root, ads_lookup=lookup).drop("event_micros")


def campaign_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Campaign statistics over the 31 days before the run date."""
    return ads.campaign_period_stats(read_table(spark, root, "ad_campaign_stats"), AS_OF, 31)


CAMPAIGN_PERIOD_STATS_SQL = f"""
SELECT campaign_id, CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
       CAST(sum(metrics_interactions) AS BIGINT) AS interactions,
       CAST(sum(metrics_clicks) AS BIGINT) AS clicks,
       CAST(round(CAST(sum(metrics_cost_micros) AS DECIMAL(38, 0)) / 1000000, 2) AS DOUBLE) AS cost
FROM ad_campaign_stats
WHERE _data_date BETWEEN DATE '{AS_OF}' - INTERVAL 31 DAY AND DATE '{AS_OF}' - INTERVAL 1 DAY
GROUP BY 1
"""


def _sessions(spark, root, corrected=False):
    ev = pipeline.keyed_events(spark, root, corrected=corrected, numbered=False)
    return build_sessions(ev, corrected=corrected, parts=("touches", "bounds"))


def ad_performance(spark: SparkSession, root: str) -> DataFrame:
    """Campaign performance over the last 31 days, literal rules."""
    return ads.ad_performance(_sessions(spark, root), read_table(spark, root, "ad_clicks"),
                              read_table(spark, root, "ad_campaigns"),
                              read_table(spark, root, "ad_campaign_stats"), AS_OF)


def ad_performance_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Campaign performance over 30 days, grouped by campaign id."""
    return ads.ad_performance(_sessions(spark, root, True), read_table(spark, root, "ad_clicks"),
                              read_table(spark, root, "ad_campaigns"),
                              read_table(spark, root, "ad_campaign_stats"), AS_OF, corrected=True)


def gclid_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with click ids per date, and how many match a known campaign click."""
    ev = pipeline.keyed_events(spark, root, numbered=False)
    s = session_rollup(ev, parts=("touches", "bounds"))
    return ads.gclid_match_audit(s, ad_campaign_lookup(spark, root))


GCLID_MATCH_AUDIT_SQL = f"""
WITH {EXPORT_CTE}, {TOUCH_EVENTS_CTE}, {BOUNDS_CTE}, {AD_CAMPAIGN_LOOKUP_CTE},
g AS (SELECT click_view_gclid, count(DISTINCT campaign_id) AS c FROM lookup GROUP BY 1),
s AS (SELECT b.session_date, t.session_gclid FROM touches t
      JOIN bounds b USING (full_session_id, primary_user_id) WHERE t.session_gclid IS NOT NULL)
SELECT session_date, count(*) AS gclid_sessions, count(g.c) AS matched_sessions,
       count(*) FILTER (WHERE g.c >= 2) AS multi_campaign_sessions,
       count(*) - count(g.c) AS unmatched_sessions
FROM s LEFT JOIN g ON s.session_gclid = g.click_view_gclid GROUP BY 1
"""


def wide_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with their session and user columns; the event's own value wins."""
    ev = materialize(pipeline.keyed_events(spark, root, corrected=True), "keyed_events")
    return _widen(ev, build_sessions(ev, corrected=True), users.user_profiles(ev, corrected=True))


def _widen(ev: DataFrame, sess: DataFrame, prof: DataFrame) -> DataFrame:
    keys = ["full_session_id", "primary_user_id"]
    s_cols = [c for c in sess.columns if c not in ev.columns or c in keys]
    out = ev.join(sess.select(*s_cols), keys, "left")
    p_cols = [c for c in prof.columns if c not in out.columns or c == "primary_user_id"]
    return out.join(prof.select(*p_cols), "primary_user_id", "left")


def ecommerce_events(spark: SparkSession, root: str) -> DataFrame:
    """Wide events with their attributed items, one row per event and item.

    Items are unnested from the wide rows themselves, so no join on event id is
    needed; the attribution window then runs per (item, session).
    """
    exploded = materialize(items.explode_items(wide_events(spark, root)), "ecommerce_rows")
    return items.attribute_items(exploded, ts="event_micros")


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return baskets.bought_together(baskets.order_products(pipeline.export(spark, root)))


BOUGHT_TOGETHER_SQL = f"""
WITH {EXPORT_CTE},
bought AS (SELECT coalesce('id ' || nullif(ecommerce.transaction_id, '(not set)'), 'row ' || CAST(row_number() OVER () AS VARCHAR)) AS o, items
           FROM export WHERE event_name = 'purchase'),
p AS (SELECT DISTINCT o, item.item_id AS item_id FROM (SELECT o, unnest(items) AS item FROM bought) WHERE item.item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS orders_together
          FROM p a JOIN p b ON a.o = b.o AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT pairs.item_id, other_item_id, orders_together, a.n AS item_orders, orders_together / a.n AS confidence,
       (orders_together / a.n) / (b.n / (SELECT count(DISTINCT o) FROM p)) AS lift
FROM pairs JOIN n a ON a.item_id = pairs.item_id JOIN n b ON b.item_id = other_item_id
"""


def campaign_return(spark: SparkSession, root: str) -> DataFrame:
    """Ad cost per campaign and month beside the revenue of purchases within 90 days of an ad session."""
    events = _keyed(spark, root, numbered=False)
    sessions = events.groupBy(*SESSION_KEYS).agg(F.min("event_micros").alias("event_micros"), first_non_null("event_gclid", ORDER).alias("session_gclid"))
    clicked = sessions.join(ads.clicked_campaigns(read_table(spark, root, "ad_clicks")), "session_gclid")
    credited = attribution.last_ad_session(materialize(attribution.purchases(events), "purchases"), materialize(clicked, "ad_sessions"))
    return ads.campaign_return(credited.withColumn("date", local_date("event_micros")),
                               read_table(spark, root, "ad_campaigns"), read_table(spark, root, "ad_campaign_stats"))


CAMPAIGN_RETURN_SQL = f"""
WITH {EXPORT_CTE}, {TOUCH_EVENTS_CTE},
clicks AS (SELECT click_view_gclid, first(campaign_id ORDER BY _data_date DESC, campaign_id) AS campaign_id FROM ad_clicks GROUP BY 1),
ad_touches AS (SELECT t.*, c.campaign_id FROM touches t JOIN clicks c ON t.session_gclid = c.click_view_gclid),
bought AS (SELECT primary_user_id, event_timestamp AS ts, event_id, coalesce(ecommerce.purchase_revenue_in_usd, 0) AS revenue,
                  coalesce('id ' || nullif(ecommerce.transaction_id, '(not set)'), 'row ' || CAST(row_number() OVER () AS VARCHAR)) AS o
           FROM keyed WHERE event_name = 'purchase'),
orders AS (SELECT * FROM bought QUALIFY row_number() OVER (PARTITION BY o ORDER BY ts, event_id NULLS FIRST) = 1),
credited AS (SELECT orders.*, t.campaign_id FROM orders JOIN ad_touches t
               ON t.primary_user_id = orders.primary_user_id AND ts - t.start_us BETWEEN 0 AND 7776000000000
             QUALIFY row_number() OVER (PARTITION BY o ORDER BY t.start_us DESC, t.full_session_id DESC) = 1),
sold AS (SELECT campaign_id, CAST(date_trunc('month', timezone('America/New_York', make_timestamptz(ts))) AS DATE) AS month,
                count(*) AS purchases, sum(revenue) AS revenue FROM credited GROUP BY 1, 2),
spent AS (SELECT campaign_id, CAST(date_trunc('month', _data_date) AS DATE) AS month,
                 CAST(round(CAST(sum(metrics_cost_micros) AS DECIMAL(38, 0)) / 1000000, 2) AS DOUBLE) AS cost FROM ad_campaign_stats GROUP BY 1, 2),
names AS (SELECT campaign_id, lower(arg_max(campaign_name, _data_date)) AS campaign_name FROM ad_campaigns GROUP BY 1)
SELECT campaign_id, month, campaign_name, coalesce(cost, 0) AS cost, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) / nullif(coalesce(cost, 0), 0) AS return_on_ad_spend
FROM spent FULL JOIN sold USING (campaign_id, month) LEFT JOIN names USING (campaign_id)
"""
