"""Page paths, transitions and audience segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwork.functions.ordered import first_non_null
from clickwork.operators.slices import MOST_ROWS, in_slices, time_slices

VIEW_EVENTS = ("page_view", "screen_view")
ORDER = ["event_micros", "event_id"]


def page_views(events: DataFrame, date: str | None = None) -> DataFrame:
    """The narrow page and screen view rows that :func:`page_paths` numbers."""
    views = events.where(F.col("event_name").isin(*VIEW_EVENTS))
    if date is not None:
        views = views.where(F.col("event_date") == F.to_date(F.lit(date)))
    return views.select("event_id", "full_session_id", "primary_user_id", "event_micros",
                        "page_location", "page_title")


def page_paths(views: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Each view with its position in the session and its prior and next page.

    A session can be very long (a device without session ids collects all its
    views in one), so it is not one window. Views are windowed inside (session,
    time slice); a per-slice table holds each slice's view count and its first and
    last view, and a window over that table gives the offset of earlier slices and
    the neighbours across a cut. ``views`` is read several times, so pass a written
    table when it is expensive to compute. A neighbour with a NULL location or title shows as
    ENTRANCE / EXIT too.
    """
    slices = time_slices(views, ["full_session_id"], "event_micros", most_rows)
    v = in_slices(views, slices, ["full_session_id"], "event_micros")
    page = F.struct(F.col("page_location").alias("loc"), F.col("page_title").alias("title"))
    order = F.struct(*[F.col(c) for c in ORDER])
    w = Window.partitionBy("full_session_id", "_slice").orderBy(*ORDER)
    local = v.select(
        "event_id", "full_session_id", "primary_user_id", "event_micros", "page_location",
        "page_title", "_slice",
        F.row_number().over(w).alias("_rn"),
        F.lag(page).over(w).alias("_prev"),
        F.lead(page).over(w).alias("_next"))
    per_slice = v.groupBy("full_session_id", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(page, order).alias("_first"),
        F.max_by(page, order).alias("_last"))
    across = Window.partitionBy("full_session_id").orderBy("_slice")
    per_slice = per_slice.select(
        "full_session_id", "_slice",
        F.coalesce(F.sum("_n").over(across.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag("_last").over(across).alias("_prev_slice"),
        F.lead("_first").over(across).alias("_next_slice"))
    j = local.join(per_slice, ["full_session_id", "_slice"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_slice"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_slice"))
    return j.select(
        "event_id", "full_session_id", "primary_user_id",
        F.col("event_micros").alias("event_timestamp"),
        "page_location", "page_title",
        (F.col("_rn") + F.col("_offset")).cast("int").alias("session_view_number"),
        F.coalesce(prev["loc"], F.lit("ENTRANCE")).alias("prior_page_location"),
        F.coalesce(prev["title"], F.lit("ENTRANCE")).alias("prior_page_title"),
        F.coalesce(nxt["loc"], F.lit("EXIT")).alias("next_page_location"),
        F.coalesce(nxt["title"], F.lit("EXIT")).alias("next_page_title"),
    )


def page_transitions(paths: DataFrame) -> DataFrame:
    """How often visitors move from each page to each next page."""
    return paths.groupBy("page_location", "next_page_location").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("full_session_id").alias("sessions"))


def session_segments(events: DataFrame) -> DataFrame:
    """Order-completed page, outside the United States, and both, per session."""
    per_session = events.groupBy("full_session_id").agg(
        F.bool_or(F.coalesce(F.col("page_location").rlike("ordercompleted"), F.lit(False)))
        .alias("sessionSegment_viewed_thankyou_page"),
        first_non_null("country", ORDER).alias("_country"))
    outside = F.col("_country") != "United States"
    return per_session.select(
        "full_session_id", "sessionSegment_viewed_thankyou_page",
        outside.alias("sessionSegment_outsideUnitedStates"),
        F.coalesce(F.col("sessionSegment_viewed_thankyou_page") & outside, F.lit(False))
        .alias("sessionSegment_outsideUS_viewedThankyou"))


def user_segments(events: DataFrame, attributed_sessions: DataFrame) -> DataFrame:
    """More than two views, any cost-per-click session, any cart add, and views or cart."""
    name = F.col("event_name")
    from_events = events.groupBy("primary_user_id").agg(
        (F.count_if(name.isin(*VIEW_EVENTS)) > 2).alias("userSegment_three_plus_pageviews"),
        F.bool_or(F.coalesce(name == "add_to_cart", F.lit(False))).alias("userSegment_addedItemsToCart"))
    medium = F.col("last_non_direct_attribution")["session_manual_medium"]
    from_sessions = attributed_sessions.groupBy("primary_user_id").agg(
        F.bool_or(medium == "cpc").alias("userSegment_visitedFromCPC"))
    both = from_events.join(from_sessions, "primary_user_id")
    return both.select(
        "primary_user_id", "userSegment_three_plus_pageviews", "userSegment_visitedFromCPC",
        "userSegment_addedItemsToCart",
        (F.col("userSegment_three_plus_pageviews") | F.col("userSegment_addedItemsToCart"))
        .alias("userSegment_threePageviews_orAddsToCart"))
