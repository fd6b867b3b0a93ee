"""The enriched (keyed) event table.

Flat events are joined to the stitched identity, given session and event keys,
URL click ids and the referring domain, and numbered three ways: within exact
duplicates, within the session and within the user. Duplicates are numbered,
not removed.

Numbering is the expensive part at scale, because one user (a crawler) can hold
a large share of all rows. Rows are hash-partitioned once by user and time slice
(see ``slices``): only busy users have more than one slice, and their user and
session numbers are counted within a slice and shifted by the rows of earlier
ones. Duplicates share their timestamp, so they never leave a slice.

Roll-ups that only need an order, not the numbers, take the events unnumbered:
then nothing is shuffled before their own partial aggregation.

Ordering is ``(event_timestamp, event_id)`` everywhere, so results do not
depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwork.functions.keys import event_hash, session_key, url_click_id
from clickwork.operators.slices import in_slices, time_slices
from clickwork.sources.sinks import materialize

# Columns that break timestamp ties between exact-duplicate candidates, then a hash
# of the event content, so the numbering does not depend on task order.
DUPLICATE_TIEBREAK = ("stream_id", "user_id", "page_location", "percent_scrolled",
                      "engagement_time_msec", "event_manual_campaign_name",
                      "campaign_advertising_channel_type")
CONTENT_COLUMNS = ("page_title", "event_server_timestamp_offset", "event_params", "items",
                   "user_properties")

# Whole events take some 6 KB each in the task that sorts them for the three numbers.
MOST_EVENTS = 50_000


def _spread_key(key: Column, salt: Column) -> Column:
    """A join key whose NULLs become distinct never-matching values.

    Left joins on a mostly-NULL key would otherwise send every NULL row to one
    task.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def attach_referring_domain(events: DataFrame, domains: DataFrame) -> DataFrame:
    """Add ``referring_domain`` for rows whose medium is ``referral``.

    ``domains`` has one row per distinct source; it is small and adaptive
    execution broadcasts it when its measured size allows.
    """
    src = F.when(F.col("event_manual_medium") == "referral", F.col("event_manual_source"))
    left = events.withColumn("_dkey", _spread_key(src, F.xxhash64("event_micros", "user_pseudo_id", "_h")))
    right = domains.select(F.col("source").alias("_dkey"), "referring_domain")
    return left.join(right, "_dkey", "left").drop("_dkey")


def attach_ad_campaigns(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Override the campaign name from the click-id lookup and add the channel type.

    A click id under two campaigns yields two rows, as the lookup states.
    """
    left = events.withColumn("_gkey", _spread_key(F.col("event_gclid"),
                                                  F.xxhash64("event_micros", "user_pseudo_id", "_h")))
    right = lookup.select(F.col("click_view_gclid").alias("_gkey"),
                          F.col("campaign_name").alias("_ad_campaign_name"),
                          "campaign_advertising_channel_type")
    joined = left.join(right, "_gkey", "left")
    return (joined.withColumn("event_manual_campaign_name",
                              F.coalesce(F.col("_ad_campaign_name").cast("string"),
                                         F.col("event_manual_campaign_name")))
            .drop("_gkey", "_ad_campaign_name"))


def _tie_columns(df: DataFrame, tiebreak: tuple[str, ...]) -> list[str]:
    return [c for c in (*tiebreak, *CONTENT_COLUMNS) if c in df.columns]


def number_events(df: DataFrame, tiebreak: tuple[str, ...] = DUPLICATE_TIEBREAK, most_rows: int = MOST_EVENTS) -> DataFrame:
    """Add ``event_number``, ``event_id``, ``session_event_number``, ``user_event_number``.

    Needs ``primary_user_id``, ``full_session_id``, ``_h`` (event hash) and
    ``event_micros``. No task numbers more than about ``most_rows`` rows of a user, and
    large tables are dealt to more tasks, so that a task's share does not grow with them.
    """
    counts = materialize(df.groupBy("primary_user_id").count(), "rows_per_user")
    tasks = (counts.agg(F.sum("count")).first()[0] or 0) // most_rows
    slices = time_slices(df, ["primary_user_id"], "event_micros", most_rows, counts)
    user = ["primary_user_id"]
    if slices is not None:
        df, user = in_slices(df, slices, user, "event_micros"), ["primary_user_id", "_slice"]
    # without a number Spark joins small partitions, but never makes more than the session's
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(tasks, *user) if more else df.repartition(*user)

    ties = [F.col(c).asc_nulls_first() for c in tiebreak if c in df.columns]
    # last, a hash of the parts that can still differ between rows with one event hash
    content = [F.col(c) for c in CONTENT_COLUMNS if c in df.columns]
    if content:
        ties.append(F.xxhash64(*content))
    number = F.row_number().over(Window.partitionBy(*user, "_h").orderBy("event_micros", *ties))
    numbered = df.withColumn("event_number", number) \
        .withColumn("event_id", F.concat("_h", F.lit("_"), F.col("event_number").cast("string")))
    order = ["event_micros", "event_id"]
    numbered = numbered.withColumns({
        "user_event_number": F.row_number().over(Window.partitionBy(*user).orderBy(*order)),
        "session_event_number": F.row_number().over(Window.partitionBy(*user, "full_session_id").orderBy(*order))})
    if slices is None:
        return numbered

    busy = df.join(F.broadcast(slices.select("primary_user_id").distinct()), "primary_user_id", "left_semi")
    counts = materialize(busy.groupBy(*user, "full_session_id").agg(F.count("*").alias("_n")), "slice_counts")

    def earlier(*keys: str) -> Column:
        return F.sum("_n").over(Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1))

    of_user = counts.groupBy(*user).agg(F.sum("_n").alias("_n")).select(*user, earlier("primary_user_id").alias("_user_before"))
    # only sessions that go on from an earlier slice have a row here
    of_session = counts.select(*user, "full_session_id", earlier("primary_user_id", "full_session_id").alias("_session_before")) \
        .where("_session_before > 0")
    shifted = numbered.join(of_user, user, "left").join(of_session, [*user, "full_session_id"], "left")
    return shifted.withColumns({
        f"{k}_event_number": (F.col(f"{k}_event_number") + F.coalesce(f"_{k}_before", F.lit(0))).cast("int") for k in ("user", "session")
    }).drop("_slice", "_user_before", "_session_before")


def key_events(flat: DataFrame, identity: DataFrame, domains: DataFrame | None = None,
               ads_lookup: DataFrame | None = None,
               extra_columns: dict[str, Column] | None = None,
               corrected: bool = False, numbered: bool = True) -> DataFrame:
    """The enriched event table from flat events and the stitched identity.

    Inner join on the device: rows without a device drop out. ``domains`` adds
    ``referring_domain``; ``ads_lookup`` applies the click-id campaign override
    before keys and numbers are made; ``extra_columns`` adds caller columns such
    as a content grouping. ``event_timestamp`` stays a TIMESTAMP; the internal
    ``event_micros`` holds its epoch microseconds.

    With ``numbered`` false the three numbers are left out, and ``event_id`` is a
    struct of the event hash and a hash of the content, which sorts events as
    the ids do but costs no shuffle.
    """
    ident = identity.select("ig_user_pseudo_id", "primary_user_id", "shared_users")
    df = flat.join(ident, flat["user_pseudo_id"] == ident["ig_user_pseudo_id"]).drop("ig_user_pseudo_id")
    ts = F.unix_micros("event_timestamp")
    df = df.withColumns({
        "event_micros": ts,
        "full_session_id": session_key(),
        "_h": event_hash(ts=ts),
    })
    if ads_lookup is not None:
        df = attach_ad_campaigns(df, ads_lookup)
    df = df.withColumns({
        "engagement_time_msec": F.coalesce(F.col("engagement_time_msec"), F.lit(0)),
        "event_wbraid": url_click_id("page_location", "wbraid"),
        "event_gbraid": url_click_id("page_location", "gbraid"),
        "event_fbclid": url_click_id("page_location", "fbclid"),
    })
    if extra_columns:
        df = df.withColumns(extra_columns)
    if domains is not None:
        df = attach_referring_domain(df, domains)
    if numbered:
        df = number_events(df)
    else:
        df = df.withColumn("event_id", F.struct("_h", F.xxhash64(*_tie_columns(df, DUPLICATE_TIEBREAK)).alias("content")))
    return df.withColumn("event_name", scroll_name(corrected)).drop("_h")


def scroll_name(corrected: bool = False) -> Column:
    """``scroll`` becomes ``scroll_<percent>``.

    Literally a scroll without a percent gets a NULL name; corrected, it keeps
    ``scroll``.
    """
    name = F.col("event_name")
    renamed = F.concat(F.lit("scroll_"), F.col("percent_scrolled").cast("string"))
    if corrected:
        renamed = F.coalesce(renamed, name)
    return F.when(name == "scroll", renamed).otherwise(name)
