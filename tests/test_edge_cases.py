"""Hand-built cases for boundaries and quirks, checked against brute force in Python.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from clickwork.functions.keys import local_date, url_click_id, url_host

STRUCT = "struct<session_manual_source:string,session_manual_medium:string,session_manual_campaign_name:string>"
SCHEMA = (f"full_session_id string, primary_user_id string, session_start timestamp, "
          f"last_click_attribution {STRUCT}, last_nondirect_attribution {STRUCT}")
EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _touch(src, med, camp):
    return Row(session_manual_source=src, session_manual_medium=med, session_manual_campaign_name=camp)


def _brute(rows):
    out = {}
    for r in rows:
        if r[3].session_manual_medium != "(not set)":
            out[r[0]] = r[3]
            continue
        sec = int(r[2].timestamp())
        donors = [d for d in rows if d[1] == r[1] and d[4] is not None
                  and sec - 7_776_000 <= int(d[2].timestamp()) <= sec - 1]
        best = max(donors, key=lambda d: (int(d[2].timestamp()), d[0]), default=None)
        out[r[0]] = best[4] if best else None
    return out


CHANNEL_CASES = [
    ("google", "cpc", "Cross-Network_Q1".lower(), "Cross-network"),
    ("amazon", "cpc", "deals", "Paid Shopping"),
    ("bing", "cpm", "brand", "Paid Search"),
    ("facebook", "paid_social", None, "Paid Social"),
    ("youtube", "cpv", None, "Paid Video"),
    ("adnet", "banner", None, "Display"),
    ("www.etsy.com", "referral", None, "Organic Shopping"),
    ("linkedin", "social", None, "Organic Social"),
    ("vimeo", "video", None, "Organic Video"),
    ("duckduckgo", "organic", None, "Organic Search"),
    ("newsletter", "email", "weekly", "Email"),
    ("partner", "affiliate", None, "Affiliates"),
    ("blog.example.co.uk", "referral", None, "Referral"),
    ("podcast", "audio", None, "Audio"),
    ("carrier", "sms", None, "SMS"),
    ("app", "web_push", None, "Mobile Push Notifications"),
    ("direct", "none", None, "Direct"),
    ("adnet", "cpc", None, "Unassigned"),
    ("plumbing.com", "organic", None, "Organic Search"),
]


def test_url_parts(spark):
    df = spark.createDataFrame([("https://a.example/x?wbraid=x#top",), ("https://b.example:8080/?a=1",),
                                ("no scheme",)], "u string")
    rows = df.select(url_host("u"), url_click_id("u", "wbraid")).collect()
    assert [tuple(r) for r in rows] == [("a.example", "x#top"), ("b.example", None), (None, None)]


def test_local_date_ignores_session_zone(spark):
    micros = int(dt.datetime(2024, 3, 10, 3, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    df = spark.createDataFrame([(micros,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(local_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = df.select(local_date("t")).first()[0]
    assert tokyo == utc == dt.date(2024, 3, 9)


def test_scroll_names(spark):
    from clickwork.operators.events import scroll_name
    df = spark.createDataFrame([("scroll", 90), ("scroll", None), ("click", None)],
                               "event_name string, percent_scrolled bigint")
    assert [r[0] for r in df.select(scroll_name()).collect()] == ["scroll_90", None, "click"]
    assert [r[0] for r in df.select(scroll_name(True)).collect()] == ["scroll_90", "scroll", "click"]


def test_page_paths_sentinels(spark):
    from clickwork.operators.paths import page_paths
    rows = [("e1", "s", "u", 1, "A", "t1", "page_view"), ("e2", "s", "u", 2, None, None, "page_view"),
            ("e3", "s", "u", 3, "C", "t3", "page_view")]
    df = spark.createDataFrame(rows, "event_id string, full_session_id string, primary_user_id string, "
                                     "event_micros bigint, page_location string, page_title string, "
                                     "event_name string")
    out = {r.event_id: r for r in page_paths(df.drop("event_name")).collect()}
    assert out["e1"].next_page_location == "EXIT" and out["e1"].prior_page_location == "ENTRANCE"
    assert out["e3"].prior_page_location == "ENTRANCE"
    assert [out[e].session_view_number for e in ("e1", "e2", "e3")] == [1, 2, 3]


def test_page_paths_across_days(spark):
    """Views of one long session over three days number and link across midnight."""
    from clickwork.operators.paths import page_paths
    day = 86_400_000_000
    rows = [(f"e{i}", "s", "u", t, loc, None) for i, (t, loc) in enumerate(
        [(day - 10, "A"), (day + 5, "B"), (day + 6, None), (3 * day + 1, "D"), (3 * day + 2, "E")])]
    rows.append(("x", "other", "u", day + 7, "Z", None))
    df = spark.createDataFrame(rows, "event_id string, full_session_id string, primary_user_id string, "
                                     "event_micros bigint, page_location string, page_title string")
    out = {r.event_id: r for r in page_paths(df).collect()}
    assert [out[f"e{i}"].session_view_number for i in range(5)] == [1, 2, 3, 4, 5]
    assert out["e0"].next_page_location == "B" and out["e1"].prior_page_location == "A"
    assert out["e2"].next_page_location == "D" and out["e3"].prior_page_location == "ENTRANCE"
    assert out["e4"].next_page_location == "EXIT" and out["x"].prior_page_location == "ENTRANCE"


def test_registrable_domains(spark):
    from clickwork.operators.domains import registrable_domains
    rules = spark.createDataFrame(
        [("com", "normal"), ("co.uk", "normal"), ("uk", "normal"), ("*.cloud.test", "wildcard"),
         ("portal.cloud.test", "exception"), ("test", "normal")], "suffix string, rule_type string")
    src = spark.createDataFrame([("blog.example.co.uk",), ("co.uk",), ("a.b.cloud.test",),
                                 ("x.portal.cloud.test",), ("bad..com",), ("nosuffix.zz",)], "source string")
    got = {r.source: r.referring_domain for r in registrable_domains(src, rules).collect()}
    assert got == {"blog.example.co.uk": "example.co.uk", "co.uk": None, "a.b.cloud.test": "a.b.cloud.test",
                   "x.portal.cloud.test": "portal.cloud.test", "bad..com": None, "nosuffix.zz": None}
