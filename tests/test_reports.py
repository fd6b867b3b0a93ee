"""Export reports checked against their SQL statement on small and odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from clickwork.plans import reports

CASES = [
    (reports.event_overview, reports.EVENT_OVERVIEW_SQL),
    (reports.top_pages_exploded, reports.TOP_PAGES_EXPLODED_SQL),
    (reports.top_pages, reports.TOP_PAGES_SQL),
    (reports.top_locations_all_events, reports.TOP_LOCATIONS_ALL_EVENTS_SQL),
    (reports.daily_top_pages, reports.DAILY_TOP_PAGES_SQL),
    (reports.rolling_top_pages, reports.ROLLING_TOP_PAGES_SQL),
    (reports.param_key_profile, reports.PARAM_KEY_PROFILE_SQL),
    (reports.raw_session_segment, reports.RAW_SESSION_SEGMENT_SQL),
    (reports.daily_sessions, reports.DAILY_SESSIONS_SQL),
    (reports.shard_arrival_audit, reports.SHARD_ARRIVAL_AUDIT_SQL),
    (reports.ecommerce_daily_revenue, reports.ECOMMERCE_DAILY_REVENUE_SQL),
    (reports.export_validation, reports.EXPORT_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_sketch_count_is_exact_when_small_and_close_when_large(spark):
    from pyspark.sql import functions as F

    from clickwork.operators.reports import approx_event_overview
    for n in (1, 25, 99, 150):
        rows = spark.range(n * 3).select((F.col("id") % n).cast("string").alias("user_pseudo_id"),
                                         F.lit("20240101").alias("event_date"))
        assert approx_event_overview(rows).first().user_count == n
    big = spark.range(200_000).select(F.col("id").cast("string").alias("user_pseudo_id"),
                                      F.lit("20240101").alias("event_date"))
    est = approx_event_overview(big).first().user_count
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_approx_overview_close_to_exact(spark, odd):
    exact = reports.event_overview(spark, odd).collect()[0]
    approx = reports.approx_event_overview(spark, odd).collect()[0]
    assert approx.event_count == exact.event_count
    assert approx.day_count == exact.day_count
    assert abs(approx.user_count - exact.user_count) <= 0.05 * exact.user_count


def test_export_validation_counts(spark, odd):
    con = duck(odd)
    out = {r.table_suffix: r for r in reports.export_validation(spark, odd).collect()}
    total = sum(r.rows for r in out.values())
    n = con.sql("SELECT (SELECT count(*) FROM web_events) + (SELECT count(*) FROM legacy_events)"
                ).fetchall()[0][0]
    assert total == n
    dup = con.sql("""
        WITH e AS (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM legacy_events)
        SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) FROM e""").fetchall()[0][0]
    assert sum(r.duplicate_rows for r in out.values()) == dup
    no_dev = con.sql("""
        SELECT (SELECT count(*) FROM web_events WHERE user_pseudo_id IS NULL)
             + (SELECT count(*) FROM legacy_events WHERE user_pseudo_id IS NULL)""").fetchall()[0][0]
    assert sum(r.no_device for r in out.values()) == no_dev
