"""User, path, segment, item and ads jobs checked against their SQL, and shape checks."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from clickwork.plans import commerce, users

CASES = [
    (users.user_activity_totals, users.USER_ACTIVITY_TOTALS_SQL),
    (users.user_profiles, users.USER_PROFILES_SQL),
    (users.user_profiles_corrected, users.USER_PROFILES_CORRECTED_SQL),
    (users.user_snapshots, users.USER_SNAPSHOTS_SQL),
    (users.page_paths, users.PAGE_PATHS_SQL),
    (users.page_transitions, users.PAGE_TRANSITIONS_SQL),
    (users.session_segments, users.SESSION_SEGMENTS_SQL),
    (commerce.flatten_items, commerce.FLATTEN_ITEMS_SQL),
    (commerce.item_attribution, commerce.ITEM_ATTRIBUTION_SQL),
    (commerce.item_list_performance, commerce.ITEM_LIST_PERFORMANCE_SQL),
    (commerce.ad_campaign_lookup, commerce.AD_CAMPAIGN_LOOKUP_SQL),
    (commerce.campaign_period_stats, commerce.CAMPAIGN_PERIOD_STATS_SQL),
    (commerce.gclid_match_audit, commerce.GCLID_MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_user_table_has_one_row_per_user(spark, odd):
    prof = users.user_profiles(spark, odd)
    assert len(prof.columns) == 84
    assert prof.count() == prof.select("primary_user_id").distinct().count()


def test_wide_and_ecommerce_rows(spark, small):
    from clickwork.plans import pipeline
    ev = pipeline.keyed_events(spark, small)
    wide = commerce.wide_events(spark, small)
    assert wide.count() == ev.count()
    eco = commerce.ecommerce_events(spark, small)
    n_items = ev.selectExpr("sum(greatest(coalesce(size(items), 0), 0)) AS n").collect()[0].n
    assert eco.count() == n_items


def test_enriched_tables_match_sql(spark, small):
    con = duck(small)
    enriched = commerce.enrich_events(spark, small)
    assert len(enriched.columns) == 143
    assert_same(enriched, con, commerce.ENRICH_EVENTS_SQL)
    with_ads = commerce.enrich_events_with_ads(spark, small)
    assert len(with_ads.columns) == 144
    assert_same(with_ads, con, commerce.ENRICH_EVENTS_WITH_ADS_SQL)
