"""Identity, session user and event-key jobs checked against their SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from clickwork.plans import identity as jobs

CASES = [
    (jobs.identity_graph, jobs.IDENTITY_GRAPH_SQL),
    (jobs.shared_devices, jobs.SHARED_DEVICES_SQL),
    (jobs.identity_graph_ranked, jobs.IDENTITY_GRAPH_RANKED_SQL),
    (jobs.stitch_identity, jobs.STITCH_IDENTITY_SQL),
    (jobs.shared_device_histogram, jobs.SHARED_DEVICE_HISTOGRAM_SQL),
    (jobs.cross_device_users, jobs.CROSS_DEVICE_USERS_SQL),
    (jobs.session_user_id, jobs.SESSION_USER_ID_SQL),
    (jobs.enrich_page_urls, jobs.ENRICH_PAGE_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_identity_job_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_event_keys_match_sql(spark, small):
    assert_same(jobs.event_keys(spark, small), duck(small), jobs.EVENT_KEYS_SQL)


def test_event_keys_on_odd_rows_with_a_full_hash(spark, odd):
    """Rows whose hash parts are all present match exactly; the rest keep NULL ids."""
    got = jobs.event_keys(spark, odd).where("event_id IS NOT NULL")
    sql = jobs.EVENT_KEYS_SQL + " WHERE event_id IS NOT NULL"
    cols = ["event_id", "full_session_id", "primary_user_id", "event_timestamp", "event_name",
            "event_number", "engagement_time_msec"]
    assert_same(got, duck(odd), f"SELECT * FROM ({sql})", cols)
    ids = [r.event_id for r in got.select("event_id").collect()]
    assert len(ids) == len(set(ids))
