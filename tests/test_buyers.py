"""Funnels, retention, products bought together, ad returns, saved models and erasure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwork.operators import journeys
from clickwork.plans import commerce, models, pipeline, users, warehouse
from clickwork.session import scratch_path
from clickwork.sources.layers import LayerStore
from conftest import assert_same, duck, rows_of_spark

DAY = 86_400_000_000


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (users.purchase_funnel, users.PURCHASE_FUNNEL_SQL), (users.retention_cohorts, users.RETENTION_COHORTS_SQL),
    (commerce.bought_together, commerce.BOUGHT_TOGETHER_SQL), (commerce.campaign_return, commerce.CAMPAIGN_RETURN_SQL)])
def test_reports_match_sql(spark, folder, job, sql, request):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_funnel_needs_the_steps_in_order(spark):
    visits = {"all": [("view_item", 1), ("add_to_cart", 1), ("begin_checkout", 3), ("purchase", 7)],
              "cart first": [("add_to_cart", 1), ("view_item", 2), ("begin_checkout", 3)],
              "cart again": [("add_to_cart", 1), ("view_item", 2), ("add_to_cart", 5), ("purchase", 6)], "no step": [("scroll", 1)]}
    rows = [(s, "u", name, at * 1_000_000, str(i), "phone") for s, steps in visits.items() for i, (name, at) in enumerate(steps)] * 2
    events = spark.createDataFrame(rows, "full_session_id string, primary_user_id string, event_name string, event_micros long, event_id string, device_category string")
    want = [("phone", 1, "view_item", 3, 1, None), ("phone", 2, "add_to_cart", 2, 1, 1.5), ("phone", 3, "begin_checkout", 1, 1, 2.0), ("phone", 4, "purchase", 1, 1, 4.0)]
    assert rows_of_spark(journeys.funnel(events)) == want
    assert rows_of_spark(journeys.funnel(events, most_rows=2)) == want  # sessions count as busy from three rows on
    assert journeys.funnel(events.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_erased_users_leave_no_rows(spark, folder, request, monkeypatch):
    export = pipeline.export(spark, request.getfixturevalue(folder))
    store = LayerStore(spark, scratch_path(spark, "erase_test"))
    store.write("events", export)
    store.publish()
    logins = export.where("table_suffix = '20240615'").select("user_id")
    with monkeypatch.context() as patch:
        patch.setattr(LayerStore, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.erase_users(store.target, logins)
    assert store.read("events").count() == export.count()

    gone = {r[0] for r in logins.collect()} - {None}
    latest = {}
    for device, user, _ in sorted((r["user_pseudo_id"], r["user_id"], r["event_timestamp"]) for r in export.where(
            "user_pseudo_id IS NOT NULL AND user_id IS NOT NULL").select("user_pseudo_id", "user_id", "event_timestamp").collect()):
        latest.setdefault(device, []).append((_, user))
    devices = {d for d, seen in latest.items() if max(seen)[1] in gone}
    kept = [r for r in export.select("event_date", "user_id", "user_pseudo_id").collect() if r["user_id"] not in gone and r["user_pseudo_id"] not in devices]
    counts = warehouse.erase_users(store.target, logins).read("erasures")
    assert gone and sorted(map(str, store.read("events").select("event_date", "user_id", "user_pseudo_id").collect())) == sorted(map(str, kept))
    assert counts.agg(F.sum("rows_before"), F.sum("rows_erased")).first() == (export.count(), export.count() - len(kept))
    assert len(store.former_folders()) == 1
    for again in (logins, logins.limit(0)):
        assert warehouse.erase_users(store.target, again).read("erasures").agg(F.sum("rows_erased")).first()[0] == 0
