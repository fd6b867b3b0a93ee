"""Jobs deal a large event table to more tasks and shuffle no more of it than they need."""

from __future__ import annotations

import pytest

from clickwork.functions.keys import session_key
from clickwork.operators import events
from clickwork.plans import commerce, pipeline, warehouse
from clickwork.sources import sinks

PARTITIONS, SPLIT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def settings(spark):
    """Puts back what a job sets for a large table."""
    before = {k: spark.conf.get(k, None) for k in (PARTITIONS, SPLIT, "spark.sql.autoBroadcastJoinThreshold")}
    yield spark.conf
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_large_tables_are_dealt_to_more_tasks(spark, small, settings, monkeypatch, capsys):
    monkeypatch.setattr(sinks, "EVENTS_A_PARTITION", 50)
    rows = pipeline.export(spark, small).count()
    settings.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = _plan(pipeline.keyed_events(spark, small, with_domains=False, numbered=False), capsys)
    assert "hashpartitioning(user_pseudo_id#" in plan and f", {rows // 50})" in plan
    sinks.fit_session(spark.range(100))
    assert settings.get(PARTITIONS) == str(rows // 50)


def test_domains_do_not_shuffle_events(spark, small, capsys):
    plan = _plan(pipeline.keyed_events(spark, small, numbered=False), capsys)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_ad_reports_number_no_events(spark, small, monkeypatch):
    def numbered(*args, **kwargs):
        raise AssertionError("a report of sessions needs no event numbers")
    monkeypatch.setattr(events, "number_events", numbered)
    assert commerce.ad_performance(spark, small).columns and commerce.gclid_match_audit(spark, small).columns


def test_refresh_shuffles_no_parameter_bags(spark, small, settings, capsys):
    export = pipeline.export(spark, small)
    ident = pipeline.stitched_identity(spark, small)
    touched = pipeline.flat_events(spark, small).select(session_key().alias("_session")).distinct()
    settings.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = _plan(warehouse.recomputed(export, touched, ident), capsys)
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert shuffled and not any("event_params" in part for part in shuffled)
