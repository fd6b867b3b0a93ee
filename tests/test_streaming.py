"""Streaming jobs: results equal the batch result, and a restart does not double count."""

from __future__ import annotations

import tempfile

from conftest import assert_same, duck

from clickwork.streaming.jobs import daily_event_counts, stream_daily_event_counts, stream_flat_events

COUNTS_SQL = """
SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices
FROM web_events GROUP BY 1, 2
"""


def test_daily_counts_survive_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    stream_daily_event_counts(spark, odd, state, ckpt, file_glob="web_events.parquet").awaitTermination()
    first = daily_event_counts(spark, state)
    assert_same(first, duck(odd), COUNTS_SQL)
    # a second start on the same checkpoint finds nothing new
    stream_daily_event_counts(spark, odd, state, ckpt, file_glob="web_events.parquet").awaitTermination()
    assert_same(daily_event_counts(spark, state), duck(odd), COUNTS_SQL)


def test_stream_flatten_keeps_every_row(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    target, ckpt = f"{scratch}/flat", f"{scratch}/ckpt"
    stream_flat_events(spark, small, target, ckpt, file_glob="web_events.parquet").awaitTermination()
    stream_flat_events(spark, small, target, ckpt, file_glob="web_events.parquet").awaitTermination()
    n = duck(small).sql("SELECT count(*) FROM web_events").fetchall()[0][0]
    assert spark.read.parquet(target).count() == n
