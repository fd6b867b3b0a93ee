"""Forecast and propensity laws, on series and rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from clickwork.operators import forecast as fc


def _series(spark, days=150, keys=("a", "b")):
    rng = random.Random(3)
    rows = []
    start = dt.date(2024, 1, 1)
    for k_i, k in enumerate(keys):
        for d in range(days):
            day = start + dt.timedelta(days=d)
            weekly = 40 if day.weekday() >= 5 else 0
            rows.append((k, day, float(300 + 100 * k_i + 0.5 * d + weekly + rng.gauss(0, 8))))
    return spark.createDataFrame(rows, "series string, date date, value double")


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    s = _series(spark, 182)
    train = s.where(F.col("date") <= F.lit(dt.date(2024, 5, 31)))
    model = fc.fit_forecast(train, ["series"], "date", "value", until="2024-05-31")
    out = fc.forecast(model, ["series"], 30, 0.8)
    actual = {(r.series, r.date): r.value for r in s.collect()}
    rows = out.collect()
    assert len(rows) == 60
    errors = []
    for r in rows:
        day = r.forecast_timestamp.date()
        assert dt.date(2024, 6, 1) <= day <= dt.date(2024, 6, 30)
        assert r.prediction_interval_lower_bound <= r.forecast_value <= r.prediction_interval_upper_bound
        assert r.standard_error >= 0
        errors.append(abs(r.forecast_value - actual[(r.series, day)]) / actual[(r.series, day)])
    assert sum(errors) / len(errors) < 0.1


def test_narrower_level_gives_inner_intervals(spark):
    model = fc.fit_forecast(_series(spark, 120), ["series"], "date", "value")
    wide = {(r.series, r.forecast_timestamp): r for r in fc.forecast(model, ["series"], 30, 0.8).collect()}
    for r in fc.forecast(model, ["series"], 30, 0.7).collect():
        w = wide[(r.series, r.forecast_timestamp)]
        assert w.prediction_interval_lower_bound <= r.prediction_interval_lower_bound
        assert r.prediction_interval_upper_bound <= w.prediction_interval_upper_bound


def test_each_series_matches_a_job_on_it_alone(spark):
    both = _series(spark, 100)
    alone = both.where("series = 'b'")
    m_both = fc.forecast(fc.fit_forecast(both, ["series"], "date", "value"), ["series"], 30)
    m_alone = fc.forecast(fc.fit_forecast(alone, ["series"], "date", "value"), ["series"], 30)
    a = {r.forecast_timestamp: r.forecast_value for r in m_both.where("series = 'b'").collect()}
    b = {r.forecast_timestamp: r.forecast_value for r in m_alone.collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k]) for k in a)


def test_short_series_get_no_model(spark):
    s = _series(spark, 10)
    assert fc.fit_forecast(s, ["series"], "date", "value", min_days=14).count() == 0


def _labelled(spark, n=1200):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        views = rng.randint(0, 20)
        carts = rng.randint(0, 5)
        label = (carts >= 3 and rng.random() < 0.9) or rng.random() < 0.05
        rows.append((f"d{i}", rng.randint(1, 60), views, carts, 7, label))
    return spark.createDataFrame(
        rows, "user_pseudo_id string, events int, item_views int, adds_to_cart int, "
              "checkout_starts int, label boolean")


def test_cohort_matches_sql(spark, small):
    from conftest import assert_same, duck

    from clickwork.plans import models
    assert_same(models.propensity_cohort(spark, small), duck(small), models.PROPENSITY_COHORT_SQL)
