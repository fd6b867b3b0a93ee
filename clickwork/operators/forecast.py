"""Daily time-series forecasting for many series at once.

Each series (one per key combination) is fitted independently: a linear trend
and weekday effects by least squares over the recent window, then an AR(p)
model of the remainder with p in {0, 1, 2} chosen by AIC (Yule-Walker
estimates). Prediction intervals come from the AR psi weights. This is narrower
than a full seasonal ARIMA with holiday effects, and says so.

Spark groups the daily rows by series key and hands each group (one series,
bounded by its number of days) to a pandas function, so thousands of series fit
in parallel and no series passes through the driver. The fitted model is a small
table of coefficients, one row per series, which is saved and later expanded
into forecasts by a second grouped pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FIELDS = ("last_date DATE, last_index BIGINT, intercept DOUBLE, slope DOUBLE, "
                "weekday ARRAY<DOUBLE>, phi ARRAY<DOUBLE>, sigma DOUBLE, last_resid ARRAY<DOUBLE>, "
                "n_obs BIGINT, ar_order INT, aic DOUBLE, differencing INT, last_value DOUBLE")


def _yule_walker(r: np.ndarray, p: int) -> tuple[np.ndarray, float]:
    n = len(r)
    x = r - r.mean()
    acov = np.array([np.dot(x[: n - k], x[k:]) / n for k in range(p + 1)])
    if p == 0 or acov[0] <= 0:
        return np.zeros(0), float(acov[0])
    toeplitz = np.array([[acov[abs(i - j)] for j in range(p)] for i in range(p)])
    try:
        phi = np.linalg.solve(toeplitz, acov[1: p + 1])
    except np.linalg.LinAlgError:
        return np.zeros(0), float(acov[0])
    var = float(acov[0] - np.dot(phi, acov[1: p + 1]))
    return phi, max(var, 1e-12)


def fit_one(values: np.ndarray, dates: pd.DatetimeIndex, differencing: int = 0) -> dict:
    """Fit trend + weekday + AR(p) to every day of one gap-filled daily series.

    With ``differencing`` 1 the model is one of the changes from day to day; a series of a
    single day has none and is fitted as it is.
    """
    differencing = min(differencing, len(values) - 1)
    last_value = float(values[-1])
    y = np.diff(values.astype(float), differencing)
    n, dates = len(y), dates[differencing:]
    t = np.arange(n, dtype=float)
    dow = np.asarray(dates.dayofweek)
    design = np.column_stack([np.ones_like(t), t] + [(dow == d).astype(float) for d in range(1, 7)])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    best = None
    for p in (0, 1, 2):
        if p and len(resid) <= p + 2:
            continue
        phi, var = _yule_walker(resid, p)
        aic = len(resid) * np.log(max(var, 1e-12)) + 2 * (p + 8)
        if best is None or aic < best[2]:
            best = (phi, var, aic, p)
    phi, var, aic, p = best
    weekday = [0.0] + list(coef[2:])
    return {
        "last_date": dates[-1].date(), "last_index": n - 1, "intercept": float(coef[0]),
        "slope": float(coef[1]), "weekday": [float(w) for w in weekday],
        "phi": [float(v) for v in phi], "sigma": float(np.sqrt(var)),
        "last_resid": [float(v) for v in resid[-2:]], "n_obs": int(len(y)),
        "ar_order": int(p), "aic": float(aic), "differencing": int(differencing), "last_value": last_value,
    }


def _fit_group(keys: list[str], time_col: str, value_col: str, min_days: int,
               end: str | None = None, differencing: int = 0):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col)
        idx = pd.to_datetime(pdf[time_col])
        series = pd.Series(pdf[value_col].astype(float).values, index=idx)
        last = pd.Timestamp(end) if end is not None else idx.max()
        full = pd.date_range(idx.min(), last, freq="D")
        series = series.reindex(full, fill_value=0.0)
        if pdf[time_col].nunique() < min_days:
            return pd.DataFrame(columns=keys + [f.split(" ")[0] for f in MODEL_FIELDS.split(", ")])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(fit_one(series.values, full, differencing))
        return pd.DataFrame([row])
    return fit


def fit_forecast(series: DataFrame, keys: list[str], time_col: str, value_col: str,
                 min_days: int = 1, until: str | None = None, differencing: int = 0) -> DataFrame:
    """One coefficient row per series; series shorter than ``min_days`` get none.

    ``differencing`` 1 models the changes from day to day, which suits a series whose level drifts.

    With ``until``, training stops at that date and every series is filled with
    zero days up to it, so all forecasts start the day after ``until``.
    """
    rows = series if until is None else series.where(F.col(time_col) <= F.to_date(F.lit(until)))
    key_cols = keys or ["_series"]
    if not keys:
        rows = rows.withColumn("_series", F.lit("all"))
    key_schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in key_cols)
    model = (rows.select(*key_cols, time_col, value_col)
             .groupBy(*key_cols)
             .applyInPandas(_fit_group(key_cols, time_col, value_col, min_days, until, differencing),
                            f"{key_schema}, {MODEL_FIELDS}"))
    return model if keys else model.drop("_series")


def _psi(phi: list[float], horizon: int) -> np.ndarray:
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        psi[j] = sum(phi[i] * psi[j - 1 - i] for i in range(len(phi)) if j - 1 - i >= 0)
    return psi


def _forecast_group(keys: list[str], horizon: int, level: float):
    z = NormalDist().inv_cdf((1 + level) / 2)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, m in pdf.iterrows():
            phi = list(m["phi"]) if m["phi"] is not None else []
            hist = list(m["last_resid"]) if m["last_resid"] is not None else []
            psi = _psi(phi, horizon)
            level_now = m["last_value"]
            if m["differencing"]:  # shocks to changes stay in the level
                psi = np.cumsum(psi)
            last = pd.Timestamp(m["last_date"])
            for h in range(1, horizon + 1):
                day = last + pd.Timedelta(days=h)
                ar = sum(phi[i] * hist[-1 - i] for i in range(len(phi)) if len(hist) > i)
                hist.append(ar)
                t = m["last_index"] + h
                value = m["intercept"] + m["slope"] * t + m["weekday"][day.dayofweek] + ar
                if m["differencing"]:
                    value = level_now = level_now + value
                se = float(m["sigma"] * np.sqrt(np.sum(psi[:h] ** 2)))
                row = {k: m[k] for k in keys}
                row.update({"forecast_date": day.date(), "forecast_value": float(value),
                            "standard_error": se, "confidence_level": float(level),
                            "prediction_interval_lower_bound": float(value - z * se),
                            "prediction_interval_upper_bound": float(value + z * se)})
                out.append(row)
        cols = keys + ["forecast_date", "forecast_value", "standard_error", "confidence_level",
                       "prediction_interval_lower_bound", "prediction_interval_upper_bound"]
        return pd.DataFrame(out, columns=cols)
    return run


def forecast(model: DataFrame, keys: list[str], horizon: int = 30,
             confidence_level: float = 0.8) -> DataFrame:
    """Daily forecasts for ``horizon`` days after each series' last day.

    ``forecast_timestamp`` is the day at 00:00 UTC.
    """
    key_cols = keys or ["_series"]
    m = model if keys else model.withColumn("_series", F.lit("all"))
    key_schema = "".join(f"{k} {m.schema[k].dataType.simpleString()}, " for k in key_cols)
    schema = (f"{key_schema}forecast_date DATE, forecast_value DOUBLE, standard_error DOUBLE, "
              "confidence_level DOUBLE, prediction_interval_lower_bound DOUBLE, "
              "prediction_interval_upper_bound DOUBLE")
    out = m.groupBy(*key_cols).applyInPandas(_forecast_group(key_cols, horizon, confidence_level), schema)
    ts = F.timestamp_seconds(F.unix_date("forecast_date").cast("bigint") * F.lit(86_400))
    return out.select(*keys, ts.alias("forecast_timestamp"), "forecast_value", "standard_error",
                      "confidence_level", "prediction_interval_lower_bound",
                      "prediction_interval_upper_bound")


def forecast_vs_actuals(actuals: DataFrame, forecasts: DataFrame, date_col: str = "date",
                        value_col: str = "sessions") -> DataFrame:
    """Every actual day beside the forecast for that UTC date (NULL past the horizon)."""
    f = forecasts.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("forecast_timestamp") / 86_400).cast("int"))
        .alias("_fdate"),
        "forecast_value", "prediction_interval_lower_bound", "prediction_interval_upper_bound")
    return (actuals.join(f, actuals[date_col] == f["_fdate"], "left")
            .select(date_col, value_col, "forecast_value", "prediction_interval_lower_bound",
                    "prediction_interval_upper_bound"))


def backtest(series: DataFrame, time_col: str, value_col: str, ends: Sequence[str], horizon: int = 30,
             confidence_level: float = 0.8) -> DataFrame:
    """Error and interval coverage of forecasts made on past days, with and without differencing.

    For each of the ``ends`` the model sees only days up to it. Days without an actual value
    above zero are left out; both measures are NULL if none is left.
    """
    found = []
    for end in ends:
        for differencing in (0, 1):
            model = fit_forecast(series, [], time_col, value_col, until=end, differencing=differencing)
            days = forecast_vs_actuals(series.where(F.col(value_col) > 0), forecast(model, [], horizon, confidence_level), time_col, value_col) \
                .where(F.col("forecast_value").isNotNull())
            actual = F.col(value_col)
            inside = actual.between(F.col("prediction_interval_lower_bound"), F.col("prediction_interval_upper_bound"))
            found.append(days.agg(
                F.to_date(F.lit(end)).alias("training_end"), F.lit(differencing).alias("differencing"), F.count("*").cast("int").alias("days"),
                F.coalesce(F.sum(actual), F.lit(0)).cast("long").alias(f"actual_{value_col}"),
                F.avg(F.abs(F.col("forecast_value") - actual) / actual).alias("mean_absolute_percentage_error"),
                F.avg(inside.cast("double")).alias("interval_coverage")))
    return reduce(DataFrame.union, found)
