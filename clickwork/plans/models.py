"""Forecast and propensity jobs over a warehouse folder.

Fitted models are saved under the shared checkpoint folder: forecast
coefficients as a Parquet table, classifiers as MLlib pipeline models.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators import forecast as fc
from clickwork.operators import propensity as pr
from clickwork.operators import reports
from clickwork.operators.sessions import session_rollup
from clickwork.plans import pipeline
from clickwork.plans.reports import EXPORT_CTE
from clickwork.plans.users import USER_SNAPSHOTS_CTE
from clickwork.session import scratch_path
from clickwork.sources.sinks import materialize

TRAIN_UNTIL = "2024-05-31"
HORIZON_START = "2024-06-01"
RUN_DATE = "2024-07-01"
CUTOFF = "20240601"


def _daily_sessions(spark, root, keys=()):
    return reports.daily_sessions(pipeline.export(spark, root), keys)


def _daily_users(spark, root):
    b = session_rollup(pipeline.keyed_events(spark, root, with_domains=False, numbered=False), parts=("bounds",))
    return b.groupBy("session_date").agg(F.count_distinct("primary_user_id").alias("users"))


def fit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The saved session forecast model (one coefficient row per series)."""
    model = fc.fit_forecast(_daily_sessions(spark, root), [], "date", "sessions", until=TRAIN_UNTIL)
    return materialize(model, "forecast_sessions_model")


def forecast_sessions(spark: SparkSession, root: str, confidence_level: float = 0.8) -> DataFrame:
    """Daily sessions for the 30 days after the training range."""
    return fc.forecast(fit_forecast(spark, root), [], 30, confidence_level)


def forecast_daily_users(spark: SparkSession, root: str, confidence_level: float = 0.7) -> DataFrame:
    """Daily stitched users for 30 days."""
    model = fc.fit_forecast(_daily_users(spark, root), [], "session_date", "users", until=TRAIN_UNTIL)
    return fc.forecast(materialize(model, "forecast_users_model"), [], 30, confidence_level)


def forecast_sessions_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions per platform, each platform its own series."""
    series = _daily_sessions(spark, root, ("platform",))
    model = fc.fit_forecast(series, ["platform"], "date", "sessions", min_days=14, until=TRAIN_UNTIL)
    return fc.forecast(materialize(model, "forecast_platform_model"), ["platform"], 30, 0.8)


def forecast_vs_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual sessions after the training range beside their forecast."""
    actuals = _daily_sessions(spark, root).where(F.col("date") >= F.to_date(F.lit(HORIZON_START)))
    return fc.forecast_vs_actuals(actuals, forecast_sessions(spark, root))


BACKTEST_ENDS = ("2024-03-31", "2024-04-30", "2024-05-31")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the session forecast would have done after three past months, with and without differencing."""
    series = materialize(_daily_sessions(spark, root), "daily_sessions")
    return fc.backtest(series, "date", "sessions", BACKTEST_ENDS)


# ---------------------------------------------------------------- propensity (devices)

def propensity_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Device activity before the cutoff, earlier buyers dropped, later purchase label."""
    return pr.propensity_training_set(pipeline.export(spark, root), CUTOFF)


PROPENSITY_TRAINING_SET_SQL = f"""
WITH {EXPORT_CTE},
obs AS (SELECT user_pseudo_id, count(*) AS events,
               count(*) FILTER (WHERE event_name = 'view_item') AS item_views,
               count(*) FILTER (WHERE event_name = 'add_to_cart') AS adds_to_cart,
               count(*) FILTER (WHERE event_name = 'begin_checkout') AS checkout_starts,
               bool_or(event_name = 'purchase') AS bought
        FROM export WHERE table_suffix < '{CUTOFF}' GROUP BY 1),
lab AS (SELECT user_pseudo_id, bool_or(event_name = 'purchase') AS label
        FROM export WHERE table_suffix >= '{CUTOFF}' GROUP BY 1)
SELECT o.user_pseudo_id, events, item_views, adds_to_cart, checkout_starts,
       coalesce(l.label, false) AS label
FROM obs o LEFT JOIN lab l ON o.user_pseudo_id = l.user_pseudo_id
WHERE NOT bought
"""


def _split_set(spark, root):
    return propensity_training_set(spark, root).withColumn("table_type", pr.eval_split("user_pseudo_id"))


def train_eval_split(spark: SparkSession, root: str) -> DataFrame:
    """TRAIN or EVAL per device, by a hash of the device id."""
    return _split_set(spark, root).select("user_pseudo_id", "table_type")


def _device_model(spark, root):
    rows = materialize(_split_set(spark, root), "propensity_devices")
    path = scratch_path(spark, "propensity_model")
    model = pr.train(rows.where(F.col("table_type") == "TRAIN"), pr.DEVICE_FEATURES, path=path)
    return rows, model, path


def train_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the device classifier; one row describing the saved model."""
    rows, model, path = _device_model(spark, root)
    train_rows = rows.where(F.col("table_type") == "TRAIN")
    gbt = model.stages[-1]
    return train_rows.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_if("label").alias("train_positives"),
        F.lit(gbt.getNumTrees).alias("trees"),
        F.lit(path).alias("model_path"))


def propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """EVAL devices scored as a 0-100 purchase probability bucket."""
    rows, model, _ = _device_model(spark, root)
    scored = pr.score(model, rows.where(F.col("table_type") == "EVAL"), pr.DEVICE_FEATURES)
    return scored.select("user_pseudo_id", "probability_bucket")


def evaluate_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Holdout counts, ROC AUC and confusion counts of the device classifier."""
    rows, model, _ = _device_model(spark, root)
    scored = pr.score(model, rows.where(F.col("table_type") == "EVAL"), pr.DEVICE_FEATURES)
    return pr.evaluate(scored)


def propensity_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of split gain per feature of the device classifier."""
    _, model, _ = _device_model(spark, root)
    return spark.createDataFrame(pr.importance(model, pr.DEVICE_FEATURES),
                                 "feature STRING, importance DOUBLE")


def save_device_model(export: DataFrame, models: str, version: str, labels_before: str) -> None:
    """Trains the device classifier and saves it as ``version`` in the folder ``models``.

    The version is the cutoff shard: devices are described by the shards before it and
    labelled by those from it on. Shards from ``labels_before`` on are not read.
    """
    rows = pr.propensity_training_set(export.where(F.col("table_suffix") < labels_before), version)
    pr.train(materialize(rows, "propensity_devices"), pr.DEVICE_FEATURES, path=os.path.join(models, version))


def saved_model_lift(export: DataFrame, models: str, version: str, cutoff: str) -> DataFrame:
    """Scores the devices known before ``cutoff`` with a saved model, and shows who bought afterwards."""
    model = PipelineModel.load(os.path.join(models, version))
    scored = pr.score(model, pr.propensity_training_set(export, cutoff), pr.DEVICE_FEATURES)
    found = pr.lift(pr.score_groups(scored.select("user_pseudo_id", "label", "p_true")))
    return found.select("score_group", F.lit(version).alias("model_version"), "devices", "buyers", "lift")


def propensity_lift(spark: SparkSession, root: str) -> DataFrame:
    """A model of May's buyers, saved once, then held against what June's devices bought."""
    export, models = pipeline.export(spark, root), scratch_path(spark, "device_models")
    save_device_model(export, models, "20240501", labels_before=CUTOFF)
    return saved_model_lift(export, models, "20240501", CUTOFF)


# ---------------------------------------------------------------- propensity (profiles)

def _snapshots(spark, root):
    from clickwork.operators.users import user_snapshots
    ev = pipeline.keyed_events(spark, root, with_domains=False, corrected=True, numbered=False)
    return user_snapshots(ev, 10)


def propensity_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Users first seen more than 30 days before the run date, as of day 10."""
    return pr.cohort(_snapshots(spark, root), RUN_DATE, 30)


PROPENSITY_COHORT_SQL = f"""
WITH {EXPORT_CTE}, {USER_SNAPSHOTS_CTE}
SELECT * FROM snapshots
WHERE date_diff('day', first_session_date, DATE '{RUN_DATE}') > 30
  AND date_diff('day', first_session_date, profile_aggregation_date) = 10
"""


def _session_conversions(spark, root):
    ev = pipeline.keyed_events(spark, root, with_domains=False, numbered=False)
    return session_rollup(ev, parts=("bounds", "engagement"))


def conversion_labels(spark: SparkSession, root: str) -> DataFrame:
    """Literal and corrected labels of cohort users, with their split."""
    sess = _session_conversions(spark, root)
    snaps = _snapshots(spark, root)
    literal = pr.conversion_labels(pr.cohort(snaps, RUN_DATE, 30), sess)
    corrected = pr.conversion_labels(pr.cohort(snaps, RUN_DATE, 40), sess, corrected=True)
    keep = ["primary_user_id", "first_session_date", "profile_aggregation_date", "table_type", "label"]
    return (literal.select(*keep).withColumn("mode", F.lit("literal"))
            .unionByName(corrected.select(*keep).withColumn("mode", F.lit("corrected"))))


def profile_propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on the 35 profile features of labelled cohort users; score EVAL users."""
    sess = _session_conversions(spark, root)
    labelled = materialize(
        pr.conversion_labels(pr.cohort(_snapshots(spark, root), RUN_DATE, 40), sess, corrected=True),
        "propensity_profiles")
    num, strs, bools = pr.PROFILE_NUMERIC_FEATURES, pr.PROFILE_STRING_FEATURES, pr.PROFILE_BOOLEAN_FEATURES
    model = pr.train(labelled.where(F.col("table_type") == "TRAIN"), num, strs, bools,
                     path=scratch_path(spark, "profile_propensity_model"))
    scored = pr.score(model, labelled.where(F.col("table_type") == "EVAL"), num, bools)
    return scored.select("primary_user_id", "probability_bucket")
