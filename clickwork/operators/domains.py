"""Registrable domains of referral sources from public-suffix rules.

Each distinct source is split into labels and every tail of it becomes a
candidate suffix. Candidates meet the rule table in one equi-join on text:
``normal`` and ``exception`` rules match a candidate exactly, a ``wildcard``
rule ``*.x`` matches a candidate whose tail after its first label is ``x``. The
rule table is a fixed-size dimension, so it is broadcast. A matching exception
wins and makes the suffix the exception minus its first label; otherwise the
longest matching rule is the suffix. The registrable domain is the suffix plus
one label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rules(suffixes: DataFrame) -> DataFrame:
    s = F.lower(F.col("suffix"))
    return suffixes.select(
        F.when(F.col("rule_type") == "wildcard", F.regexp_replace(s, r"^\*\.", "")).otherwise(s)
        .alias("rule_key"),
        "rule_type",
    )


def registrable_domains(sources: DataFrame, suffixes: DataFrame,
                        source_col: str = "source") -> DataFrame:
    """``(source, referring_domain)`` for each distinct non-NULL source."""
    src = sources.select(F.col(source_col).alias("source")).where(F.col("source").isNotNull()).distinct()
    labels = F.split("source", r"\.", -1)
    with_labels = src.select("source", labels.alias("labels"), F.size(labels).alias("n"))
    # candidate k (0-based) is labels[k:], with n - k labels
    cands = with_labels.select(
        "source", "labels", "n",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    cands = cands.select(
        "source", "labels", "n", (F.col("n") - F.col("k")).alias("m"),
        F.array_join(F.slice("labels", F.col("k") + 1, F.col("n") - F.col("k")), ".").alias("cand"),
        F.when(F.col("n") - F.col("k") > 1,
               F.array_join(F.slice("labels", F.col("k") + 2, F.col("n") - F.col("k") - 1), "."))
        .alias("tail"),
    )
    keyed = cands.select("source", "m", F.col("cand").alias("rule_key"), F.lit("exact").alias("how")) \
        .unionByName(cands.where(F.col("tail").isNotNull())
                     .select("source", "m", F.col("tail").alias("rule_key"), F.lit("tail").alias("how")))
    rules = F.broadcast(_rules(suffixes))
    hits = keyed.join(rules, "rule_key").where(
        ((F.col("how") == "exact") & F.col("rule_type").isin("normal", "exception"))
        | ((F.col("how") == "tail") & (F.col("rule_type") == "wildcard")))
    best = hits.groupBy("source").agg(
        F.max(F.when(F.col("rule_type") == "exception", F.col("m") - 1)).alias("exc_len"),
        F.max(F.when(F.col("rule_type") != "exception", F.col("m"))).alias("rule_len"),
    ).select("source", F.coalesce("exc_len", "rule_len").alias("suffix_len"))
    out = with_labels.join(best, "source", "left")
    n, k = F.col("n"), F.col("suffix_len")
    domain = F.when(
        k.isNotNull() & (n > k) & ~F.array_contains("labels", ""),
        F.array_join(F.slice("labels", n - k, k + 1), "."))
    return out.select(F.col("source").alias(source_col), domain.alias("referring_domain"))


def referral_sources(export: DataFrame) -> DataFrame:
    """Distinct lower-cased manual sources of rows whose lower-cased medium is ``referral``."""
    t = "collected_traffic_source."
    return (export.where(F.lower(F.col(t + "manual_medium")) == "referral")
            .select(F.lower(F.col(t + "manual_source")).alias("event_manual_source"))
            .where(F.col("event_manual_source").isNotNull())
            .distinct())


def referring_domains(export: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``event_manual_source, referring_domain`` for every referral source of the export."""
    return registrable_domains(referral_sources(export), suffixes, "event_manual_source")
