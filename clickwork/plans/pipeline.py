"""Shared steps of the jobs: the export, flat events, identity and keyed events.

Each function reads a warehouse folder and returns a lazy DataFrame, so a job
that composes them is planned as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwork.functions.keys import PROPERTY_TZ
from clickwork.functions.params import FLAT_PARAMS
from clickwork.operators import domains, events, flatten, identity
from clickwork.sources.export import EXPORT_TABLES, read_export_tables, read_table
from clickwork.sources.sinks import fit_session, materialize


def export(spark: SparkSession, root: str) -> DataFrame:
    return read_export_tables(spark, root)


def flat_events(spark: SparkSession, root: str, tz: str = PROPERTY_TZ) -> DataFrame:
    return flatten.flatten_events(export(spark, root), tz, FLAT_PARAMS)


def stitched_identity(spark: SparkSession, root: str) -> DataFrame:
    return identity.stitch_identity(export(spark, root))


def referral_domains(spark: SparkSession, root: str) -> DataFrame:
    """Registrable domain of every distinct referral source of the export."""
    suffixes = read_table(spark, root, "domain_suffixes")
    sources = domains.referral_sources(export(spark, root))
    return domains.registrable_domains(sources, suffixes, "event_manual_source") \
        .withColumnRenamed("event_manual_source", "source")


def keyed_events(spark: SparkSession, root: str, with_domains: bool = True,
                 ads_lookup: DataFrame | None = None, corrected: bool = False,
                 numbered: bool = True) -> DataFrame:
    """The enriched event table of a warehouse folder; roll-ups take it unnumbered."""
    fit_session(export(spark, root))
    # written, the few domains have a known size, and Spark hands them to every task instead of shuffling the events
    dom = materialize(referral_domains(spark, root), "referral_domains") if with_domains else None
    # written once: both the event branch and the offset branch of the numbering
    # read it, and the written table carries size statistics for the join choice
    ident = materialize(stitched_identity(spark, root), "stitched_identity")
    return events.key_events(flat_events(spark, root), ident,
                             domains=dom, ads_lookup=ads_lookup, corrected=corrected, numbered=numbered)
