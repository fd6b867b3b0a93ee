"""clickwork: clickstream analytics on Spark.

Turns a nested web and app event export into reporting tables (flat events,
stitched identities, users, sessions, page paths, ecommerce items), adds
traffic attribution, channel grouping, ad performance, audience segments,
traffic forecasts and purchase-propensity scores. Every job is a
``DataFrame -> DataFrame`` function, so Catalyst plans it end to end.

Layout:

* ``sources``   reading the export and ads tables with declared schemas, sinks.
* ``functions`` Column expressions: parameter lookup, keys, URLs, dates,
  first/last non-null aggregates.
* ``operators`` table-level steps (identity, events, sessions, attribution, ...).
* ``plans``     end-to-end jobs that read a warehouse folder and return a report.
* ``streaming`` the same flattening and counting as Structured Streaming jobs.
"""

__all__ = ["session"]
