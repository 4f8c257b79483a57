"""Engagement analytics for a photo-sharing network, written as Spark DataFrame jobs.

The library turns the raw tables of a photo-sharing service (accounts, posts, likes,
comments, follow edges, hashtags and an interaction log) into data-quality audits,
activity summaries, engagement rankings, hashtag and time-of-day reports, follow-graph
measures and marketing segments.

Layout:

* ``snapmetrics.schema``     declared tables: columns, keys, length rules, references
* ``snapmetrics.sources``    loading, ingest with quarantine, batch inserts, report store
* ``snapmetrics.functions``  exact rounding, ranking by score counts, label rules
* ``snapmetrics.operators``  DataFrame -> DataFrame analytics
* ``snapmetrics.plans``      one job per report: ``job(spark, tables_dir) -> DataFrame``
* ``snapmetrics.streaming``  the same counts maintained from event streams
"""

__version__ = "0.1.0"
