"""Recurrent-customer analytics for card payments, built on Spark DataFrames.

The package ingests payment transactions (a history log and two raw feeds),
resolves them into one current row per transaction id, and computes for every
business and calendar month the share of its customers who also paid it in the
twelve months before (the recurrent customer ratio).

Layout:

* ``functions``  column expressions: UTC calendar arithmetic, feed-line
  decoding, display formats.
* ``sources``    readers for the stored tables and the raw feeds.
* ``operators``  DataFrame -> DataFrame building blocks (filters, customer
  sets, ratios, audits, bulk request answering).
* ``plans``      jobs with side effects on stored tables (load, upsert,
  compaction, customer-set maintenance, ratio history).
* ``streaming``  Structured Streaming ingest and live maintenance.
* ``queries``    one function per named report, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
