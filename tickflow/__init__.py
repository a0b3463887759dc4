"""tickflow: market tick loading and analytics on Spark.

Decodes JSON price and volume feeds, validates and quarantines bad records,
computes per-symbol moving averages and running extremes, joins the two
feeds on symbol and event time, and loads time-partitioned tables, in batch
or as Structured Streaming jobs.
"""

__all__ = ["constants", "session"]
