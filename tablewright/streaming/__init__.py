"""Incremental versions of the cleaning, star and aggregation jobs on Structured Streaming.

Every job keeps its progress in a checkpoint folder and writes its output so that a restart
after a stop neither loses nor repeats rows: appended rows go through Spark's file sink (its
log makes each batch appear exactly once), running totals are published as new complete
versions of a small table, and per-batch star updates carry a commit marker per batch id.
"""
