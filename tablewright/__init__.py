"""tablewright: turn dirty, denormalized flat tables into validated, analysis-ready models on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``functions``  column expressions for text, dates and numbers (strip, capitalize, title case,
  strict date parsing, correlation labels, amount formatting);
* ``operators``  table operators: exact de-duplication, exact grouped quantiles, dense surrogate
  keys, null-safe key lookups, profiling, data-contract rules;
* ``sources``    readers and writers: typed CSV with missing-value tokens, atomic versioned table
  stores, month-partitioned layouts;
* ``plans``      the three jobs built from them (staff roster, cruise bookings, store receipts)
  and the business questions asked of their results;
* ``streaming``  incremental versions of the cleaning and aggregation jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
