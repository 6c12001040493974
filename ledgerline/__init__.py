"""ledgerline: tested analytical tables on Spark.

Three workloads share one library of DataFrame operators:

* social  - flattens a nested tweet capture, ranks hashtags, builds hourly
  running totals and profiles data quality;
* calls   - validates one telephony JSON file per support call, enriches calls
  with employees and upserts them by a persisted cursor, in batches or as a
  stream;
* marts   - a food-delivery star schema (staging, dimensions, incremental facts,
  reports, insight queries and the declared data checks).

Everything is expressed with the DataFrame API so Catalyst can prune, push down
and plan the work; see README.md for how to run the jobs.
"""

__all__ = ["session"]
