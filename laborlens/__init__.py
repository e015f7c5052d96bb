"""Labor-market analytics on Spark.

- ``sources``: declared-schema table scans, CSV extracts, published marts and
  versioned tables kept under the shared checkpoint folder.
- ``functions``: shared column expressions, the tokenizer and planning helpers
  (size-checked broadcasts, ranks on distinct values, distributed top-k).
- ``operators``: the jobs' logic as functions from DataFrames to a DataFrame.
- ``streaming``: the scraped-posting feed: validation, the clean posting table
  and the live counts.
- ``plans.jobs``: every job as ``(spark, folder) -> DataFrame`` over a folder of
  input tables.
"""
