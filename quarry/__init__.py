"""quarry: composable Spark DataFrame and Structured Streaming jobs.

The library is organised by layer:

* ``quarry.sources``   readers and writers (parquet tables, text, CSV, JSON, images)
* ``quarry.functions`` Column-expression builders that stay inside the JVM
* ``quarry.operators`` reusable DataFrame -> DataFrame operators (ranking,
  segmented scans, sampling, k-means, breadth-first search, box blur, ledgers)
* ``quarry.plans``     the jobs themselves, one module per data domain, each a
  function of ``(spark, base_path)`` returning a DataFrame
* ``quarry.streaming`` the Structured Streaming jobs
"""

__all__ = ["session"]
