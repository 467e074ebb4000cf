"""The jobs, one module per data domain. Each job is a function of
``(spark, base)`` where ``base`` is the folder holding the parquet tables."""
