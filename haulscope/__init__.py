"""Supply-chain analytics on Spark: ingestion, data quality, dashboards, streaming and models.

Every job in :mod:`haulscope.jobs` is called as ``job(spark, source)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
