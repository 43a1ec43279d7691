"""Spend analytics and per-customer spend forecasting on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), table readers and writers (``sources``),
end-to-end jobs (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
