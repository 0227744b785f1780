"""Support-desk analytics on Apache Spark: staging, KPI marts, quality checks and live monitors."""

__version__ = "0.1.0"
