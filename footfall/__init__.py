"""Footfall: clickstream ETL, star-schema warehousing and traffic analytics on Apache Spark."""

__version__ = "0.1.0"
