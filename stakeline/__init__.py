"""Share-price ingestion, table maintenance and investment comparison on Apache Spark."""

__version__ = "0.1.0"
