"""Point-of-sale analytics on Apache Spark, from raw POS exports to store management reports."""

__version__ = "0.1.0"
