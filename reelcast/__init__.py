"""Feature engineering and revenue regression for film tables on Apache Spark."""

__version__ = "0.1.0"
