"""Hypothesis tests, sensor classification, numerical integration and corpus preparation on Apache Spark."""

__version__ = "0.2.0"
