"""Clickstream analytics for an online store, with batch and streaming jobs on Apache Spark."""

__version__ = "0.1.0"
