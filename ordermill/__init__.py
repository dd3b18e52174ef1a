"""Load, validate and report on a shop's orders with Apache Spark."""

__version__ = "0.1.0"
