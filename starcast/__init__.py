"""Starcast: predict users' star ratings of businesses with Apache Spark."""

__version__ = "0.1.0"
