"""Aggregate a link shortener's raw click log into compact counter tables with Apache Spark."""

__version__ = "0.1.0"
