"""Spark jobs and queries for per-country daily lists of trending videos."""

__version__ = "0.1.0"
