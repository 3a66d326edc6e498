"""Cleaning, normalization and salary analytics for job postings, on Apache Spark."""

__version__ = "0.1.0"
