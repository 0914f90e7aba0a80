"""Normalise a film catalogue and enrich it incrementally from landed web responses, on Spark."""

__version__ = "0.1.0"
