"""Spatio-temporal enrichment and trip-duration modelling on PySpark."""

__version__ = "0.1.0"
