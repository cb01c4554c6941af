"""Spark jobs for business listings, opening hours and reviews."""

__version__ = "0.1.0"
