"""Spark jobs that build a master table of real-estate listings from crawled pages."""

__version__ = "0.1.0"
