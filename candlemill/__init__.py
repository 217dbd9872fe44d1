"""Candlemill: ingest, store and analyse stock-price histories on Apache Spark."""

__version__ = "0.1.0"
