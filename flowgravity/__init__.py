"""Bilateral trade analytics on Spark: reconciled flow panels, network importance and gravity models."""

__version__ = "0.3.0"
