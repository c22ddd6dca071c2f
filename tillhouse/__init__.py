"""Tillhouse: an e-commerce analytics warehouse built with Spark."""

__version__ = "0.1.0"
