"""Measure the trustworthiness of a product's customer reviews with PySpark."""

__version__ = "0.1.0"
