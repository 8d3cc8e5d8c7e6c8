"""A Bronze, Silver and Gold lakehouse for ride transactions, built on PySpark."""

__version__ = "0.1.0"
