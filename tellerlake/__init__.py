"""A retail banking lakehouse on PySpark: CDC, Bronze, Silver and Gold layers, streaming and reporting."""

__version__ = "0.1.0"
